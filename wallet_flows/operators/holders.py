"""Who holds a token on each day, and how concentrated it is: positions that last until the next change."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wallet_flows.functions.columns import negate, utc_date
from wallet_flows.functions.local import local_frame
from wallet_flows.operators.ledger import A_KEYS, T_KEYS
from wallet_flows.operators.valued_transfers import holder, plausible
from wallet_flows.specs import TokenSpec, to_utc

# Positions are compared with 0 after rounding to so many decimals.
DECIMALS = 6
# Groups of addresses whose largest positions bound the largest of all.
GROUPS = 256
# Size of a stored holder summary: 2**13 registers, a standard error near 1 percent.
SKETCH_LOG_K = 13


def held_positions(valued: DataFrame, as_of: datetime) -> DataFrame:
    """Per token and address, every position above 0, with the days d to until on which it stood."""
    amount = F.coalesce("amount", F.lit(0.0))
    sides = F.array(
        F.struct(holder("to_key").alias("address_key"), amount.alias("flow")),
        F.struct(holder("from_key").alias("address_key"), negate(amount).alias("flow")),
    )
    daily = (
        plausible(valued).select(*T_KEYS, utc_date("block_time").alias("d"), F.inline(sides)).filter("address_key is not null")
        .groupBy(*A_KEYS, "d").agg(F.sum("flow").alias("flow"))
    )
    in_order = Window.partitionBy(*A_KEYS).orderBy("d")
    last_day = F.lit(to_utc(as_of).date())
    return (
        daily.withColumn("position", F.sum("flow").over(in_order))
        .withColumn("until", F.coalesce(F.date_sub(F.lead("d").over(in_order), 1), last_day))
        .filter(F.round("position", DECIMALS) > 0)
        .drop("flow")
    )


def _by_day(positions: DataFrame) -> DataFrame:
    return positions.withColumn("d", F.explode(F.sequence("d", "until"))).drop("until")


def concentration(positions: DataFrame) -> DataFrame:
    """Per token and day with a holder: their number and holdings, the ten largest ones' part, and the sum of squared parts.

    positions is read twice. The first pass also finds the largest position in each of a fixed number of groups of
    addresses. The ten largest of all are at least the tenth of these, so only few positions have to be ranked.
    """
    x = F.col("position")
    groups = _by_day(positions).groupBy(*T_KEYS, "d", F.pmod(F.xxhash64("address_key"), F.lit(GROUPS)).alias("_group")).agg(
        F.count("*").alias("n"), F.sum(x).alias("held"), F.sum(x * x).alias("squares"), F.max(x).alias("largest")
    )
    days = groups.groupBy(*T_KEYS, "d").agg(
        F.sum("n").alias("holder_count"), F.sum("held").alias("held_token"), F.sum("squares").alias("squares"),
        F.try_element_at(F.sort_array(F.collect_list("largest"), asc=False), F.lit(10)).alias("least"),
    )
    # One row per token and day.
    largest_first = Window.partitionBy(*T_KEYS, "d").orderBy(x.desc())
    top = (
        _by_day(positions).join(F.broadcast(days.select(*T_KEYS, "d", "least")), [*T_KEYS, "d"])
        .filter(F.col("least").isNull() | (x >= F.col("least")))
        .withColumn("place", F.row_number().over(largest_first)).filter("place <= 10")
        .groupBy(*T_KEYS, "d").agg(F.sum("position").alias("top"))
    )
    share = F.when(F.col("holder_count") <= 10, F.lit(1.0)).otherwise(F.col("top") / F.col("held_token"))
    return days.join(top, [*T_KEYS, "d"]).select(
        *T_KEYS, "d", "holder_count", "held_token", share.alias("top10_share"),
        (F.col("squares") / (F.col("held_token") * F.col("held_token"))).alias("hhi"),
    )


def daily_summaries(positions: DataFrame) -> DataFrame:
    """Per token and day, a mergeable summary of its holders, of bounded size however many there are."""
    return _by_day(positions).groupBy(*T_KEYS, "d").agg(F.hll_sketch_agg("address_key", SKETCH_LOG_K).alias("holders"))


def distinct_holders(summaries: DataFrame, specs: list[TokenSpec], ranges: list[tuple[date, date]]) -> DataFrame:
    """Per token and range of days, about how many addresses held the token on one of them at least."""
    spark = summaries.sparkSession
    wanted = local_frame(
        spark, [(s.token_symbol, s.chain_name, a, b) for s in specs for a, b in ranges],
        "token_symbol string, chain_name string, range_start date, range_end date",
    )
    merged = (
        wanted.join(summaries, T_KEYS).filter(F.col("d").between(F.col("range_start"), F.col("range_end")))
        .groupBy(*T_KEYS, "range_start", "range_end")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("holders")).cast("double").alias("holder_count"))
    )
    return wanted.join(merged, wanted.columns, "left").fillna(0.0, ["holder_count"])
