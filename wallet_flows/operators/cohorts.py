"""Eligibility rules, percentile thresholds and candidate selection.

Three different rules set three different populations, each with its own
percentile; they are kept apart on purpose:

* eligible_daily: address-days with enough active days so far and a positive
  USD inflow to date (the daily candidate pool);
* eligible_holders: whole-window totals with a positive inflow, position and
  buying (the cost-basis cohort; the USD floor comes after the percentile);
* eligible_above_floor: the holder rules with the USD floor applied before the
  percentiles (the audit population).

Thresholds are tiny (one row per token, or per token and day) and are
broadcast into the joins that select candidates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wallet_flows.functions.percentiles import approx_percentiles, exact_percentiles
from wallet_flows.operators.ledger import A_KEYS, T_KEYS
from wallet_flows.specs import TokenSpec, spec_param

ELIGIBLE_DAILY_COLUMNS = [
    *A_KEYS,
    "d",
    "net_flow_token_daily",
    "net_flow_usd_daily",
    "net_flow_token_to_date",
    "net_flow_usd_to_date",
    "active_days_to_date",
]


def eligible_daily(state: DataFrame, specs: list[TokenSpec]) -> DataFrame:
    """Running rows with active_days_to_date >= min_active_days and a positive USD flow to date."""
    return state.filter(
        (F.col("active_days_to_date") >= spec_param(specs, "min_active_days"))
        & (F.col("net_flow_usd_to_date") > 0)
    )


def _holder_rules(specs):
    return (
        (F.col("active_days") >= spec_param(specs, "min_active_days"))
        & (F.col("net_position_token") > 0)
        & (F.col("buy_token_sum") > 0)
    )


def eligible_holders(positions: DataFrame, specs: list[TokenSpec]) -> DataFrame:
    """Addresses with enough active days, positive USD inflow, a positive position and some buying."""
    return positions.filter(_holder_rules(specs) & (F.col("net_flow_usd") > 0))


def eligible_above_floor(activity: DataFrame, specs: list[TokenSpec]) -> DataFrame:
    """The holder rules, with net USD flow at or above the token's floor instead of > 0."""
    return activity.filter(_holder_rules(specs) & (F.col("net_flow_usd") >= spec_param(specs, "min_net_flow_usd")))


def _percentiles(df, group_cols, value_col, ps, count_col, approx):
    if approx:
        return approx_percentiles(df, group_cols, value_col, ps, count_col=count_col)
    return exact_percentiles(df, group_cols, value_col, ps, count_col=count_col)


def daily_thresholds(eligible: DataFrame, *, p: float = 0.8, approx: bool = False) -> DataFrame:
    """Per token and day: nearest-rank p80 of the eligible to-date USD flows, and their count."""
    out = _percentiles(
        eligible, [*T_KEYS, "d"], "net_flow_usd_to_date", {"p80_net_flow_usd_to_date": p},
        "eligible_address_count", approx,
    )
    return out.select(*T_KEYS, "d", "p80_net_flow_usd_to_date", "eligible_address_count")


def cohort_threshold(eligible: DataFrame, *, p: float = 0.8, approx: bool = False) -> DataFrame:
    """Per token: nearest-rank p80 of the eligible holders' net USD flow, and their count."""
    out = _percentiles(eligible, T_KEYS, "net_flow_usd", {"p80_net_flow_usd": p}, "eligible_holder_count", approx)
    return out.select(*T_KEYS, "eligible_holder_count", "p80_net_flow_usd")


def tier_thresholds(eligible: DataFrame, *, approx: bool = False) -> DataFrame:
    """Per token: the count of addresses above the floor and their nearest-rank p50 and p80."""
    out = _percentiles(
        eligible, T_KEYS, "net_flow_usd", {"p50_net_flow_usd": 0.5, "p80_net_flow_usd": 0.8},
        "eligible_count", approx,
    )
    return out.select(*T_KEYS, "eligible_count", "p50_net_flow_usd", "p80_net_flow_usd")


def daily_candidates(eligible: DataFrame, thresholds: DataFrame, specs: list[TokenSpec]) -> DataFrame:
    """Eligible address-days at or above that day's p80 and the token's USD floor (ties pass)."""
    x = F.col("net_flow_usd_to_date")
    # One threshold row per token and day: bounded by specs x lookback days.
    return (
        eligible.join(F.broadcast(thresholds.select(*T_KEYS, "d", "p80_net_flow_usd_to_date")), [*T_KEYS, "d"])
        .filter((x >= F.col("p80_net_flow_usd_to_date")) & (x >= spec_param(specs, "min_net_flow_usd")))
        .select(*A_KEYS, "d", "net_flow_token_to_date", "net_flow_usd_to_date", "active_days_to_date",
                "p80_net_flow_usd_to_date")
    )


def cohort_candidates(eligible: DataFrame, threshold: DataFrame, specs: list[TokenSpec]) -> DataFrame:
    """Eligible holders at or above the token's p80 and its USD floor: the accumulator cohort."""
    x = F.col("net_flow_usd")
    # One threshold row per token.
    return eligible.join(F.broadcast(threshold.select(*T_KEYS, "p80_net_flow_usd")), T_KEYS).filter(
        (x >= F.col("p80_net_flow_usd")) & (x >= spec_param(specs, "min_net_flow_usd"))
    )


def net_flow_tiers(eligible: DataFrame, tiers: DataFrame) -> DataFrame:
    """Label each address above the floor p80_plus, p50_to_p80 or below_p50 by its net USD flow."""
    x = F.col("net_flow_usd")
    tier = (
        F.when(x >= F.col("p80_net_flow_usd"), F.lit("p80_plus"))
        .when(x >= F.col("p50_net_flow_usd"), F.lit("p50_to_p80"))
        .otherwise(F.lit("below_p50"))
    )
    return eligible.join(F.broadcast(tiers), T_KEYS).withColumn("net_flow_tier", tier)


def candidate_tenure(candidates: DataFrame) -> DataFrame:
    """Per address ever in the daily pool: first and last candidate day, days, and last to-date USD flow."""
    return candidates.groupBy(*A_KEYS).agg(
        F.min("d").alias("first_candidate_day"),
        F.max("d").alias("last_candidate_day"),
        F.count(F.lit(1)).alias("candidate_days"),
        F.max_by("net_flow_usd_to_date", "d").alias("last_net_flow_usd_to_date"),
    )


def candidate_daily_rollup(thresholds: DataFrame, candidates: DataFrame) -> DataFrame:
    """For every threshold row: candidate count and the sums of their to-date flows.

    Candidates are aggregated to token and day first, then joined to the
    thresholds; a day without candidates gets 0, 0, 0 and a NULL average.
    """
    per_day = candidates.groupBy(*T_KEYS, "d").agg(
        F.count(F.lit(1)).alias("candidate_count_daily"),
        F.sum("net_flow_token_to_date").alias("candidate_net_flow_token_sum_daily"),
        F.sum("net_flow_usd_to_date").alias("candidate_net_flow_usd_sum_daily"),
    )
    # Both sides hold one row per token and day.
    out = thresholds.join(F.broadcast(per_day), [*T_KEYS, "d"], "left")
    count = F.coalesce(F.col("candidate_count_daily"), F.lit(0).cast("long"))
    usd = F.coalesce(F.col("candidate_net_flow_usd_sum_daily"), F.lit(0.0))
    return out.select(
        *T_KEYS,
        "d",
        "p80_net_flow_usd_to_date",
        "eligible_address_count",
        count.alias("candidate_count_daily"),
        F.coalesce(F.col("candidate_net_flow_token_sum_daily"), F.lit(0.0)).alias("candidate_net_flow_token_sum_daily"),
        usd.alias("candidate_net_flow_usd_sum_daily"),
        F.try_divide(usd, count).alias("candidate_avg_net_flow_usd_daily"),
    )


def cohort_turnover(thresholds: DataFrame, candidates: DataFrame) -> DataFrame:
    """Per token and pool day: candidates that entered, stayed in or left the pool since the previous pool day.

    Pool days are the days with a threshold row; the previous pool day is the
    token's preceding one (days without eligible addresses are skipped).
    Each candidate row is also mapped onto the token's next pool day, and a
    full outer join of "candidate today" with "candidate on the previous pool
    day" on address and day gives the three counts. retention_rate is
    stayed / candidates of the previous pool day (NULL on a token's first day).
    """
    order = Window.partitionBy(*T_KEYS).orderBy("d")
    days = thresholds.select(*T_KEYS, "d").withColumn("previous_d", F.lag("d").over(order))
    step = days.filter(F.col("previous_d").isNotNull()).select(
        *T_KEYS, F.col("previous_d").alias("_from"), F.col("d").alias("_to")
    )
    now = candidates.select(*A_KEYS, "d").withColumn("_now", F.lit(True))
    # One row per token and pool day: bounded by specs x lookback days.
    before = (
        candidates.select(*A_KEYS, F.col("d").alias("_from"))
        .join(F.broadcast(step), [*T_KEYS, "_from"])
        .select(*A_KEYS, F.col("_to").alias("d"), F.lit(True).alias("_before"))
    )
    both = now.join(before, [*A_KEYS, "d"], "full_outer")
    is_now = F.coalesce(F.col("_now"), F.lit(False))
    was = F.coalesce(F.col("_before"), F.lit(False))
    counts = both.groupBy(*T_KEYS, "d").agg(
        F.count_if(is_now).alias("candidate_count"),
        F.count_if(is_now & ~was).alias("entered_count"),
        F.count_if(is_now & was).alias("stayed_count"),
        F.count_if(was & ~is_now).alias("left_count"),
    )
    zero = F.lit(0).cast("long")
    out = days.join(F.broadcast(counts), [*T_KEYS, "d"], "left")
    stayed = F.coalesce(F.col("stayed_count"), zero)
    left = F.coalesce(F.col("left_count"), zero)
    return out.select(
        *T_KEYS,
        "d",
        "previous_d",
        F.coalesce(F.col("candidate_count"), zero).alias("candidate_count"),
        F.coalesce(F.col("entered_count"), zero).alias("entered_count"),
        stayed.alias("stayed_count"),
        left.alias("left_count"),
        F.when(F.col("previous_d").isNotNull(), F.try_divide(stayed.cast("double"), (stayed + left).cast("double")))
        .alias("retention_rate"),
    )


COUNTERPARTY_COLUMNS = [
    *A_KEYS,
    "rank_in_address",
    "counterparty_key",
    "inflow_token",
    "inflow_usd",
    "inflow_transfers",
    "share_of_buy_usd",
]


def candidate_counterparties(inflows: DataFrame, candidates: DataFrame, n: int = 5) -> DataFrame:
    """Per cohort candidate, the n senders it received the most USD from inside the window.

    ``inflows`` has one row per transfer: token keys, the receiver's
    address_key, the sender's counterparty_key (NULL when not decoded) and the
    amounts. Inflows are summed per (receiver, sender) with a partial
    aggregate, then ranked per receiver before they meet the candidates: the
    ranking keeps n rows per receiver in each task before its shuffle, so a
    receiver with millions of counterparties (an exchange wallet) never has
    them all in one task, and the join sees at most n rows per receiver. The
    share is the inflow USD over the candidate's total buy USD.
    """
    per_pair = inflows.groupBy(*A_KEYS, "counterparty_key").agg(
        F.sum("amount").alias("inflow_token"),
        F.sum("amount_usd").alias("inflow_usd"),
        F.count(F.lit(1)).alias("inflow_transfers"),
    )
    rank = Window.partitionBy(*A_KEYS).orderBy(F.col("inflow_usd").desc_nulls_last(), F.col("counterparty_key").asc_nulls_last())
    top = per_pair.withColumn("rank_in_address", F.row_number().over(rank).cast("int")).filter(
        F.col("rank_in_address") <= n
    )
    return (
        top.join(candidates.select(*A_KEYS, F.col("buy_usd_sum").alias("_buy_usd")), A_KEYS)
        .withColumn("share_of_buy_usd", F.try_divide(F.col("inflow_usd"), F.col("_buy_usd")))
        .select(*COUNTERPARTY_COLUMNS)
    )

COHORT_FLOW_COLUMNS = [
    *T_KEYS,
    "d",
    "active_candidates",
    "buy_token",
    "sell_token",
    "net_token",
    "buy_usd",
    "sell_usd",
    "net_usd",
    "cohort_position_token_eod",
    "cohort_net_flow_usd_to_date",
]


def cohort_daily_flows(ledger: DataFrame, candidates: DataFrame) -> DataFrame:
    """Per token and day on which a cohort member was active: the cohort's summed flows and running totals.

    The ledger is narrowed to the candidates' addresses by a semi join (the
    cohort grows with the data, so adaptive execution picks the strategy),
    summed per token and day with a partial aggregate, and accumulated over a
    window that holds at most one row per day of the token's window. Days
    without any cohort activity have no row; the running totals carry over them.
    """
    members = candidates.select(*A_KEYS)
    daily = ledger.join(members, A_KEYS, "left_semi").groupBy(*T_KEYS, "d").agg(
        F.count(F.lit(1)).alias("active_candidates"),
        F.sum("buy_token_day").alias("buy_token"),
        F.sum("sell_token_day").alias("sell_token"),
        F.sum("net_token_day").alias("net_token"),
        F.sum("buy_usd_day").alias("buy_usd"),
        F.sum("sell_usd_day").alias("sell_usd"),
        F.sum("net_usd_day").alias("net_usd"),
    )
    to_date = Window.partitionBy(*T_KEYS).orderBy("d").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        daily.withColumn("cohort_position_token_eod", F.sum("net_token").over(to_date))
        .withColumn("cohort_net_flow_usd_to_date", F.sum("net_usd").over(to_date))
        .select(*COHORT_FLOW_COLUMNS)
    )


def cohort_restatement(published: DataFrame, current: DataFrame, changed: DataFrame, specs: list[TokenSpec]) -> DataFrame:
    """Addresses in a published or the current version of the cohort, with their flow in each and what has changed.

    published and current are the address_positions of the two versions. changed has the transfers that came or were
    corrected since publication, with from_key and to_key.
    """

    def version(positions: DataFrame, flag: str, flow: str) -> DataFrame:
        eligible = eligible_holders(positions, specs)
        chosen = cohort_candidates(eligible, cohort_threshold(eligible), specs).select(*A_KEYS, F.lit(True).alias(flag))
        return positions.select(*A_KEYS, F.col("net_flow_usd").alias(flow)).join(chosen, A_KEYS, "left")

    ends = F.array_distinct(F.array("from_key", "to_key"))
    touched = changed.select(*T_KEYS, F.explode(ends).alias("address_key")).groupBy(*A_KEYS).agg(
        F.count(F.lit(1)).alias("changed_transfers")
    )
    both = version(published, "was_candidate", "published_net_flow_usd").join(
        version(current, "is_candidate", "current_net_flow_usd"), A_KEYS, "full_outer"
    )
    return (
        both.fillna(False, ["was_candidate", "is_candidate"]).filter("was_candidate or is_candidate")
        .join(touched, A_KEYS, "left").fillna(0, ["changed_transfers"])
        .select(*A_KEYS, "was_candidate", "is_candidate", "published_net_flow_usd", "current_net_flow_usd", "changed_transfers")
    )
