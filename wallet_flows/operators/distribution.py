"""Distribution of the cohort over the PnL bands.

Band statistics and cohort totals are aggregates over the valued candidates;
the five output rows per token come from the band definitions, expanded per
token by a generator over a literal array, so a token without candidates
still has all of its rows and no cross join is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wallet_flows.functions.percentiles import approx_percentiles, exact_percentiles
from wallet_flows.operators.ledger import T_KEYS
from wallet_flows.specs import PnlBand, TokenSpec
from wallet_flows.functions.local import local_frame

PNL_SNAPSHOT_COLUMNS = [
    "token_symbol",
    "chain_name",
    "as_of_date",
    "pnl_bucket",
    "bucket_order",
    "bucket_label",
    "bucket_color_hex",
    "address_count",
    "address_share",
    "address_share_pct_100",
    "avg_pnl_pct_100",
    "p50_pnl_pct_100",
    "total_position_cost_usd",
    "total_position_value_usd",
    "total_unrealized_pnl_usd",
    "avg_hold_days",
    "group_total_unrealized_pnl_usd",
    "group_win_rate_pct_100",
]


def bucket_stats(bucketed: DataFrame, *, approx: bool = False) -> DataFrame:
    """Per token and band: count, mean and nearest-rank median PnL %, sums and mean holding days."""
    keys = [*T_KEYS, "bucket_order"]
    stats = bucketed.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("address_count"),
        F.avg("unrealized_pnl_pct_100").alias("avg_pnl_pct_100"),
        F.sum(F.coalesce(F.col("position_cost_usd_est"), F.lit(0.0))).alias("total_position_cost_usd"),
        F.sum(F.coalesce(F.col("position_value_usd"), F.lit(0.0))).alias("total_position_value_usd"),
        F.sum(F.coalesce(F.col("unrealized_pnl_usd"), F.lit(0.0))).alias("total_unrealized_pnl_usd"),
        F.avg("hold_days_est").alias("avg_hold_days"),
    )
    pick = approx_percentiles if approx else exact_percentiles
    medians = pick(bucketed, keys, "unrealized_pnl_pct_100", {"p50_pnl_pct_100": 0.5}, count_col="_n").drop("_n")
    return stats.join(F.broadcast(medians), keys, "left")


def cohort_totals(bucketed: DataFrame) -> DataFrame:
    """Per token: candidates, total PnL, win rate (PnL % >= 0, truncated percent) and latest as_of_date."""
    return bucketed.groupBy(*T_KEYS).agg(
        F.count(F.lit(1)).alias("_total_count"),
        F.sum("unrealized_pnl_usd").alias("group_total_unrealized_pnl_usd"),
        (F.lit(100) * F.count_if(F.col("unrealized_pnl_pct_100") >= 0)).alias("_wins_100"),
        F.max("as_of_date").alias("as_of_date"),
    ).withColumn(
        "group_win_rate_pct_100", F.expr("_wins_100 div _total_count").cast("long")
    ).drop("_wins_100")


def bucket_grid(spark, specs: list[TokenSpec], bands: list[PnlBand]) -> DataFrame:
    """One row per token and band, from the two configuration tables."""
    band_array = F.array(
        *[
            F.struct(
                F.lit(b.bucket_order).cast("int").alias("bucket_order"),
                F.lit(b.pnl_bucket).alias("pnl_bucket"),
                F.lit(b.bucket_label).alias("bucket_label"),
                F.lit(b.bucket_color_hex).alias("bucket_color_hex"),
            )
            for b in bands
        ]
    )
    tokens = local_frame(spark, 
        [(s.token_symbol, s.chain_name) for s in specs], "token_symbol string, chain_name string"
    )
    return tokens.select(*T_KEYS, F.inline(band_array))


def bucket_distribution(
    stats: DataFrame, totals: DataFrame, specs: list[TokenSpec], bands: list[PnlBand]
) -> DataFrame:
    """Every band of every token with its statistics, shares and the cohort totals.

    An empty band has count and sums 0 and NULL means and median; a token
    without candidates also has NULL date, shares, group PnL and win rate.
    """
    grid = bucket_grid(stats.sparkSession, specs, bands)
    count = F.coalesce(F.col("address_count"), F.lit(0).cast("long"))
    share = F.try_divide(count.cast("double"), F.col("_total_count").cast("double"))
    # stats: tokens x bands rows; totals: one row per token.
    out = grid.join(F.broadcast(stats), [*T_KEYS, "bucket_order"], "left").join(
        F.broadcast(totals), T_KEYS, "left"
    )
    zero = F.lit(0.0)
    return out.select(
        *T_KEYS,
        "as_of_date",
        "pnl_bucket",
        "bucket_order",
        "bucket_label",
        "bucket_color_hex",
        count.alias("address_count"),
        share.alias("address_share"),
        (F.lit(100.0) * share).alias("address_share_pct_100"),
        "avg_pnl_pct_100",
        "p50_pnl_pct_100",
        F.coalesce(F.col("total_position_cost_usd"), zero).alias("total_position_cost_usd"),
        F.coalesce(F.col("total_position_value_usd"), zero).alias("total_position_value_usd"),
        F.coalesce(F.col("total_unrealized_pnl_usd"), zero).alias("total_unrealized_pnl_usd"),
        "avg_hold_days",
        "group_total_unrealized_pnl_usd",
        "group_win_rate_pct_100",
    )
