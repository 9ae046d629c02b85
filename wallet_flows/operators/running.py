"""Running totals per address over its active days, and the moving threshold.

Every window is partitioned by token and address, so after the ledger is
reduced to days a partition holds at most one row per day of the lookback,
however busy the address is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wallet_flows.functions.columns import safe_div
from wallet_flows.operators.ledger import A_KEYS, T_KEYS


def _to_date():
    return Window.partitionBy(*A_KEYS).orderBy("d").rowsBetween(Window.unboundedPreceding, Window.currentRow)


def running_net_flow(daily: DataFrame) -> DataFrame:
    """Net token and USD flow to date and active days so far, on each active day."""
    w = _to_date()
    return daily.select(
        *A_KEYS,
        "d",
        "net_flow_token_daily",
        "net_flow_usd_daily",
        F.sum("net_flow_token_daily").over(w).alias("net_flow_token_to_date"),
        F.sum("net_flow_usd_daily").over(w).alias("net_flow_usd_to_date"),
        F.count(F.lit(1)).over(w).alias("active_days_to_date"),
    )


def running_cost_basis(ledger: DataFrame) -> DataFrame:
    """End-of-day position, cumulative flows and running average buy price per ledger row."""
    w = _to_date()
    with_sums = ledger.select(
        *ledger.columns,
        F.sum("net_token_day").over(w).alias("position_token_eod"),
        F.sum("net_usd_day").over(w).alias("cumulative_net_flow_usd_eod"),
        F.sum("buy_token_day").over(w).alias("cumulative_buy_token"),
        F.sum("buy_usd_day").over(w).alias("cumulative_buy_usd"),
    )
    return with_sums.withColumn(
        "running_buy_price_usd", safe_div(F.col("cumulative_buy_usd"), F.col("cumulative_buy_token"))
    )


def with_lookback_totals(running: DataFrame) -> DataFrame:
    """Add each address's whole-window activity to its running rows, in the same partitioning.

    These are the address_activity columns, computed by a window over the
    partition the running sums already use, so no aggregate and join is needed.
    """
    whole = Window.partitionBy(*A_KEYS)
    return running.select(
        *running.columns,
        F.min("d").over(whole).alias("first_active_day"),
        F.max("d").over(whole).alias("last_active_day"),
        F.count(F.lit(1)).over(whole).alias("active_days"),
        F.sum("net_token_day").over(whole).alias("net_position_token"),
        F.sum("net_usd_day").over(whole).alias("net_flow_usd"),
        F.sum("buy_token_day").over(whole).alias("buy_token_sum"),
        F.sum("buy_usd_day").over(whole).alias("buy_usd_sum"),
    )


def threshold_moving_average(thresholds: DataFrame, rows: int = 7) -> DataFrame:
    """Mean p80 of this row and up to rows-1 preceding rows of the same token, by day."""
    w = Window.partitionBy(*T_KEYS).orderBy("d").rowsBetween(-(rows - 1), Window.currentRow)
    return thresholds.withColumn(
        "p80_net_flow_usd_to_date_ma7", F.avg("p80_net_flow_usd_to_date").over(w)
    )
