"""The daily ledger and the per-address summaries built on it.

The ledger has one row per token, address and active day. Every report is
derived from it: legs are reduced to days by a partial and final hash
aggregate, so a hot wallet with millions of legs shrinks to one row per day
before anything is shuffled by address.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wallet_flows.functions.columns import negate
from wallet_flows.operators.flows import exclude_zero_address

T_KEYS = ["token_symbol", "chain_name"]
A_KEYS = ["token_symbol", "chain_name", "address_key"]


def daily_ledger(flows: DataFrame, *, exclude_zero: bool = True) -> DataFrame:
    """Per token, address and day: bought, sold and net tokens and USD.

    Buys are the positive legs and sales the negative ones (as positive
    numbers); token and USD signs are tested separately, and a self-transfer is
    both. Net sums ignore NULL legs and are NULL only when all are NULL.
    """
    ft, fu = F.col("flow_token"), F.col("flow_usd")
    zero = F.lit(0.0)
    ledger = flows.groupBy(*A_KEYS, "d").agg(
        F.sum(F.when(ft > 0, ft).otherwise(zero)).alias("buy_token_day"),
        F.sum(F.when(fu > 0, fu).otherwise(zero)).alias("buy_usd_day"),
        negate(F.sum(F.when(ft < 0, ft).otherwise(zero))).alias("sell_token_day"),
        negate(F.sum(F.when(fu < 0, fu).otherwise(zero))).alias("sell_usd_day"),
        F.sum(ft).alias("net_token_day"),
        F.sum(fu).alias("net_usd_day"),
    )
    return exclude_zero_address(ledger) if exclude_zero else ledger


def daily_net_flow(ledger: DataFrame) -> DataFrame:
    """Per token, address and active day, the net token and USD flow."""
    return ledger.select(
        *A_KEYS,
        "d",
        F.col("net_token_day").alias("net_flow_token_daily"),
        F.col("net_usd_day").alias("net_flow_usd_daily"),
    )


def _sums():
    return [
        F.sum("net_token_day").alias("net_position_token"),
        F.sum("net_usd_day").alias("net_flow_usd"),
        F.sum("buy_token_day").alias("buy_token_sum"),
        F.sum("buy_usd_day").alias("buy_usd_sum"),
    ]


def address_positions(ledger: DataFrame) -> DataFrame:
    """Per token and address over the window: last active day, active days, first buy day and sums."""
    return ledger.groupBy(*A_KEYS).agg(
        F.max("d").alias("as_of_date"),
        F.count(F.lit(1)).alias("active_days"),
        F.min(F.when(F.col("buy_token_day") > 0, F.col("d"))).alias("first_buy_day"),
        *_sums(),
    )


def address_activity(ledger: DataFrame) -> DataFrame:
    """Per token and address: first and last active day, active days and the four sums."""
    return ledger.groupBy(*A_KEYS).agg(
        F.min("d").alias("first_active_day"),
        F.max("d").alias("last_active_day"),
        F.count(F.lit(1)).alias("active_days"),
        *_sums(),
    )


def token_last_day(ledger_with_zero: DataFrame) -> DataFrame:
    """Per token, the latest day with any leg, zero-address legs included (one row per token)."""
    return ledger_with_zero.groupBy(*T_KEYS).agg(F.max("d").alias("token_as_of_date"))


def snapshot_positions(ledger_with_zero: DataFrame) -> DataFrame:
    """address_positions with as_of_date set to the token's last day with any leg."""
    positions = address_positions(exclude_zero_address(ledger_with_zero))
    last = token_last_day(ledger_with_zero)
    # One row per token: bounded by the number of specs.
    return (
        positions.join(F.broadcast(last), T_KEYS, "inner")
        .withColumn("as_of_date", F.col("token_as_of_date"))
        .drop("token_as_of_date")
        .select(*A_KEYS, "as_of_date", "active_days", "first_buy_day", "net_position_token", "net_flow_usd",
                "buy_token_sum", "buy_usd_sum")
    )


def token_daily_flow_summary(ledger: DataFrame) -> DataFrame:
    """Per token and day: active and buying addresses, bought, sold and net USD and tokens."""
    return ledger.groupBy(*T_KEYS, "d").agg(
        F.count(F.lit(1)).alias("active_addresses"),
        F.count_if(F.col("buy_token_day") > 0).alias("buying_addresses"),
        F.sum("buy_usd_day").alias("buy_usd"),
        F.sum("sell_usd_day").alias("sell_usd"),
        F.sum("net_usd_day").alias("net_usd"),
        F.sum("buy_token_day").alias("buy_token"),
        F.sum("sell_token_day").alias("sell_token"),
    )
