"""Cost basis, unrealized PnL, PnL bands and top positions.

Every inflow is a buy and sales never change the average buy price, so the
cost estimate is net position x (buy USD / buy tokens). Positions start at 0
at the cutoff. Ratios are NULL, not errors, when their divisor is 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wallet_flows.functions.columns import safe_div
from wallet_flows.operators.ledger import T_KEYS
from wallet_flows.specs import PnlBand

UNREALIZED_PNL_COLUMNS = [
    "token_symbol",
    "chain_name",
    "as_of_date",
    "address_key",
    "active_days",
    "first_buy_day",
    "hold_days_est",
    "net_position_token",
    "net_flow_usd",
    "buy_token_sum",
    "buy_usd_sum",
    "avg_buy_price_usd",
    "token_price_usd",
    "position_cost_usd_est",
    "position_value_usd",
    "unrealized_pnl_usd",
    "unrealized_pnl_pct",
    "unrealized_pnl_pct_100",
]


def cost_basis(positions: DataFrame) -> DataFrame:
    """Average buy price and estimated position cost."""
    avg = safe_div(F.col("buy_usd_sum"), F.col("buy_token_sum"))
    return positions.withColumn("avg_buy_price_usd", avg).withColumn(
        "position_cost_usd_est", F.col("net_position_token") * F.col("avg_buy_price_usd")
    )


def holding_period(positions: DataFrame) -> DataFrame:
    """Days from the first buy day to as_of_date."""
    return positions.withColumn("hold_days_est", F.datediff("as_of_date", "first_buy_day").cast("long"))


def unrealized_pnl(candidates: DataFrame, price: DataFrame) -> DataFrame:
    """Value every candidate at its token's latest price; without a price, value and PnL are NULL."""
    costed = holding_period(cost_basis(candidates))
    # One price row per token.
    priced = costed.join(F.broadcast(price.select("token_symbol", "token_price_usd")), "token_symbol", "left")
    value = F.col("net_position_token") * F.col("token_price_usd")
    pnl = F.col("position_value_usd") - F.col("position_cost_usd_est")
    cost = F.col("position_cost_usd_est")
    return (
        priced.withColumn("position_value_usd", value)
        .withColumn("unrealized_pnl_usd", pnl)
        .withColumn("unrealized_pnl_pct", safe_div(F.col("unrealized_pnl_usd"), cost))
        .withColumn("unrealized_pnl_pct_100", safe_div(F.lit(100.0) * F.col("unrealized_pnl_usd"), cost))
        .select(*UNREALIZED_PNL_COLUMNS)
    )


def band_of(x: Column, bands: list[PnlBand], field: str) -> Column:
    """The band a PnL % falls in: lower edge inclusive, upper exclusive, NULL edges open.

    A NULL PnL % (no price, or zero cost) falls into the last band.
    """
    expr = None
    for b in bands:
        cond = F.lit(True)
        if b.lower_pct is not None:
            cond = cond & (x >= F.lit(b.lower_pct))
        if b.upper_pct is not None:
            cond = cond & (x < F.lit(b.upper_pct))
        value = F.lit(getattr(b, field))
        expr = F.when(x.isNotNull() & cond, value) if expr is None else expr.when(x.isNotNull() & cond, value)
    return expr.when(x.isNull(), F.lit(getattr(bands[-1], field)))


PNL_BUCKET_COLUMNS = [
    "token_symbol",
    "chain_name",
    "address_key",
    "as_of_date",
    "hold_days_est",
    "position_cost_usd_est",
    "position_value_usd",
    "unrealized_pnl_usd",
    "unrealized_pnl_pct_100",
    "pnl_bucket",
    "bucket_order",
]


def pnl_buckets(pnl: DataFrame, bands: list[PnlBand], null_bucket: str | None = None) -> DataFrame:
    """Each valued candidate with its PnL band and the band's order.

    A candidate without a price falls into the last band, or, if null_bucket names one,
    into a bucket of its own without an order.
    """
    x = F.col("unrealized_pnl_pct_100")
    bucket, order = band_of(x, bands, "pnl_bucket"), band_of(x, bands, "bucket_order").cast("int")
    if null_bucket is not None:
        bucket, order = F.when(x.isNull(), F.lit(null_bucket)).otherwise(bucket), F.when(x.isNotNull(), order)
    return pnl.withColumn("pnl_bucket", bucket).withColumn("bucket_order", order)


def rank_by_cost() -> Window:
    return Window.partitionBy(*T_KEYS).orderBy(F.col("position_cost_usd_est").desc_nulls_last(), F.col("address_key"))


def top_n_per_token(pnl: DataFrame, n: int) -> DataFrame:
    """The n rows of each token with the largest cost, ties by address; adds rank_in_token.

    A row_number filter lets Spark cut each task's rows to n before the shuffle.
    """
    return pnl.withColumn("rank_in_token", F.row_number().over(rank_by_cost())).filter(
        F.col("rank_in_token") <= n
    )


def top_positions(pnl: DataFrame, n: int = 300) -> DataFrame:
    """Per token, the n candidates with the largest estimated cost, ranked from 1."""
    return top_n_per_token(pnl, n).select(
        "token_symbol",
        F.col("rank_in_token").cast("int").alias("rank_in_token"),
        "address_key",
        "position_cost_usd_est",
        "position_value_usd",
        "unrealized_pnl_usd",
        "unrealized_pnl_pct_100",
    )
