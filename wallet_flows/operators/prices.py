"""Daily and latest prices of the tracked symbols.

Price tables are small next to transfers (minutes x symbols x chains), and
every output here has one row per token or per day and symbol, so the results
are broadcast into the report joins.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wallet_flows.functions.columns import ts_lit, utc_date
from wallet_flows.specs import TokenSpec, spec_param, to_utc
from wallet_flows.functions.local import local_frame

# The two symbols whose daily means the candidate pool report always carries.
REPORT_PRICE_SYMBOLS = {"fet_price_usd": "FET", "rndr_price_usd": "RNDR"}


def daily_prices(scan: DataFrame) -> DataFrame:
    """Per UTC day and symbol: the plain mean of all non-NULL quotes (every chain and repeat counts)."""
    return (
        scan.filter(F.col("price").isNotNull())
        .groupBy("d", "symbol")
        .agg(F.avg("price").alias("avg_price_usd"), F.count(F.lit(1)).alias("quote_count"))
    )


def _token_quotes(prices: DataFrame, specs: list[TokenSpec], as_of: datetime) -> DataFrame:
    """Each token's non-NULL quotes of its price symbol inside its own [cutoff, as_of]."""
    spark = prices.sparkSession
    windows = local_frame(spark, 
        [(s.token_symbol, s.chain_name, s.price_symbol, s.cutoff(as_of)) for s in specs],
        T.StructType(
            [
                T.StructField("token_symbol", T.StringType()),
                T.StructField("chain_name", T.StringType()),
                T.StructField("symbol", T.StringType()),
                T.StructField("_start", T.TimestampType()),
            ]
        ),
    )
    start = min(s.cutoff(as_of) for s in specs)
    pushed = prices.filter(
        F.col("symbol").isin(sorted({s.price_symbol for s in specs}))
        & (F.col("minute") >= ts_lit(start))
        & (F.col("minute") <= ts_lit(as_of))
        & F.col("price").isNotNull()
    ).select("minute", "symbol", "price")
    # One row per tracked token.
    return pushed.join(F.broadcast(windows), "symbol").filter(F.col("minute") >= F.col("_start"))


def latest_price(prices: DataFrame, specs: list[TokenSpec], as_of: datetime) -> DataFrame:
    """Per token, the quote at the newest minute of its window; the highest price wins a tie.

    Every spec gets a row; both columns are NULL when no quote qualifies.
    """
    spark = prices.sparkSession
    tokens = local_frame(spark, 
        [(s.token_symbol, s.chain_name) for s in specs], "token_symbol string, chain_name string"
    )
    if not specs:
        return tokens.withColumn("price_minute", F.lit(None).cast("timestamp")).withColumn(
            "token_price_usd", F.lit(None).cast("double")
        )
    best = (
        _token_quotes(prices, specs, as_of)
        .groupBy("token_symbol")
        .agg(F.max(F.struct("minute", "price")).alias("_q"))
        .select("token_symbol", F.col("_q.minute").alias("price_minute"), F.col("_q.price").alias("token_price_usd"))
    )
    return tokens.join(best, "token_symbol", "left").select(
        "token_symbol", "chain_name", "price_minute", "token_price_usd"
    )


def price_coverage_check(prices: DataFrame, specs: list[TokenSpec], as_of: datetime) -> DataFrame:
    """Per token and every day of its window: quotes of its price symbol, and whether there are any."""
    spark = prices.sparkSession
    as_of = to_utc(as_of)
    days = local_frame(spark, 
        [(s.token_symbol, s.price_symbol, s.cutoff(as_of).date(), as_of.date()) for s in specs],
        "token_symbol string, price_symbol string, first_day date, last_day date",
    ).select("token_symbol", "price_symbol", F.explode(F.sequence("first_day", "last_day")).alias("d"))
    counts = (
        _token_quotes(prices, specs, as_of)
        .withColumn("d", utc_date("minute"))
        .groupBy("token_symbol", "d")
        .agg(F.count(F.lit(1)).alias("quote_count"))
    )
    q = F.coalesce(F.col("quote_count"), F.lit(0).cast("long"))
    return days.join(counts, ["token_symbol", "d"], "left").select(
        "token_symbol", "price_symbol", "d", q.alias("quote_count"), (q > 0).alias("has_price")
    )


def attach_daily_price(daily: DataFrame, prices_daily: DataFrame, specs: list[TokenSpec]) -> DataFrame:
    """Add the FET and RNDR daily means and the row's own token price (NULL on a day without quotes)."""
    wide = prices_daily.groupBy("d").agg(
        *[
            F.max(F.when(F.col("symbol") == sym, F.col("avg_price_usd"))).alias(name)
            for name, sym in REPORT_PRICE_SYMBOLS.items()
        ]
    )
    own = prices_daily.select(
        "d", F.col("symbol").alias("_price_symbol"), F.col("avg_price_usd").alias("token_price_usd")
    )
    # Both price frames hold one row per day (and symbol) of the window.
    return (
        daily.withColumn("_price_symbol", spec_param(specs, "price_symbol"))
        .join(F.broadcast(wide), "d", "left")
        .join(F.broadcast(own), ["d", "_price_symbol"], "left")
        .drop("_price_symbol")
    )
