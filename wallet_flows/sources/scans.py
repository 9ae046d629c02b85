"""Source scans: the tracked tokens' transfers and quotes inside their windows.

Token and time predicates are built from the specs as literals, so Parquet
gets them as pushed filters (and ``block_date`` prunes partitions of a table
partitioned by day). Each matching row is then tagged with its token by a
broadcast join against the specs, which also covers two specs tracking the
same asset with different windows.

Re-delivered transfers are collapsed to the delivery with the latest
``ingested_at``. Deliveries of one event share its on-chain facts (chain,
contract, block time), so filtering before collapsing keeps exactly the
events in the window while letting the filter reach the scan.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wallet_flows.functions.columns import ts_lit, utc_date
from wallet_flows.sources.schemas import EVM_EVENT_KEY, SOLANA_EVENT_KEY
from wallet_flows.specs import ETHEREUM, SOLANA, TokenSpec, to_utc
from wallet_flows.functions.local import local_frame

EVM_SCAN = T.StructType(
    [
        T.StructField("token_symbol", T.StringType()),
        T.StructField("chain_name", T.StringType()),
        T.StructField("tx_hash", T.BinaryType()),
        T.StructField("evt_index", T.IntegerType()),
        T.StructField("block_time", T.TimestampType()),
        T.StructField("d", T.DateType()),
        T.StructField("from", T.BinaryType()),
        T.StructField("to", T.BinaryType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("amount_usd", T.DoubleType()),
    ]
)

SOLANA_SCAN = T.StructType(
    [
        T.StructField("token_symbol", T.StringType()),
        T.StructField("chain_name", T.StringType()),
        T.StructField("tx_id", T.StringType()),
        T.StructField("instruction_index", T.IntegerType()),
        T.StructField("block_time", T.TimestampType()),
        T.StructField("d", T.DateType()),
        T.StructField("from_owner", T.StringType()),
        T.StructField("to_owner", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("amount_usd", T.DoubleType()),
    ]
)


def latest_delivery(df: DataFrame, key_cols: list[str], order_col: str = "ingested_at") -> DataFrame:
    """Keep one row per key: the one delivered last.

    The row is the maximum of a struct led by the delivery time, taken per
    key. That maximum is a partial aggregate: each task keeps one row per key
    before the shuffle, so an event delivered millions of times never meets in
    one task. Copies delivered at the same time are identical; if they were
    not, the struct order would still pick the same row on every run.
    """
    payload = [c for c in df.columns if c not in key_cols]
    last = F.max(F.struct(F.col(order_col).alias("_delivered"), *[F.col(c) for c in payload])).alias("_last")
    return df.groupBy(*key_cols).agg(last).select(
        *[F.col(c) if c in key_cols else F.col("_last").getField(c).alias(c) for c in df.columns]
    )


def _window(spec: TokenSpec, as_of: datetime | None, with_lookback: bool):
    start = spec.cutoff(as_of) if (with_lookback and as_of is not None) else None
    end = to_utc(as_of) if as_of is not None else None
    return start, end


def _pushed(asset: Column, assets: list, windows: list) -> Column:
    """A filter for the scan: one of the assets, within the widest of the (start, end) windows.

    Its size does not grow with a condition per spec; the join with the specs then applies each one's own
    window. The bounds on the day are one day wider and prune the partitions of a day-partitioned table.
    """
    ts, day = F.col("block_time"), F.col("block_date")
    starts, ends = zip(*windows)
    wanted = asset.isin(sorted(set(assets)))
    if None not in starts:
        wanted &= (ts >= ts_lit(min(starts))) & (day >= F.lit(min(starts).date() - timedelta(days=1)))
    if None not in ends:
        wanted &= (ts <= ts_lit(max(ends))) & (day <= F.lit(max(ends).date() + timedelta(days=1)))
    return wanted


def _delivery_time(transfers: DataFrame, dedupe: bool) -> list[str]:
    """The column that orders repeated deliveries; a clean table, one row per event, has none."""
    return ["ingested_at"] if dedupe and "ingested_at" in transfers.columns else []


def _spec_windows(spark, specs, as_of, with_lookback, asset_type):
    rows = []
    for s in specs:
        start, end = _window(s, as_of, with_lookback)
        asset = s.contract_bytes if asset_type == "binary" else s.sol_mint
        rows.append((s.token_symbol, s.chain_name, asset, start, end))
    schema = T.StructType(
        [
            T.StructField("token_symbol", T.StringType()),
            T.StructField("chain_name", T.StringType()),
            T.StructField("_asset", T.BinaryType() if asset_type == "binary" else T.StringType()),
            T.StructField("_start", T.TimestampType()),
            T.StructField("_end", T.TimestampType()),
        ]
    )
    return local_frame(spark, rows, schema)


def _tag(rows: DataFrame, windows: DataFrame, asset_col: str) -> DataFrame:
    ts = F.col("block_time")
    cond = (
        (F.col(asset_col) == F.col("_asset"))
        & (F.col("_start").isNull() | (ts >= F.col("_start")))
        & (F.col("_end").isNull() | (ts <= F.col("_end")))
    )
    # The specs frame has one row per tracked token; broadcasting it is always small.
    return rows.join(F.broadcast(windows), cond, "inner")


def _usd(null_usd: bool) -> Column:
    usd = F.col("amount_usd").cast("double")
    return (usd if null_usd else F.coalesce(usd, F.lit(0.0))).alias("amount_usd")


def evm_transfer_scan(
    transfers: DataFrame,
    specs: list[TokenSpec],
    as_of: datetime | None,
    *,
    with_lookback: bool = True,
    dedupe: bool = True,
    null_usd: bool = False,
) -> DataFrame:
    """Ethereum transfers of each tracked token in [cutoff, as_of], one row per event.

    ``d`` is the UTC day of ``block_time``; NULL ``amount_usd`` reads as 0, unless null_usd keeps it.
    """
    spark = transfers.sparkSession
    evm = [s for s in specs if s.chain_name == ETHEREUM]
    if not evm:
        return local_frame(spark, [], EVM_SCAN)
    windows = [_window(s, as_of, with_lookback) for s in evm]
    pushed = (F.col("blockchain") == F.lit(ETHEREUM)) & _pushed(
        F.col("contract_address"), [s.contract_bytes for s in evm], windows
    )
    delivered = _delivery_time(transfers, dedupe)
    rows = transfers.filter(pushed).select(
        *EVM_EVENT_KEY, "contract_address", "block_time", "from", "to", "amount", "amount_usd", *delivered
    )
    tagged = _tag(rows, _spec_windows(spark, evm, as_of, with_lookback, "binary"), "contract_address").select(
        "token_symbol", "chain_name", *EVM_EVENT_KEY, "block_time", "from", "to", "amount", "amount_usd", *delivered
    )
    if delivered:
        tagged = latest_delivery(tagged, ["token_symbol", *EVM_EVENT_KEY])
    return tagged.select(
        "token_symbol",
        "chain_name",
        "tx_hash",
        "evt_index",
        "block_time",
        utc_date("block_time").alias("d"),
        "from",
        "to",
        F.col("amount").cast("double").alias("amount"),
        _usd(null_usd),
    )


def solana_transfer_scan(
    transfers: DataFrame,
    specs: list[TokenSpec],
    as_of: datetime | None,
    *,
    with_lookback: bool = True,
    dedupe: bool = True,
    null_usd: bool = False,
) -> DataFrame:
    """Solana transfers of each tracked mint in [cutoff, as_of], one row per transfer.

    Mints and owners are compared and kept exactly as written (case and spaces).
    """
    spark = transfers.sparkSession
    sol = [s for s in specs if s.chain_name == SOLANA]
    if not sol:
        return local_frame(spark, [], SOLANA_SCAN)
    windows = [_window(s, as_of, with_lookback) for s in sol]
    pushed = _pushed(F.col("token_mint_address"), [s.sol_mint for s in sol], windows)
    delivered = _delivery_time(transfers, dedupe)
    rows = transfers.filter(pushed).select(
        *SOLANA_EVENT_KEY,
        "token_mint_address",
        "block_time",
        "from_owner",
        "to_owner",
        "amount",
        "amount_usd",
        *delivered,
    )
    tagged = _tag(rows, _spec_windows(spark, sol, as_of, with_lookback, "string"), "token_mint_address").select(
        "token_symbol", "chain_name", *SOLANA_EVENT_KEY, "block_time", "from_owner", "to_owner", "amount", "amount_usd",
        *delivered,
    )
    if delivered:
        tagged = latest_delivery(tagged, ["token_symbol", *SOLANA_EVENT_KEY])
    return tagged.select(
        "token_symbol",
        "chain_name",
        "tx_id",
        "instruction_index",
        "block_time",
        utc_date("block_time").alias("d"),
        "from_owner",
        "to_owner",
        F.col("amount").cast("double").alias("amount"),
        _usd(null_usd),
    )


def price_window_start(specs: list[TokenSpec], as_of: datetime) -> datetime:
    """Start of the daily price series: the earliest cutoff of all specs."""
    return min(s.cutoff(as_of) for s in specs)


def price_scan(
    prices: DataFrame,
    specs: list[TokenSpec],
    as_of: datetime,
    *,
    extra_symbols: tuple[str, ...] = (),
) -> DataFrame:
    """Quotes of the specs' price symbols in [earliest cutoff, as_of], as a bag, plus UTC day d."""
    symbols = sorted({s.price_symbol for s in specs} | set(extra_symbols))
    start = price_window_start(specs, as_of) if specs else to_utc(as_of)
    minute = F.col("minute")
    return prices.filter(
        F.col("symbol").isin(symbols) & (minute >= ts_lit(start)) & (minute <= ts_lit(as_of))
    ).withColumn("d", utc_date("minute"))
