"""Structured Streaming versions of the ingest, ledger, price and candidate pool jobs.

Each stream reads a folder that a feed lands Parquet files in and hands
every micro-batch to ``foreachBatch``. The
batch functions are idempotent merges keyed by event, so a micro-batch that
is replayed after a stop (Spark replays the last uncommitted batch from the
checkpoint) changes nothing the second time: no loss, no double counting.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wallet_flows.plans.backfill import LedgerStore, merge_deliveries, read_ledger
from wallet_flows.plans.reports import CANDIDATE_POOL_COLUMNS, CANDIDATE_POOL_SCHEMA, candidate_pool_report
from wallet_flows.sources.ingest import merge_transfers, read_day_table
from wallet_flows.sources.schemas import EVM_EVENT_KEY, EVM_TRANSFERS, PRICES, SOLANA_EVENT_KEY, SOLANA_TRANSFERS
from wallet_flows.specs import TokenSpec
from wallet_flows.storage import fingerprint, materialize, path_exists, write_partitions
from wallet_flows.functions.local import local_frame


def feed_stream(spark: SparkSession, feed_dir: str, schema: T.StructType) -> DataFrame:
    """A file feed as a stream. A batch takes all files that have arrived.

    A batch rewrites the days that it touches, so a delivery of many files is merged once, not once a file.
    """
    return spark.readStream.schema(schema).parquet(feed_dir)


def _run(stream: DataFrame, checkpoint: str, on_batch, *, output_mode: str = "append", once: bool = True) -> None:
    writer = stream.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint).outputMode(output_mode)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="30 seconds")
    query = writer.start()
    if once:
        query.awaitTermination()
    return query


def transfer_ingest_stream(
    spark: SparkSession, feed_dir: str, table_path: str, checkpoint: str, *, chain: str = "evm", once: bool = True
):
    """Keep a clean transfer table (one row per event, latest delivery) current from a feed."""
    schema, keys = (EVM_TRANSFERS, EVM_EVENT_KEY) if chain == "evm" else (SOLANA_TRANSFERS, SOLANA_EVENT_KEY)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        merge_transfers(spark, table_path, batch, schema, keys)

    return _run(feed_stream(spark, feed_dir, schema), checkpoint, on_batch, once=once)


def ledger_stream(
    spark: SparkSession,
    feed_dir: str,
    store_root: str,
    checkpoint: str,
    specs: list[TokenSpec],
    *,
    chain: str = "evm",
    once: bool = True,
):
    """Keep the daily ledger current from a transfer feed; late and corrected rows are merged in.

    Batches are numbered per checkpoint, so a store knows them by checkpoint and number.
    """
    store, stream = LedgerStore(store_root), fingerprint(checkpoint)
    schema = EVM_TRANSFERS if chain == "evm" else SOLANA_TRANSFERS

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        evm, sol = (batch, None) if chain == "evm" else (None, batch)
        merge_deliveries(spark, store, evm, sol, specs, f"{chain}-{stream}-{batch_id}")

    return _run(feed_stream(spark, feed_dir, schema), checkpoint, on_batch, once=once)


def read_stream_ledger(spark: SparkSession, store_root: str) -> DataFrame:
    store = LedgerStore(store_root)
    if not path_exists(spark, store.ledger):
        from wallet_flows.sources.schemas import LEDGER

        return local_frame(spark, [], LEDGER)
    return read_ledger(spark, store.ledger)


LATEST_PRICE = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("price_minute", T.TimestampType()),
        T.StructField("token_price_usd", T.DoubleType()),
    ]
)


def latest_price_stream(spark: SparkSession, feed_dir: str, table_path: str, checkpoint: str, *, once: bool = True):
    """Latest quote per symbol as streaming state: newest minute, highest price at that minute.

    The state holds one row per symbol, so the complete result of each batch
    is written over the previous one.
    """
    latest = (
        feed_stream(spark, feed_dir, PRICES)
        .filter(F.col("price").isNotNull())
        .groupBy("symbol")
        .agg(F.max(F.struct("minute", "price")).alias("_q"))
        .select("symbol", F.col("_q.minute").alias("price_minute"), F.col("_q.price").alias("token_price_usd"))
    )

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        batch.coalesce(1).write.mode("overwrite").parquet(table_path)

    return _run(latest, checkpoint, on_batch, output_mode="complete", once=once)


def read_latest_prices(spark: SparkSession, table_path: str) -> DataFrame:
    if not path_exists(spark, table_path):
        return local_frame(spark, [], LATEST_PRICE)
    return spark.read.schema(LATEST_PRICE).parquet(table_path)


class CandidatePoolStreams:
    """The candidate pool report kept current from transfer and price feeds.

    Transfers are merged into clean stores (latest delivery wins); quotes are
    kept as delivered, each batch in its own partition so a replay overwrites
    itself. After every batch the report at ``as_of`` is recomputed from the
    stores and only the days whose rows changed are rewritten.
    """

    def __init__(self, spark: SparkSession, root: str, specs: list[TokenSpec], as_of: datetime):
        self.spark, self.root, self.specs, self.as_of = spark, root, specs, as_of
        self.store = LedgerStore(f"{root}/store")
        self.prices_path = f"{root}/prices"
        self.report_path = f"{root}/report"

    def _prices(self) -> DataFrame:
        if not path_exists(self.spark, self.prices_path):
            return local_frame(self.spark, [], PRICES)
        return self.spark.read.schema(PRICES).parquet(self.prices_path).select(*PRICES.fieldNames())

    def _clean(self, path: str, schema: T.StructType) -> DataFrame:
        """A store's transfers. It holds one row per event, so reports need no time of delivery to choose by."""
        found = read_day_table(self.spark, path, schema) if path_exists(self.spark, path) else local_frame(self.spark, [], schema)
        return found.drop("ingested_at")

    def refresh(self) -> None:
        evm, sol = self._clean(self.store.evm, EVM_TRANSFERS), self._clean(self.store.solana, SOLANA_TRANSFERS)
        fresh = materialize(candidate_pool_report(evm, sol, self._prices(), self.specs, self.as_of))
        if not path_exists(self.spark, self.report_path):
            fresh.write.mode("overwrite").partitionBy("d").parquet(self.report_path)
            return
        current = self.read()
        changed = fresh.exceptAll(current).select("d").union(current.exceptAll(fresh).select("d")).distinct()
        changed_days = {r["d"] for r in changed.collect()}
        if not changed_days:
            return
        fresh_days = {r["d"] for r in fresh.select("d").distinct().collect()}
        if changed_days <= fresh_days:
            write_partitions(fresh.filter(F.col("d").isin(sorted(changed_days))), self.report_path, "d")
        else:
            # A day left the report entirely: rewrite the (small) report as a whole.
            fresh.write.mode("overwrite").partitionBy("d").parquet(self.report_path)

    def read(self) -> DataFrame:
        return self.spark.read.schema(CANDIDATE_POOL_SCHEMA).parquet(self.report_path).select(*CANDIDATE_POOL_COLUMNS)

    def transfers(self, feed_dir: str, checkpoint: str, chain: str, *, once: bool = True):
        schema, keys = (EVM_TRANSFERS, EVM_EVENT_KEY) if chain == "evm" else (SOLANA_TRANSFERS, SOLANA_EVENT_KEY)
        path = self.store.evm if chain == "evm" else self.store.solana

        def on_batch(batch: DataFrame, batch_id: int) -> None:
            merge_transfers(self.spark, path, batch, schema, keys)
            self.refresh()

        return _run(feed_stream(self.spark, feed_dir, schema), checkpoint, on_batch, once=once)

    def quotes(self, feed_dir: str, checkpoint: str, *, once: bool = True):
        stream = fingerprint(checkpoint)

        def on_batch(batch: DataFrame, batch_id: int) -> None:
            tagged = batch.select(*PRICES.fieldNames()).withColumn("batch", F.lit(f"{stream}-{batch_id}"))
            write_partitions(tagged, self.prices_path, "batch")
            self.refresh()

        return _run(feed_stream(self.spark, feed_dir, PRICES), checkpoint, on_batch, once=once)
