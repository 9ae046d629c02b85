"""Loading raw deliveries into clean, day-partitioned tables.

Transfer feeds deliver some events more than once (exact repeats) and some
again later with corrected values. A clean table keeps one row per event, the
latest delivery, and is partitioned by block day so that every report prunes
to its window. Loading is idempotent: the output is a pure function of the
input rows, so rerunning it, or feeding it repeated rows, gives the same table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wallet_flows.functions.columns import utc_date
from wallet_flows.sources.scans import latest_delivery
from wallet_flows.sources.schemas import EVM_EVENT_KEY, EVM_TRANSFERS, PRICES, SOLANA_EVENT_KEY, SOLANA_TRANSFERS
from wallet_flows.sources.tables import read_checked
from wallet_flows.storage import path_exists, write_partitions
from wallet_flows.functions.local import local_frame


def clean_transfers(raw: DataFrame, key_cols: list[str], schema: T.StructType) -> DataFrame:
    """One row per event key: the latest delivery, all columns unchanged."""
    return latest_delivery(raw, key_cols).select(*[f.name for f in schema.fields])


def clean_prices(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct usable quotes with their UTC day, and the rows with a NULL price set aside."""
    usable = raw.filter(F.col("price").isNotNull()).dropDuplicates().withColumn("d", utc_date("minute"))
    quarantined = raw.filter(F.col("price").isNull())
    return usable, quarantined


def write_day_table(df: DataFrame, path: str, day_col: str, key_cols: list[str]) -> None:
    """Overwrite a table partitioned by day.

    Range partitioning on (day, key) keeps each task on a contiguous run of
    days, so every day gets few files, and a burst day is still split over
    several tasks.
    """
    df.repartitionByRange(day_col, *key_cols).write.mode("overwrite").partitionBy(day_col).parquet(path)


def read_day_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a day-partitioned table back with its columns in declared order."""
    return spark.read.schema(schema).parquet(path).select(*[f.name for f in schema.fields])


@dataclass
class IngestResult:
    table: DataFrame
    path: str
    rejected_files: dict[str, list[str]]


def _record_rejections(spark: SparkSession, out_dir: str, rejected: dict) -> None:
    if rejected:
        rows = [(f, "; ".join(p)) for f, p in sorted(rejected.items())]
        local_frame(spark, rows, "file string, problems string").write.mode("overwrite").parquet(
            f"{out_dir}/rejected_files"
        )


def ingest_transfers(
    spark: SparkSession, source_path: str, out_dir: str, schema: T.StructType, key_cols: list[str]
) -> IngestResult:
    checked = read_checked(spark, source_path, schema)
    table_path = f"{out_dir}/table"
    write_day_table(clean_transfers(checked.frame, key_cols, schema), table_path, "block_date", key_cols)
    _record_rejections(spark, out_dir, checked.rejected)
    return IngestResult(read_day_table(spark, table_path, schema), table_path, checked.rejected)


def ingest_evm_transfers(spark: SparkSession, source_path: str, out_dir: str) -> IngestResult:
    return ingest_transfers(spark, source_path, out_dir, EVM_TRANSFERS, EVM_EVENT_KEY)


def ingest_solana_transfers(spark: SparkSession, source_path: str, out_dir: str) -> IngestResult:
    return ingest_transfers(spark, source_path, out_dir, SOLANA_TRANSFERS, SOLANA_EVENT_KEY)


PRICE_TABLE = T.StructType([*PRICES.fields, T.StructField("d", T.DateType())])


def ingest_prices(spark: SparkSession, source_path: str, out_dir: str) -> IngestResult:
    checked = read_checked(spark, source_path, PRICES)
    usable, quarantined = clean_prices(checked.frame)
    table_path = f"{out_dir}/table"
    write_day_table(usable, table_path, "d", ["symbol", "minute"])
    quarantined.write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    _record_rejections(spark, out_dir, checked.rejected)
    return IngestResult(read_day_table(spark, table_path, PRICE_TABLE), table_path, checked.rejected)


def plan_merge(
    spark: SparkSession,
    table_path: str,
    batch: DataFrame,
    schema: T.StructType,
    key_cols: list[str],
) -> tuple[DataFrame, DataFrame] | None:
    """Plan folding a batch of deliveries into a clean day-partitioned table.

    Only the block days present in the batch are touched: their current rows
    and the batch are collapsed to the latest delivery per event. Returns those
    days' current and merged rows, or None for an empty batch. Nothing is
    computed yet, so both are to be read before the merge is committed.
    """
    batch = batch.select(*[f.name for f in schema.fields])
    days = [r["block_date"] for r in batch.select("block_date").distinct().collect()]
    if not days:
        return None
    if path_exists(spark, table_path):
        current = read_day_table(spark, table_path, schema).filter(F.col("block_date").isin(days))
    else:
        current = local_frame(spark, [], schema)
    return current, clean_transfers(current.unionByName(batch), key_cols, schema)


def commit_merge(merged: DataFrame, table_path: str) -> None:
    """Replace the merged days' partitions; rewriting the same merge again changes nothing.

    The new files are written beside the table and moved in at the end, so merged may read the days that it replaces.
    Rebalancing brings each day into few files and splits a burst day over several tasks by the sizes found while
    shuffling. A range partitioning would compute merged twice, first to sample it.
    """
    write_partitions(merged.hint("rebalance", F.col("block_date")), table_path, "block_date")


def merge_transfers(
    spark: SparkSession,
    table_path: str,
    batch: DataFrame,
    schema: T.StructType,
    key_cols: list[str],
) -> None:
    """Fold a batch of deliveries into a clean table (latest delivery wins); idempotent."""
    planned = plan_merge(spark, table_path, batch, schema, key_cols)
    if planned is not None:
        commit_merge(planned[1], table_path)
