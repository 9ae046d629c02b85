"""A stream merges what has arrived in one batch, however many files hold it."""

import os

from pyspark.sql import functions as F

from tests.compare import diff_rows
from wallet_flows.sources.ingest import clean_transfers, commit_merge, read_day_table
from wallet_flows.sources.schemas import EVM_EVENT_KEY, EVM_TRANSFERS
from wallet_flows.sources.tables import read_table
from wallet_flows.streaming.jobs import transfer_ingest_stream


def test_many_files_are_merged_at_once(spark, data_root, tmp_path):
    transfers = read_table(spark, os.path.join(data_root, "sf0.001"), "evm_transfers")
    feed, table, checkpoint = (str(tmp_path / name) for name in ("feed", "table", "checkpoint"))
    for delivery in range(2):
        transfers.filter(f"evt_index % 2 = {delivery}").repartition(3).write.mode("append").parquet(feed)
        transfer_ingest_stream(spark, feed, table, checkpoint)
    assert sorted(f for f in os.listdir(f"{checkpoint}/commits") if f.isdigit()) == ["0", "1"]
    expected = clean_transfers(transfers, EVM_EVENT_KEY, EVM_TRANSFERS)
    assert not diff_rows(read_day_table(spark, table, EVM_TRANSFERS).collect(), expected.collect())


def test_a_merge_computes_its_rows_once(spark, tmp_path):
    computed = spark.sparkContext.accumulator(0)

    @F.udf("long")
    def counted(value):
        computed.add(1)
        return value

    merged = spark.range(600).select(
        counted("id").alias("block_number"), F.expr("date_add(date'2024-01-01', int(id % 3))").alias("block_date")
    )
    commit_merge(merged, str(tmp_path / "table"))
    assert computed.value == 600
    written = spark.read.parquet(str(tmp_path / "table"))
    assert {r["block_date"].day: r["count"] for r in written.groupBy("block_date").count().collect()} == {1: 200, 2: 200, 3: 200}
