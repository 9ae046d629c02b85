"""The ledger checks pass clean data, however amounts cancel, and catch altered data; ingest never loses a table."""

import itertools

import pytest
from pyspark.sql import functions as F
from wallet_flows.operators import quality
from wallet_flows.operators.flows import leg_pair
from wallet_flows.sources import ingest
from wallet_flows.sources.tables import RejectedInputError, read_table

LEDGER = "token_symbol string, buy_token_day double, sell_token_day double, net_token_day double"


def mismatches(spark, rows):
    found = quality.ledger_law_counts(spark.createDataFrame(rows, LEDGER)).first()
    return found["ledger_rows_buy_sell_mismatch"]


def test_amounts_that_cancel_are_clean(spark):
    rows = []
    for a, b, c in itertools.permutations([0.3, -0.1, -0.2]):
        own = [a, b, c]
        rows.append(("FET", sum(x for x in own if x > 0), -sum(x for x in own if x < 0), a + b + c))
    assert mismatches(spark, rows) == 0


def test_an_altered_row_is_counted(spark):
    assert mismatches(spark, [("FET", 5.0, 2.0, 3.0), ("FET", 5.0, 2.0, 3.1)]) == 1


def test_a_broken_leg_is_counted(spark):
    rows = spark.createDataFrame([("FET", "a", "b", 2.0, 1.0), ("FET", "a", None, 2.0, 1.0)],
                                 "token_symbol string, s string, r string, amount double, amount_usd double")
    legs = leg_pair(F.col("r"), F.col("s"))
    assert quality.unbalanced_legs(rows, legs).first()["unbalanced_transfers"] == 0
    broken = F.transform(legs, lambda leg: leg.withField("flow_token", F.abs(leg["flow_token"])))
    assert quality.unbalanced_legs(rows, broken).first()["unbalanced_transfers"] == 1


def test_ingest_reads_day_folders_and_keeps_a_good_table(spark, data_root, tmp_path):
    rows = read_table(spark, f"{data_root}/sf0.001", "evm_transfers").limit(40)
    rows.write.partitionBy("block_date").parquet(f"{tmp_path}/days")
    out = ingest.ingest_evm_transfers(spark, f"{tmp_path}/days", f"{tmp_path}/out")
    events = rows.select("tx_hash", "evt_index").distinct().count()
    assert out.table.count() == events and not out.rejected_files
    rows.drop("amount").write.parquet(f"{tmp_path}/wrong")
    with pytest.raises(RejectedInputError):
        ingest.ingest_evm_transfers(spark, f"{tmp_path}/wrong", f"{tmp_path}/out")
    assert spark.read.parquet(f"{tmp_path}/out/table").count() == events
