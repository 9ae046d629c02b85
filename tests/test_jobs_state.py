"""Jobs that keep state in tables: resumable backfills, merges, histories and ingest."""

import os
import tempfile
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.compare import diff_rows
from tests.fixtures import CONTRACT, addr, evm_rows, empty_solana, ts
from wallet_flows.plans import backfill, jobs
from wallet_flows.sources.ingest import ingest_evm_transfers
from wallet_flows.sources.scans import evm_transfer_scan
from wallet_flows.sources.schemas import EVM_TRANSFERS, SCHEMAS
from wallet_flows.specs import InvalidSpecError, TokenSpec, load_token_specs, spec_validation
from wallet_flows.storage import ProgressLog
from wallet_flows.streaming.jobs import ledger_stream, read_stream_ledger

SPEC = TokenSpec("TKN", "ethereum", "0x" + CONTRACT.hex(), None, "TKN", 9, 1, 0.0)


def fresh_dir():
    return tempfile.mkdtemp(prefix="wallet-flows-job-")


def sorted_rows(df):
    return sorted(df.collect(), key=lambda r: tuple(str(v) for v in r))


def test_backfill_resumes_without_doubling(spark):
    # Made-up transfers on five days; the first delivery of one event is corrected later.
    transfers = [
        ("2024-01-01 10:00:00", addr(1), addr(2), 5.0, 10.0),
        ("2024-01-02 10:00:00", addr(2), addr(3), 2.0, 4.0),
        ("2024-01-03 10:00:00", addr(3), addr(1), 1.0, 2.0),
        ("2024-01-04 10:00:00", addr(1), addr(3), 1.0, 2.0),
        ("2024-01-05 10:00:00", addr(3), addr(2), 1.0, 2.0),
    ]
    evm, sol = evm_rows(spark, transfers), empty_solana(spark)
    out = fresh_dir()
    full = backfill.backfill_ledger(spark, evm, sol, [SPEC], None, f"{out}/full", f"{out}/full_p", days_per_batch=2)
    # A stop after the first two days: only they are recorded; the rerun fills the rest.
    part = f"{out}/part"
    first = evm.filter(F.col("block_time") < F.lit(ts("2024-01-03 00:00:00")))
    backfill.backfill_ledger(spark, first, sol, [SPEC], None, part, f"{part}_p", days_per_batch=2)
    assert {str(d) for d in ProgressLog(spark, f"{part}_p").done()} == {"2024-01-01", "2024-01-02"}
    resumed = backfill.backfill_ledger(spark, evm, sol, [SPEC], None, part, f"{part}_p", days_per_batch=2)
    assert not diff_rows(resumed.collect(), full.collect())
    again = backfill.backfill_ledger(spark, evm, sol, [SPEC], None, part, f"{part}_p", days_per_batch=2)
    assert again.count() == full.count()


def test_merge_matches_rebuild_and_is_idempotent(spark):
    early = [
        ("2024-01-01 10:00:00", addr(1), addr(2), 5.0, 10.0, "2024-01-01 10:00:05"),
        ("2024-01-02 10:00:00", addr(2), addr(3), 2.0, None, "2024-01-02 10:00:05"),
    ]
    rows = evm_rows(spark, early)
    late_rows = evm_rows(spark, [
        ("2024-01-01 09:00:00", addr(4), addr(1), 3.0, 6.0, "2024-01-05 00:00:00"),
    ]).withColumn("tx_hash", F.unhex(F.lit("ff" * 32)))
    correction = rows.filter(F.col("evt_index") == 0).limit(0)
    # The second transfer is delivered again later with its USD value filled in.
    fixed = rows.filter(F.col("block_number") == 1001).withColumn("amount_usd", F.lit(4.0)).withColumn(
        "ingested_at", F.lit(ts("2024-01-06 00:00:00")))
    batch = late_rows.unionByName(fixed).unionByName(correction).unionByName(fixed)
    store = backfill.LedgerStore(fresh_dir())
    backfill.initial_load(spark, store, rows, empty_solana(spark), [SPEC])
    backfill.merge_deliveries(spark, store, batch, empty_solana(spark), [SPEC], "b1")
    merged = backfill.read_ledger(spark, store.ledger)
    rebuilt = backfill.backfill_ledger(
        spark, rows.unionByName(batch), empty_solana(spark), [SPEC], None, f"{store.root}/rb", f"{store.root}/rbp")
    assert not diff_rows(merged.collect(), rebuilt.collect())
    # Re-applying the batch under a new id (a replay) changes nothing either.
    backfill.merge_deliveries(spark, store, batch, empty_solana(spark), [SPEC], "b1-replay")
    assert not diff_rows(backfill.read_ledger(spark, store.ledger).collect(), rebuilt.collect())


def rebuilt_ledger(spark, evm, as_of=None):
    out = fresh_dir()
    return backfill.backfill_ledger(spark, evm, None, [SPEC], as_of, f"{out}/ledger", f"{out}/progress").collect()


def test_backfill_completes_the_day_of_an_earlier_cutoff(spark):
    # Made-up transfers; the first cutoff lies between the two of the second day.
    evm = evm_rows(spark, [
        ("2024-01-01 10:00:00", addr(1), addr(2), 5.0, 10.0),
        ("2024-01-02 10:00:00", addr(2), addr(3), 2.0, 4.0),
        ("2024-01-02 20:00:00", addr(3), addr(4), 1.0, 2.0),
    ])
    out = fresh_dir()
    for as_of in (ts("2024-01-02 12:00:00"), ts("2024-01-03 12:00:00")):
        ledger = backfill.backfill_ledger(spark, evm, None, [SPEC], as_of, f"{out}/ledger", f"{out}/progress")
        assert not diff_rows(ledger.collect(), rebuilt_ledger(spark, evm, as_of))


def test_merge_after_a_stop_and_with_a_day_that_loses_all_rows(spark):
    # Made-up transfers; the only one of the second day turns out to be of another token.
    rows = evm_rows(spark, [
        ("2024-01-01 10:00:00", addr(1), addr(2), 5.0, 10.0),
        ("2024-01-02 10:00:00", addr(2), addr(3), 2.0, 4.0),
    ])
    batch = (
        rows.filter(F.to_date("block_time") == "2024-01-02")
        .withColumn("contract_address", F.unhex(F.lit("99" * 20)))
        .withColumn("ingested_at", F.lit(ts("2024-01-06 00:00:00")))
    )
    store = backfill.LedgerStore(fresh_dir())
    backfill.initial_load(spark, store, rows, empty_solana(spark), [SPEC])
    # What a run leaves that was stopped while it wrote the affected keys.
    os.makedirs(f"{store.batches}/b1/affected_keys/_temporary")
    backfill.merge_deliveries(spark, store, batch, None, [SPEC], "b1")
    merged = backfill.read_ledger(spark, store.ledger).collect()
    assert {str(r["d"]) for r in merged} == {"2024-01-01"}
    first_day = rows.filter(F.to_date("block_time") == "2024-01-01")
    assert not diff_rows(merged, rebuilt_ledger(spark, first_day))


def test_new_stream_checkpoint_over_an_existing_store(spark):
    # Made-up transfers in two feeds, each read with a checkpoint of its own.
    rows = evm_rows(spark, [
        ("2024-01-01 10:00:00", addr(1), addr(2), 5.0, 10.0),
        ("2024-01-02 10:00:00", addr(2), addr(3), 2.0, 4.0),
    ])
    run = fresh_dir()
    for day in ("2024-01-01", "2024-01-02"):
        rows.filter(F.to_date("block_time") == day).write.parquet(f"{run}/feed-{day}")
        ledger_stream(spark, f"{run}/feed-{day}", f"{run}/store", f"{run}/checkpoint-{day}", [SPEC])
    assert not diff_rows(read_stream_ledger(spark, f"{run}/store").collect(), rebuilt_ledger(spark, rows))


def test_ingest_rejects_files_with_other_columns(spark):
    src = fresh_dir()
    good = evm_rows(spark, [("2024-01-01 10:00:00", addr(1), addr(2), 5.0, 10.0)])
    good.coalesce(1).write.mode("overwrite").parquet(f"{src}/table")
    # A file with a renamed column lands in the same folder.
    good.withColumnRenamed("amount", "qty").coalesce(1).write.mode("append").parquet(f"{src}/table")
    result = ingest_evm_transfers(spark, f"{src}/table", fresh_dir())
    assert len(result.rejected_files) == 1
    assert result.table.count() == 1
    assert result.table.columns == EVM_TRANSFERS.fieldNames()


def test_ingest_collapses_repeats_to_latest(spark):
    base = [("2024-01-01 10:00:00", addr(1), addr(2), 5.0, None, "2024-01-01 10:00:01")]
    rows = evm_rows(spark, base)
    later = rows.withColumn("amount_usd", F.lit(9.0)).withColumn("ingested_at", F.lit(ts("2024-01-02 00:00:00")))
    src = fresh_dir()
    rows.unionByName(rows).unionByName(later).write.parquet(f"{src}/t")
    out = ingest_evm_transfers(spark, f"{src}/t", fresh_dir()).table.collect()
    assert len(out) == 1 and out[0]["amount_usd"] == 9.0


def test_spec_validation_and_loading(spark):
    specs = spark.createDataFrame(
        [
            ("OK", "ethereum", "0x" + "Ab" * 20, None, "OK", 45, 10, 1000),
            ("SHORT", "ethereum", "0x" + "ab" * 19, None, "S", 45, 10, 1000),
            ("SOL", "solana", None, "MintX", "X", 45, 10, 1000),
            ("EMPTY", "solana", None, "", "X", 45, 10, 1000),
            ("NEG", "solana", None, "MintY", "Y", 45, 10, -1),
        ],
        "token_symbol string, chain_name string, evm_contract string, sol_mint string, price_symbol string, "
        "lookback_days int, min_active_days int, min_net_flow_usd int",
    )
    got = {r["token_symbol"]: (r["is_valid"], r["contract_bytes"]) for r in spec_validation(specs).collect()}
    assert got["OK"] == (True, bytes.fromhex("ab" * 20))
    assert got["SHORT"] == (False, None)
    assert got["SOL"] == (True, None)
    assert not got["EMPTY"][0] and not got["NEG"][0]
    assert [s.token_symbol for s in load_token_specs(specs, ["OK", "SOL"])] == ["OK", "SOL"]
    assert [s.token_symbol for s in load_token_specs(specs.filter("token_symbol in ('SOL', 'OK')"))] == ["OK", "SOL"]
    with pytest.raises(InvalidSpecError):
        load_token_specs(specs)
    with pytest.raises(InvalidSpecError):
        load_token_specs(specs, ["SHORT"])


def test_history_skips_recorded_run_dates(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    out = fresh_dir()
    first = jobs.pnl_snapshot_history(spark, folder, "2024-02-27", "2024-02-28", out_dir=out).collect()
    assert len(first) == 10
    done = ProgressLog(spark, f"{out}/progress").done()
    assert {str(d) for d in done} == {"2024-02-27", "2024-02-28"}
    single = (
        jobs.pnl_snapshot_report(spark, folder, ts("2024-02-28 12:00:00"))
        .withColumn("run_date", F.lit(date(2024, 2, 28)))
        .select(*jobs.PNL_HISTORY_COLUMNS)
        .collect()
    )
    mine = [r for r in first if str(r["run_date"]) == "2024-02-28"]
    assert not diff_rows(mine, single)
    again = jobs.pnl_snapshot_history(spark, folder, "2024-02-27", "2024-02-29", out_dir=out).collect()
    assert len(again) == 15


def test_reconciliation_fails_on_a_broken_ledger(spark, data_root):
    from wallet_flows.operators import quality

    rows = [{"token_symbol": "X", "ledger_rows": 3, "unbalanced_transfers": 0,
             "ledger_rows_buy_sell_mismatch": 1, "running_total_mismatch": 0}]
    with pytest.raises(quality.LedgerMismatchError):
        quality.require_reconciled(rows)
    ok = jobs.ledger_reconciliation(spark, os.path.join(data_root, "sf0.001")).collect()
    assert all(r["ledger_rows_buy_sell_mismatch"] == 0 for r in ok)


def test_files_signature_follows_the_files(spark):
    from wallet_flows.storage import files_signature

    root = fresh_dir()
    table = os.path.join(root, "t")
    assert files_signature(spark, table) == (0, 0, "0")
    os.makedirs(os.path.join(table, "a"))
    for name, text in [("a/one.txt", "x" * 10), ("two.txt", "y" * 5)]:
        with open(os.path.join(table, name), "w") as f:
            f.write(text)
    first = files_signature(spark, table)
    assert first[:2] == (2, 15)
    assert files_signature(spark, table) == first
    with open(os.path.join(table, "two.txt"), "w") as f:
        f.write("z" * 6)
    second = files_signature(spark, table)
    assert second[:2] == (2, 16) and second[2] != first[2]


def test_reports_on_clean_tables_equal_those_on_deliveries(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    clean = fresh_dir()
    jobs.evm_transfer_ingest(spark, folder, f"{clean}/evm_transfers")
    jobs.solana_transfer_ingest(spark, folder, f"{clean}/solana_transfers")
    ledger = jobs.daily_ledger(spark, folder, clean_dir=clean)
    assert "tx_hash" not in "".join(
        line for line in ledger._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Aggregate" in line
    )
    assert not diff_rows(ledger.collect(), jobs.daily_ledger(spark, folder).collect())
    assert not diff_rows(
        jobs.candidate_pool_report(spark, folder, clean_dir=clean).collect(),
        jobs.candidate_pool_report(spark, folder).collect(),
    )


def test_one_chain_needs_only_its_own_transfers(spark):
    # Made-up tables: there is no solana_transfers among them.
    folder = fresh_dir()
    evm_rows(spark, [("2024-02-20 10:00:00", addr(1), addr(2), 5.0, 10.0)]).write.parquet(f"{folder}/evm_transfers.parquet")
    spark.createDataFrame([("TKN", "ethereum", "0x" + CONTRACT.hex(), None, "TKN", 45, 1, 0)], SCHEMAS["token_specs"]).write.parquet(
        f"{folder}/token_specs.parquet")
    assert jobs.daily_ledger(spark, folder).count() == 2


def test_scan_of_many_tokens(spark):
    specs = [TokenSpec(f"T{k}", "ethereum", f"0x{k:040x}", None, "T", 9 + k % 50, 1, 0.0) for k in range(1500)]
    rows = evm_rows(spark, [("2024-01-01 10:00:00", addr(1), addr(2), 5.0, 10.0)], contract=(7).to_bytes(20, "big"))
    found = evm_transfer_scan(rows, specs, ts("2024-01-05 00:00:00")).collect()
    assert [r["token_symbol"] for r in found] == ["T7"]
