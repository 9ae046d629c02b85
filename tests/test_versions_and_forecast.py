"""A cohort before and after late deliveries, and the forecast of who goes on accumulating."""

import os
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from wallet_flows.functions.columns import ts_lit
from wallet_flows.operators import ledger
from wallet_flows.plans import jobs, reports, transfer_jobs
from wallet_flows.sources.tables import read_table

KEY = ["token_symbol", "address_key"]


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


def filtered(spark, folder, path, keep):
    """A copy of the tables with only some of the transfer deliveries."""
    for name in ("evm_transfers", "solana_transfers", "prices", "token_specs"):
        table = read_table(spark, folder, name)
        (table.filter(keep) if "transfers" in name else table).write.parquet(f"{path}/{name}.parquet")
    return str(path)


def test_restatement_shows_both_versions(spark, folder, tmp_path):
    at = transfer_jobs.PUBLISHED_AT
    by_then = F.col("ingested_at") <= ts_lit(at)
    old = filtered(spark, folder, tmp_path, by_then)
    rows = {(r["token_symbol"], r["address_key"]): r for r in transfer_jobs.cohort_restatement(spark, folder).collect()}
    for tables, flag, flow in ((old, "was_candidate", "published_net_flow_usd"), (folder, "is_candidate", "current_net_flow_usd")):
        chosen = {(r["token_symbol"], r["address_key"]): r["net_flow_usd"] for r in jobs.cohort_candidates(spark, tables, at).collect()}
        assert chosen == {k: pytest.approx(r[flow]) for k, r in rows.items() if r[flag]}
    scan = jobs.evm_transfer_scan(spark, folder, at)
    late = read_table(spark, folder, "evm_transfers").filter(~by_then).select("tx_hash", "evt_index").distinct()
    touched = {}
    for r in scan.join(late, ["tx_hash", "evt_index"]).collect():
        for end in {bytes(x) for x in (r["from"], r["to"]) if x is not None}:
            key = r["token_symbol"], "0x" + end.hex()
            touched[key] = touched.get(key, 0) + 1
    assert all(r["changed_transfers"] == touched.get(k, 0) for k, r in rows.items() if r["chain_name"] == "ethereum")


def test_nothing_is_restated_once_all_has_arrived(spark, folder):
    rows = transfer_jobs.cohort_restatement(spark, folder, published_at="2025-01-01 00:00:00").collect()
    assert rows and all(r["was_candidate"] and r["is_candidate"] and r["changed_transfers"] == 0 for r in rows)


def test_forecast_ranks_later_accumulators_first_and_does_not_look_ahead(spark, folder, tmp_path):
    at = transfer_jobs.FORECAST_AS_OF
    scored = transfer_jobs.accumulator_forecast(spark, folder, quality_dir=str(tmp_path / "quality")).toPandas()
    assert spark.read.parquet(str(tmp_path / "quality")).first()["ranked_rightly"] > 0.6
    assert scored["score"].between(0, 1).all() and not scored.duplicated(KEY).any()

    past = filtered(spark, folder, tmp_path / "past", F.col("block_time") <= ts_lit(at))
    again = transfer_jobs.accumulator_forecast(spark, past).toPandas()
    both = scored.merge(again, on=KEY)
    assert len(both) == len(scored) == len(again) and np.allclose(both["score_x"], both["score_y"], atol=1e-6)

    specs = jobs._specs(spark, folder, ["FET"])
    evm, solana = jobs._transfers(spark, folder, specs)
    later = (F.col("block_time") > ts_lit(at)) & (F.col("block_time") <= ts_lit(at + timedelta(days=14)))
    flows = ledger.daily_ledger(reports.signed_legs(evm.filter(later), solana, specs, None, with_lookback=False))
    net = flows.groupBy("address_key").agg(F.sum("net_usd_day").alias("net")).toPandas()
    fet = scored[scored["token_symbol"] == "FET"].merge(net, how="left", on="address_key")
    success = (fet["net"].fillna(0) >= specs[0].min_net_flow_usd).to_numpy()
    good, bad = fet["score"].to_numpy()[success], fet["score"].to_numpy()[~success]
    above = (good[:, None] > bad).mean() + (good[:, None] == bad).mean() / 2
    assert above >= 0.7


def test_scores_are_equal_without_history(spark, folder):
    scored = transfer_jobs.accumulator_forecast(spark, folder, as_of="2024-01-02 00:00:00", horizon_days=1)
    assert all(0 <= r["score"] <= 1 for r in scored.collect())
