"""Every job at its default parameters against its DuckDB statement."""

import os

import pytest

from tests.compare import diff_rows, duck
from wallet_flows.plans import jobs, duckdb_sql

# Jobs whose comparison is repeated on the small table copy with nulls, repeats and shuffled keys.
ODD_CHECKED = [
    "daily_ledger", "address_positions", "snapshot_positions", "running_net_flow", "daily_thresholds",
    "cohort_threshold", "latest_price", "candidate_pool_report", "cost_basis_report", "cost_basis_audit_report",
    "pnl_snapshot_report", "cross_chain_pnl_snapshot_report", "ingest_quality_report", "token_spec_validation",
    "token_kpi_overview", "cohort_flow_trend", "candidate_counterparties",
]


def _compare(spark, folder, name):
    df = getattr(jobs, name)(spark, folder)
    rows = df.collect()
    con = duck(folder)
    expected = con.execute(duckdb_sql.QUERIES[name]).fetchall()
    columns = [d[0] for d in con.description]
    assert df.columns == columns
    problems = diff_rows(rows, expected)
    assert not problems, "\n".join(problems)


@pytest.mark.parametrize("name", sorted(duckdb_sql.QUERIES))
def test_matches_duckdb_sql(spark, data_root, name):
    _compare(spark, os.path.join(data_root, "sf0.01"), name)


@pytest.mark.parametrize("name", ODD_CHECKED)
def test_matches_duckdb_sql_on_odd_rows(spark, data_root, name):
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd-row table copy next to the scale folders")
    _compare(spark, odd, name)
