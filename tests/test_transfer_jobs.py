"""The transfer jobs against SQL and against plain Python over the same valued transfers."""

import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.compare import diff_rows, duck
from wallet_flows.functions.columns import ZERO_EVM_ADDRESS
from wallet_flows.operators import exchanges, holders
from wallet_flows.operators.owners import named_addresses
from wallet_flows.plans import transfer_jobs, transfer_sql
from wallet_flows.sources.tables import read_table
from wallet_flows.storage import materialize


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no folder {request.param}")
    return path


@pytest.fixture(scope="module")
def valued(spark, folder):
    return materialize(transfer_jobs._valued(spark, folder, transfer_jobs.DEFAULT_AS_OF, None)[0])


@pytest.fixture(scope="module")
def rows(valued):
    """Plausible transfers, oldest first; an address that cannot hold tokens is None."""
    found = [r.asDict() for r in valued.collect() if r["value_source"] != "implausible"]
    for r in found:
        for side in ("from_key", "to_key"):
            if r["chain_name"] == "ethereum" and r[side] == ZERO_EVM_ADDRESS:
                r[side] = None
    return sorted(found, key=lambda r: (r["block_time"], r["transfer_id"], r["event_index"]))


@pytest.mark.parametrize("name", sorted(transfer_sql.QUERIES))
def test_matches_sql(spark, folder, name):
    found = getattr(transfer_jobs, name)(spark, folder)
    con = duck(folder)
    expected = con.execute(transfer_sql.QUERIES[name]).fetchall()
    assert found.columns == [d[0] for d in con.description]
    assert not diff_rows(found.collect(), expected, rel=1e-7)


def test_trace_equals_a_walk_over_trails(spark, folder, valued, rows):
    labels = read_table(spark, folder, "address_labels")
    venues = {tuple(r) for r in named_addresses(labels.filter("category = 'exchange'")).collect()}
    moves = [r for r in rows if (r["amount"] or 0) > 0 and r["from_key"] is not None and r["to_key"] is not None]
    reached, found = {}, {}
    for hop in range(1, 5):
        arrivals = defaultdict(list)
        for r in moves:
            sender, receiver = ((r["token_symbol"], r["chain_name"], r[k]) for k in ("from_key", "to_key"))
            starts = sender[1:] in venues if hop == 1 else sender in reached and r["block_time"] > reached[sender]
            if starts and receiver[1:] not in venues:
                arrivals[receiver].append(r)
        reached = {a: min(r["block_time"] for r in some) for a, some in arrivals.items()}
        for a, some in arrivals.items():
            found.setdefault(a, (hop, reached[a], sum(r["amount"] for r in some)))
    assert not diff_rows(exchanges.withdrawal_trace(valued, labels).collect(), [(*a, *v) for a, v in found.items()])


def test_distinct_holders_are_close_to_the_exact_number(spark, folder, valued):
    positions = holders.held_positions(valued, transfer_jobs.DEFAULT_AS_OF)
    for r in transfer_jobs.distinct_holders_by_range(spark, folder).collect():
        exact = positions.filter(
            (F.col("token_symbol") == r["token_symbol"]) & (F.col("d") <= r["range_end"]) & (F.col("until") >= r["range_start"])
        ).select("address_key").distinct().count()
        assert abs(r["holder_count"] - exact) <= 0.05 * exact


def test_implausible_transfers_go_to_the_quarantine(spark, folder, tmp_path):
    found = transfer_jobs.transfer_valuation(spark, folder, quarantine_dir=str(tmp_path / "quarantine"))
    implausible = found.filter("value_source = 'implausible'").count()
    assert spark.read.schema("transfer_id string").parquet(str(tmp_path / "quarantine")).count() == implausible


def test_deposit_addresses_equal_plain_sums(spark, folder, valued, rows):
    labels = read_table(spark, folder, "address_labels")
    venues = {tuple(r) for r in named_addresses(labels.filter("category = 'exchange'")).collect()}
    named = {tuple(r) for r in named_addresses(labels).collect()}
    sums = defaultdict(lambda: [set(), set(), 0.0, 0.0, 0.0])
    for r in rows:
        a, b = r["from_key"], r["to_key"]
        if a is None or b is None or a == b or not (r["amount"] or 0) > 0:
            continue
        token, chain = (r["token_symbol"], r["chain_name"]), r["chain_name"]
        if (chain, a) not in venues:
            sums[*token, b][0].add(a)
            sums[*token, b][2] += r["amount"]
        sums[*token, a][3] += r["amount"]
        if (chain, b) in venues:
            sums[*token, a][1].add(b)
            sums[*token, a][4] += r["amount"]
    expected = [
        (*k, len(senders), len(venues_), received, sent, forwarded)
        for k, (senders, venues_, received, sent, forwarded) in sums.items()
        if k[1:] not in named and received > 0 and forwarded >= 0.9 * received and forwarded >= 0.9 * sent
    ]
    assert not diff_rows(exchanges.deposit_addresses(valued, labels).collect(), expected)
