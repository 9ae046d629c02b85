"""Legs, ledger laws and invariance of a token's results."""

import os

import pytest
from pyspark.sql import functions as F

from tests.compare import diff_rows
from tests.fixtures import ZERO, addr, empty_solana, evm_rows, key, solana_rows
from wallet_flows.operators.flows import evm_signed_flows, solana_signed_flows
from wallet_flows.operators.ledger import address_positions, daily_ledger
from wallet_flows.plans import jobs, reports
from wallet_flows.sources.scans import evm_transfer_scan, solana_transfer_scan
from wallet_flows.sources.tables import read_table
from wallet_flows.specs import TokenSpec, load_token_specs

EVM = TokenSpec("TKN", "ethereum", "0x" + "11" * 20, None, "TKN", 9, 1, 0.0)
SOL = TokenSpec("SOLT", "solana", None, "MintA", "SOLT", 9, 1, 0.0)
AS_OF = "2024-01-10T12:00:00"


def test_evm_legs_and_zero_address(spark):
    evm = evm_rows(spark, [
        ("2024-01-05 00:00:00", ZERO, addr(1), 10.0, 20.0),
        ("2024-01-05 01:00:00", addr(1), addr(1), 3.0, 6.0),
        ("2024-01-05 02:00:00", addr(1), None, 2.0, None),
        ("2024-01-05 03:00:00", addr(2), addr(1), None, 5.0),
    ])
    legs = evm_signed_flows(evm_transfer_scan(evm, [EVM], AS_OF)).collect()
    assert len(legs) == 7
    assert {r["address_key"] for r in legs} == {key(0), key(1), key(2)}
    ledger = {r["address_key"]: r for r in daily_ledger(evm_signed_flows(evm_transfer_scan(evm, [EVM], AS_OF))).collect()}
    assert key(0) not in ledger
    a = ledger[key(1)]
    # The self-transfer is both a buy and a sale; a NULL amount leaves the token sums alone.
    assert (a["buy_token_day"], a["sell_token_day"], a["net_token_day"]) == (13.0, 5.0, 8.0)
    assert (a["buy_usd_day"], a["sell_usd_day"], a["net_usd_day"]) == (31.0, 6.0, 25.0)


def test_solana_owners_are_exact(spark):
    # Made-up owners that differ only in case or by a trailing space.
    sol = solana_rows(spark, [
        ("2024-01-05 00:00:00", None, "abc", 10.0, 20.0),
        ("2024-01-05 01:00:00", "ABC", "abc ", 4.0, 8.0),
        ("2024-01-05 02:00:00", "abc", "ABC", 1.0, None),
    ])
    legs = solana_signed_flows(solana_transfer_scan(sol, [SOL], AS_OF)).collect()
    assert sorted({r["address_key"] for r in legs}) == ["ABC", "abc", "abc "]
    ledger = {r["address_key"]: r["net_token_day"] for r in daily_ledger(
        solana_signed_flows(solana_transfer_scan(sol, [SOL], AS_OF))).collect()}
    assert ledger == {"abc": 9.0, "ABC": -3.0, "abc ": 4.0}


def test_other_chains_and_contracts_are_ignored(spark):
    rows = evm_rows(spark, [("2024-01-05 00:00:00", addr(1), addr(2), 1.0, 1.0)])
    polygon = evm_rows(spark, [("2024-01-05 00:00:00", addr(1), addr(3), 1.0, 1.0)], blockchain="polygon")
    other = evm_rows(spark, [("2024-01-05 00:00:00", addr(1), addr(4), 1.0, 1.0)], contract=bytes(range(20)))
    scan = evm_transfer_scan(rows.unionByName(polygon).unionByName(other), [EVM], AS_OF).collect()
    assert len(scan) == 1 and scan[0]["to"] == addr(2)


def test_buy_minus_sell_is_net(spark, data_root):
    ledger = jobs.daily_ledger(spark, os.path.join(data_root, "sf0.01"))
    bad = ledger.filter(
        F.col("net_token_day").isNotNull()
        & (F.abs(F.col("buy_token_day") - F.col("sell_token_day") - F.col("net_token_day"))
           > 1e-9 * F.greatest(F.abs("buy_token_day"), F.abs("sell_token_day"), F.lit(1.0)))
    )
    assert bad.count() == 0


def test_positions_do_not_depend_on_other_tokens_or_layout(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    specs = load_token_specs(read_table(spark, folder, "token_specs"))
    evm, sol = read_table(spark, folder, "evm_transfers"), read_table(spark, folder, "solana_transfers")
    fet = [s for s in specs if s.token_symbol == "FET"]
    alone = address_positions(reports.ledger_of(evm, sol, fet, AS_OF)).collect()
    shuffled = evm.repartition(13).sortWithinPartitions(F.rand(3))
    together = address_positions(reports.ledger_of(shuffled, sol, specs, AS_OF)).filter(
        F.col("token_symbol") == "FET").collect()
    assert not diff_rows(alone, together)


def test_legs_of_both_endpoints_cancel(spark):
    evm = evm_rows(spark, [("2024-01-05 00:00:00", addr(1), addr(2), 7.25, 3.5)])
    legs = evm_signed_flows(evm_transfer_scan(evm, [EVM], AS_OF)).agg(F.sum("flow_token"), F.sum("flow_usd")).first()
    assert tuple(legs) == (0.0, 0.0)


def test_empty_solana_side(spark):
    evm = evm_rows(spark, [("2024-01-05 00:00:00", addr(1), addr(2), 1.0, 1.0)])
    assert reports.ledger_of(evm, empty_solana(spark), [EVM, SOL], AS_OF).count() == 2


def test_latest_delivery_with_a_hot_group_of_copies(spark):
    # One made-up event delivered 2000 times at 01:00 and corrected once at 02:00, next to a second event.
    first = [("2024-01-05 00:00:00", addr(1), addr(2), 5.0, 10.0, "2024-01-05 01:00:00")] * 2000
    fixed = [("2024-01-05 00:00:00", addr(1), addr(2), 5.0, 12.5, "2024-01-05 02:00:00")]
    other = [("2024-01-05 00:30:00", addr(3), addr(2), 1.0, 2.0, "2024-01-05 00:30:00")]
    rows = evm_rows(spark, first + fixed + other)
    hot = F.col("block_time") == F.lit("2024-01-05 00:00:00").cast("timestamp")
    rows = rows.withColumn("tx_hash", F.when(hot, F.lit(b"\x01" * 32)).otherwise(F.col("tx_hash")))
    scan = evm_transfer_scan(rows.repartition(8), [EVM], AS_OF).collect()
    assert sorted((r["amount"], r["amount_usd"]) for r in scan) == [(1.0, 2.0), (5.0, 12.5)]


def test_counterparties_of_a_hot_receiver_match_brute_force(spark):
    from wallet_flows.operators.cohorts import candidate_counterparties

    # Made-up inflows: receiver "r1" hears from 300 senders (USD ties every 7th sender, one NULL sender),
    # "r2" is not a candidate.
    rows = []
    for i in range(300):
        sender = None if i == 299 else f"s{i:03d}"
        for k in range(1 + i % 3):
            rows.append(("TKN", "ethereum", "r1", sender, 1.0, float(i % 7) * 10.0))
    rows += [("TKN", "ethereum", "r2", "s000", 5.0, 500.0)]
    inflows = spark.createDataFrame(
        rows, "token_symbol string, chain_name string, address_key string, counterparty_key string, "
              "amount double, amount_usd double").repartition(8)
    candidates = spark.createDataFrame([("TKN", "ethereum", "r1", 1000.0)],
                                       "token_symbol string, chain_name string, address_key string, buy_usd_sum double")
    got = [(r["rank_in_address"], r["counterparty_key"], r["inflow_usd"], r["inflow_transfers"], r["share_of_buy_usd"])
           for r in candidate_counterparties(inflows, candidates, 5).orderBy("rank_in_address").collect()]

    sums = {}
    for _, _, rcv, snd, amount, usd in rows:
        if rcv == "r1":
            tok, u, n = sums.get(snd, (0.0, 0.0, 0))
            sums[snd] = (tok + amount, u + usd, n + 1)
    ordered = sorted(sums.items(), key=lambda kv: (-kv[1][1], kv[0] is None, kv[0] or ""))
    expected = [(i + 1, snd, u, n, u / 1000.0) for i, (snd, (_, u, n)) in enumerate(ordered[:5])]
    assert got == expected


def test_kpi_overview_agrees_with_the_pnl_snapshot(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    kpis = {r["token_symbol"]: r for r in jobs.token_kpi_overview(spark, folder).collect()}
    bands = jobs.cross_chain_pnl_snapshot_report(spark, folder).collect()
    pool = jobs.candidate_pool_all_tokens(spark, folder).collect()
    assert set(kpis) == {r["token_symbol"] for r in bands}
    for token, k in kpis.items():
        rows = [r for r in bands if r["token_symbol"] == token]
        assert k["candidate_count"] == sum(r["address_count"] for r in rows)
        assert k["total_position_cost_usd"] == pytest.approx(sum(r["total_position_cost_usd"] for r in rows))
        assert k["win_rate_pct_100"] == rows[0]["group_win_rate_pct_100"]
        assert k["as_of_date"] == rows[0]["as_of_date"] or k["candidate_count"] == 0
        if rows[0]["group_total_unrealized_pnl_usd"] is not None:
            assert k["total_unrealized_pnl_usd"] == pytest.approx(rows[0]["group_total_unrealized_pnl_usd"])
        days = [r for r in pool if r["token_symbol"] == token]
        if days:
            last = max(days, key=lambda r: r["d"])
            assert (k["pool_last_day"], k["pool_eligible_count"], k["pool_candidate_count"]) == (
                last["d"], last["eligible_address_count"], last["candidate_count_daily"])
        else:
            assert k["pool_last_day"] is None


def _physical_plan(df) -> str:
    import contextlib
    import io

    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_hot_keys_are_cut_before_their_shuffle(spark):
    from wallet_flows.operators.cohorts import candidate_counterparties

    rows = evm_rows(spark, [("2024-01-05 00:00:00", addr(1), addr(2), 1.0, 1.0)])
    dedupe = _physical_plan(evm_transfer_scan(rows, [EVM], AS_OF))
    # Copies of one event collapse in a partial aggregate on each side of the shuffle; no window sorts them all.
    assert "Window" not in dedupe and dedupe.count("Aggregate") >= 2
    inflows = spark.createDataFrame(
        [("TKN", "ethereum", "r1", "s1", 1.0, 1.0)],
        "token_symbol string, chain_name string, address_key string, counterparty_key string, amount double, "
        "amount_usd double")
    candidates = spark.createDataFrame([("TKN", "ethereum", "r1", 1.0)],
                                       "token_symbol string, chain_name string, address_key string, buy_usd_sum double")
    ranked = _physical_plan(candidate_counterparties(inflows, candidates, 5))
    # One per-task limit before the shuffle by receiver and one after it.
    assert ranked.count("WindowGroupLimit") == 2
