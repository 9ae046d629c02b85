"""A 20-transfer fixture whose report values were worked out by hand.

One Ethereum token with a 9-day window, 2 active days, a 100 USD floor and
as_of 2024-01-10 12:00. Z is the zero address; A..I are the addresses 1..9.
"""

from datetime import date

import pytest

from tests.fixtures import ZERO as Z, addr, empty_solana, evm_rows, key, price_rows, ts
from wallet_flows.plans import reports
from wallet_flows.specs import PnlBand, TokenSpec

A, B, C, D, E, F_, G, H, I = (addr(i) for i in range(1, 10))
SPEC = TokenSpec("TKN", "ethereum", "0x" + "11" * 20, None, "TKN", 9, 2, 100.0)
AS_OF = ts("2024-01-10 12:00:00")
BANDS = [
    PnlBand(1, "L1_loss", "Loss (<0%)", "#F08080", None, 0.0),
    PnlBand(2, "L2_0_10", "0%-10%", "#8D99AE", 0.0, 10.0),
    PnlBand(3, "L3_10_30", "10%-30%", "#5C7C8A", 10.0, 30.0),
    PnlBand(4, "L4_30_60", "30%-60%", "#2A9D8F", 30.0, 60.0),
    PnlBand(5, "L5_60_plus", "60%+", "#1B7F5A", 60.0, None),
]

TRANSFERS = [
    ("2024-01-01 11:59:59", Z, A, 999.0, 999.0),
    ("2024-01-01 12:00:00", Z, A, 100.0, 100.0),
    ("2024-01-02 00:00:00", Z, A, 200.0, 500.0),
    ("2024-01-03 00:00:00", A, Z, 50.0, 100.0),
    ("2024-01-02 00:00:00", Z, B, 100.0, 500.0),
    ("2024-01-03 00:00:00", Z, B, 25.0, None),
    ("2024-01-02 00:00:00", None, C, 100.0, 200.0),
    ("2024-01-04 00:00:00", C, C, 10.0, 20.0),
    ("2024-01-02 00:00:00", Z, D, 10.0, 20.0),
    ("2024-01-05 00:00:00", Z, D, 10.0, 30.0),
    ("2024-01-02 00:00:00", Z, E, 10.0, 400.0),
    ("2024-01-03 00:00:00", E, None, 10.0, 100.0),
    ("2024-01-06 00:00:00", Z, F_, 1000.0, 5000.0),
    ("2024-01-07 00:00:00", Z, Z, 1.0, 1.0),
    ("2024-01-02 00:00:00", Z, G, 100.0, 250.0),
    ("2024-01-03 00:00:00", Z, G, 100.0, 250.0),
    ("2024-01-02 00:00:00", Z, H, 50.0, 150.0),
    ("2024-01-04 00:00:00", Z, H, 50.0, 150.0),
    ("2024-01-02 00:00:00", Z, I, 25.0, 75.0),
    ("2024-01-04 00:00:00", Z, I, 25.0, 75.0),
]
QUOTES = [("2024-01-03 00:00:00", 2.0), ("2024-01-03 00:01:00", 4.0), ("2024-01-09 00:00:00", 2.5)]


@pytest.fixture(scope="module")
def inputs(spark):
    return evm_rows(spark, TRANSFERS), empty_solana(spark), price_rows(spark, QUOTES)


def test_candidate_pool(spark, inputs):
    evm, sol, prices = inputs
    rows = reports.candidate_pool_report(evm, sol, prices, [SPEC], AS_OF).collect()
    got = [(r["d"], r["p80_net_flow_usd_to_date"], r["eligible_address_count"], r["token_price_usd"],
            r["candidate_count_daily"], r["candidate_net_flow_token_sum_daily"],
            r["candidate_net_flow_usd_sum_daily"], r["candidate_avg_net_flow_usd_daily"]) for r in rows]
    assert got == [
        (date(2024, 1, 5), 50.0, 1, None, 0, 0.0, 0.0, None),
        (date(2024, 1, 4), 300.0, 3, None, 1, 100.0, 300.0, 300.0),
        (date(2024, 1, 3), 500.0, 4, 3.0, 3, 575.0, 1500.0, 500.0),
        (date(2024, 1, 2), 600.0, 1, None, 1, 300.0, 600.0, 600.0),
    ]
    ma = [r["p80_net_flow_usd_to_date_ma7"] for r in rows]
    assert ma == pytest.approx([362.5, 1400 / 3, 550.0, 600.0])


def test_cost_basis(spark, inputs):
    evm, sol, prices = inputs
    rows = reports.cost_basis_report(evm, sol, prices, [SPEC], AS_OF).collect()
    got = {r["address_key"]: r for r in rows}
    assert [r["address_key"] for r in rows] == [key(1), key(2), key(7)]
    a, b, g = got[key(1)], got[key(2)], got[key(7)]
    assert (a["as_of_date"], a["active_days"], a["first_buy_day"], a["hold_days_est"]) == (
        date(2024, 1, 3), 3, date(2024, 1, 1), 2)
    assert (a["net_position_token"], a["avg_buy_price_usd"], a["position_cost_usd_est"]) == (250.0, 2.0, 500.0)
    assert (a["position_value_usd"], a["unrealized_pnl_usd"], a["unrealized_pnl_pct_100"]) == (625.0, 125.0, 25.0)
    assert (b["net_position_token"], b["avg_buy_price_usd"], b["unrealized_pnl_pct_100"]) == (125.0, 4.0, -37.5)
    assert (b["hold_days_est"], b["position_value_usd"], b["unrealized_pnl_usd"]) == (1, 312.5, -187.5)
    assert (g["net_position_token"], g["avg_buy_price_usd"], g["unrealized_pnl_usd"]) == (200.0, 2.5, 0.0)


def test_audit(spark, inputs):
    evm, sol, _ = inputs
    rows = reports.cost_basis_audit_report(evm, sol, [SPEC], AS_OF).collect()
    assert len(rows) == 13
    order = []
    for r in rows:
        if not order or order[-1] != r["address_key"]:
            order.append(r["address_key"])
    assert order == [key(1), key(2), key(7), key(8), key(3), key(9)]
    assert {r["fet_candidate_count_kpi"] for r in rows} == {6}
    tiers = {r["address_key"]: r["net_flow_tier"] for r in rows}
    assert tiers == {key(1): "p80_plus", key(2): "p80_plus", key(7): "p80_plus", key(8): "p50_to_p80",
                     key(3): "below_p50", key(9): "below_p50"}
    a_rows = [r for r in rows if r["address_key"] == key(1)]
    assert [r["position_token_eod"] for r in a_rows] == [100.0, 300.0, 250.0]
    assert [r["running_buy_price_usd"] for r in a_rows] == [1.0, 2.0, 2.0]
    c_day = [r for r in rows if r["address_key"] == key(3) and r["d"] == date(2024, 1, 4)][0]
    assert (c_day["buy_token_day"], c_day["sell_token_day"], c_day["net_token_day"]) == (10.0, 10.0, 0.0)


def test_pnl_snapshot(spark, inputs):
    evm, sol, prices = inputs
    rows = reports.pnl_snapshot_report(evm, sol, prices, [SPEC], BANDS, AS_OF).collect()
    assert [r["pnl_bucket"] for r in rows] == [b.pnl_bucket for b in BANDS]
    assert {r["as_of_date"] for r in rows} == {date(2024, 1, 7)}
    assert {r["group_total_unrealized_pnl_usd"] for r in rows} == {-62.5}
    assert {r["group_win_rate_pct_100"] for r in rows} == {66}
    got = [(r["address_count"], r["avg_pnl_pct_100"], r["p50_pnl_pct_100"], r["total_position_cost_usd"],
            r["total_position_value_usd"], r["total_unrealized_pnl_usd"], r["avg_hold_days"]) for r in rows]
    assert got == [
        (1, -37.5, -37.5, 500.0, 312.5, -187.5, 5.0),
        (1, 0.0, 0.0, 500.0, 500.0, 0.0, 5.0),
        (1, 25.0, 25.0, 500.0, 625.0, 125.0, 6.0),
        (0, None, None, 0.0, 0.0, 0.0, None),
        (0, None, None, 0.0, 0.0, 0.0, None),
    ]
    assert [r["address_share"] for r in rows] == pytest.approx([1 / 3, 1 / 3, 1 / 3, 0.0, 0.0])


def test_without_prices(spark, inputs):
    evm, sol, prices = inputs
    none = prices.limit(0)
    cost = reports.cost_basis_report(evm, sol, none, [SPEC], AS_OF).collect()
    assert len(cost) == 3 and all(r["position_value_usd"] is None and r["unrealized_pnl_usd"] is None for r in cost)
    snap = reports.pnl_snapshot_report(evm, sol, none, [SPEC], BANDS, AS_OF).collect()
    top = snap[-1]
    assert (top["address_count"], top["total_position_cost_usd"], top["total_position_value_usd"]) == (3, 1500.0, 0.0)
    assert top["group_total_unrealized_pnl_usd"] is None and top["group_win_rate_pct_100"] == 0


def test_without_transfers(spark, inputs):
    evm, sol, prices = inputs
    none = evm.limit(0)
    assert reports.candidate_pool_report(none, sol, prices, [SPEC], AS_OF).count() == 0
    assert reports.cost_basis_report(none, sol, prices, [SPEC], AS_OF).count() == 0
    assert reports.cost_basis_audit_report(none, sol, [SPEC], AS_OF).count() == 0
    snap = reports.pnl_snapshot_report(none, sol, prices, [SPEC], BANDS, AS_OF).collect()
    assert len(snap) == 5
    assert all(r["address_count"] == 0 and r["as_of_date"] is None and r["address_share"] is None for r in snap)


def test_kpi_overview(spark, inputs):
    evm, sol, prices = inputs
    (r,) = reports.token_kpi_overview(evm, sol, prices, [SPEC], AS_OF).collect()
    # Holders A, B, C, D, G, H, I; the p80 of their USD flows is 500, so A, B and G form the cohort.
    assert (r["as_of_date"], r["token_price_usd"], r["eligible_holder_count"], r["p80_net_flow_usd"]) == (
        date(2024, 1, 7), 2.5, 7, 500.0)
    assert (r["candidate_count"], r["above_floor_count"], r["win_rate_pct_100"]) == (3, 6, 66)
    assert (r["total_position_cost_usd"], r["total_position_value_usd"], r["total_unrealized_pnl_usd"]) == (
        1500.0, 1437.5, -62.5)
    assert r["unrealized_pnl_pct_100"] == pytest.approx(-62.5 * 100 / 1500)
    assert r["avg_hold_days"] == pytest.approx(16 / 3)
    assert (r["pool_last_day"], r["pool_eligible_count"], r["pool_candidate_count"],
            r["pool_p80_net_flow_usd_to_date"]) == (date(2024, 1, 5), 1, 0, 50.0)


def test_kpi_overview_without_prices_or_transfers(spark, inputs):
    evm, sol, prices = inputs
    (r,) = reports.token_kpi_overview(evm, sol, prices.limit(0), [SPEC], AS_OF).collect()
    assert (r["candidate_count"], r["total_position_cost_usd"], r["win_rate_pct_100"]) == (3, 1500.0, 0)
    assert r["token_price_usd"] is None and r["total_position_value_usd"] is None
    assert r["total_unrealized_pnl_usd"] is None and r["unrealized_pnl_pct_100"] is None
    (e,) = reports.token_kpi_overview(evm.limit(0), sol, prices, [SPEC], AS_OF).collect()
    assert (e["token_symbol"], e["eligible_holder_count"], e["candidate_count"], e["above_floor_count"]) == (
        "TKN", 0, 0, 0)
    assert (e["total_position_cost_usd"], e["total_position_value_usd"], e["total_unrealized_pnl_usd"]) == (
        0.0, 0.0, 0.0)
    assert e["as_of_date"] is None and e["pool_last_day"] is None and e["win_rate_pct_100"] is None
    assert e["unrealized_pnl_pct_100"] is None and e["token_price_usd"] == 2.5


def test_cohort_flow_trend(spark, inputs):
    evm, sol, _ = inputs
    rows = reports.cohort_flow_trend(evm, sol, [SPEC], AS_OF).collect()
    got = [(r["d"], r["active_candidates"], r["buy_token"], r["sell_token"], r["net_token"], r["buy_usd"],
            r["sell_usd"], r["net_usd"], r["cohort_position_token_eod"], r["cohort_net_flow_usd_to_date"]) for r in rows]
    # The cohort is A, B and G; A's transfer one second before the cutoff is outside the window.
    assert got == [
        (date(2024, 1, 1), 1, 100.0, 0.0, 100.0, 100.0, 0.0, 100.0, 100.0, 100.0),
        (date(2024, 1, 2), 3, 400.0, 0.0, 400.0, 1250.0, 0.0, 1250.0, 500.0, 1350.0),
        (date(2024, 1, 3), 3, 125.0, 50.0, 75.0, 250.0, 100.0, 150.0, 575.0, 1500.0),
    ]
