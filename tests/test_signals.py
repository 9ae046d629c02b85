"""Backtest, clusters and band migration on hand-worked rows, and the rules for ties and missing prices."""

from datetime import date

import pytest

from tests.fixtures import CONTRACT, price_rows
from wallet_flows.operators.prices import latest_price
from wallet_flows.operators.valuation import pnl_buckets, top_positions
from wallet_flows.specs import PnlBand, TokenSpec

SPEC = TokenSpec("TKN", "ethereum", "0x" + CONTRACT.hex(), None, "TKN", 30, 1, 0.0)
AS_OF = "2024-02-01 00:00:00"


def day(n):
    return date(2024, 1, n)


def test_top_positions_cut_ties_by_address(spark):
    rows = [("T", "solana", a, cost, 1.0, 1.0, 1.0) for a, cost in [("c", 5.0), ("b", 5.0), ("a", 1.0), ("d", 9.0), ("e", None)]]
    pnl = spark.createDataFrame(rows, "token_symbol string, chain_name string, address_key string, position_cost_usd_est double, "
                                      "position_value_usd double, unrealized_pnl_usd double, unrealized_pnl_pct_100 double")
    assert [(r["rank_in_token"], r["address_key"]) for r in top_positions(pnl, 2).orderBy("rank_in_token").collect()] == [(1, "d"), (2, "b")]


def test_the_highest_quote_of_the_newest_minute_counts(spark):
    quotes = price_rows(spark, [("2024-01-30 10:00:00", 9.0), ("2024-01-31 10:00:00", 2.0), ("2024-01-31 10:00:00", 3.0), ("2024-01-31 10:01:00", None)])
    assert latest_price(quotes, [SPEC], AS_OF).first()["token_price_usd"] == 3.0


def test_unpriced_candidates_can_have_a_bucket_of_their_own(spark):
    bands = [PnlBand(1, "loss", "", "", None, 0.0), PnlBand(2, "gain", "", "", 0.0, None)]
    pnl = spark.createDataFrame([(1, -5.0), (2, 0.0), (3, None)], "i int, unrealized_pnl_pct_100 double")
    found = lambda **kw: [(r["pnl_bucket"], r["bucket_order"]) for r in pnl_buckets(pnl, bands, **kw).orderBy("i").collect()]
    assert found() == [("loss", 1), ("gain", 2), ("gain", 2)]
    assert found(null_bucket="unpriced") == [("loss", 1), ("gain", 2), ("unpriced", None)]
