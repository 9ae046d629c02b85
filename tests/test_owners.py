"""Cohorts with labelled and owned addresses, on made-up holders worked out by hand."""

from wallet_flows.operators.cohorts import cohort_threshold
from wallet_flows.operators.owners import cross_chain_overlap, wallet_only_cohort
from wallet_flows.specs import TokenSpec

SPECS = [TokenSpec("E", "ethereum", "0x" + "11" * 20, None, "E", 9, 1, 15.0), TokenSpec("S", "solana", None, "M", "S", 9, 1, 0.0)]
HOLDERS = "token_symbol string, chain_name string, address_key string, net_flow_usd double"


def test_wallets_enter_when_venues_leave(spark):
    eligible = spark.createDataFrame(
        [("E", "ethereum", f"0xa{k}", 10.0 * k) for k in range(1, 6)] + [("S", "solana", "aB", 7.0)], HOLDERS)
    labels = spark.createDataFrame(
        [("0XA5", "ethereum", "exchange", None), ("0xa5", "ethereum", "bridge", "B"), ("0xa4", "ethereum", "fund", "F"),
         ("0xa3", "solana", "bridge", None), ("AB", "solana", "exchange", "other account")],
        "address_key string, blockchain string, category string, label string")
    rows = wallet_only_cohort(eligible, cohort_threshold(eligible), labels, SPECS).collect()
    found = {r["address_key"]: (r["excluded_as"], r["wallet_p80_net_flow_usd"], r["in_cohort"], r["in_wallet_cohort"]) for r in rows}
    assert found == {
        "0xa4": (None, 40.0, True, True), "0xa5": ("bridge", 40.0, True, False), "aB": (None, 7.0, True, True)}
    # With every holder of a token excluded there is no threshold among wallets.
    all_out = labels.limit(0).union(eligible.selectExpr("address_key", "chain_name", "'contract'", "null"))
    rows = wallet_only_cohort(eligible, cohort_threshold(eligible), all_out, SPECS).collect()
    assert {(r["wallet_p80_net_flow_usd"], r["in_cohort"], r["in_wallet_cohort"]) for r in rows} == {(None, True, False)}


def test_owner_counts_only_with_both_chains_of_a_family(spark):
    candidates = spark.createDataFrame(
        [("E", "ethereum", "0xa1", 10.0), ("S", "solana", "aB", 7.0), ("E", "ethereum", "0xa2", 1.0)], HOLDERS)
    owners = spark.createDataFrame(
        [("0xA1", "ethereum", 1), ("0xa1", "ethereum", 1), ("aB", "solana", 1), ("0xa2", "ethereum", 2), ("AB", "solana", 2),
         ("0xa1", "ethereum", 3)], "address_key string, blockchain string, owner_id long")
    families = spark.createDataFrame([("E", "f"), ("S", "f")], "token_symbol string, family string")
    rows = cross_chain_overlap(candidates, owners, families).collect()
    assert {(r["owner_id"], r["address_key"], r["owner_net_flow_usd"]) for r in rows} == {(1, "0xa1", 17.0), (1, "aB", 17.0)}
    assert len(rows) == 2
    assert not cross_chain_overlap(candidates, owners, families.filter("token_symbol = 'E'")).collect()
