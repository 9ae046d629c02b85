"""Exact nearest-rank percentiles against a brute-force computation."""

import math
import random

import pytest

from wallet_flows.functions.percentiles import approx_percentiles, exact_percentiles, nearest_rank


def brute(values, p):
    ordered = sorted(values)
    return ordered[nearest_rank(p, len(ordered)) - 1]


def make_rows(seed):
    rng = random.Random(seed)
    rows = []
    # A heavy group, ties, a single-value group, negatives, a NULL, and one huge value.
    for i in range(3000):
        rows.append(("big", float(rng.randint(-50, 400))))
    for i in range(200):
        rows.append(("ties", 7.0 if i % 3 else 3.0))
    # A group that is nearly all ties.
    rows += [("tied", 5.0)] * 4000 + [("tied", float(i)) for i in range(10)]
    rows.append(("one", 42.0))
    for i in range(97):
        rows.append(("mixed", rng.uniform(-1e6, 1e6)))
    rows.append(("mixed", 1e24))
    rows.append(("mixed", None))
    return rows


@pytest.fixture
def many_ranges(spark, request):
    """Sorts into this many ranges, so that groups span several or share one."""
    settings = {
        "spark.sql.shuffle.partitions": str(request.param),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield request.param
    for name, value in before.items():
        spark.conf.set(name, value)


@pytest.mark.parametrize("many_ranges", [1, 5, 64], indirect=True)
def test_exact_matches_brute_force(spark, many_ranges):
    rows = make_rows(many_ranges)
    df = spark.createDataFrame(rows, "g string, x double")
    out = exact_percentiles(df, ["g"], "x", {"p50": 0.5, "p80": 0.8})
    got = {r["g"]: r for r in out.collect()}
    groups = {}
    for g, x in rows:
        if x is not None:
            groups.setdefault(g, []).append(x)
    assert set(got) == set(groups)
    for g, vals in groups.items():
        assert got[g]["n"] == len(vals)
        assert got[g]["p50"] == brute(vals, 0.5)
        assert got[g]["p80"] == brute(vals, 0.8)


def test_nearest_rank_is_exact():
    assert nearest_rank(0.8, 5) == 4
    assert nearest_rank(0.8, 35) == 28
    assert nearest_rank(0.5, 1) == 1
    assert all(nearest_rank(0.8, n) == math.ceil(4 * n / 5) for n in range(1, 5000))


def test_approx_within_rank_error(spark):
    rows = make_rows(7)
    df = spark.createDataFrame(rows, "g string, x double")
    out = {r["g"]: r for r in approx_percentiles(df, ["g"], "x", {"p80": 0.8}).collect()}
    for g in {"big", "ties", "mixed", "one"}:
        vals = sorted(x for gg, x in rows if gg == g and x is not None)
        n = len(vals)
        v = out[g]["p80"]
        ranks = [i + 1 for i, x in enumerate(vals) if x == v]
        target = nearest_rank(0.8, n)
        assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1


def test_approx_daily_thresholds_within_stated_rank_error(spark, data_root):
    import os

    from wallet_flows.plans import jobs

    folder = os.path.join(data_root, "sf0.01")
    eligible = jobs.eligible_daily(spark, folder).collect()
    approx = jobs.approx_daily_thresholds(spark, folder).collect()
    exact = {(r["token_symbol"], r["d"]): r for r in jobs.daily_thresholds(spark, folder).collect()}
    groups = {}
    for r in eligible:
        groups.setdefault((r["token_symbol"], r["d"]), []).append(r["net_flow_usd_to_date"])
    assert {(r["token_symbol"], r["d"]) for r in approx} == set(groups)
    for r in approx:
        key = (r["token_symbol"], r["d"])
        vals = sorted(groups[key])
        n = len(vals)
        assert r["eligible_address_count"] == n == exact[key]["eligible_address_count"]
        ranks = [i + 1 for i, v in enumerate(vals) if v == r["p80_net_flow_usd_to_date"]]
        assert ranks and min(abs(k - nearest_rank(0.8, n)) for k in ranks) <= 0.01 * n + 1
