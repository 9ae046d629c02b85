"""One day ledger shared by many as-of instants.

A history reruns a report for each of many as-of instants whose windows
overlap almost entirely. A ledger row covers one UTC day, so the ledger of a
window is the full-day ledger for the days strictly inside it plus the two
edge days, which the window cuts at an instant. This computes the full-day
ledger of the whole span once (scan, dedup and aggregation done a single
time) and, per instant, only the edge days from the transfers.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wallet_flows.functions.columns import ts_lit
from wallet_flows.operators.flows import exclude_zero_address
from wallet_flows.operators.ledger import daily_ledger
from wallet_flows.plans.reports import signed_legs
from wallet_flows.specs import TokenSpec, to_utc
from wallet_flows.storage import materialize


def _on_days(df: DataFrame | None, days: list[date]) -> DataFrame | None:
    """Transfers whose block_time falls on one of the given UTC days."""
    if df is None:
        return None
    bt = F.col("block_time")
    conds = []
    for d in days:
        start = datetime(d.year, d.month, d.day, tzinfo=timezone.utc)
        conds.append(
            (F.col("block_date") >= F.lit(d - timedelta(days=1)))
            & (F.col("block_date") <= F.lit(d + timedelta(days=1)))
            & (bt >= ts_lit(start))
            & (bt < ts_lit(start + timedelta(days=1)))
        )
    return df.filter(reduce(lambda a, b: a | b, conds))


class SharedLedger:
    """The full-day ledger (zero address included) of every day from first_day to last_day."""

    def __init__(self, evm, solana, specs: list[TokenSpec], first_day: date, last_day: date):
        self.evm, self.solana, self.specs = evm, solana, specs
        days = [first_day + timedelta(days=i) for i in range((last_day - first_day).days + 1)]
        span_start = datetime(first_day.year, first_day.month, first_day.day, tzinfo=timezone.utc)
        span_end = span_start + timedelta(days=len(days))
        bt = F.col("block_time")

        def span(df):
            if df is None:
                return None
            return df.filter(
                (F.col("block_date") >= F.lit(first_day - timedelta(days=1)))
                & (F.col("block_date") <= F.lit(last_day + timedelta(days=1)))
                & (bt >= ts_lit(span_start))
                & (bt < ts_lit(span_end))
            )

        legs = signed_legs(span(evm), span(solana), specs, None, with_lookback=False)
        self.full = materialize(daily_ledger(legs, exclude_zero=False))

    @classmethod
    def for_instants(cls, evm, solana, specs: list[TokenSpec], instants: list[datetime]) -> "SharedLedger":
        first = min(s.cutoff(t) for s in specs for t in instants).date()
        last = max(to_utc(t) for t in instants).date()
        return cls(evm, solana, specs, first, last)

    def ledger_for(self, specs: list[TokenSpec], as_of: datetime, *, exclude_zero: bool = True) -> DataFrame:
        as_of = to_utc(as_of)
        token, d = F.col("token_symbol"), F.col("d")
        inner = reduce(
            lambda a, b: a | b,
            [(token == s.token_symbol) & (d > F.lit(s.cutoff(as_of).date())) & (d < F.lit(as_of.date()))
             for s in specs],
        )
        edge_days = {s.token_symbol: sorted({s.cutoff(as_of).date(), as_of.date()}) for s in specs}
        all_edges = sorted({x for v in edge_days.values() for x in v})
        edges_ledger = daily_ledger(
            signed_legs(_on_days(self.evm, all_edges), _on_days(self.solana, all_edges), specs, as_of),
            exclude_zero=False,
        )
        own_edges = reduce(
            lambda a, b: a | b, [(token == t) & d.isin(days) for t, days in edge_days.items()]
        )
        ledger = self.full.filter(inner).unionByName(edges_ledger.filter(own_edges))
        return exclude_zero_address(ledger) if exclude_zero else ledger
