"""Checks that gate the reports: delivery quality and ledger laws.

Both are aggregates whose output is tiny (one row per source and day, or per
token), computed with the same shuffles as the data they check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wallet_flows.functions.columns import relative_mismatch
from wallet_flows.operators.flows import leg_pair
from wallet_flows.operators.ledger import A_KEYS


class LedgerMismatchError(RuntimeError):
    """A ledger law is broken; the reports built on this ledger must not be published."""


def delivery_quality(raw: DataFrame, key_cols: list[str], source: str) -> DataFrame:
    """Per block day: deliveries, distinct events, exact repeats, corrected events, late and unpriced rows.

    Identical rows are counted first, with a map-side partial aggregate, so
    even an event delivered millions of times reaches the shuffle as one row
    per task; the distinct rows are then grouped by event key and by day.
    """
    late = F.col("ingested_at") > F.col("block_time") + F.expr("INTERVAL 1 HOUR")
    no_usd = F.col("amount_usd").isNull()
    copies = F.col("_copies")
    by_row = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_copies"))
    by_key = by_row.groupBy(*key_cols, "block_date").agg(
        F.count(F.lit(1)).alias("_versions"),
        F.sum(copies).alias("_rows"),
        F.sum(copies - 1).alias("_repeats"),
        F.sum(F.when(late, copies).otherwise(0)).alias("_late"),
        F.sum(F.when(no_usd, copies).otherwise(0)).alias("_no_usd"),
    )
    return by_key.groupBy("block_date").agg(
        F.sum("_rows").cast("long").alias("delivered_rows"),
        F.count(F.lit(1)).alias("distinct_events"),
        F.sum("_repeats").cast("long").alias("repeated_rows"),
        F.count_if(F.col("_versions") > 1).alias("corrected_events"),
        F.sum("_late").cast("long").alias("late_rows"),
        F.sum("_no_usd").cast("long").alias("null_usd_rows"),
    ).select(F.lit(source).alias("source"), "*")


def unbalanced_legs(transfers: DataFrame, legs: Column) -> DataFrame:
    """Per token: transfers with both endpoints and an amount whose two legs do not cancel."""
    receiver, sender = F.get(legs, F.lit(0)), F.get(legs, F.lit(1))
    has_both = receiver["address_key"].isNotNull() & sender["address_key"].isNotNull() & F.col("amount").isNotNull()
    cancels = F.coalesce(receiver["flow_token"] + sender["flow_token"] == 0, F.lit(False))
    return transfers.filter(has_both).groupBy("token_symbol").agg(F.count_if(~cancels).alias("unbalanced_transfers"))


def unbalanced_transfers(scan: DataFrame, sender: str, receiver: str) -> DataFrame:
    """unbalanced_legs of the legs that the ledger is built from."""
    return unbalanced_legs(scan, leg_pair(F.col(receiver), F.col(sender)))


def ledger_law_counts(ledger: DataFrame) -> DataFrame:
    """Per token: ledger rows, and rows where buy - sell differs from net beyond rounding."""
    buy, sell, net = F.col("buy_token_day"), F.col("sell_token_day"), F.col("net_token_day")
    broken = net.isNotNull() & relative_mismatch(buy - sell, net, buy + sell)
    return ledger.groupBy("token_symbol").agg(
        F.count(F.lit(1)).alias("ledger_rows"), F.count_if(broken).alias("ledger_rows_buy_sell_mismatch")
    )


def running_total_mismatches(running: DataFrame, activity: DataFrame) -> DataFrame:
    """Per token: addresses whose last running row differs from their whole-window totals."""
    last = running.join(
        activity.select(*A_KEYS, "last_active_day", "net_position_token", "net_flow_usd", "buy_token_sum",
                        "buy_usd_sum"),
        A_KEYS,
    ).filter(F.col("d") == F.col("last_active_day"))

    def differs(a, b, bought):
        a, b = F.col(a), F.col(b)
        # Bought and sold in all: the net is bought - sold.
        volume = 2 * F.coalesce(F.col(bought), F.lit(0.0)) + F.abs(b)
        return (a.isNull() != b.isNull()) | F.coalesce(relative_mismatch(a, b, volume), F.lit(False))

    bad = (
        differs("position_token_eod", "net_position_token", "buy_token_sum")
        | differs("cumulative_net_flow_usd_eod", "net_flow_usd", "buy_usd_sum")
        | differs("cumulative_buy_token", "buy_token_sum", "buy_token_sum")
        | differs("cumulative_buy_usd", "buy_usd_sum", "buy_usd_sum")
    )
    return last.groupBy("token_symbol").agg(F.count_if(bad).alias("running_total_mismatch"))


RECONCILIATION_COUNTS = ["ledger_rows", "unbalanced_transfers", "ledger_rows_buy_sell_mismatch",
                         "running_total_mismatch"]


def ledger_reconciliation(tokens: DataFrame, *per_token_counts: DataFrame) -> DataFrame:
    """One row per token with every count, 0 where a token has no rows."""
    out = tokens.select("token_symbol")
    for counts in per_token_counts:
        out = out.join(counts, "token_symbol", "left")
    return out.select(
        "token_symbol", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in RECONCILIATION_COUNTS]
    )


def require_reconciled(rows: list) -> None:
    broken = [
        r["token_symbol"]
        for r in rows
        if r["unbalanced_transfers"] or r["ledger_rows_buy_sell_mismatch"] or r["running_total_mismatch"]
    ]
    if broken:
        raise LedgerMismatchError(f"ledger laws broken for {broken}: {rows}")
