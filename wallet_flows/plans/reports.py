"""The four reports, composed from the operators.

Each report derives everything from one daily ledger. Intermediates that are
read by several passes (the eligible rows that feed both a percentile and the
candidate join, the valued candidates that feed several aggregates) are
written to the checkpoint folder once instead of being recomputed from the
transfer scan.

Every report is keyed by token: thresholds, candidates and limits apply per
token, so a token's rows never depend on the other tokens in the spec list.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wallet_flows.functions.columns import safe_div
from wallet_flows.operators.cohorts import (
    candidate_daily_rollup,
    cohort_daily_flows,
    cohort_candidates,
    cohort_threshold,
    daily_candidates,
    daily_thresholds,
    eligible_above_floor,
    eligible_daily,
    eligible_holders,
    tier_thresholds,
)
from wallet_flows.operators.distribution import (
    PNL_SNAPSHOT_COLUMNS,
    bucket_distribution,
    bucket_stats,
    cohort_totals,
)
from wallet_flows.operators.flows import cross_chain_flows, evm_signed_flows, exclude_zero_address, solana_signed_flows
from wallet_flows.operators.ledger import (
    T_KEYS,
    address_positions,
    daily_ledger,
    daily_net_flow,
    snapshot_positions,
    token_last_day,
)
from wallet_flows.operators.prices import REPORT_PRICE_SYMBOLS, attach_daily_price, daily_prices, latest_price
from wallet_flows.operators.running import (
    running_cost_basis,
    running_net_flow,
    threshold_moving_average,
    with_lookback_totals,
)
from wallet_flows.operators.valuation import (
    PNL_BUCKET_COLUMNS,
    UNREALIZED_PNL_COLUMNS,
    pnl_buckets,
    top_n_per_token,
    unrealized_pnl,
)
from wallet_flows.sources.scans import evm_transfer_scan, price_scan, solana_transfer_scan
from wallet_flows.sources.schemas import LEGS
from wallet_flows.specs import ETHEREUM, SOLANA, PnlBand, TokenSpec, spec_param
from wallet_flows.storage import materialize
from wallet_flows.functions.local import local_frame

CANDIDATE_POOL_COLUMNS = [
    "token_symbol",
    "chain_name",
    "d",
    "p80_net_flow_usd_to_date",
    "eligible_address_count",
    "fet_price_usd",
    "rndr_price_usd",
    "token_price_usd",
    "candidate_count_daily",
    "candidate_net_flow_token_sum_daily",
    "candidate_net_flow_usd_sum_daily",
    "candidate_avg_net_flow_usd_daily",
    "p80_net_flow_usd_to_date_ma7",
]

CANDIDATE_POOL_SCHEMA = T.StructType(
    [
        T.StructField(c, T.StringType() if c in ("token_symbol", "chain_name") else
                      T.DateType() if c == "d" else
                      T.LongType() if c in ("eligible_address_count", "candidate_count_daily") else T.DoubleType())
        for c in CANDIDATE_POOL_COLUMNS
    ]
)

AUDIT_COLUMNS = [
    "token_symbol",
    "chain_name",
    "d",
    "address_key",
    "first_active_day",
    "last_active_day",
    "active_days",
    "net_flow_tier",
    "buy_token_day",
    "buy_usd_day",
    "sell_token_day",
    "sell_usd_day",
    "net_token_day",
    "net_usd_day",
    "position_token_eod",
    "cumulative_net_flow_usd_eod",
    "cumulative_buy_token",
    "cumulative_buy_usd",
    "running_buy_price_usd",
    "fet_candidate_count_kpi",
    "address_net_position_token_lookback",
    "address_net_flow_usd_lookback",
    "address_avg_buy_price_usd_lookback",
]


def signed_legs(
    evm: DataFrame | None,
    solana: DataFrame | None,
    specs: list[TokenSpec],
    as_of: datetime | None,
    *,
    with_lookback: bool = True,
    dedupe: bool = True,
) -> DataFrame:
    """Signed legs of every spec's transfers, Ethereum and Solana together."""
    parts = []
    opts = dict(with_lookback=with_lookback, dedupe=dedupe)
    if evm is not None and any(s.chain_name == ETHEREUM for s in specs):
        parts.append(evm_signed_flows(evm_transfer_scan(evm, specs, as_of, **opts)))
    if solana is not None and any(s.chain_name == SOLANA for s in specs):
        parts.append(solana_signed_flows(solana_transfer_scan(solana, specs, as_of, **opts)))
    if not parts:
        base = evm if evm is not None else solana
        return local_frame(base.sparkSession, [], LEGS)
    return cross_chain_flows(*parts)


def ledger_of(evm, solana, specs, as_of, *, exclude_zero=True, shared=None) -> DataFrame:
    """The daily ledger of the specs' windows at as_of, from the transfers or from a shared day ledger."""
    if shared is not None:
        return shared.ledger_for(specs, as_of, exclude_zero=exclude_zero)
    return daily_ledger(signed_legs(evm, solana, specs, as_of), exclude_zero=exclude_zero)


# Candidate pool --------------------------------------------------------------------------------------------------


def pool_eligible(evm, solana, specs, as_of, *, shared=None) -> DataFrame:
    """Eligible address-days, written once: both the thresholds and the candidates read them."""
    state = running_net_flow(daily_net_flow(ledger_of(evm, solana, specs, as_of, shared=shared)))
    return materialize(eligible_daily(state, specs))


def candidate_pool_report(
    evm: DataFrame | None,
    solana: DataFrame | None,
    prices: DataFrame,
    specs: list[TokenSpec],
    as_of: datetime,
    *,
    approx: bool = False,
    shared=None,
) -> DataFrame:
    """Per token and day with an eligible address: the pool's p80, size, flows, prices and 7-row moving p80."""
    eligible = pool_eligible(evm, solana, specs, as_of, shared=shared)
    thresholds = daily_thresholds(eligible, approx=approx)
    candidates = daily_candidates(eligible, thresholds, specs)
    rollup = candidate_daily_rollup(thresholds, candidates)
    quotes = price_scan(prices, specs, as_of, extra_symbols=tuple(REPORT_PRICE_SYMBOLS.values()))
    with_prices = attach_daily_price(rollup, daily_prices(quotes), specs)
    return (
        threshold_moving_average(with_prices)
        .select(*CANDIDATE_POOL_COLUMNS)
        .orderBy(F.col("d").desc(), F.col("token_symbol"))
    )


# Cost basis ------------------------------------------------------------------------------------------------------


def cohort(evm, solana, specs, as_of, *, snapshot: bool = False, approx: bool = False, shared=None):
    """Eligible holders (written once) and the token thresholds over them."""
    if snapshot:
        positions = snapshot_positions(ledger_of(evm, solana, specs, as_of, exclude_zero=False, shared=shared))
    else:
        positions = address_positions(ledger_of(evm, solana, specs, as_of, shared=shared))
    eligible = materialize(eligible_holders(positions, specs))
    return eligible, cohort_threshold(eligible, approx=approx)


def valued_cohort(
    evm, solana, prices, specs, as_of, *, snapshot: bool = False, approx: bool = False, shared=None
) -> DataFrame:
    eligible, threshold = cohort(evm, solana, specs, as_of, snapshot=snapshot, approx=approx, shared=shared)
    return unrealized_pnl(cohort_candidates(eligible, threshold, specs), latest_price(prices, specs, as_of))


def cost_basis_report(
    evm: DataFrame | None,
    solana: DataFrame | None,
    prices: DataFrame,
    specs: list[TokenSpec],
    as_of: datetime,
    *,
    n: int = 300,
) -> DataFrame:
    """Per token, the n accumulators with the largest estimated cost, with value and unrealized PnL."""
    pnl = valued_cohort(evm, solana, prices, specs, as_of)
    return (
        top_n_per_token(pnl, n)
        .select(*UNREALIZED_PNL_COLUMNS)
        .orderBy("token_symbol", F.col("position_cost_usd_est").desc_nulls_last(), "address_key")
    )


# Audit -----------------------------------------------------------------------------------------------------------


def audit_rows(evm, solana, specs, as_of) -> DataFrame:
    """Running rows of every address above the floor, with its whole-window totals (written once)."""
    running = with_lookback_totals(running_cost_basis(ledger_of(evm, solana, specs, as_of)))
    rules = (
        (F.col("active_days") >= spec_param(specs, "min_active_days"))
        & (F.col("net_position_token") > 0)
        & (F.col("buy_token_sum") > 0)
        & (F.col("net_flow_usd") >= spec_param(specs, "min_net_flow_usd"))
    )
    return materialize(running.filter(rules))


def cost_basis_audit_report(
    evm: DataFrame | None,
    solana: DataFrame | None,
    specs: list[TokenSpec],
    as_of: datetime,
) -> DataFrame:
    """Day-by-day position and running buy price of every address above the floor, with tier and totals."""
    rows = audit_rows(evm, solana, specs, as_of)
    per_address = rows.filter(F.col("d") == F.col("last_active_day"))
    tiers = tier_thresholds(per_address)
    x = F.col("net_flow_usd")
    tier = (
        F.when(x >= F.col("p80_net_flow_usd"), F.lit("p80_plus"))
        .when(x >= F.col("p50_net_flow_usd"), F.lit("p50_to_p80"))
        .otherwise(F.lit("below_p50"))
    )
    # tiers: one row per token.
    out = rows.join(F.broadcast(tiers), T_KEYS).select(
        *rows.columns,
        tier.alias("net_flow_tier"),
        F.col("eligible_count").alias("fet_candidate_count_kpi"),
        F.col("net_position_token").alias("address_net_position_token_lookback"),
        F.col("net_flow_usd").alias("address_net_flow_usd_lookback"),
        safe_div(F.col("buy_usd_sum"), F.col("buy_token_sum")).alias("address_avg_buy_price_usd_lookback"),
    )
    return out.select(*AUDIT_COLUMNS).orderBy(
        "token_symbol", F.col("address_net_flow_usd_lookback").desc(), "address_key", "d"
    )


# PnL snapshot ----------------------------------------------------------------------------------------------------


def bucketed_cohort(evm, solana, prices, specs, bands, as_of, *, approx: bool = False, shared=None) -> DataFrame:
    """Valued candidates with snapshot dates and their PnL band (written once)."""
    pnl = valued_cohort(evm, solana, prices, specs, as_of, snapshot=True, approx=approx, shared=shared)
    return materialize(pnl_buckets(pnl, bands).select(*PNL_BUCKET_COLUMNS))


def pnl_snapshot_report(
    evm: DataFrame | None,
    solana: DataFrame | None,
    prices: DataFrame,
    specs: list[TokenSpec],
    bands: list[PnlBand],
    as_of: datetime,
    *,
    approx: bool = False,
    shared=None,
) -> DataFrame:
    """Per token, every PnL band with counts, shares, mean and median PnL %, sums and cohort totals."""
    bucketed = bucketed_cohort(evm, solana, prices, specs, bands, as_of, approx=approx, shared=shared)
    stats = bucket_stats(bucketed, approx=approx)
    totals = cohort_totals(bucketed)
    return (
        bucket_distribution(stats, totals, specs, bands)
        .select(*PNL_SNAPSHOT_COLUMNS)
        .orderBy("token_symbol", "bucket_order")
    )


# KPI overview ----------------------------------------------------------------------------------------------------

KPI_OVERVIEW_COLUMNS = [
    "token_symbol",
    "chain_name",
    "as_of_date",
    "token_price_usd",
    "eligible_holder_count",
    "p80_net_flow_usd",
    "candidate_count",
    "above_floor_count",
    "total_position_cost_usd",
    "total_position_value_usd",
    "total_unrealized_pnl_usd",
    "unrealized_pnl_pct_100",
    "win_rate_pct_100",
    "avg_hold_days",
    "pool_last_day",
    "pool_eligible_count",
    "pool_candidate_count",
    "pool_p80_net_flow_usd_to_date",
]


def token_kpi_overview(
    evm: DataFrame | None,
    solana: DataFrame | None,
    prices: DataFrame,
    specs: list[TokenSpec],
    as_of: datetime,
    *,
    shared=None,
) -> DataFrame:
    """One row per token with the dashboard's headline numbers.

    The cohort figures are those of the PnL snapshot (the same candidates,
    valued at the latest price, dated at the token's last day with any leg);
    ``above_floor_count`` is the size of the audit population; the pool
    figures are those of the candidate pool on the token's last pool day.
    The day ledger is written once and feeds all three; every per-token
    frame joined at the end holds one row per spec.
    """
    spark = prices.sparkSession
    with_zero = materialize(ledger_of(evm, solana, specs, as_of, exclude_zero=False, shared=shared))
    ledger = exclude_zero_address(with_zero)

    # Snapshot positions and activity share active days and sums, so both
    # populations are filters of one written frame.
    positions = materialize(snapshot_positions(with_zero))
    holders = eligible_holders(positions, specs)
    threshold = cohort_threshold(holders)
    quote = latest_price(prices, specs, as_of)
    valued = unrealized_pnl(cohort_candidates(holders, threshold, specs), quote)
    cohort_kpis = valued.groupBy(*T_KEYS).agg(
        F.count(F.lit(1)).alias("candidate_count"),
        F.sum("position_cost_usd_est").alias("_cost"),
        F.sum("position_value_usd").alias("_value"),
        F.sum("unrealized_pnl_usd").alias("_pnl"),
        F.count_if(F.col("unrealized_pnl_pct_100") >= 0).alias("_wins"),
        F.avg("hold_days_est").alias("avg_hold_days"),
    )
    above_floor = eligible_above_floor(positions, specs).groupBy(*T_KEYS).agg(
        F.count(F.lit(1)).alias("above_floor_count")
    )

    eligible = materialize(eligible_daily(running_net_flow(daily_net_flow(ledger)), specs))
    thresholds = daily_thresholds(eligible)
    pool = candidate_daily_rollup(thresholds, daily_candidates(eligible, thresholds, specs))
    last_pool = pool.groupBy(*T_KEYS).agg(
        F.max_by(
            F.struct(
                F.col("d").alias("pool_last_day"),
                F.col("eligible_address_count").alias("pool_eligible_count"),
                F.col("candidate_count_daily").alias("pool_candidate_count"),
                F.col("p80_net_flow_usd_to_date").alias("pool_p80_net_flow_usd_to_date"),
            ),
            "d",
        ).alias("_pool")
    )

    tokens = local_frame(spark, [(s.token_symbol, s.chain_name) for s in specs], "token_symbol string, chain_name string")
    price = quote.select("token_symbol", "token_price_usd")
    out = tokens
    # Each side holds at most one row per token.
    for side in (token_last_day(with_zero), threshold, cohort_kpis, above_floor, last_pool):
        out = out.join(F.broadcast(side), T_KEYS, "left")
    out = out.join(F.broadcast(price), "token_symbol", "left")

    zero_long = F.lit(0).cast("long")
    count = F.coalesce(F.col("candidate_count"), zero_long)
    none_yet = count == 0

    def total(c):
        return F.when(none_yet, F.lit(0.0)).otherwise(F.col(c))

    return out.select(
        *T_KEYS,
        F.col("token_as_of_date").alias("as_of_date"),
        "token_price_usd",
        F.coalesce(F.col("eligible_holder_count"), zero_long).alias("eligible_holder_count"),
        "p80_net_flow_usd",
        count.alias("candidate_count"),
        F.coalesce(F.col("above_floor_count"), zero_long).alias("above_floor_count"),
        total("_cost").alias("total_position_cost_usd"),
        total("_value").alias("total_position_value_usd"),
        total("_pnl").alias("total_unrealized_pnl_usd"),
        safe_div(F.lit(100.0) * total("_pnl"), total("_cost")).alias("unrealized_pnl_pct_100"),
        F.when(~none_yet, F.expr("(100 * _wins) div candidate_count")).cast("long").alias("win_rate_pct_100"),
        "avg_hold_days",
        "_pool.pool_last_day",
        "_pool.pool_eligible_count",
        "_pool.pool_candidate_count",
        "_pool.pool_p80_net_flow_usd_to_date",
    ).orderBy("token_symbol")


# Cohort flow trend -----------------------------------------------------------------------------------------------


def cohort_flow_trend(evm, solana, specs, as_of, *, shared=None) -> DataFrame:
    """Per token and day, the cost-basis cohort's flows and its running position over the window.

    The day ledger is written once: it feeds both the positions that select
    the cohort and the daily sums of the cohort's members.
    """
    the_ledger = materialize(ledger_of(evm, solana, specs, as_of, shared=shared))
    eligible = materialize(eligible_holders(address_positions(the_ledger), specs))
    candidates = cohort_candidates(eligible, cohort_threshold(eligible), specs)
    return cohort_daily_flows(the_ledger, candidates).orderBy("token_symbol", "d")


__all__ = [
    "AUDIT_COLUMNS",
    "CANDIDATE_POOL_COLUMNS",
    "bucketed_cohort",
    "candidate_pool_report",
    "cohort",
    "cohort_flow_trend",
    "cost_basis_audit_report",
    "cost_basis_report",
    "ledger_of",
    "pnl_snapshot_report",
    "pool_eligible",
    "signed_legs",
    "token_kpi_overview",
    "valued_cohort",
]
