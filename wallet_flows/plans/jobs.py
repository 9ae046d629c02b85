"""Runnable jobs: one function per query, taking a session and a folder of input tables.

Every job reads ``<tables_dir>/<table>.parquet`` for the tables it needs and
returns a DataFrame. Parameters default to the standard dashboard run: the
as-of instant below, FET and RNDR_SOL for the candidate pool, FET for the
cost-basis, audit and PnL reports, and every row of ``token_specs``
for the operator-level jobs. Pass other values to report any other instant or
token set.
"""

from __future__ import annotations

from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wallet_flows.functions.columns import ts_lit
from wallet_flows.operators import cohorts, flows, ledger, owners, prices, quality, running, valuation
from wallet_flows.plans import backfill, reports
from wallet_flows.plans.history import run_history
from wallet_flows.plans.shared_ledger import SharedLedger
from wallet_flows.sources import ingest, scans
from wallet_flows.sources.schemas import EVM_EVENT_KEY, SCHEMAS, SOLANA_EVENT_KEY
from wallet_flows.sources.tables import read_table, table_path
from wallet_flows.specs import ETHEREUM, SOLANA, load_pnl_bands, load_token_specs, spec_validation, to_utc
from wallet_flows.storage import files_signature, fingerprint, job_dir, path_exists
from wallet_flows.functions.local import local_frame

# The as-of instant of the standard run; every job takes as_of to report another one.
DEFAULT_AS_OF = datetime(2024, 2, 25, 12, 0, 0, tzinfo=timezone.utc)
# Tokens of the candidate pool dashboard, and of the single-token cost-basis reports.
POOL_TOKENS = ("FET", "RNDR_SOL")
COST_BASIS_TOKENS = ("FET",)


def _specs(spark, tables_dir, tokens):
    return load_token_specs(read_table(spark, tables_dir, "token_specs"), tokens)


def _transfers(spark, tables_dir, specs, clean_dir=None):
    """Both chains' transfers; a chain that no spec tracks is empty, and its table is not opened.

    clean_dir holds the outputs of the ingest jobs, ``evm_transfers`` and ``solana_transfers``: they have one
    row per event, and so are read without the delivery time by which repeats would be collapsed.
    """

    def read(name, chain):
        if all(s.chain_name != chain for s in specs):
            return local_frame(spark, [], SCHEMAS[name])
        if clean_dir:
            return ingest.read_day_table(spark, f"{clean_dir}/{name}/table", SCHEMAS[name]).drop("ingested_at")
        return read_table(spark, tables_dir, name)

    return read("evm_transfers", ETHEREUM), read("solana_transfers", SOLANA)


def _ledger(spark, tables_dir, as_of, tokens, exclude_zero=True, clean_dir=None):
    specs = _specs(spark, tables_dir, tokens)
    evm, sol = _transfers(spark, tables_dir, specs, clean_dir)
    return reports.ledger_of(evm, sol, specs, to_utc(as_of), exclude_zero=exclude_zero), specs


# Sources ---------------------------------------------------------------------------------------------------------


def token_spec_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each parameter row with is_valid and the contract bytes it spells."""
    return spec_validation(read_table(spark, tables_dir, "token_specs"))


def evm_transfer_scan(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, tokens=None) -> DataFrame:
    specs = _specs(spark, tables_dir, tokens)
    return scans.evm_transfer_scan(read_table(spark, tables_dir, "evm_transfers"), specs, to_utc(as_of))


def solana_transfer_scan(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, tokens=None) -> DataFrame:
    specs = _specs(spark, tables_dir, tokens)
    return scans.solana_transfer_scan(read_table(spark, tables_dir, "solana_transfers"), specs, to_utc(as_of))


def price_scan(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, tokens=None) -> DataFrame:
    specs = _specs(spark, tables_dir, tokens)
    return scans.price_scan(read_table(spark, tables_dir, "prices"), specs, to_utc(as_of)).select(
        "minute", "blockchain", "contract_address", "symbol", "decimals", "price", "d"
    )


# Flows and ledger ------------------------------------------------------------------------------------------------


def evm_signed_flows(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, tokens=None) -> DataFrame:
    return flows.evm_signed_flows(evm_transfer_scan(spark, tables_dir, as_of, tokens)).select(*flows.LEG_COLUMNS)


def solana_signed_flows(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, tokens=None) -> DataFrame:
    return flows.solana_signed_flows(solana_transfer_scan(spark, tables_dir, as_of, tokens)).select(
        *flows.LEG_COLUMNS
    )


def daily_ledger(
    spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, tokens=None, clean_dir: str | None = None
) -> DataFrame:
    return _ledger(spark, tables_dir, as_of, tokens, clean_dir=clean_dir)[0]


def daily_net_flow(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, tokens=None) -> DataFrame:
    return ledger.daily_net_flow(daily_ledger(spark, tables_dir, as_of, tokens))


def address_positions(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, tokens=None) -> DataFrame:
    return ledger.address_positions(daily_ledger(spark, tables_dir, as_of, tokens))


def address_activity(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, tokens=None) -> DataFrame:
    return ledger.address_activity(daily_ledger(spark, tables_dir, as_of, tokens))


def snapshot_positions(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, tokens=None) -> DataFrame:
    with_zero, _ = _ledger(spark, tables_dir, as_of, tokens, exclude_zero=False)
    return ledger.snapshot_positions(with_zero)


def token_daily_flow_summary(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, tokens=None) -> DataFrame:
    return ledger.token_daily_flow_summary(daily_ledger(spark, tables_dir, as_of, tokens))


# Running state and the daily pool --------------------------------------------------------------------------------


def running_net_flow(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, tokens=None) -> DataFrame:
    return running.running_net_flow(daily_net_flow(spark, tables_dir, as_of, tokens))


def running_cost_basis(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, tokens=None) -> DataFrame:
    return running.running_cost_basis(daily_ledger(spark, tables_dir, as_of, tokens))


def _pool_eligible(spark, tables_dir, as_of, tokens):
    specs = _specs(spark, tables_dir, tokens)
    evm, sol = _transfers(spark, tables_dir, specs)
    return reports.pool_eligible(evm, sol, specs, to_utc(as_of)), specs


def eligible_daily(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, tokens=None) -> DataFrame:
    return _pool_eligible(spark, tables_dir, as_of, tokens)[0].select(*cohorts.ELIGIBLE_DAILY_COLUMNS)


def daily_thresholds(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, tokens=None) -> DataFrame:
    return cohorts.daily_thresholds(_pool_eligible(spark, tables_dir, as_of, tokens)[0])


def approx_daily_thresholds(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, tokens=None) -> DataFrame:
    return cohorts.daily_thresholds(_pool_eligible(spark, tables_dir, as_of, tokens)[0], approx=True)


def daily_candidates(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, tokens=None) -> DataFrame:
    eligible, specs = _pool_eligible(spark, tables_dir, as_of, tokens)
    return cohorts.daily_candidates(eligible, cohorts.daily_thresholds(eligible), specs)


def cohort_turnover(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, tokens=None) -> DataFrame:
    """Per token and pool day: candidates entering, staying in and leaving the daily pool."""
    eligible, specs = _pool_eligible(spark, tables_dir, as_of, tokens)
    thresholds = cohorts.daily_thresholds(eligible)
    candidates = cohorts.daily_candidates(eligible, thresholds, specs)
    return cohorts.cohort_turnover(thresholds, candidates)


def candidate_tenure(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, tokens=None) -> DataFrame:
    return cohorts.candidate_tenure(daily_candidates(spark, tables_dir, as_of, tokens))


# Prices ----------------------------------------------------------------------------------------------------------


def daily_prices(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, tokens=None) -> DataFrame:
    return prices.daily_prices(price_scan(spark, tables_dir, as_of, tokens)).select(
        "d", "symbol", "avg_price_usd", "quote_count"
    )


def latest_price(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, tokens=None) -> DataFrame:
    specs = _specs(spark, tables_dir, tokens)
    return prices.latest_price(read_table(spark, tables_dir, "prices"), specs, to_utc(as_of))


def price_coverage_check(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, tokens=None) -> DataFrame:
    specs = _specs(spark, tables_dir, tokens)
    return prices.price_coverage_check(read_table(spark, tables_dir, "prices"), specs, to_utc(as_of))


# Cohorts ---------------------------------------------------------------------------------------------------------


def _cohort(spark, tables_dir, as_of, tokens, approx=False):
    specs = _specs(spark, tables_dir, tokens)
    evm, sol = _transfers(spark, tables_dir, specs)
    eligible, threshold = reports.cohort(evm, sol, specs, to_utc(as_of), approx=approx)
    return eligible, threshold, specs


def eligible_holders(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, tokens=None) -> DataFrame:
    specs = _specs(spark, tables_dir, tokens)
    return cohorts.eligible_holders(address_positions(spark, tables_dir, as_of, tokens), specs)


def cohort_threshold(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, tokens=None) -> DataFrame:
    return _cohort(spark, tables_dir, as_of, tokens)[1]


def approx_cohort_threshold(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, tokens=None) -> DataFrame:
    return _cohort(spark, tables_dir, as_of, tokens, approx=True)[1]


def cohort_candidates(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, tokens=None) -> DataFrame:
    eligible, threshold, specs = _cohort(spark, tables_dir, as_of, tokens)
    return cohorts.cohort_candidates(eligible, threshold, specs)


def wallet_only_cohort(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, tokens=None) -> DataFrame:
    """The cohort rebuilt without exchanges, contracts and bridges: which addresses leave, stay and enter."""
    eligible, threshold, specs = _cohort(spark, tables_dir, as_of, tokens)
    return owners.wallet_only_cohort(eligible, threshold, read_table(spark, tables_dir, "address_labels"), specs)


def cross_chain_cohort_overlap(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, tokens=None) -> DataFrame:
    """Owners who accumulate tokens of one family on both chains, with their candidate addresses."""
    return owners.cross_chain_overlap(
        cohort_candidates(spark, tables_dir, as_of, tokens),
        read_table(spark, tables_dir, "address_owners"),
        read_table(spark, tables_dir, "token_families"),
    )


def cohort_flow_trend(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, tokens=None) -> DataFrame:
    """Per token and day, what the accumulator cohort bought, sold and held to date."""
    specs = _specs(spark, tables_dir, tokens)
    evm, sol = _transfers(spark, tables_dir, specs)
    return reports.cohort_flow_trend(evm, sol, specs, to_utc(as_of))


def candidate_counterparties(
    spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, tokens=None, n: int = 5
) -> DataFrame:
    """Per cohort candidate, its n largest inflow counterparties by USD inside the window."""
    from wallet_flows.functions.columns import evm_address_key

    eligible, threshold, specs = _cohort(spark, tables_dir, as_of, tokens)
    candidates = cohorts.cohort_candidates(eligible, threshold, specs)
    evm, sol = _transfers(spark, tables_dir, specs)
    as_of = to_utc(as_of)
    keys = ["token_symbol", "chain_name"]
    evm_in = scans.evm_transfer_scan(evm, specs, as_of).filter(F.col("to").isNotNull()).select(
        *keys, evm_address_key("to").alias("address_key"), evm_address_key("from").alias("counterparty_key"),
        "amount", "amount_usd")
    sol_in = scans.solana_transfer_scan(sol, specs, as_of).filter(F.col("to_owner").isNotNull()).select(
        *keys, F.col("to_owner").alias("address_key"), F.col("from_owner").alias("counterparty_key"),
        "amount", "amount_usd")
    return cohorts.candidate_counterparties(evm_in.unionByName(sol_in), candidates, n)


def unrealized_pnl(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, tokens=None) -> DataFrame:
    specs = _specs(spark, tables_dir, tokens)
    evm, sol = _transfers(spark, tables_dir, specs)
    return reports.valued_cohort(evm, sol, read_table(spark, tables_dir, "prices"), specs, to_utc(as_of))


def top_positions(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, tokens=None, n: int = 5) -> DataFrame:
    return valuation.top_positions(unrealized_pnl(spark, tables_dir, as_of, tokens), n)


def pnl_buckets(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, tokens=None) -> DataFrame:
    specs = _specs(spark, tables_dir, tokens)
    bands = load_pnl_bands(read_table(spark, tables_dir, "pnl_bands"))
    evm, sol = _transfers(spark, tables_dir, specs)
    return reports.bucketed_cohort(evm, sol, read_table(spark, tables_dir, "prices"), specs, bands, to_utc(as_of))


def eligible_above_floor(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, tokens=None) -> DataFrame:
    specs = _specs(spark, tables_dir, tokens)
    return cohorts.eligible_above_floor(address_activity(spark, tables_dir, as_of, tokens), specs)


def tier_thresholds(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, tokens=None) -> DataFrame:
    return cohorts.tier_thresholds(eligible_above_floor(spark, tables_dir, as_of, tokens))


def net_flow_tiers(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, tokens=None) -> DataFrame:
    from wallet_flows.storage import materialize

    eligible = materialize(eligible_above_floor(spark, tables_dir, as_of, tokens))
    return cohorts.net_flow_tiers(eligible, cohorts.tier_thresholds(eligible)).select(
        "token_symbol", "chain_name", "address_key", "net_flow_usd", "net_flow_tier"
    )


# Reports ---------------------------------------------------------------------------------------------------------


def candidate_pool_report(
    spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, tokens=POOL_TOKENS, approx: bool = False,
    clean_dir: str | None = None,
) -> DataFrame:
    """Per token and day, size and flow of the pool of top accumulators, with prices and moving p80."""
    specs = _specs(spark, tables_dir, tokens)
    evm, sol = _transfers(spark, tables_dir, specs, clean_dir)
    return reports.candidate_pool_report(
        evm, sol, read_table(spark, tables_dir, "prices"), specs, to_utc(as_of), approx=approx
    )


def candidate_pool_all_tokens(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return candidate_pool_report(spark, tables_dir, as_of, tokens=None)


def approx_candidate_pool_report(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return candidate_pool_report(spark, tables_dir, as_of, approx=True)


def cost_basis_report(
    spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, tokens=COST_BASIS_TOKENS, n: int = 300,
    clean_dir: str | None = None,
) -> DataFrame:
    """The n accumulators per token with the largest estimated position cost."""
    specs = _specs(spark, tables_dir, tokens)
    evm, sol = _transfers(spark, tables_dir, specs, clean_dir)
    return reports.cost_basis_report(evm, sol, read_table(spark, tables_dir, "prices"), specs, to_utc(as_of), n=n)


def cross_chain_cost_basis_report(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return cost_basis_report(spark, tables_dir, as_of, tokens=None)


def cost_basis_audit_report(
    spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, tokens=COST_BASIS_TOKENS,
    clean_dir: str | None = None,
) -> DataFrame:
    """Day-by-day build-up of position and running buy price of every address above the floor."""
    specs = _specs(spark, tables_dir, tokens)
    evm, sol = _transfers(spark, tables_dir, specs, clean_dir)
    return reports.cost_basis_audit_report(evm, sol, specs, to_utc(as_of))


def cross_chain_audit_report(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return cost_basis_audit_report(spark, tables_dir, as_of, tokens=None)


def pnl_snapshot_report(
    spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, tokens=COST_BASIS_TOKENS, approx: bool = False,
    clean_dir: str | None = None,
) -> DataFrame:
    """Distribution of the cohort over the PnL bands, five rows per token."""
    specs = _specs(spark, tables_dir, tokens)
    bands = load_pnl_bands(read_table(spark, tables_dir, "pnl_bands"))
    evm, sol = _transfers(spark, tables_dir, specs, clean_dir)
    return reports.pnl_snapshot_report(
        evm, sol, read_table(spark, tables_dir, "prices"), specs, bands, to_utc(as_of), approx=approx
    )


def cross_chain_pnl_snapshot_report(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return pnl_snapshot_report(spark, tables_dir, as_of, tokens=None)


def approx_pnl_snapshot_report(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return pnl_snapshot_report(spark, tables_dir, as_of, approx=True)


def token_kpi_overview(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, tokens=None) -> DataFrame:
    """Per token, the headline numbers: cohort size, cost, value, PnL and win rate, and the last pool day."""
    specs = _specs(spark, tables_dir, tokens)
    evm, sol = _transfers(spark, tables_dir, specs)
    return reports.token_kpi_overview(evm, sol, read_table(spark, tables_dir, "prices"), specs, to_utc(as_of))


# Ingest and checks --------------------------------------------------------------------------------------------


def _out(spark, job, tables_dir, out_dir, *params):
    """The job's output folder: given, or named by the input files and the parameters."""
    if out_dir:
        return out_dir
    inputs = [files_signature(spark, table_path(tables_dir, t)) for t in
              ("evm_transfers", "solana_transfers", "prices", "token_specs", "pnl_bands")]
    return job_dir(spark, job, tables_dir, inputs, *params)


def evm_transfer_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean EVM transfer table: one row per event (latest delivery), partitioned by block_date."""
    out = _out(spark, "evm_transfer_ingest", tables_dir, out_dir)
    return ingest.ingest_evm_transfers(spark, table_path(tables_dir, "evm_transfers"), out).table


def solana_transfer_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean Solana transfer table: one row per transfer (latest delivery), partitioned by block_date."""
    out = _out(spark, "solana_transfer_ingest", tables_dir, out_dir)
    return ingest.ingest_solana_transfers(spark, table_path(tables_dir, "solana_transfers"), out).table


def price_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Distinct usable quotes partitioned by day; NULL prices go to a quarantine table."""
    out = _out(spark, "price_ingest", tables_dir, out_dir)
    return ingest.ingest_prices(spark, table_path(tables_dir, "prices"), out).table


def ingest_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per transfer table and block day: deliveries, events, repeats, corrections, late and unpriced rows."""
    evm, sol = read_table(spark, tables_dir, "evm_transfers"), read_table(spark, tables_dir, "solana_transfers")
    return quality.delivery_quality(evm, list(EVM_EVENT_KEY), "evm").unionByName(
        quality.delivery_quality(sol, list(SOLANA_EVENT_KEY), "solana")
    )


def ledger_reconciliation(
    spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, tokens=None, fail_on_mismatch: bool = True
) -> DataFrame:
    """Per token, counts of broken ledger laws; raises when any is above 0."""
    from wallet_flows.storage import materialize

    specs = _specs(spark, tables_dir, tokens)
    evm, sol = _transfers(spark, tables_dir, specs)
    as_of = to_utc(as_of)
    evm_scan = scans.evm_transfer_scan(evm, specs, as_of)
    sol_scan = scans.solana_transfer_scan(sol, specs, as_of)
    the_ledger = materialize(reports.ledger_of(evm, sol, specs, as_of))
    unbalanced = quality.unbalanced_transfers(evm_scan, "from", "to").unionByName(
        quality.unbalanced_transfers(sol_scan, "from_owner", "to_owner")
    )
    mismatches = quality.running_total_mismatches(
        running.running_cost_basis(the_ledger), ledger.address_activity(the_ledger)
    )
    tokens_df = local_frame(spark, [(s.token_symbol,) for s in specs], "token_symbol string")
    out = quality.ledger_reconciliation(tokens_df, quality.ledger_law_counts(the_ledger), unbalanced, mismatches)
    rows = out.collect()
    if fail_on_mismatch:
        quality.require_reconciled(rows)
    return local_frame(spark, rows, out.schema)


# Persistent ledger -----------------------------------------------------------------------------------------------

BACKFILL_AS_OF = datetime(2024, 3, 1, 0, 0, 0, tzinfo=timezone.utc)
UPSERT_FIRST_CUT = datetime(2024, 2, 20, 0, 0, 0, tzinfo=timezone.utc)
UPSERT_SECOND_CUT = datetime(2024, 3, 8, 0, 0, 0, tzinfo=timezone.utc)


def daily_ledger_backfill(
    spark: SparkSession, tables_dir: str, as_of=BACKFILL_AS_OF, tokens=None, out_dir: str | None = None
) -> DataFrame:
    """The ledger of all history up to as_of, written per day and resumable after a stop."""
    specs = _specs(spark, tables_dir, tokens)
    evm, sol = _transfers(spark, tables_dir, specs)
    out = _out(spark, "daily_ledger_backfill", tables_dir, out_dir, to_utc(as_of), [s.token_symbol for s in specs])
    return backfill.backfill_ledger(
        spark, evm, sol, specs, to_utc(as_of), f"{out}/ledger", f"{out}/progress"
    )


def daily_ledger_upsert(
    spark: SparkSession,
    tables_dir: str,
    first_cut=UPSERT_FIRST_CUT,
    second_cut=UPSERT_SECOND_CUT,
    tokens=None,
    out_dir: str | None = None,
) -> DataFrame:
    """Ledger of deliveries up to first_cut, then the deliveries up to second_cut merged into it."""
    specs = _specs(spark, tables_dir, tokens)
    evm, sol = _transfers(spark, tables_dir, specs)
    t1, t2 = ts_lit(first_cut), ts_lit(second_cut)
    out = _out(spark, "daily_ledger_upsert", tables_dir, out_dir, to_utc(first_cut), to_utc(second_cut),
               [s.token_symbol for s in specs])
    store = backfill.LedgerStore(out)
    if not path_exists(spark, f"{out}/initial_done"):
        backfill.initial_load(
            spark, store, evm.filter(F.col("ingested_at") <= t1), sol.filter(F.col("ingested_at") <= t1), specs
        )
        local_frame(spark, [("initial",)], "step string").write.mode("overwrite").parquet(f"{out}/initial_done")
    late = (F.col("ingested_at") > t1) & (F.col("ingested_at") <= t2)
    batch_id = fingerprint(to_utc(first_cut), to_utc(second_cut))
    backfill.merge_deliveries(spark, store, evm.filter(late), sol.filter(late), specs, batch_id)
    return backfill.read_ledger(spark, store.ledger)


# Dashboard history -----------------------------------------------------------------------------------------------

POOL_HISTORY_START, POOL_HISTORY_END = date(2024, 2, 20), date(2024, 2, 29)
PNL_HISTORY_START, PNL_HISTORY_END = date(2024, 2, 15), date(2024, 2, 29)
RUN_TIME = time(12, 0, 0)

POOL_HISTORY_COLUMNS = [
    "run_date", "token_symbol", "chain_name", "d", "p80_net_flow_usd_to_date", "eligible_address_count",
    "token_price_usd", "candidate_count_daily", "candidate_net_flow_usd_sum_daily",
    "candidate_avg_net_flow_usd_daily", "p80_net_flow_usd_to_date_ma7",
]
PNL_HISTORY_COLUMNS = [
    "run_date", "token_symbol", "chain_name", "as_of_date", "pnl_bucket", "bucket_order", "address_count",
    "address_share", "avg_pnl_pct_100", "p50_pnl_pct_100", "total_position_cost_usd", "total_position_value_usd",
    "total_unrealized_pnl_usd", "avg_hold_days", "group_total_unrealized_pnl_usd", "group_win_rate_pct_100",
]


def _run_dates(start, end) -> list[date]:
    start, end = as_date(start), as_date(end)
    return [start + timedelta(days=i) for i in range((end - start).days + 1)]


def _run_instant(run_date: date) -> datetime:
    return datetime.combine(run_date, RUN_TIME, tzinfo=timezone.utc)


def _schema_of(columns, types):
    return T.StructType([T.StructField(c, types.get(c, T.DoubleType())) for c in columns])


def candidate_pool_history(
    spark: SparkSession, tables_dir: str, start=POOL_HISTORY_START, end=POOL_HISTORY_END, tokens=POOL_TOKENS,
    out_dir: str | None = None,
) -> DataFrame:
    """candidate_pool_report at 12:00 UTC of every date from start to end, one partition per run date.

    The day ledger of the whole span is computed once and shared by all runs.
    """
    run_dates = _run_dates(start, end)
    out = _out(spark, "candidate_pool_history", tables_dir, out_dir, list(tokens))
    schema = _schema_of(POOL_HISTORY_COLUMNS, {
        "run_date": T.DateType(), "token_symbol": T.StringType(), "chain_name": T.StringType(), "d": T.DateType(),
        "eligible_address_count": T.LongType(), "candidate_count_daily": T.LongType()})
    specs = _specs(spark, tables_dir, tokens)
    evm, sol = _transfers(spark, tables_dir, specs)
    prices_df = read_table(spark, tables_dir, "prices")
    shared = _lazy_shared(evm, sol, specs, [_run_instant(d) for d in run_dates])
    result = run_history(
        spark, out, run_dates,
        lambda day: reports.candidate_pool_report(
            evm, sol, prices_df, specs, _run_instant(day), shared=shared()),
        POOL_HISTORY_COLUMNS, schema,
    )
    return result.orderBy("run_date", F.col("d").desc(), "token_symbol")


def _lazy_shared(evm, sol, specs, instants):
    """Build the shared day ledger on first use only (a resumed history may need none)."""
    holder = []

    def get():
        if not holder:
            holder.append(SharedLedger.for_instants(evm, sol, specs, instants))
        return holder[0]

    return get


def pnl_snapshot_history(
    spark: SparkSession, tables_dir: str, start=PNL_HISTORY_START, end=PNL_HISTORY_END, tokens=COST_BASIS_TOKENS,
    out_dir: str | None = None,
) -> DataFrame:
    """pnl_snapshot_report at 12:00 UTC of every date from start to end, one partition per run date.

    The day ledger of the whole span is computed once and shared by all runs.
    """
    run_dates = _run_dates(start, end)
    out = _out(spark, "pnl_snapshot_history", tables_dir, out_dir, list(tokens))
    schema = _schema_of(PNL_HISTORY_COLUMNS, {
        "run_date": T.DateType(), "token_symbol": T.StringType(), "chain_name": T.StringType(),
        "as_of_date": T.DateType(), "pnl_bucket": T.StringType(), "bucket_order": T.IntegerType(),
        "address_count": T.LongType(), "group_win_rate_pct_100": T.LongType()})
    specs = _specs(spark, tables_dir, tokens)
    bands = load_pnl_bands(read_table(spark, tables_dir, "pnl_bands"))
    evm, sol = _transfers(spark, tables_dir, specs)
    prices_df = read_table(spark, tables_dir, "prices")
    shared = _lazy_shared(evm, sol, specs, [_run_instant(d) for d in run_dates])
    result = run_history(
        spark, out, run_dates,
        lambda day: reports.pnl_snapshot_report(
            evm, sol, prices_df, specs, bands, _run_instant(day), shared=shared()),
        PNL_HISTORY_COLUMNS, schema,
    )
    return result.orderBy("run_date", "token_symbol", "bucket_order")


def as_date(d) -> date:
    return d if isinstance(d, date) and not isinstance(d, datetime) else date.fromisoformat(str(d)[:10])


