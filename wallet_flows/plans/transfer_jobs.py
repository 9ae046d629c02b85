"""Jobs on single transfers and on what the accumulators do over time: (spark, folder of tables) gives a DataFrame.

Parameters default to the standard dashboard run, as in ``jobs``.
"""

from __future__ import annotations

import uuid
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wallet_flows.functions.columns import ts_lit
from wallet_flows.functions.local import local_frame
from wallet_flows.operators import cohorts, exchanges, forecast, holders, ledger, lots, signals, valued_transfers
from wallet_flows.operators.prices import daily_prices
from wallet_flows.operators.valuation import pnl_buckets
from wallet_flows.plans import reports
from wallet_flows.plans.jobs import DEFAULT_AS_OF, _specs, _transfers, cohort_candidates
from wallet_flows.sources.scans import price_scan
from wallet_flows.sources.tables import read_table, table_path
from wallet_flows.specs import load_pnl_bands, to_utc
from wallet_flows.storage import files_signature, is_written, job_dir, materialize

PUBLISHED_AT = datetime(2024, 2, 12, 12, 0, 0, tzinfo=timezone.utc)
FORECAST_AS_OF = datetime(2024, 2, 11, 12, 0, 0, tzinfo=timezone.utc)
EARLIER_AS_OF = datetime(2024, 2, 18, 12, 0, 0, tzinfo=timezone.utc)
HOLDER_RANGES = (
    (date(2024, 1, 15), date(2024, 2, 25)), (date(2024, 1, 30), date(2024, 2, 5)),
    (date(2024, 2, 6), date(2024, 2, 25)), (date(2024, 2, 20), date(2024, 2, 20)),
)


def _valued(spark, tables_dir, as_of, tokens, max_usd=valued_transfers.MAX_USD):
    specs = _specs(spark, tables_dir, tokens)
    transfers = valued_transfers.tracked_transfers(*_transfers(spark, tables_dir, specs), specs, to_utc(as_of))
    prices = read_table(spark, tables_dir, "prices")
    return valued_transfers.value_transfers(transfers, prices, specs, to_utc(as_of), max_usd), specs


def transfer_valuation(
    spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, tokens=None, max_usd: float = valued_transfers.MAX_USD,
    quarantine_dir: str | None = None,
) -> DataFrame:
    """Every tracked transfer with its USD value. Those with impossible amounts are also written to a quarantine table.

    That table has a partition ``run`` for each run.
    """
    valued = materialize(_valued(spark, tables_dir, as_of, tokens, max_usd)[0])
    quarantine = quarantine_dir or f"{job_dir(spark, 'transfer_valuation', tables_dir)}/quarantine"
    valued.filter("value_source = 'implausible'").write.parquet(f"{quarantine}/run={uuid.uuid4().hex}")
    return valued.drop("from_key", "to_key")


def realized_pnl_report(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, tokens=None) -> DataFrame:
    """Per token and address, the profit realized on tokens bought and sent on within the window, oldest lots first."""
    return lots.realized_pnl(_valued(spark, tables_dir, as_of, tokens)[0])


def holder_concentration_trend(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, tokens=None) -> DataFrame:
    """Per token and day, how many addresses hold what was accumulated in the window, and how concentrated it is."""
    positions = holders.held_positions(_valued(spark, tables_dir, as_of, tokens)[0], as_of)
    return holders.concentration(materialize(positions))


def distinct_holders_by_range(
    spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, ranges=HOLDER_RANGES, tokens=None, summary_dir: str | None = None
) -> DataFrame:
    """Per token and range of days, about how many addresses held it, from stored daily summaries.

    The summaries are written on the first call; further ranges are answered from them, without the transfers.
    """
    specs = _specs(spark, tables_dir, tokens)
    if summary_dir is None:
        inputs = [files_signature(spark, table_path(tables_dir, t)) for t in ("evm_transfers", "solana_transfers", "prices", "token_specs")]
        names = [s.token_symbol for s in specs]
        summary_dir = f"{job_dir(spark, 'holder_summaries', tables_dir, inputs, to_utc(as_of), names)}/summaries"
    if not is_written(spark, summary_dir):
        positions = holders.held_positions(_valued(spark, tables_dir, as_of, tokens)[0], as_of)
        holders.daily_summaries(positions).write.mode("append").parquet(summary_dir)
    return holders.distinct_holders(spark.read.parquet(summary_dir), specs, list(ranges))


def accumulation_bursts(
    spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, gap=timedelta(hours=6), min_receipts: int = 3, tokens=None
) -> DataFrame:
    """Series of receipts in quick succession, as when a large purchase is split up."""
    return valued_transfers.accumulation_bursts(_valued(spark, tables_dir, as_of, tokens)[0], gap, min_receipts)


def exchange_withdrawal_trace(
    spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, max_hops: int = 4, tokens=None
) -> DataFrame:
    """Addresses that tokens reach from an exchange, in how many steps, when, and how much arrived that way."""
    labels = read_table(spark, tables_dir, "address_labels")
    return exchanges.withdrawal_trace(_valued(spark, tables_dir, as_of, tokens)[0], labels, max_hops)


def exchange_flow_alerts(
    spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, factor: float = 3, tokens=None
) -> DataFrame:
    """Per token and day, what went to exchanges and came from them, with an alert on unusually large deposits."""
    valued, specs = _valued(spark, tables_dir, as_of, tokens)
    return exchanges.flow_alerts(valued, read_table(spark, tables_dir, "address_labels"), specs, as_of, factor)


def exchange_deposit_addresses(
    spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, share: float = 0.9, tokens=None
) -> DataFrame:
    """Unlabelled addresses that only pass tokens on to exchanges: customers' deposit addresses, not investors."""
    labels = read_table(spark, tables_dir, "address_labels")
    return exchanges.deposit_addresses(_valued(spark, tables_dir, as_of, tokens)[0], labels, share)


def accumulation_signal_backtest(
    spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, horizons=(1, 7, 14), tokens=None
) -> DataFrame:
    """Per token and horizon in days, whether heavier buying by the daily pool came before higher prices."""
    specs = _specs(spark, tables_dir, tokens)
    evm, solana = _transfers(spark, tables_dir, specs)
    eligible = reports.pool_eligible(evm, solana, specs, to_utc(as_of))
    candidates = cohorts.daily_candidates(eligible, cohorts.daily_thresholds(eligible), specs)
    # An eligible address-day carries the day's own flow from the ledger.
    flows = eligible.withColumnRenamed("net_flow_usd_daily", "net_usd_day").select(*cohorts.A_KEYS, "d", "net_usd_day")
    quotes = daily_prices(price_scan(read_table(spark, tables_dir, "prices"), specs, to_utc(as_of)))
    return signals.signal_backtest(candidates, flows, quotes, specs, list(horizons))


def cohort_wallet_clusters(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, tokens=None) -> DataFrame:
    """Accumulator candidates grouped by whom they pass the token to, so that one holder's wallets count once."""
    specs = _specs(spark, tables_dir, tokens)
    transfers = valued_transfers.tracked_transfers(*_transfers(spark, tables_dir, specs), specs, to_utc(as_of))
    return signals.wallet_clusters(cohort_candidates(spark, tables_dir, as_of, tokens), transfers)


def pnl_band_migration(
    spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, earlier=EARLIER_AS_OF, null_bucket: str = "unpriced", tokens=None
) -> DataFrame:
    """How cohort candidates moved between PnL bands, into the cohort and out of it, from one date to another."""
    specs = _specs(spark, tables_dir, tokens)
    bands = load_pnl_bands(read_table(spark, tables_dir, "pnl_bands"))
    evm, solana = _transfers(spark, tables_dir, specs)
    prices = read_table(spark, tables_dir, "prices")

    def at(instant):
        return pnl_buckets(reports.valued_cohort(evm, solana, prices, specs, to_utc(instant)), bands, null_bucket)

    return signals.band_migration(at(earlier), at(as_of))


def cohort_restatement(
    spark: SparkSession, tables_dir: str, as_of=PUBLISHED_AT, published_at=PUBLISHED_AT, tokens=None
) -> DataFrame:
    """How a published cohort reads now that late and corrected transfers have arrived, and which addresses changed."""
    specs = _specs(spark, tables_dir, tokens)
    evm, solana = _transfers(spark, tables_dir, specs)
    by_then = F.col("ingested_at") <= ts_lit(published_at)

    def positions(*transfers):
        return materialize(ledger.address_positions(reports.ledger_of(*transfers, specs, to_utc(as_of))))

    # A transfer's latest delivery came after publication if any did, so the later deliveries alone show the changes.
    changed = valued_transfers.tracked_transfers(evm.filter(~by_then), solana.filter(~by_then), specs, to_utc(as_of))
    return cohorts.cohort_restatement(
        positions(evm.filter(by_then), solana.filter(by_then)), positions(evm, solana), changed, specs
    )


def accumulator_forecast(
    spark: SparkSession, tables_dir: str, as_of=FORECAST_AS_OF, horizon_days: int = 14, tokens=None, quality_dir: str | None = None
) -> DataFrame:
    """Scores each address by how likely it is to go on accumulating, and writes how well the score ranks on held-out history.

    The quality table has a partition ``run`` for each run.
    """
    specs = _specs(spark, tables_dir, tokens)
    evm, solana = _transfers(spark, tables_dir, specs)
    as_of = to_utc(as_of)
    past = as_of - timedelta(days=horizon_days)

    def days(start, end):
        """The ledger of the transfers after start and up to end."""
        between = (F.col("block_time") > ts_lit(start)) & (F.col("block_time") <= ts_lit(end))
        legs = reports.signed_legs(evm.filter(between), solana.filter(between), specs, None, with_lookback=False)
        return ledger.daily_ledger(legs)

    history = timedelta(days=max(forecast.SPANS))
    described = forecast.describe_addresses(days(past - history, past), past)
    known = materialize(forecast.with_success(described, days(past, as_of), specs))
    now = forecast.describe_addresses(days(as_of - history, as_of), as_of)
    scored, quality = forecast.forecast(known, now)
    folder = quality_dir or f"{job_dir(spark, 'accumulator_forecast', tables_dir)}/quality"
    local_frame(spark, [(as_of, horizon_days, quality)], "as_of timestamp, horizon_days int, ranked_rightly double").write.parquet(
        f"{folder}/run={uuid.uuid4().hex}"
    )
    # Addresses that were last active before the history that the forecast looks at are the least likely to go on.
    every = ledger.address_positions(reports.ledger_of(evm, solana, specs, as_of)).select(*cohorts.A_KEYS)
    return every.join(scored, cohorts.A_KEYS, "left").fillna(0.0, ["score"])
