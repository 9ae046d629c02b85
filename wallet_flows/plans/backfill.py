"""A persistent daily ledger: full backfill, and merging of later deliveries.

The ledger table is partitioned by day ``d``. A ledger row depends only on the
transfers of its own day, and every delivery of an event shares its block
time, so days can be computed and written independently:

* the backfill writes batches of consecutive days and records each batch in a
  progress log only after its partitions are committed, so a restart resumes
  at the first unfinished day and rewriting a day can never double it; a day
  that the cutoff covers in part is not recorded, so a later cutoff completes it;
* a merge takes newly delivered rows, folds them into clean transfer stores
  (latest delivery wins), recomputes only the ledger keys whose legs changed,
  and rewrites only the days those keys fall on.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wallet_flows.functions.columns import ts_lit
from wallet_flows.operators.ledger import A_KEYS, daily_ledger
from wallet_flows.plans.reports import signed_legs
from wallet_flows.sources.ingest import clean_transfers, commit_merge, plan_merge, read_day_table, write_day_table
from wallet_flows.sources.schemas import (
    EVM_EVENT_KEY,
    EVM_TRANSFERS,
    LEDGER,
    LEDGER_COLUMNS,
    SOLANA_EVENT_KEY,
    SOLANA_TRANSFERS,
)
from wallet_flows.specs import ETHEREUM, SOLANA, TokenSpec, to_utc
from wallet_flows.storage import ProgressLog, is_written, materialize, path_exists, write_partitions
from wallet_flows.functions.local import local_frame

LEDGER_KEYS = [*A_KEYS, "d"]


def _day_start(d: date) -> datetime:
    return datetime.combine(d, time(0), tzinfo=timezone.utc)


def _in_days(df: DataFrame, first: date, last: date, as_of: datetime | None) -> DataFrame:
    """Rows whose block_time falls on the UTC days first..last (and not after as_of)."""
    bt = F.col("block_time")
    cond = (
        (F.col("block_date") >= F.lit(first - timedelta(days=1)))
        & (F.col("block_date") <= F.lit(last + timedelta(days=1)))
        & (bt >= ts_lit(_day_start(first)))
        & (bt < ts_lit(_day_start(last + timedelta(days=1))))
    )
    if as_of is not None:
        cond = cond & (bt <= ts_lit(as_of))
    return df.filter(cond)


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """The ledger's rows; a day that lost all of them holds one row without a token, which is left out."""
    return read_day_table(spark, path, LEDGER).filter("token_symbol is not null")


def tracked_day_range(evm, solana, specs, as_of) -> tuple[date, date] | None:
    """First and last UTC day with a tracked transfer at or before as_of."""
    legs = signed_legs(evm, solana, specs, as_of, with_lookback=False, dedupe=False)
    row = legs.agg(F.min("d").alias("lo"), F.max("d").alias("hi")).collect()[0]
    return None if row["lo"] is None else (row["lo"], row["hi"])


def _batches(days: list[date], size: int) -> list[list[date]]:
    """Runs of consecutive days, each at most ``size`` long."""
    out: list[list[date]] = []
    for d in sorted(days):
        if out and len(out[-1]) < size and out[-1][-1] + timedelta(days=1) == d:
            out[-1].append(d)
        else:
            out.append([d])
    return out


def backfill_ledger(
    spark: SparkSession,
    evm: DataFrame | None,
    solana: DataFrame | None,
    specs: list[TokenSpec],
    as_of: datetime | None,
    ledger_path: str,
    progress_path: str,
    *,
    days_per_batch: int = 16,
) -> DataFrame:
    """Write the ledger of every day up to as_of (no lower bound), resuming after a stop."""
    as_of = to_utc(as_of) if as_of is not None else None
    span = tracked_day_range(evm, solana, specs, as_of)
    progress = ProgressLog(spark, progress_path)
    if span is not None:
        done = progress.done()
        todo = [d for d in _days(*span) if d not in done]
        for batch in _batches(todo, days_per_batch):
            ev = _in_days(evm, batch[0], batch[-1], as_of) if evm is not None else None
            so = _in_days(solana, batch[0], batch[-1], as_of) if solana is not None else None
            ledger = daily_ledger(signed_legs(ev, so, specs, as_of, with_lookback=False))
            write_partitions(ledger.repartitionByRange("d", "token_symbol", "address_key"), ledger_path, "d")
            progress.record([d for d in batch if as_of is None or _day_start(d + timedelta(days=1)) <= as_of])
    if not path_exists(spark, ledger_path):
        return local_frame(spark, [], LEDGER)
    return read_ledger(spark, ledger_path)


def _days(first: date, last: date) -> list[date]:
    return [first + timedelta(days=i) for i in range((last - first).days + 1)]


@dataclass
class LedgerStore:
    """Clean transfer stores and the ledger built from them, under one folder."""

    root: str

    @property
    def evm(self) -> str:
        return f"{self.root}/evm_transfers"

    @property
    def solana(self) -> str:
        return f"{self.root}/solana_transfers"

    @property
    def ledger(self) -> str:
        return f"{self.root}/ledger"

    @property
    def progress(self) -> str:
        return f"{self.root}/ledger_progress"

    @property
    def batches(self) -> str:
        return f"{self.root}/merged_batches"


def _read_store(spark, path, schema):
    return read_day_table(spark, path, schema) if path_exists(spark, path) else None


def initial_load(
    spark: SparkSession, store: LedgerStore, evm_rows: DataFrame, solana_rows: DataFrame, specs: list[TokenSpec]
) -> DataFrame:
    """Clean stores from the given deliveries, then the ledger of all their days."""
    write_day_table(clean_transfers(evm_rows, EVM_EVENT_KEY, EVM_TRANSFERS), store.evm, "block_date", EVM_EVENT_KEY)
    write_day_table(
        clean_transfers(solana_rows, SOLANA_EVENT_KEY, SOLANA_TRANSFERS), store.solana, "block_date", SOLANA_EVENT_KEY
    )
    return backfill_ledger(
        spark,
        read_day_table(spark, store.evm, EVM_TRANSFERS),
        read_day_table(spark, store.solana, SOLANA_TRANSFERS),
        specs,
        None,
        store.ledger,
        store.progress,
    )


def merge_deliveries(
    spark: SparkSession,
    store: LedgerStore,
    evm_batch: DataFrame | None,
    solana_batch: DataFrame | None,
    specs: list[TokenSpec],
    batch_id: str,
) -> None:
    """Fold a batch of deliveries into the stores and the ledger; re-applying a batch changes nothing.

    The ledger keys touched by the batch (legs of the delivered and the
    current version of each event) are written down before anything else
    changes, so a restart of the same batch recomputes the same keys.
    """
    marker = f"{store.batches}/{batch_id}"
    if is_written(spark, f"{marker}/done"):
        return
    keys_path = f"{marker}/affected_keys"
    chains = []
    if evm_batch is not None and any(s.chain_name == ETHEREUM for s in specs):
        chains.append(("evm", store.evm, evm_batch, EVM_TRANSFERS, EVM_EVENT_KEY))
    if solana_batch is not None and any(s.chain_name == SOLANA for s in specs):
        chains.append(("solana", store.solana, solana_batch, SOLANA_TRANSFERS, SOLANA_EVENT_KEY))
    plans = {name: (plan_merge(spark, path, batch, schema, keys), path)
             for name, path, batch, schema, keys in chains}
    if all(planned is None for planned, _ in plans.values()):
        return  # an empty batch
    if not is_written(spark, keys_path):
        changed = {}
        for name, _, batch, schema, keys in chains:
            planned = plans[name][0]
            if planned is not None:
                replaced = planned[0].join(batch.select(*keys).distinct(), keys, "left_semi")
                changed[name] = replaced.unionByName(batch.select(*schema.fieldNames()))
        legs = signed_legs(changed.get("evm"), changed.get("solana"), specs, None, with_lookback=False, dedupe=False)
        legs.select(*LEDGER_KEYS).distinct().write.mode("overwrite").parquet(keys_path)
    for planned, path in plans.values():
        if planned is not None:
            commit_merge(planned[1], path)
    affected = spark.read.parquet(keys_path)
    days = sorted(r["d"] for r in affected.select("d").distinct().collect())
    if days:
        evm = _read_store(spark, store.evm, EVM_TRANSFERS)
        sol = _read_store(spark, store.solana, SOLANA_TRANSFERS)
        evm = evm.filter(F.col("block_date").isin(_widen(days))) if evm is not None else None
        sol = sol.filter(F.col("block_date").isin(_widen(days))) if sol is not None else None
        recomputed = daily_ledger(signed_legs(evm, sol, specs, None, with_lookback=False, dedupe=False)).join(
            affected, LEDGER_KEYS, "left_semi"
        )
        if path_exists(spark, store.ledger):
            kept = read_ledger(spark, store.ledger).filter(F.col("d").isin(days)).join(
                affected, LEDGER_KEYS, "left_anti"
            )
        else:
            kept = local_frame(spark, [], LEDGER)
        new_days = materialize(kept.unionByName(recomputed.select(*LEDGER_COLUMNS)))
        # Partitions are replaced and never removed, so a day without rows gets the row that marks it as empty.
        emptied = affected.select("d").distinct().join(new_days.select("d").distinct(), "d", "left_anti")
        marked = new_days.unionByName(emptied, allowMissingColumns=True)
        write_partitions(marked.repartitionByRange("d", "token_symbol", "address_key"), store.ledger, "d")
    local_frame(spark, [(batch_id,)], "batch string").write.mode("overwrite").parquet(f"{marker}/done")


def _widen(days: list[date]) -> list[date]:
    """Block dates that can hold block times of the given UTC days (block_date is a day label)."""
    out = set()
    for d in days:
        out.update({d - timedelta(days=1), d, d + timedelta(days=1)})
    return sorted(out)
