"""Values tracked transfers as they and the quotes arrive, each as a stream of its own.

A batch of transfers is merged into the days it belongs to, and those days are valued with the quotes known so far. A batch of
quotes is kept, and the days are valued anew on which it can change a transfer's latest quote: from its first minute to the next
quote already known. So the result does not depend on which stream runs ahead, or on how they are cut into batches.

Deliveries that come more than max_delay after their block go to a quarantine table and are not merged. Hence a day that lies
further back than that is neither read nor written again by later transfers, and its quotes matter only as long as older
quotes are still to come. Every write replaces whole days or the batch's own partition: a batch that is replayed after a stop
changes nothing.
"""

from __future__ import annotations

from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wallet_flows.functions.columns import ts_lit, utc_date
from wallet_flows.functions.local import local_frame
from wallet_flows.operators.valued_transfers import MAX_USD, VALUED_COLUMNS, tracked_transfers, value_transfers
from wallet_flows.sources.ingest import merge_transfers, read_day_table
from wallet_flows.sources.schemas import EVM_EVENT_KEY, EVM_TRANSFERS, PRICES, SOLANA_EVENT_KEY, SOLANA_TRANSFERS
from wallet_flows.specs import ETHEREUM, SOLANA, TokenSpec, to_utc
from wallet_flows.storage import fingerprint, materialize, path_exists, write_partitions
from wallet_flows.streaming.jobs import _run, feed_stream

TABLES = {
    ETHEREUM: (EVM_TRANSFERS, EVM_EVENT_KEY, "contract_address"),
    SOLANA: (SOLANA_TRANSFERS, SOLANA_EVENT_KEY, "token_mint_address"),
}


class ValuationStreams:
    """The tables that the streams keep under root, and the streams."""

    def __init__(
        self, spark: SparkSession, root: str, specs: list[TokenSpec], as_of: datetime, max_usd: float = MAX_USD,
        max_delay: timedelta = timedelta(days=7),
    ):
        self.spark, self.root, self.specs, self.as_of = spark, root, specs, to_utc(as_of)
        self.max_usd, self.max_delay = max_usd, max_delay
        self.overdue, self.implausible = f"{root}/quarantine/overdue", f"{root}/quarantine/implausible"

    def _table(self, path: str, schema) -> DataFrame:
        if not path_exists(self.spark, path):
            return local_frame(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(path)

    def transfers(self, feed_dir: str, checkpoint: str, chain: str, *, once: bool = True):
        """Merges a chain's deliveries and values the days that they touch."""
        schema, keys, asset = TABLES[chain]
        wanted = [s.contract_bytes if chain == ETHEREUM else s.sol_mint for s in self.specs if s.chain_name == chain]
        late = F.unix_micros("ingested_at") - F.unix_micros("block_time") > self.max_delay // timedelta(microseconds=1)

        def on_batch(batch: DataFrame, batch_id: int) -> None:
            name = f"{chain}-{fingerprint(checkpoint)}-{batch_id}"
            rows = materialize(batch.filter(F.col(asset).isin(wanted)))
            write_partitions(rows.filter(late).withColumn("batch", F.lit(name)), f"{self.overdue}/{chain}", "batch")
            in_time = rows.filter(~late)
            merge_transfers(self.spark, f"{self.root}/{chain}", in_time, schema, keys)
            days = [r["block_date"] for r in in_time.select("block_date").distinct().collect()]
            self._value({chain: F.col("block_date").isin(days)} if days else {}, days, name)

        return _run(feed_stream(self.spark, feed_dir, schema), checkpoint, on_batch, once=once)

    def quotes(self, feed_dir: str, checkpoint: str, *, once: bool = True):
        """Keeps the quotes and values the days again on which they can be a transfer's latest."""
        symbols = [s.price_symbol for s in self.specs]

        def on_batch(batch: DataFrame, batch_id: int) -> None:
            name = f"{fingerprint(checkpoint)}-{batch_id}"
            rows = materialize(batch.filter(F.col("symbol").isin(symbols) & F.col("price").isNotNull()))
            spans = rows.groupBy("symbol").agg(F.min("minute").alias("first"), F.max("minute").alias("last"))
            following = self._table(f"{self.root}/quotes", PRICES).select("symbol", "minute").join(F.broadcast(spans), "symbol")
            following = following.filter("minute > last").groupBy("symbol").agg(F.min("minute").alias("next"))
            write_partitions(rows.withColumn("batch", F.lit(name)), f"{self.root}/quotes", "batch")
            # One row per tracked symbol.
            reach = spans.join(following, "symbol", "left").agg(
                utc_date(F.min("first")), utc_date(F.max(F.coalesce("next", ts_lit(self.as_of))))
            ).first()
            if reach[0] is not None:
                between = F.col("block_date").between(F.lit(reach[0]), F.lit(reach[1]))
                self._value({ETHEREUM: between, SOLANA: between}, [reach[0]], name)

        return _run(feed_stream(self.spark, feed_dir, PRICES), checkpoint, on_batch, once=once)

    def _value(self, days: dict, first_days: list[date], batch: str) -> None:
        """Values the given days of each chain and replaces them in the result."""
        for chain, wanted in days.items():
            path = f"{self.root}/{chain}"
            if not path_exists(self.spark, path):
                continue
            specs = [s for s in self.specs if s.chain_name == chain]
            # One row per event, so no time of delivery is needed to choose by.
            kept = read_day_table(self.spark, path, TABLES[chain][0]).filter(wanted).drop("ingested_at")
            other = local_frame(self.spark, [], TABLES[SOLANA if chain == ETHEREUM else ETHEREUM][0])
            transfers = tracked_transfers(*((kept, other) if chain == ETHEREUM else (other, kept)), specs, self.as_of)
            since = datetime.combine(min(first_days), time(), timezone.utc)
            valued = value_transfers(transfers, self._table(f"{self.root}/quotes", PRICES), specs, self.as_of, self.max_usd, since)
            valued = materialize(valued.withColumn("d", utc_date("block_time")))
            write_partitions(valued.repartitionByRange("d", "transfer_id"), f"{self.root}/valued/{chain}", "d")
            implausible = valued.filter("value_source = 'implausible'").drop("d").withColumn("batch", F.lit(batch))
            write_partitions(implausible, f"{self.implausible}/{chain}", "batch")

    def read(self) -> DataFrame:
        """The valued transfers so far."""
        empty = [local_frame(self.spark, [], schema) for schema, *_ in TABLES.values()]
        found = value_transfers(
            tracked_transfers(*empty, [], self.as_of), local_frame(self.spark, [], PRICES), [], self.as_of
        ).select(*VALUED_COLUMNS)
        for chain in TABLES:
            found = found.unionByName(self._table(f"{self.root}/valued/{chain}", found.schema).select(*VALUED_COLUMNS))
        return found.drop("from_key", "to_key")
