"""Tokens on their way into and out of labelled exchanges."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wallet_flows.functions.columns import utc_date
from wallet_flows.functions.local import local_frame
from wallet_flows.operators.ledger import A_KEYS, T_KEYS
from wallet_flows.operators.owners import named_addresses
from wallet_flows.operators.valued_transfers import holder, plausible
from wallet_flows.specs import TokenSpec, to_utc
from wallet_flows.storage import materialize

USUAL_DAYS = 7


def _between_holders(valued: DataFrame, labels: DataFrame) -> DataFrame:
    """Plausible transfers with both endpoints known, and whether each endpoint is an exchange."""
    exchanges = named_addresses(labels.filter("category = 'exchange'")).distinct().withColumn("_is", F.lit(True))
    moved = plausible(valued).select(
        *T_KEYS, "block_time", F.coalesce("amount", F.lit(0.0)).alias("amount"), holder("from_key").alias("from_key"), holder("to_key").alias("to_key")
    ).filter("from_key is not null and to_key is not null")
    for side in ("from", "to"):
        named = exchanges.select("chain_name", F.col("address_key").alias(f"{side}_key"), F.col("_is").alias(f"{side}_exchange"))
        moved = moved.join(named, ["chain_name", f"{side}_key"], "left").fillna(False, [f"{side}_exchange"])
    return moved


def withdrawal_trace(valued: DataFrame, labels: DataFrame, max_hops: int = 4) -> DataFrame:
    """Addresses that tokens reach from an exchange in at most max_hops transfers, each later than the one before.

    One step per hop. It follows the transfers that start at an address after tokens can have reached it. An address is
    followed again if a longer trail reached it earlier than all shorter ones, since it may lead on to others. Every step
    is written, and holds one row per address, however many trails lead there.
    """
    moved = materialize(_between_holders(valued, labels).filter("amount > 0 and not to_exchange"))
    by_receiver = [F.min("block_time").alias("reached_at"), F.sum("amount").alias("received_token")]
    receiver = F.col("to_key").alias("address_key")
    step = materialize(moved.filter("from_exchange").groupBy(*T_KEYS, receiver).agg(*by_receiver).withColumn("hops", F.lit(1)))
    known = step
    onward = moved.filter("not from_exchange")
    for hop in range(2, max_hops + 1):
        arrived = step.select(*T_KEYS, F.col("address_key").alias("from_key"), F.col("reached_at").alias("_since"))
        reached = (
            onward.join(arrived, [*T_KEYS, "from_key"]).filter(F.col("block_time") > F.col("_since"))
            .groupBy(*T_KEYS, receiver).agg(*by_receiver).withColumn("hops", F.lit(hop))
        )
        earliest = known.groupBy(*A_KEYS).agg(F.min("reached_at").alias("_earliest"))
        step = materialize(
            reached.join(earliest, A_KEYS, "left").filter("_earliest is null or reached_at < _earliest").drop("_earliest")
        )
        known = known.unionByName(step)
    shortest = known.groupBy(*A_KEYS).agg(F.min_by(F.struct("hops", "reached_at", "received_token"), "hops").alias("_first"))
    return shortest.select(*A_KEYS, "_first.hops", F.col("_first.reached_at").alias("first_reached_at"), "_first.received_token")


def flow_alerts(valued: DataFrame, labels: DataFrame, specs: list[TokenSpec], as_of: datetime, factor: float = 3.0) -> DataFrame:
    """Per token and day of its window: tokens sent to and from exchanges, and whether deposits exceed factor times the usual.

    Usual is the mean of the seven days before.
    """
    as_of = to_utc(as_of)
    flows = _between_holders(valued, labels).filter("from_exchange != to_exchange").groupBy(*T_KEYS, utc_date("block_time").alias("d")).agg(
        F.sum(F.when(F.col("to_exchange"), F.col("amount")).otherwise(0.0)).alias("to_exchange_token"),
        F.sum(F.when(F.col("from_exchange"), F.col("amount")).otherwise(0.0)).alias("from_exchange_token"),
    )
    days = local_frame(
        valued.sparkSession, [(s.token_symbol, s.chain_name, s.cutoff(as_of).date(), as_of.date()) for s in specs],
        "token_symbol string, chain_name string, first date, last date",
    ).select(*T_KEYS, F.explode(F.sequence("first", "last")).alias("d"))
    week = Window.partitionBy(*T_KEYS).orderBy("d").rowsBetween(-USUAL_DAYS, -1)
    usual = F.when(F.count("*").over(week) == USUAL_DAYS, F.avg("to_exchange_token").over(week))
    return (
        days.join(flows, [*T_KEYS, "d"], "left").fillna(0.0, ["to_exchange_token", "from_exchange_token"])
        .withColumn("usual_to_exchange_token", usual)
        .withColumn("deposit_ratio", F.try_divide("to_exchange_token", "usual_to_exchange_token"))
        .withColumn("is_alert", F.coalesce(F.col("deposit_ratio") >= factor, F.lit(False)))
    )


def deposit_addresses(valued: DataFrame, labels: DataFrame, share: float = 0.9) -> DataFrame:
    """Unlabelled addresses that pass on to exchanges at least share of what they receive and of what they send.

    Amounts are summed per pair of addresses first, so that counting an address's partners needs no list of its transfers.
    """
    pairs = materialize(
        _between_holders(valued, labels).filter("amount > 0 and from_key != to_key")
        .groupBy(*T_KEYS, "from_key", "to_key", "from_exchange", "to_exchange").agg(F.sum("amount").alias("amount"))
    )
    received = pairs.filter("not from_exchange").groupBy(*T_KEYS, F.col("to_key").alias("address_key")).agg(
        F.count("*").alias("sender_count"), F.sum("amount").alias("received_token")
    )
    forwarded = F.when(F.col("to_exchange"), F.col("amount"))
    sent = pairs.groupBy(*T_KEYS, F.col("from_key").alias("address_key")).agg(
        F.count(forwarded).alias("exchange_count"), F.sum("amount").alias("sent_token"), F.sum(forwarded).alias("forwarded_token")
    )
    return (
        received.join(sent, A_KEYS)
        .filter((F.col("forwarded_token") >= share * F.col("received_token")) & (F.col("forwarded_token") >= share * F.col("sent_token")))
        .join(named_addresses(labels), ["chain_name", "address_key"], "left_anti")
        .select(*A_KEYS, "sender_count", "exchange_count", "received_token", "sent_token", "forwarded_token")
    )
