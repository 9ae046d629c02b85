"""What users know about addresses: labels that mark venues, and the owners behind them.

Both tables name Ethereum addresses in any hex case, and Solana accounts exactly as written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wallet_flows.operators.cohorts import cohort_threshold
from wallet_flows.operators.ledger import A_KEYS, T_KEYS
from wallet_flows.specs import ETHEREUM, SOLANA, TokenSpec, spec_param
from wallet_flows.storage import materialize

# Categories of addresses that pass tokens on for others and so do not accumulate themselves.
VENUES = ("exchange", "contract", "bridge")


def _ledger_key() -> Column:
    """A user-written address in the form that the ledger has it."""
    return F.when(F.col("blockchain") == ETHEREUM, F.lower("address_key")).otherwise(F.col("address_key"))


def named_addresses(links: DataFrame, *columns: str) -> DataFrame:
    return links.select(F.col("blockchain").alias("chain_name"), _ledger_key().alias("address_key"), *columns)


def wallet_only_cohort(
    eligible: DataFrame, threshold: DataFrame, labels: DataFrame, specs: list[TokenSpec], venues=VENUES
) -> DataFrame:
    """The cohort with and without venues: who is in each, and the threshold among wallets alone.

    Without venues the 80th percentile moves, so addresses may also enter.
    """
    excluding = named_addresses(labels.filter(F.col("category").isin(*venues)), "category")
    excluding = excluding.groupBy("chain_name", "address_key").agg(F.min("category").alias("excluded_as"))
    # Written once: the wallets' threshold and the result read it.
    holders = materialize(
        eligible.select(*A_KEYS, "net_flow_usd").join(excluding, ["chain_name", "address_key"], "left")
    )
    is_wallet = F.col("excluded_as").isNull()
    among_wallets = cohort_threshold(holders.filter(is_wallet)).select(
        *T_KEYS, F.col("p80_net_flow_usd").alias("wallet_p80_net_flow_usd")
    )
    x = F.col("net_flow_usd")
    above_floor = x >= spec_param(specs, "min_net_flow_usd")
    # Both thresholds have one row per token.
    return (
        holders.join(F.broadcast(threshold.select(*T_KEYS, "p80_net_flow_usd")), T_KEYS)
        .join(F.broadcast(among_wallets), T_KEYS, "left")
        .select(
            *A_KEYS, "excluded_as", "net_flow_usd", "wallet_p80_net_flow_usd",
            (above_floor & (x >= F.col("p80_net_flow_usd"))).alias("in_cohort"),
            F.coalesce(above_floor & is_wallet & (x >= F.col("wallet_p80_net_flow_usd")), F.lit(False)).alias("in_wallet_cohort"),
        )
        .filter("in_cohort OR in_wallet_cohort")
    )


def cross_chain_overlap(candidates: DataFrame, owners: DataFrame, families: DataFrame) -> DataFrame:
    """Owners with candidate addresses on both chains' tokens of one family, one row per such address and token.

    Owners are judged by a partial aggregate and joined back, so that an owner of very many
    addresses is not gathered in one task.
    """
    links = named_addresses(owners, "owner_id").distinct()
    owned = materialize(
        candidates.select(*A_KEYS, "net_flow_usd")
        .join(families.select("token_symbol", "family"), "token_symbol")
        .join(links, ["chain_name", "address_key"])
    )
    on_both = (
        owned.groupBy("family", "owner_id")
        .agg(
            F.sum("net_flow_usd").alias("owner_net_flow_usd"),
            F.bool_or(F.col("chain_name") == ETHEREUM).alias("_ethereum"),
            F.bool_or(F.col("chain_name") == SOLANA).alias("_solana"),
        )
        .filter("_ethereum AND _solana")
    )
    return owned.join(on_both, ["family", "owner_id"]).select(
        "family", "owner_id", *A_KEYS, "net_flow_usd", "owner_net_flow_usd"
    )
