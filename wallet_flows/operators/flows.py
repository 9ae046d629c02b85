"""Signed flow legs: one row per side of a transfer.

The receiver gets +amount and +USD, the sender the negation. Both legs come
from a single pass over the scan (``inline`` of a two-element array), so the
transfer table is read once, not once per side.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wallet_flows.functions.columns import ZERO_EVM_ADDRESS, evm_address_key, negate
from wallet_flows.specs import ETHEREUM

LEG_COLUMNS = ["token_symbol", "chain_name", "d", "address_key", "flow_token", "flow_usd"]


def leg_pair(receiver: Column, sender: Column) -> Column:
    """The receiver's and the sender's leg of a transfer, in this order."""
    amount, usd = F.col("amount"), F.col("amount_usd")
    return F.array(
        F.struct(receiver.alias("address_key"), amount.alias("flow_token"), usd.alias("flow_usd")),
        F.struct(sender.alias("address_key"), negate(amount).alias("flow_token"), negate(usd).alias("flow_usd")),
    )


def _legs(scan: DataFrame, receiver: Column, sender: Column) -> DataFrame:
    # A NULL endpoint drops only its own leg.
    return scan.select("token_symbol", "chain_name", "d", F.inline(leg_pair(receiver, sender))).filter(F.col("address_key").isNotNull())


def evm_signed_flows(scan: DataFrame) -> DataFrame:
    """Legs of Ethereum transfers; address_key is '0x' + lower-case hex. The zero address is kept."""
    return _legs(scan, evm_address_key("to"), evm_address_key("from"))


def solana_signed_flows(scan: DataFrame) -> DataFrame:
    """Legs of Solana transfers; the owner string is the address, exactly as stored."""
    return _legs(scan, F.col("to_owner"), F.col("from_owner"))


def cross_chain_flows(*flows: DataFrame) -> DataFrame:
    """Bag union of leg frames by column name; identical legs stay."""
    flows = [f.select(*LEG_COLUMNS) for f in flows if f is not None]
    return reduce(lambda a, b: a.unionByName(b), flows)


def is_zero_address() -> F.Column:
    return (F.col("chain_name") == F.lit(ETHEREUM)) & (F.col("address_key") == F.lit(ZERO_EVM_ADDRESS))


def exclude_zero_address(df: DataFrame) -> DataFrame:
    """Drop rows of the Ethereum mint/burn address; nothing is excluded on Solana."""
    return df.filter(~is_zero_address())
