"""Builders for small hand-made input tables (all values are made up for the tests)."""

from __future__ import annotations

from datetime import date, datetime, timezone

from wallet_flows.sources.schemas import EVM_TRANSFERS, PRICES, SOLANA_TRANSFERS

CONTRACT = bytes.fromhex("11" * 20)
ZERO = bytes(20)


def addr(i: int) -> bytes:
    return i.to_bytes(20, "big")


def key(i: int) -> str:
    return "0x" + addr(i).hex()


def ts(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def evm_rows(spark, transfers, *, contract=CONTRACT, blockchain="ethereum"):
    """transfers: (block_time text, from bytes|None, to bytes|None, amount, usd[, ingested text])."""
    rows = []
    for i, t in enumerate(transfers):
        bt = ts(t[0])
        ing = ts(t[5]) if len(t) > 5 else bt
        rows.append((blockchain, bt.date(), bt, 1000 + i, i.to_bytes(32, "big"), 0, contract, "TKN",
                     t[1], t[2], str(t[3]), t[3], t[4], ing))
    return spark.createDataFrame(rows, EVM_TRANSFERS)


def solana_rows(spark, transfers, *, mint="MintA"):
    rows = []
    for i, t in enumerate(transfers):
        bt = ts(t[0])
        rows.append((bt.date(), bt, 5000 + i, f"tx{i}", 0, mint, "SOLT", t[1], t[2], t[3], t[4], bt))
    return spark.createDataFrame(rows, SOLANA_TRANSFERS)


def price_rows(spark, quotes, symbol="TKN"):
    rows = [(ts(m), "ethereum", CONTRACT, symbol, 18, p) for m, p in quotes]
    return spark.createDataFrame(rows, PRICES)


def empty_solana(spark):
    return spark.createDataFrame([], SOLANA_TRANSFERS)


__all__ = ["CONTRACT", "ZERO", "addr", "key", "ts", "evm_rows", "solana_rows", "price_rows", "empty_solana", "date"]
