"""Token parameters and PnL band definitions.

Both are small configuration tables: a handful of tracked tokens and five PnL
bands. They are read once on the driver (with a hard size bound) and turned
into literal predicates and lookup maps, so that token and time filters reach
the Parquet scan instead of arriving through a join.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import datetime, timedelta, timezone
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Configuration tables are collected to the driver; refuse anything larger.
MAX_CONFIG_ROWS = 10_000

ETHEREUM = "ethereum"
SOLANA = "solana"

_EVM_CONTRACT = re.compile(r"^0x[0-9a-fA-F]{40}$")
EVM_CONTRACT_PATTERN = "^0x[0-9a-fA-F]{40}$"


class InvalidSpecError(ValueError):
    """A token parameter row that a report needs is malformed."""


def to_utc(ts: datetime | str) -> datetime:
    """Parse an instant; naive values and strings are taken as UTC."""
    if isinstance(ts, str):
        ts = datetime.fromisoformat(ts.strip().replace("Z", "+00:00"))
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=timezone.utc)
    return ts.astimezone(timezone.utc)


@dataclass(frozen=True)
class TokenSpec:
    token_symbol: str
    chain_name: str
    evm_contract: str | None
    sol_mint: str | None
    price_symbol: str
    lookback_days: int
    min_active_days: int
    min_net_flow_usd: float

    @property
    def contract_bytes(self) -> bytes | None:
        if self.evm_contract is None or not _EVM_CONTRACT.match(self.evm_contract):
            return None
        return bytes.fromhex(self.evm_contract[2:])

    @property
    def is_valid(self) -> bool:
        if self.chain_name == ETHEREUM:
            chain_ok = self.contract_bytes is not None and self.sol_mint is None
        elif self.chain_name == SOLANA:
            chain_ok = bool(self.sol_mint) and self.evm_contract is None
        else:
            chain_ok = False
        return (
            chain_ok
            and self.lookback_days is not None
            and self.lookback_days > 0
            and self.min_active_days is not None
            and self.min_active_days > 0
            and self.min_net_flow_usd is not None
            and self.min_net_flow_usd >= 0
        )

    def cutoff(self, as_of: datetime) -> datetime:
        """Inclusive start of the lookback: as_of minus whole days, an instant."""
        return to_utc(as_of) - timedelta(days=self.lookback_days)


def spec_validation(token_specs: DataFrame) -> DataFrame:
    """One row per parameter row: is_valid and the contract bytes it spells."""
    chain = F.col("chain_name")
    contract = F.col("evm_contract")
    mint = F.col("sol_mint")
    hex_ok = contract.isNotNull() & contract.rlike(EVM_CONTRACT_PATTERN)
    chain_ok = (
        ((chain == ETHEREUM) & hex_ok & mint.isNull())
        | ((chain == SOLANA) & mint.isNotNull() & (F.length(mint) > 0) & contract.isNull())
    )
    numbers_ok = (
        (F.col("lookback_days") > 0)
        & (F.col("min_active_days") > 0)
        & (F.col("min_net_flow_usd") >= 0)
    )
    return token_specs.select(
        "token_symbol",
        "chain_name",
        F.coalesce(chain_ok & numbers_ok, F.lit(False)).alias("is_valid"),
        F.when(hex_ok, F.unhex(F.substring(contract, 3, 40))).alias("contract_bytes"),
    )


def _collect_config(df: DataFrame, what: str) -> list:
    rows = df.limit(MAX_CONFIG_ROWS + 1).collect()
    if len(rows) > MAX_CONFIG_ROWS:
        raise ValueError(f"{what} has more than {MAX_CONFIG_ROWS} rows; it is not a configuration table")
    return rows


def load_token_specs(token_specs: DataFrame, tokens: list[str] | tuple[str, ...] | None = None) -> list[TokenSpec]:
    """Read the parameter table into TokenSpec values.

    With an explicit token list, every named token must exist and be valid, and other rows
    do not matter. Without one, every row is used, so one malformed row fails the run instead
    of silently taking its token out of the reports.
    """
    specs = []
    for r in _collect_config(token_specs, "token_specs"):
        floor = r["min_net_flow_usd"]
        specs.append(
            TokenSpec(
                token_symbol=r["token_symbol"],
                chain_name=r["chain_name"],
                evm_contract=r["evm_contract"],
                sol_mint=r["sol_mint"],
                price_symbol=r["price_symbol"],
                lookback_days=r["lookback_days"],
                min_active_days=r["min_active_days"],
                min_net_flow_usd=float(floor) if floor is not None else None,
            )
        )
    by_symbol = {s.token_symbol: s for s in specs}
    chosen = []
    for t in sorted(by_symbol) if tokens is None else tokens:
        if t not in by_symbol:
            raise InvalidSpecError(f"token {t!r} is not in token_specs")
        if not by_symbol[t].is_valid:
            raise InvalidSpecError(f"token {t!r} has an invalid parameter row: {by_symbol[t]}")
        chosen.append(by_symbol[t])
    return chosen


def spec_param(specs: list[TokenSpec], field: str, key: str = "token_symbol") -> Column:
    """Per-row lookup of a token parameter through a literal map keyed by token."""
    pairs = chain.from_iterable((F.lit(s.token_symbol), F.lit(getattr(s, field))) for s in specs)
    return F.create_map(*pairs)[F.col(key)]


@dataclass(frozen=True)
class PnlBand:
    bucket_order: int
    pnl_bucket: str
    bucket_label: str
    bucket_color_hex: str
    lower_pct: float | None
    upper_pct: float | None


def load_pnl_bands(pnl_bands: DataFrame) -> list[PnlBand]:
    bands = [
        PnlBand(
            r["bucket_order"], r["pnl_bucket"], r["bucket_label"], r["bucket_color_hex"],
            r["lower_pct"], r["upper_pct"],
        )
        for r in _collect_config(pnl_bands, "pnl_bands")
    ]
    if not bands:
        raise ValueError("pnl_bands is empty")
    return sorted(bands, key=lambda b: b.bucket_order)
