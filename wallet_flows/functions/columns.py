"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never call into Python.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from wallet_flows.specs import to_utc

MICROS_PER_DAY = 86_400_000_000

# The Ethereum mint/burn address: '0x' followed by forty zeros.
ZERO_EVM_ADDRESS = "0x" + "0" * 40


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: str | Column) -> Column:
    """UTC calendar day of a timestamp, whatever the session time zone is."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))


def ts_lit(ts: datetime | str) -> Column:
    """A timestamp literal for an instant; naive values are UTC."""
    return F.lit(to_utc(ts))


def evm_address_key(addr: str | Column) -> Column:
    """'0x' plus the 40 lower-case hex digits of a 20-byte address; NULL stays NULL."""
    return F.concat(F.lit("0x"), F.lower(F.hex(col(addr))))


def safe_div(num: Column, den: Column) -> Column:
    """Division that is NULL, not an error, when the divisor is 0."""
    return F.try_divide(num, den)


def negate(c: Column) -> Column:
    """0 - x, which keeps 0.0 positive (unary minus would give -0.0)."""
    return F.lit(0.0) - c


def relative_mismatch(a: Column, b: Column, volume: Column | None = None, tol: float = 1e-9) -> Column:
    """True when a and b differ by more than tol relative to their magnitude.

    Sums of amounts that cancel carry the rounding of the amounts, not of their small
    total; volume is then what was summed in all, and the difference is measured against it.
    """
    scale = F.greatest(F.abs(a), F.abs(b), *([] if volume is None else [F.abs(volume)]))
    return F.abs(a - b) > F.lit(tol) * scale
