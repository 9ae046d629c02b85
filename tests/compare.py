"""Helpers to compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import math
from datetime import datetime

import duckdb

TABLES = ("evm_transfers", "solana_transfers", "prices", "token_specs", "pnl_bands", "address_owners", "address_labels",
          "token_families")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, datetime) and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "__float__") and type(v).__name__ == "Decimal":
        return float(v)
    return v


def _sort_key(row):
    out = []
    for v in row:
        if isinstance(v, float):
            out.append((1, "" if math.isnan(v) else f"{v:.6g}"))
        elif v is None:
            out.append((0, ""))
        else:
            out.append((1, str(v)))
    return tuple(out)


def close(a, b, rel=1e-9, abs_tol=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    return a == b


def diff_rows(spark_rows, duck_rows, *, ordered=False, rel=1e-9, abs_tol=1e-6, limit=5) -> list[str]:
    left = [tuple(_norm(v) for v in r) for r in spark_rows]
    right = [tuple(_norm(v) for v in r) for r in duck_rows]
    problems = []
    if len(left) != len(right):
        problems.append(f"row counts differ: spark {len(left)} vs sql {len(right)}")
    if not ordered:
        left, right = sorted(left, key=_sort_key), sorted(right, key=_sort_key)
    for i, (a, b) in enumerate(zip(left, right)):
        if len(a) != len(b) or not all(close(x, y, rel, abs_tol) for x, y in zip(a, b)):
            problems.append(f"row {i}: spark {a} vs sql {b}")
            if len(problems) >= limit:
                break
    return problems
