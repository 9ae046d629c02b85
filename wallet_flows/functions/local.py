"""Small DataFrames built from driver-side values.

Configuration rows and per-group summaries (a few rows per token) become a
single SQL ``VALUES`` relation, which the JVM parses in one call into a local
relation: no Python rows travel through an RDD, and no per-value calls cross
into the JVM. Every value is written in an exact form (strings and bytes as
hex, instants as epoch microseconds, doubles via their shortest repr).
"""

from __future__ import annotations

import math
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Above this many rows a literal relation gets unwieldy; fall back to createDataFrame.
LITERAL_ROWS = 20_000

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def _sql_literal(v, dtype: T.DataType) -> str:
    type_sql = dtype.simpleString()
    if v is None:
        return f"CAST(NULL AS {type_sql})"
    if isinstance(dtype, T.StringType):
        return f"CAST(X'{str(v).encode('utf-8').hex()}' AS STRING)"
    if isinstance(dtype, T.BinaryType):
        return f"X'{bytes(v).hex()}'"
    if isinstance(dtype, T.BooleanType):
        return "TRUE" if v else "FALSE"
    if isinstance(dtype, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
        return f"CAST({int(v)} AS {type_sql})"
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        f = float(v)
        text = "NaN" if math.isnan(f) else ("Infinity" if f > 0 else "-Infinity") if math.isinf(f) else repr(f)
        return f"CAST('{text}' AS {type_sql})"
    if isinstance(dtype, T.TimestampType):
        ts = v if v.tzinfo is not None else v.replace(tzinfo=timezone.utc)
        delta = ts - _EPOCH
        micros = (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds
        return f"timestamp_micros({micros})"
    if isinstance(dtype, T.DateType):
        d = v.date() if isinstance(v, datetime) else v
        assert isinstance(d, date)
        return f"DATE'{d.isoformat()}'"
    if isinstance(dtype, T.ArrayType):
        items = ", ".join(_sql_literal(x, dtype.elementType) for x in v)
        return f"CAST(array({items}) AS {type_sql})"
    raise TypeError(f"no literal form for {type_sql}")


def local_frame(spark: SparkSession, rows: list, schema: T.StructType | str) -> DataFrame:
    if isinstance(schema, str):
        schema = T._parse_datatype_string(schema)
    rows = [tuple(r) for r in rows]
    fields = schema.fields
    if len(rows) > LITERAL_ROWS:
        return spark.createDataFrame(rows, schema)
    names = [f"c{i}" for i in range(len(fields))]
    select = ", ".join(f"CAST({n} AS {f.dataType.simpleString()}) AS `{f.name}`" for n, f in zip(names, fields))
    if not rows:
        nulls = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in fields)
        return spark.sql(f"SELECT {nulls} WHERE false")
    values = ", ".join("(" + ", ".join(_sql_literal(v, f.dataType) for v, f in zip(r, fields)) + ")" for r in rows)
    return spark.sql(f"SELECT {select} FROM VALUES {values} AS t({', '.join(names)})")
