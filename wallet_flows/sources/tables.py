"""Reading the input tables of a folder.

A table ``name`` lives at ``<folder>/<name>.parquet`` (one file or a folder of
files). Reads use the declared schema, so no file is opened to infer one.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from wallet_flows.sources.schemas import SCHEMAS
from wallet_flows.functions.local import local_frame


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def _same_type(a: T.DataType, b: T.DataType) -> bool:
    # Parquet has one timestamp physical type; both Spark flavours read it.
    stamps = (T.TimestampType, T.TimestampNTZType)
    if isinstance(a, stamps) and isinstance(b, stamps):
        return True
    return a == b


def schema_problems(found: T.StructType, declared: T.StructType) -> list[str]:
    """Differences in column names or types (nullability is not compared)."""
    problems = []
    found_by_name = {f.name: f.dataType for f in found.fields}
    declared_by_name = {f.name: f.dataType for f in declared.fields}
    for name, dtype in declared_by_name.items():
        if name not in found_by_name:
            problems.append(f"missing column {name}")
        elif not _same_type(found_by_name[name], dtype):
            problems.append(f"column {name} is {found_by_name[name].simpleString()}, not {dtype.simpleString()}")
    for name in found_by_name:
        if name not in declared_by_name:
            problems.append(f"unexpected column {name}")
    return problems


class RejectedInputError(ValueError):
    """No file of an input has the declared schema."""


@dataclass
class CheckedRead:
    frame: DataFrame
    accepted: list[str]
    rejected: dict[str, list[str]]


def read_checked(spark: SparkSession, path: str, declared: T.StructType) -> CheckedRead:
    """Read a table with its declared schema, leaving out files whose own schema differs.

    Each file's footer is compared with the declared schema; mismatching files
    are reported in ``rejected`` with the reasons and not read. Columns kept in folder
    names (``block_date=...``) count as the file's own. When no file is left, the read
    fails, so that a wrong delivery never replaces a good table by an empty one.
    """
    files = spark.read.schema(declared).parquet(path).inputFiles()
    in_folders = any(f"/{name}=" in f for f in files for name in declared.names)
    reader = lambda: spark.read.option("basePath", path) if in_folders else spark.read
    accepted, rejected = [], {}
    for f in sorted(files):
        problems = schema_problems(reader().parquet(f).schema, declared)
        if problems:
            rejected[f] = problems
        else:
            accepted.append(f)
    if accepted:
        frame = reader().schema(declared).parquet(*accepted)
    elif rejected:
        raise RejectedInputError(f"every file of {path} has another schema: {rejected}")
    else:
        frame = local_frame(spark, [], declared)
    return CheckedRead(frame, accepted, rejected)
