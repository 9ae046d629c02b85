"""Dashboard backfills: a report rerun for each daily as-of instant.

Each run date is computed as an independent report (it sees only transfers
and quotes up to its own instant), written as its own ``run_date`` partition,
and then recorded in a progress log. A restart skips run dates already
recorded; a run that died before being recorded is simply redone, and its
partition overwritten.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wallet_flows.storage import ProgressLog, path_exists, write_partitions
from wallet_flows.functions.local import local_frame


def run_history(
    spark: SparkSession,
    out_dir: str,
    run_dates: list[date],
    compute: Callable[[date], DataFrame],
    columns: list[str],
    schema: T.StructType,
) -> DataFrame:
    """Write compute(run_date) for every run date not yet recorded; return all requested run dates.

    ``schema`` describes the rows when nothing has been written at all.
    """
    table = f"{out_dir}/table"
    progress = ProgressLog(spark, f"{out_dir}/progress")
    done = progress.done()
    for run_date in run_dates:
        if run_date in done:
            continue
        result = compute(run_date).withColumn("run_date", F.lit(run_date))
        write_partitions(result.coalesce(1), table, "run_date")
        progress.record([run_date])
    if not path_exists(spark, table):
        return local_frame(spark, [], schema).select(*columns)
    return (
        spark.read.parquet(table).filter(F.col("run_date").isin(run_dates)).select(*columns)
    )
