"""Where jobs keep intermediate and output tables.

Everything lands under the shared folder that the cluster names in
``spark.checkpoint.dir``. Only a local session without that setting gets a
private temporary folder, as tests do; on a cluster the setting is required,
because a machine-local folder would not survive the loss of an executor.
"""

from __future__ import annotations

import hashlib
import json
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from wallet_flows.functions.local import local_frame


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The reliable checkpoint folder of this session, set up if needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif _is_local(spark):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="wallet-flows-checkpoint-"))
    else:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    return sc.getCheckpointDir()


def work_root(spark: SparkSession) -> str:
    """Stable shared folder for job outputs and progress records."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = ensure_checkpoint_dir(spark).rstrip("/")
    # SparkContext appends a per-application folder; outputs live beside it.
    return current.rsplit("/", 1)[0]


def materialize(df: DataFrame) -> DataFrame:
    """Write a frame that several passes read to reliable storage and read it back.

    The frame is computed once and stored as Parquet in the checkpoint folder,
    which cuts its lineage: later passes (and task retries after a lost
    executor) read the files instead of recomputing the scans behind it.
    """
    spark = df.sparkSession
    path = f"{ensure_checkpoint_dir(spark).rstrip('/')}/frames/{uuid.uuid4().hex}"
    df.write.mode("error").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def fingerprint(*parts) -> str:
    """Short stable digest of job inputs and parameters, used to name outputs."""
    text = json.dumps([str(p) for p in parts], sort_keys=True)
    return hashlib.sha1(text.encode()).hexdigest()[:16]


def job_dir(spark: SparkSession, job: str, *parts) -> str:
    return f"{work_root(spark)}/wallet_flows/{job}/{fingerprint(*parts)}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when a folder or file exists (any Hadoop file system)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def is_written(spark: SparkSession, path: str) -> bool:
    """True when a table was written to this folder to the end; a stopped write leaves the folder alone."""
    return path_exists(spark, f"{path}/_SUCCESS")


def files_signature(spark: SparkSession, path: str) -> tuple[int, int, str]:
    """File count, total bytes and a digest of every file's name, size and modification time under a path.

    Outputs of resumable jobs are named by this, so new or rewritten input
    files start a fresh output instead of resuming over stale progress. The
    per-file digests are combined by addition, so the result does not depend
    on listing order and the driver holds no list of files, however many
    there are. A path that does not exist gives (0, 0, "0").
    """
    if not path_exists(spark, path):
        return 0, 0, "0"
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    it = fs.listFiles(hpath, True)
    count = total = combined = 0
    while it.hasNext():
        st = it.next()
        entry = f"{st.getPath().toString()}|{st.getLen()}|{st.getModificationTime()}".encode()
        combined = (combined + int.from_bytes(hashlib.sha1(entry).digest()[:8], "big")) % (1 << 64)
        count += 1
        total += st.getLen()
    return count, total, f"{combined:016x}"


def write_partitions(df: DataFrame, path: str, partition_col: str) -> None:
    """Overwrite only the partitions present in df, leaving the others as they are."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(path)
    )


class ProgressLog:
    """Append-only record of finished units (days or run dates) of a job.

    A unit is recorded only after its output partition is committed, so a
    restart redoes at most the unit that was in flight, and overwriting that
    partition again cannot double anything.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def done(self) -> set:
        if not path_exists(self.spark, self.path):
            return set()
        # With its schema given, a folder in which the first record was never finished reads as empty.
        return {r["unit"] for r in self.spark.read.schema("unit date").parquet(self.path).distinct().collect()}

    def record(self, units) -> None:
        units = sorted(set(units))
        if units:
            local_frame(self.spark, [(u,) for u in units], "unit date").write.mode("append").parquet(self.path)
