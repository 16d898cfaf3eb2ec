"""Session helpers: where durable scratch data goes, and how tables are found.

Jobs that cut lineage or publish intermediate output need a folder that every
executor can reach.  That folder is the session's ``spark.checkpoint.dir``
setting; on a cluster it must point at shared storage.  Only in local mode,
when the setting is absent, is a private temporary folder created for it.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_KEY = "spark.checkpoint.dir"


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints and job output.

    Reads ``spark.checkpoint.dir`` from the session.  When it is unset and the
    session runs in local mode, a fresh temporary folder is made and recorded
    in the session; on a cluster an unset value is an error, because a
    machine-local folder would not be visible to other executors.
    """
    root = spark.conf.get(CHECKPOINT_KEY, None)
    if not root:
        if not _is_local(spark):
            raise RuntimeError(
                f"{CHECKPOINT_KEY} is not set; point it at shared storage for this cluster"
            )
        root = tempfile.mkdtemp(prefix="sparkwright-ckpt-")
        spark.conf.set(CHECKPOINT_KEY, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the checkpoint root for one run of a job."""
    root = checkpoint_root(spark)
    path = f"{root.rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file:", "", 1), exist_ok=True)
    return path


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` stored as ``<root>/<name>.parquet``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan table ``name`` from a folder of Parquet tables."""
    return spark.read.parquet(table_path(root, name))


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new folder in the shared working folder and read it back.

    What follows starts from files: a lost executor costs no more than its own
    tasks, and nothing is kept in memory.
    """
    path = f"{fresh_dir(df.sparkSession, purpose)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def cut_lineage(df: DataFrame, eager: bool = True) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and return a short plan.

    Iterative jobs (boosting rounds, repeated re-weighting) call this every few
    steps so that plans and recovery lineage stay short, and so that a lost
    executor does not force a recomputation from the first step.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=eager)


def spread_for_cpu(df: DataFrame) -> DataFrame:
    """Hash-spread ``df`` over the session's task slots when its scan yields fewer partitions.

    CPU-heavy per-row work (regular expressions, tokenising) after reading a
    few unsplittable inputs (one row group, a gzip file) would otherwise run in
    a handful of tasks.  Inputs that already have enough splits are returned
    unchanged, so large scans pay no extra shuffle.  Rows are placed by a hash
    of their own values, which is deterministic on retry without the local
    sort that a round-robin repartition needs.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= slots:
        return df
    spread = df.repartition(slots, *[F.col(f"`{c}`") for c in df.columns])
    # A partition-id column is not deterministic, so the optimizer cannot push
    # later filters (which may run the expensive parsers) below the spread.
    fenced = spread.withColumn("_spread_task", F.spark_partition_id())
    return fenced.where(F.col("_spread_task") >= 0).drop("_spread_task")
