"""Sinks that publish output atomically.

A job never writes into the folder readers use.  Each run writes a new
``run=<id>`` folder under the output root; only after Spark's committer has
finished is an empty marker added under ``_commits/`` naming that run.
Readers take the newest marker.  A failed or killed run therefore leaves no
partial output visible, and a rerun neither doubles nor mixes rows.  Older
runs stay until an operator prunes them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

COMMITS = "_commits"


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def _commit_names(spark: SparkSession, root: str) -> list[str]:
    fs, _ = _hadoop_fs(spark, root)
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(f"{root}/{COMMITS}")
    if not fs.exists(folder):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(folder))


def _record_commit(spark: SparkSession, root: str, run: str) -> None:
    """Add an empty marker ``<seq>-<run>`` after the run's data is committed."""
    fs, _ = _hadoop_fs(spark, root)
    jvm = spark.sparkContext._jvm
    names = _commit_names(spark, root)
    # One more than the last number, not the number of markers: old markers may have been pruned.
    seq = int(names[-1].split("-", 1)[0]) + 1 if names else 0
    marker = jvm.org.apache.hadoop.fs.Path(f"{root}/{COMMITS}/{seq:010d}-{run}")
    fs.create(marker, False).close()


def latest_run(spark: SparkSession, root: str) -> str:
    """Folder of the last completed run published under ``root``."""
    names = _commit_names(spark, root.rstrip("/"))
    if not names:
        raise FileNotFoundError(f"no completed run under {root}")
    return f"{root.rstrip('/')}/{names[-1].split('-', 1)[1]}"


def publish(writer_of: Callable[[DataFrameWriter, str], None], df: DataFrame, root: str,
            run_id: str | None = None) -> str:
    """Write ``df`` with ``writer_of(df.write, path)`` into a new run folder, then record the commit.

    Returns the folder the run wrote.
    """
    run = f"run={run_id or uuid.uuid4().hex[:16]}"
    path = f"{root.rstrip('/')}/{run}"
    writer_of(df.write.mode("errorifexists"), path)
    _record_commit(df.sparkSession, root.rstrip("/"), run)
    return path


def write_parquet(df: DataFrame, root: str, partition_by: list[str] | None = None,
                  compression: str = "gzip", run_id: str | None = None, max_rows: int | None = None) -> str:
    """Publish ``df`` as Parquet, optionally partitioned, with the given codec and at most ``max_rows`` per file."""
    def w(writer: DataFrameWriter, path: str) -> None:
        if max_rows:
            writer = writer.option("maxRecordsPerFile", max_rows)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.option("compression", compression).parquet(path)
    return publish(w, df, root, run_id)


def write_json(df: DataFrame, root: str, date_format: str = "yyyy-MM-dd",
               compression: str = "gzip", run_id: str | None = None) -> str:
    """Publish ``df`` as compressed JSON lines with dates in ``date_format`` and microsecond timestamps."""
    def w(writer: DataFrameWriter, path: str) -> None:
        (writer.option("dateFormat", date_format).option("compression", compression)
         .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
         .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").json(path))
    return publish(w, df, root, run_id)


def write_csv(df: DataFrame, root: str, header: bool = False, run_id: str | None = None) -> str:
    """Publish ``df`` as CSV (no header line unless asked)."""
    def w(writer: DataFrameWriter, path: str) -> None:
        writer.option("header", str(header).lower()).option("dateFormat", "yyyy-MM-dd").csv(path)
    return publish(w, df, root, run_id)


def write_text(df: DataFrame, root: str, single_file: bool = False, run_id: str | None = None) -> str:
    """Publish a one-string-column DataFrame as text lines; one part file only on request."""
    out = df.repartition(1) if single_file else df

    def w(writer: DataFrameWriter, path: str) -> None:
        writer.text(path)
    return publish(w, out, root, run_id)


def save_sorted(df: DataFrame, name: str, key: str, location: str, buckets: int | None = None) -> DataFrame:
    """Store ``df`` as catalog table ``name``, split by a hash of ``key`` and sorted by it; returns the table.

    Tables stored with equally many ``buckets`` (by default the session's
    number of shuffle partitions) join and group by the key without a shuffle.
    Rows go to their bucket's task first, so a bucket is one sorted file.
    """
    spark = df.sparkSession
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    df.repartition(n, key).write.bucketBy(n, key).sortBy(key).option("path", location).saveAsTable(name)
    return spark.table(name)


def save_table(df: DataFrame, name: str, location_root: str, fmt: str = "parquet",
               run_id: str | None = None) -> str:
    """Store ``df`` as catalog table ``name``, replacing an older definition.

    Data goes to a fresh run folder first; the table is then re-pointed at it,
    so a failed write never leaves the table half-filled.
    """
    spark = df.sparkSession

    def w(writer: DataFrameWriter, path: str) -> None:
        writer.format(fmt).save(path)
    path = publish(w, df, location_root, run_id)
    schema_ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE TABLE {name} ({schema_ddl}) USING {fmt} LOCATION '{path}'")
    return path

