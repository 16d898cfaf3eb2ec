"""File sources.

``read_lines`` turns a folder (or glob) of text files into the
``(file_name, line_no, value)`` shape that the log, sales and extract jobs
consume.  Line numbers are exact even when a large file is split across many
tasks: each split's rows keep their order, so a per-split count and a running
offset per file give every line its 1-based position without funnelling a file
through a single task.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def plain_path(path: Column) -> Column:
    """A file's path as it is on storage; Spark's file metadata gives it URL-encoded."""
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))


def read_lines(spark: SparkSession, path: str, relative_to: str | None = None,
               max_broadcast_splits: int = 2_000_000) -> DataFrame:
    """Read text files as ``(file_name, line_no, value)`` rows.

    ``file_name`` is the file's path, made relative to ``relative_to`` when
    given.  ``line_no`` is the 1-based line position within its file.
    """
    raw = (
        spark.read.option("recursiveFileLookup", "true").text(path)
        .select(
            F.col("_metadata.file_path").alias("_path"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.monotonically_increasing_id().alias("_row"),
            "value",
        )
    )
    # One row per split: its first row id and its number of lines.
    splits = raw.groupBy("_path", "_block").agg(F.min("_row").alias("_first"), F.count("*").alias("_n"))
    before = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    offsets = splits.select("_path", "_block", "_first", "_offset").cache()
    # one row per input split (about 800k for 100 TB of 128 MB splits): broadcast it once counted,
    # so the raw lines are numbered where they were read instead of being shuffled
    side = F.broadcast(offsets) if offsets.count() <= max_broadcast_splits else offsets
    numbered = raw.join(side, ["_path", "_block"])
    name = plain_path(F.col("_path"))
    if relative_to:
        prefix = relative_to.rstrip("/") + "/"
        name = F.regexp_replace(name, r"^file:", "")
        name = F.when(name.startswith(prefix), F.substring(name, len(prefix) + 1, 1 << 30)).otherwise(name)
    return numbered.select(
        name.alias("file_name"),
        (F.col("_row") - F.col("_first") + F.col("_offset") + 1).alias("line_no"),
        "value",
    )


def exact_file_glob(path: str) -> str:
    """A glob that matches exactly one existing file (file streams need a pattern, not a file)."""
    path = path.rstrip("/")
    if os.path.isdir(path.replace("file:", "", 1)) or not path:
        return path
    return f"{path[:-1]}[{path[-1]}]"


def file_manifest(spark: SparkSession, path: str) -> DataFrame:
    """One row per text file: path, byte size and number of lines.

    Names come from the folder's listing: a scan passes over empty files.
    """
    def name(c: str) -> Column:  # listings and scans write the root of a local path differently
        return F.regexp_replace(plain_path(F.col(c)), "^file:/+", "file:///").alias("file_path")

    text = spark.read.text(path)
    listed = spark.createDataFrame([(f,) for f in text.inputFiles()], "file string").select(name("file"))
    read = text.groupBy(name("_metadata.file_path")).agg(F.max("_metadata.file_size").alias("n_bytes"), F.count("*").alias("n_lines"))
    return listed.join(read, "file_path", "left").select(
        "file_path", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n_bytes", "n_lines")])


def read_csv(spark: SparkSession, path: str, header: bool = True, infer_schema: bool = False) -> DataFrame:
    """CSV with a header line; all strings unless ``infer_schema`` (which costs a second scan)."""
    return spark.read.option("header", str(header).lower()).option("inferSchema", str(infer_schema).lower()).csv(path)


def read_csv_typed(spark: SparkSession, path: str, schema: str, columns: list[str] | None = None,
                   date_format: str = "yyyy-MM-dd", null_values: str = "") -> DataFrame:
    """Headerless CSV under a supplied schema, keeping ``columns``; unparsable values become null."""
    df = (spark.read.schema(schema).option("header", "false").option("mode", "PERMISSIVE")
          .option("dateFormat", date_format).option("nullValue", null_values).csv(path))
    return df.select(*columns) if columns else df


def read_json(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """JSON lines under a declared schema (maps, arrays and structs allowed)."""
    return spark.read.schema(schema).json(path)


def read_delimited(spark: SparkSession, path: str, schema: str, sep: str = "\x01", null_token: str = "\\N") -> DataFrame:
    """Hive-style delimited text: ``sep`` between fields, ``null_token`` for null, no quoting."""
    return (spark.read.schema(schema).option("sep", sep).option("nullValue", null_token).option("quote", "\u0000")
            .option("escape", "\u0000").csv(path))
