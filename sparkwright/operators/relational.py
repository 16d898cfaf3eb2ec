"""Relational helpers: SQL over named frames, per-key records and extremes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def sql_query(spark: SparkSession, frames: dict[str, DataFrame], query: str, args: dict | None = None) -> DataFrame:
    """Run ``query`` with each frame registered as a temporary view of its name.

    Values are bound as named parameters (``:name``), never pasted into the text.
    """
    for name, df in frames.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query, args=args or {})


def arg_max(df: DataFrame, keys: list[str], value: str, tie: str) -> DataFrame:
    """The whole record with the largest ``value`` per key (ties: largest ``tie``), one partial aggregate."""
    rec = F.struct(*[F.col(c) for c in df.columns])
    best = df.groupBy(*keys).agg(F.max_by(rec, F.struct(F.col(value), F.col(tie))).alias("_r"))
    return best.select("_r.*")


def group_records(df: DataFrame, keys: list[str], order: str) -> DataFrame:
    """Whole records per key as an array ordered by ``order`` (the array is as large as the group)."""
    rec = F.struct(F.col(order).alias("_o"), F.struct(*[F.col(c) for c in df.columns if c not in keys]).alias("r"))
    out = df.groupBy(*keys).agg(F.array_sort(F.collect_list(rec)).alias("_s"))
    return out.select(*keys, F.col("_s.r").alias("records"))


def union_by_name(*frames: DataFrame) -> DataFrame:
    """Append frames by column name; columns missing from a frame become null."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def select_by_position(df: DataFrame, start: int, stop: int | None = None) -> DataFrame:
    """Columns ``start`` (inclusive) to ``stop`` (exclusive) by position."""
    return df.select(*[F.col(f"`{c}`") for c in df.columns[start:stop]])


def sort_columns(df: DataFrame) -> DataFrame:
    """Columns in name order."""
    return df.select(*[F.col(f"`{c}`") for c in sorted(df.columns)])


def date_spine(bounds: DataFrame, start: str = "start", end: str = "end", name: str = "day") -> DataFrame:
    """One row per day from ``start`` to ``end`` (both included) of each bounds row; none when start > end.

    The number of rows follows the length of the range, never the size of any fact table.
    """
    s, e = F.col(start).cast("date"), F.col(end).cast("date")
    days = F.when(s <= e, F.sequence(s, e, F.expr("INTERVAL 1 DAY"))).otherwise(F.array().cast("array<date>"))
    others = [c for c in bounds.columns if c not in (start, end)]
    return bounds.select(*others, F.explode(days).alias(name))
