"""Tables partitioned by date: load them, replace or drop single days, read a range and count the rows of each day.

The date column is the table's only partition column and stands last.  Rows
without a date form a partition of their own.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwright.sources import catalog


def day_literal(day: str | _dt.date | None) -> str:
    return "NULL" if day is None else f"DATE'{_dt.date.fromisoformat(str(day))}'"


def load_days(rows: DataFrame, table: str, column: str, location: str | None = None) -> None:
    """Store ``rows`` by date, creating ``table`` if needed; every day among the rows is replaced, others stay.

    Loading the same rows again therefore changes nothing.  Without a
    ``location`` a new table owns its files, so dropping a day removes them.
    A day with very many rows is written by several tasks, small days share one.
    """
    spark = rows.sparkSession
    others = [c for c in rows.columns if c != column]
    if not spark.catalog.tableExists(table):
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.select(*others, column).schema)
        place = "LOCATION '{}'".format(location.replace("'", "\\'")) if location else ""
        spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet PARTITIONED BY (`{column}`) {place}")
    rows.select(*others, column).hint("rebalance", column).write.option("partitionOverwriteMode", "dynamic") \
        .insertInto(table, overwrite=True)


def replace_day(rows: DataFrame, table: str, column: str, day: str | _dt.date | None) -> None:
    """Put the ``rows`` of one day in place of the table's partition for it; no other partition is touched.

    Rows of other days are ignored.  If none are left the partition disappears.
    """
    spark, value = rows.sparkSession, day_literal(day)
    same_day = F.col(column).eqNullSafe(F.expr(value).cast("date"))
    names = ", ".join(f"`{c}`" for c in spark.table(table).columns if c != column)
    spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION (`{column}` = {value}) SELECT {names} FROM {{rows}}", rows=rows.where(same_day))
    if spark.table(table).where(same_day).isEmpty():
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION (`{column}` = {value})")


def read_days(spark: SparkSession, table: str, column: str, start: str | _dt.date, end: str | _dt.date) -> DataFrame:
    """Rows of the days from ``start`` to ``end``, both included, with their date; other days' files are not opened."""
    return spark.table(table).where(F.col(column).between(F.expr(day_literal(start)), F.expr(day_literal(end))))


def rows_per_day(spark: SparkSession, table: str, column: str, name: str = "n_rows") -> DataFrame:
    """Number of rows in every partition that has any; no other column is read."""
    return spark.table(table).groupBy(column).agg(F.count("*").alias(name))


def purge_latest_days(spark: SparkSession, table: str, column: str, today: str | _dt.date, lookback: int,
                      dry_run: bool = True) -> DataFrame:
    """The partitions of the ``lookback + 1`` days that end with ``today``, with their row counts.

    Unless ``dry_run``, exactly those partitions are dropped, files included.
    That needs a table that owns its files: those of an external table belong
    to someone else, so it is refused.
    """
    end = _dt.date.fromisoformat(str(today))
    if lookback < 0:
        raise ValueError("lookback must not be negative")
    if not dry_run and spark.catalog.getTable(table).tableType == "EXTERNAL":
        raise ValueError(f"{table} is an external table: its files would stay when its partitions are dropped")
    found = read_days(spark, table, column, end - _dt.timedelta(days=lookback), end) \
        .groupBy(F.col(column).cast("date").alias(column)).agg(F.count("*").alias("n_rows"))
    # at most one row per day of the window; fetched first, so that it still lists what is dropped next
    listed = spark.createDataFrame(found.collect(), found.schema)
    if not dry_run:
        catalog.drop_partitions(spark, table, column, [str(r[0]) for r in listed.collect()])
    return listed
