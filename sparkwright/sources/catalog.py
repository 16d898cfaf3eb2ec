"""Catalog tables: external registration, dated and sharded tables, partition listing and purging."""

from __future__ import annotations

import datetime as _dt
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkwright.operators.relational import union_by_name

#: How the Hive catalog and the in-memory one write a null partition value.
NULL_PARTITION = ("__HIVE_DEFAULT_PARTITION__", "null")
_IDENT = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def identifier(name: str) -> str:
    """Validate a plain database or table name and return it quoted."""
    if not _IDENT.match(name):
        raise ValueError(f"not a plain identifier: {name!r}")
    return f"`{name}`"


def register_external_table(spark: SparkSession, database: str, table: str, location: str,
                            schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Create the database if absent and declare ``table`` over files already at ``location``.

    The schema is stated explicitly, and no data is moved, copied or deleted.
    Registering again replaces an earlier external declaration, so the table
    always shows the given location.  A table that owns its data is left alone
    and reported as an error.
    """
    db = identifier(database)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}")
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    loc = location.replace("'", "\\'")
    if spark.catalog.tableExists(f"{db}.{identifier(table)}"):
        if spark.catalog.getTable(f"{db}.{identifier(table)}").tableType != "EXTERNAL":
            raise ValueError(f"{database}.{table} exists and is not an external table")
        spark.sql(f"DROP TABLE {db}.{identifier(table)}")
    spark.sql(f"CREATE TABLE {db}.{identifier(table)} ({ddl}) USING {fmt} LOCATION '{loc}'")
    return spark.table(f"{db}.{identifier(table)}")


def read_dated_table(spark: SparkSession, ingest_date: str | _dt.date, database: str, table: str) -> DataFrame:
    """Scan ``<database>_<yyyyMMdd>.<table>`` (one database per ingest day)."""
    d = _dt.date.fromisoformat(str(ingest_date)).strftime("%Y%m%d")
    return spark.table(f"{identifier(database + '_' + d)}.{identifier(table)}")


def register_folder(spark: SparkSession, folder: str, pattern: str, database: str) -> None:
    """Declare every Parquet table ``<folder>/<name>.parquet`` whose name matches a wildcard ``pattern`` in ``database``."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{pattern}.parquet")
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    for found in fs.globStatus(path):
        location = found.getPath().toString()
        register_external_table(spark, database, found.getPath().getName().removesuffix(".parquet"), location,
                                spark.read.parquet(location).schema)


def read_shards(spark: SparkSession, database: str, prefix: str, suffixes: Iterable[str] | None = None,
                first: str | None = None, last: str | None = None, suffix_column: str = "_table_suffix") -> DataFrame:
    """Rows of the tables ``<prefix>*`` of a database, with the rest of each table's name as ``suffix_column``.

    ``suffixes`` lists the tables to read; ``first`` and ``last`` bound them, both
    included, in order of their text.  Tables are chosen by name from the catalog,
    so the others are never opened.  Columns missing from a table are null.
    """
    wanted = None if suffixes is None else set(suffixes)
    names = sorted(t.name for t in spark.catalog.listTables(database) if t.name.startswith(prefix))
    chosen = [n for n in names if (s := n.removeprefix(prefix)) is not None and (wanted is None or s in wanted)
              and (first is None or s >= first) and (last is None or s <= last)]
    if not chosen:
        raise ValueError(f"no table {prefix}* of {database} was chosen from {names}")
    return union_by_name(*[spark.table(f"{identifier(database)}.{identifier(n)}").withColumn(suffix_column, F.lit(n.removeprefix(prefix)))
                           for n in chosen])


def partition_values(spark: SparkSession, table: str, column: str) -> list[str | None]:
    """Values of one partition column of a partitioned catalog table (metadata only); None for the null partition."""
    out = []
    for row in spark.sql(f"SHOW PARTITIONS {table}").collect():
        for part in row[0].split("/"):
            k, _, v = part.partition("=")
            if k == column:
                out.append(None if v in NULL_PARTITION else v)
    return out


def drop_partitions(spark: SparkSession, table: str, column: str, values: list[str]) -> None:
    """Drop exactly the listed partitions of a catalog table."""
    for v in values:
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION ({identifier(column)} = '{v}')")
