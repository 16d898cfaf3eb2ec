"""Reports over tables kept in shards: page views by month, trips by year, and source-code commits."""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwright.session import fresh_dir, read_table
from sparkwright.sources import catalog, partitions


def store_months(views: DataFrame, path: str) -> str:
    """Store page views with one folder per month, once for all later reports; returns ``path``."""
    views.write.partitionBy("month").parquet(path)
    return path


def pageview_totals(spark: SparkSession, root: str, months: Iterable[int] | None = None, project: str = "wp",
                    pattern: str = "Red.*t", stored: str | None = None) -> DataFrame:
    """Views in all, per project, and per title of one project that matches a pattern.

    ``stored`` is a folder that ``store_months`` has filled; without one the table
    is stored first.  Only the folders of the chosen ``months`` are read, and one
    rollup gives all three levels.
    """
    views = spark.read.parquet(stored or store_months(read_table(spark, root, "page_views"), f"{fresh_dir(spark, 'page-views')}/by-month"))
    if months is not None:
        views = views.where(F.col("month").isin(*months))
    # Only titles that are asked for keep their name, so the rollup stays small.
    asked = F.when((F.col("project") == project) & F.col("title").rlike(pattern), F.col("title"))
    rolled = views.select("project", asked.alias("title"), "views").rollup("project", "title") \
        .agg(F.sum("views").alias("views"), F.grouping_id().alias("g"))
    level = F.when(F.col("g") == 3, "all").when(F.col("g") == 1, "project").otherwise("title")
    return rolled.where("g > 0 or title is not null").select(level.alias("level"), "project", "title", "views")


def trips(spark: SparkSession, root: str, years: Iterable[int] | None = None) -> DataFrame:
    """Trips of the yearly tables ``trips_<year>``, all or those of some years, with ``pickup_date``.

    The date is the calendar day of the pickup time as stored, whatever the table's year.
    """
    database = f"trips_{zlib.crc32(root.encode()):08x}"
    catalog.register_folder(spark, root, "trips_*", database)
    chosen = catalog.read_shards(spark, database, "trips_", None if years is None else map(str, years))
    return chosen.drop("_table_suffix").withColumn("pickup_date", F.to_date("pickup_datetime"))


def trips_per_year(spark: SparkSession, root: str, years: Iterable[int] | None = None) -> DataFrame:
    """Trips by year of pickup over the yearly tables of ``years``; a null pickup time is a year of its own."""
    return trips(spark, root, years).groupBy(F.year("pickup_datetime").alias("trip_year")).agg(F.count("*").alias("trip_count"))


def trip_partition_load(spark: SparkSession, root: str, table: str | None = None, day: str | None = None) -> DataFrame:
    """Load the yearly trip tables into one table by pickup date, and list its days with their trips.

    With ``day`` only that day of an existing ``table`` is loaded again.  Without a
    ``table`` a new one is made in the shared working folder.
    """
    name = table or f"trips_by_day_{uuid.uuid4().hex[:12]}"
    if day is None:
        partitions.load_days(trips(spark, root), name, "pickup_date", None if table else fresh_dir(spark, "trips-by-day"))
    else:
        partitions.replace_day(trips(spark, root), name, "pickup_date", day)
    return partitions.rows_per_day(spark, name, "pickup_date", "n_trips")


def commits_by_language(spark: SparkSession, root: str, year: int = 2016, min_count: int = 100) -> DataFrame:
    """Changed files per file ending, on weekdays and at weekends, in one year of commits.

    Endings are compared in lower case.  Those that are no file type (with odd
    characters, eight or more characters, or no letter) are left out, and so are
    rare ones with ``min_count`` files or fewer.
    """
    date = F.col("author.date")
    paths = read_table(spark, root, "commits").where(F.year(date) == year) \
        .select((F.weekday(date) < 5).alias("is_weekday"), F.explode("new_paths").alias("path")).where(F.contains("path", F.lit(".")))
    named = paths.select(F.lower(F.substring_index("path", ".", -1)).alias("lang"), "is_weekday")
    return named.where(~F.col("lang").rlike(r"[/(~_\-# ]") & F.col("lang").rlike("[a-z]") & (F.char_length("lang") < 8)) \
        .groupBy("lang", "is_weekday").agg(F.count("*").alias("numcommits")).where(F.col("numcommits") > min_count)


TRIP_PARTITION_LOAD_SQL = """
SELECT CAST(pickup_datetime AS DATE) AS pickup_date, COUNT(*) AS n_trips
FROM (SELECT * FROM trips_2015 UNION ALL SELECT * FROM trips_2016) GROUP BY 1
"""
