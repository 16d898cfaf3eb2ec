"""Exact quantiles from running counts over distinct values.

Every value is first counted (with partial aggregation, so a value shared by
most rows is one row from then on).  The distinct values are then placed in
ranges, and running counts inside each range plus the totals of the ranges before it tell which
value holds any wanted rank.  No group has to fit in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkwright.session import cut_lineage


def exact_quantiles(df: DataFrame, value: str, qs: list[float], keys: list[str] | None = None) -> DataFrame:
    """Linearly interpolated quantiles at position ``q (n - 1)`` of each group's sorted values.

    Null and NaN values are left out; a null key is a group of its own.  Returns
    one row per group holding values, with ``n`` and one column ``q<i>`` per
    requested quantile in the order given.
    """
    keys = list(keys or [])
    data = df.select(*keys, F.col(value).cast("double").alias("_v")).where("_v is not null and not isnan(_v)")
    levels = data.groupBy(*keys, "_v").agg(F.count("*").alias("_c"))
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Ranges come from a sample, so they are fixed before two steps rely on them.
    placed = cut_lineage(levels.repartitionByRange(parts, *keys, "_v").withColumn("_p", F.spark_partition_id()))

    by_range = Window.partitionBy(*keys).orderBy("_p")
    totals = placed.groupBy(*keys, "_p").agg(F.sum("_c").alias("_s"))
    ranges = totals.select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)], F.col("_p").alias("_q"),
                           F.coalesce(F.sum("_s").over(by_range.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"),
                           F.sum("_s").over(Window.partitionBy(*keys)).alias("n"))
    same = reduce(Column.__and__, [placed[k].eqNullSafe(ranges[f"_k{i}"]) for i, k in enumerate(keys)], placed["_p"] == ranges["_q"])
    upto = F.sum("_c").over(Window.partitionBy(*keys, "_p").orderBy("_v")) + F.col("_before")
    ranked = placed.join(ranges, same).withColumn("_upto", upto).withColumn("_from", F.col("_upto") - F.col("_c"))

    def at(rank: Column) -> Column:
        return F.max(F.when((F.col("_from") <= rank) & (rank < F.col("_upto")), F.col("_v")))

    out = []
    for i, q in enumerate(qs):
        place = F.lit(float(q)) * (F.col("n") - 1)
        low, high = at(F.floor(place)), at(F.ceil(place))
        out.append((low + (F.lit(float(q)) * (F.max("n") - 1) - F.floor(F.lit(float(q)) * (F.max("n") - 1))) * (high - low)).alias(f"q{i}"))
    found = ranked.groupBy(*keys).agg(F.max("n").alias("n"), *out)
    return found.where("n is not null")
