"""Row numbering within groups that does not put a large group into one task.

A window ``row_number() OVER (PARTITION BY g ORDER BY o)`` sorts each group in
a single task.  Here rows are range-partitioned on (g, o) across many tasks
and sorted within each; every task counts its rows per group, a running sum
over those small counts gives each task's offset within the group, and the
row number is the offset plus the local position.  The result is the same
numbering, computed by as many tasks as the data needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkwright.session import stored


def group_row_number(df: DataFrame, keys: list[str], order: list[str], name: str = "row_num",
                     partitions: int | None = None) -> DataFrame:
    """Add ``name``: the 1-based position of each row within its group, ordered by ``order``.

    ``order`` must make the order total (end it with a unique column).
    """
    cols = keys + order
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = df.repartitionByRange(n, *cols).sortWithinPartitions(*cols)
    spread = spread.withColumn("_pid", F.spark_partition_id()).withColumn("_mid", F.monotonically_increasing_id())
    # numbers belong to the stored order, so a lost executor cannot shift them
    spread = stored(spread, "row-numbers")
    per_task = spread.groupBy("_pid", *keys).agg(F.min("_mid").alias("_first"), F.count("*").alias("_n"))
    before = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    per_task = per_task.withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    # one row per (task, group): small, so adaptive execution broadcasts it when it fits
    out = spread.join((per_task.select(
        F.col("_pid").alias("_pid2"), *[F.col(k).alias(f"_k_{k}") for k in keys], "_first", "_off")),
        [spread["_pid"] == F.col("_pid2")] + [spread[k].eqNullSafe(F.col(f"_k_{k}")) for k in keys])
    out = out.withColumn(name, (F.col("_mid") - F.col("_first") + F.col("_off") + 1).cast("bigint"))
    return out.drop("_pid", "_mid", "_pid2", "_first", "_off", *[f"_k_{k}" for k in keys])
