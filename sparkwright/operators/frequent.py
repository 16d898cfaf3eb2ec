"""The most frequent texts of a column in which most texts are rare."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkwright.session import stored

#: Groups in which texts are counted first: the most rows a task holds for that, whatever it reads.
GROUPS = 1 << 18


def most_frequent(texts: DataFrame, k: int, groups: int = GROUPS) -> DataFrame:
    """The ``k`` most frequent texts of a one-column table and their count ``n_occurrences``, ties by text.

    No text occurs more often than all texts of its hash group together.  So the
    groups are counted first, and then only the texts of the largest ones.  Other
    groups are searched only if they are large enough to hold one of the ``k`` too.
    The counts are exact.  Rare texts, which are most of them, are never held or
    shuffled one by one, unless the ``k``-th text is rare itself.
    """
    column, = texts.columns
    order = [F.col("n_occurrences").desc(), F.col(column).asc()]
    grouped = texts.withColumn("text_group", F.pmod(F.xxhash64(column), F.lit(groups)).cast("int"))
    sizes = stored(grouped.groupBy("text_group").agg(F.count("*").alias("size")), "text-groups")

    def top_of(chosen: DataFrame) -> DataFrame:
        # At most ``groups`` small rows are broadcast, however long the table is.
        rows = grouped.join(F.broadcast(chosen.select("text_group")), "text_group", "left_semi")
        return rows.groupBy(column).agg(F.count("*").alias("n_occurrences")).orderBy(*order).limit(k)

    largest = sizes.orderBy(F.col("size").desc(), "text_group").limit(4 * k)
    found = stored(top_of(largest), "frequent-texts")
    kth = found.agg(F.count("*").alias("n"), F.min("n_occurrences").alias("least")).first()
    others = sizes.join(largest, "text_group", "left_anti").where(F.col("size") >= (kth.least if kth.n == k else 0))
    if others.isEmpty():
        return found
    return found.unionByName(top_of(others)).orderBy(*order).limit(k)
