"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkwright.llm.staging import staged


def components(links: DataFrame) -> DataFrame:
    """Map every linked node to the smallest node it can reach: columns ``node``, ``component``.

    ``links`` has two columns of node numbers, in any direction; links of a node
    to itself and repeated links do no harm.  Alternating star contraction: each
    round connects larger neighbours, then smaller ones, to the least neighbour,
    until every component is a star.  Only minima are taken per node, so a
    node with very many neighbours is combined before it is shuffled.
    """
    a, b = links.columns
    edges = links.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct()
    edges, before = staged(edges, "links"), None
    while True:
        both = edges.union(edges.select("low", "high")).toDF("node", "next")
        least = both.groupBy("node").agg(F.min("next").alias("least")) \
            .select("node", F.least("node", "least").alias("least"))
        large = both.where("next > node").join(least, "node").select(F.col("next").alias("high"), F.col("least").alias("low"))
        lower = large.groupBy("high").agg(F.min("low").alias("least"))
        small = large.join(lower, "high").where("low != least").select(F.col("low").alias("high"), F.col("least").alias("low"))
        edges = staged(small.union(lower).distinct(), "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return edges.union(edges.select("low", "low").distinct()).toDF("node", "component")
