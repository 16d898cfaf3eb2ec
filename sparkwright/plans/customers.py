"""Customer, order and part reports on the relational tables.

Counts are aggregated before joining: (customer, part) pairs are reduced
with partial aggregation first, so the join back to customers moves one row
per customer rather than every line item.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwright.session import read_table


def customer_order_part_counts(spark: SparkSession, root: str) -> DataFrame:
    """Every customer with its number of orders and of distinct parts ordered (0 when none)."""
    c = read_table(spark, root, "customer").select("c_custkey", "c_name")
    o = read_table(spark, root, "orders").select("o_orderkey", "o_custkey")
    li = read_table(spark, root, "lineitem").select("l_orderkey", "l_partkey").where(F.col("l_partkey").isNotNull())
    n_orders = o.groupBy("o_custkey").agg(F.count_distinct("o_orderkey").alias("n_orders"))
    pairs = li.join(o, li.l_orderkey == o.o_orderkey).select("o_custkey", "l_partkey").distinct()
    n_parts = pairs.groupBy("o_custkey").agg(F.count("*").alias("n_parts"))
    out = c.join(n_orders, c.c_custkey == n_orders.o_custkey, "left").drop("o_custkey")
    out = out.join(n_parts, out.c_custkey == n_parts.o_custkey, "left").drop("o_custkey")
    return out.select("c_custkey", "c_name", F.coalesce("n_orders", F.lit(0).cast("bigint")).alias("n_orders"),
                      F.coalesce("n_parts", F.lit(0).cast("bigint")).alias("n_parts"))


def customer_one_hot(spark: SparkSession, root: str) -> DataFrame:
    """One indicator per market segment (sorted, none dropped) for every customer; balances pass through.

    The category list is a scalar subquery over the distinct segments, so the
    encoding is a single native projection with no model fitting.
    """
    c = read_table(spark, root, "customer")
    cats = c.where(F.col("c_mktsegment").isNotNull()).agg(F.sort_array(F.collect_set("c_mktsegment"))).scalar()
    seg = F.col("c_mktsegment")
    out = c.select("c_custkey", "c_acctbal", seg, cats.alias("categories"))
    out = out.withColumn("indicators", F.transform("categories", lambda k: F.when(k == seg, 1).otherwise(0)))
    return out.select("c_custkey", "c_acctbal", "categories", "indicators")


CUSTOMER_ORDER_PART_COUNTS_SQL = """
SELECT c.c_custkey, c.c_name, COUNT(DISTINCT o.o_orderkey) AS n_orders, COUNT(DISTINCT l.l_partkey) AS n_parts
FROM customer c LEFT JOIN orders o ON o.o_custkey = c.c_custkey LEFT JOIN lineitem l ON l.l_orderkey = o.o_orderkey
GROUP BY c.c_custkey, c.c_name
"""

CUSTOMER_ONE_HOT_SQL = """
WITH k AS (SELECT list_sort(list(DISTINCT c_mktsegment)) AS cats FROM customer WHERE c_mktsegment IS NOT NULL)
SELECT c_custkey, c_acctbal, k.cats AS categories,
       list_transform(k.cats, lambda x: CASE WHEN x = c_mktsegment THEN 1 ELSE 0 END)::INTEGER[] AS indicators
FROM customer, k
"""
