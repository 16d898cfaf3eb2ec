"""Order and line-item reports built with the user-defined function surface.

These jobs show caller-defined logic running at scale: SQL temporary
and table functions evaluated inside generated code, and a mergeable fold whose
partial states are combined per partition before the shuffle.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwright.functions.udfs import fold_by_key, register_sql_function
from sparkwright.operators.relational import arg_max, sql_query
from sparkwright.session import fresh_dir, read_table
from sparkwright.sources import sinks


def lineitem_charge_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per return flag and line status: lines, the summed tax-plus-discount charge and the largest single rate.

    ``add_charges`` adds two charges (a null charge counts as 0); ``larger_rate``
    returns the larger of two values ignoring nulls.  Both are SQL temporary functions.
    """
    register_sql_function(spark, "add_charges", "a DOUBLE, b DOUBLE", "DOUBLE", "coalesce(a, 0) + coalesce(b, 0)")
    register_sql_function(spark, "larger_rate", "a DOUBLE, b DOUBLE", "DOUBLE", "greatest(a, b)")
    li = read_table(spark, root, "lineitem").select("l_returnflag", "l_linestatus", "l_tax", "l_discount")
    return sql_query(spark, {"charges_input": li}, """
        SELECT l_returnflag, l_linestatus, COUNT(*) AS n_lines,
               SUM(add_charges(l_tax, l_discount)) AS total_charge,
               MAX(larger_rate(l_tax, l_discount)) AS max_rate
        FROM charges_input GROUP BY l_returnflag, l_linestatus""")


def customer_order_value_fold(spark: SparkSession, root: str) -> DataFrame:
    """Mean order value per customer through a caller-defined (sum, count) fold."""
    o = read_table(spark, root, "orders").where(F.col("o_custkey").isNotNull() & F.col("o_totalprice").isNotNull())
    out = fold_by_key(
        o, ["o_custkey"], "o_totalprice", (0.0, 0.0),
        seq=lambda s, x: (s[0] + float(x), s[1] + 1.0),
        comb=lambda a, b: (a[0] + b[0], a[1] + b[1]),
        finish=lambda s: s[0] / s[1] if s[1] else None,
    )
    return out.select("o_custkey", F.col("result").alias("mean_order_value"))


def part_name_words(spark: SparkSession, root: str) -> DataFrame:
    """How many part names use each word; a name without words gives none."""
    register_sql_function(spark, "words_of", "name STRING", "TABLE (word STRING)",
                          r"SELECT w FROM explode(split(name, '\\s+')) AS t (w) WHERE w != ''")
    return sql_query(spark, {"named_parts": read_table(spark, root, "part").select("p_name")}, """
        SELECT word, COUNT(*) AS n FROM named_parts, LATERAL words_of(p_name) GROUP BY word""")


def largest_order_per_customer(spark: SparkSession, root: str) -> DataFrame:
    """Each customer's order with the highest total price (ties: higher order key)."""
    o = read_table(spark, root, "orders").where(F.col("o_custkey").isNotNull() & F.col("o_totalprice").isNotNull())
    best = arg_max(o.select("o_custkey", "o_orderkey", "o_totalprice", "o_orderdate"), ["o_custkey"], "o_totalprice",
                   "o_orderkey")
    return best.select("o_custkey", "o_orderkey", "o_totalprice", "o_orderdate")


def store_by_order(spark: SparkSession, root: str, buckets: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Store orders and their lines as tables split and sorted by order key, for joins without a shuffle."""
    run, where = uuid.uuid4().hex[:12], fresh_dir(spark, "by-order")
    return tuple(sinks.save_sorted(read_table(spark, root, name), f"{name}_by_order_{run}", key, f"{where}/{name}", buckets)
                 for name, key in (("orders", "o_orderkey"), ("lineitem", "l_orderkey")))


def line_totals(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Each order's stated total beside the total of its lines; orders without lines and lines without an order count too."""
    amount = F.col("l_extendedprice") * (1 - F.col("l_discount")) * (1 + F.col("l_tax"))
    totals = lines.groupBy("l_orderkey").agg(F.count("*").alias("n_lines"), F.sum(amount.cast("double")).alias("lines_total"))
    return orders.join(totals, F.col("o_orderkey") == F.col("l_orderkey"), "full").select(
        F.coalesce("o_orderkey", "l_orderkey").alias("order_key"), F.col("o_orderkey").isNotNull().alias("in_orders"),
        F.col("o_totalprice").cast("double").alias("stated_total"), F.coalesce("n_lines", F.lit(0)).alias("n_lines"), "lines_total")


def order_line_totals(spark: SparkSession, root: str) -> DataFrame:
    """Store both tables arranged by order, and put the total of each order's lines beside its stated total."""
    return line_totals(*store_by_order(spark, root))


ORDER_LINE_TOTALS_SQL = """
WITH l AS (SELECT l_orderkey, COUNT(*) AS n, SUM(l_extendedprice * (1 - l_discount) * (1 + l_tax)) AS total FROM lineitem GROUP BY 1)
SELECT COALESCE(o_orderkey, l_orderkey) AS order_key, o_orderkey IS NOT NULL AS in_orders, CAST(o_totalprice AS DOUBLE) AS stated_total,
       COALESCE(n, 0) AS n_lines, CAST(total AS DOUBLE) AS lines_total
FROM orders FULL JOIN l ON o_orderkey = l_orderkey
"""

LINEITEM_CHARGE_TOTALS_SQL = """
SELECT l_returnflag, l_linestatus, COUNT(*) AS n_lines, SUM(COALESCE(l_tax, 0) + COALESCE(l_discount, 0)) AS total_charge,
       MAX(CASE WHEN l_tax IS NULL THEN l_discount WHEN l_discount IS NULL THEN l_tax ELSE GREATEST(l_tax, l_discount) END) AS max_rate
FROM lineitem GROUP BY l_returnflag, l_linestatus
"""

CUSTOMER_ORDER_VALUE_FOLD_SQL = """
SELECT o_custkey, AVG(o_totalprice) AS mean_order_value FROM orders
WHERE o_custkey IS NOT NULL AND o_totalprice IS NOT NULL GROUP BY o_custkey
"""

PART_NAME_WORDS_SQL = r"""
SELECT word, COUNT(*) AS n FROM (SELECT unnest(regexp_split_to_array(trim(p_name), '\s+')) AS word FROM part
WHERE p_name IS NOT NULL AND trim(p_name) <> '') GROUP BY word
"""

LARGEST_ORDER_PER_CUSTOMER_SQL = """
SELECT o_custkey, o_orderkey, o_totalprice, o_orderdate FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY o_custkey ORDER BY o_totalprice DESC, o_orderkey DESC) AS rn
  FROM orders WHERE o_custkey IS NOT NULL AND o_totalprice IS NOT NULL) WHERE rn = 1
"""
