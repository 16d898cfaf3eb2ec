"""Rental-payment reports: first payments, lifetime value, daily counts and shares.

Per-customer figures are computed with one grouped aggregate (partial
aggregation before the shuffle), never with a window over the customer, so a
customer holding a large share of all payments does not pin one task.  Where a
per-customer figure is attached back to each payment, the join is left to
adaptive execution, which splits a skewed customer's partition.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkwright.functions.dates import is_weekend
from sparkwright.operators.relational import date_spine
from sparkwright.session import read_table

MONEY = "decimal(15,2)"


def payments(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "payments")


def first_weekend_payment_value(spark: SparkSession, root: str, min_first_amount: float = 5,
                                min_lifetime_value: float = 100) -> DataFrame:
    """Customers whose lowest-id payment fell on a weekend and exceeded ``min_first_amount``,
    and whose exact lifetime total exceeds ``min_lifetime_value``."""
    p = payments(spark, root)
    per_customer = p.groupBy("customer_id").agg(
        F.min_by(F.struct("payment_id", "payment_date", "amount"), "payment_id").alias("first"),
        F.sum("amount").cast(MONEY).alias("lifetime_value"),
    )
    return per_customer.where(
        is_weekend(F.col("first.payment_date"))
        & (F.col("first.amount") > F.lit(min_first_amount))
        & (F.col("lifetime_value") > F.lit(min_lifetime_value))
    ).select("customer_id", "first.payment_id", "first.payment_date", "first.amount", "lifetime_value")


def daily_payment_counts(spark: SparkSession, root: str, start: str | _dt.date | None = None,
                         end: str | _dt.date | None = None) -> DataFrame:
    """Payments and their exact sum on every day from ``start`` to ``end``; 0 on empty days.

    Bounds default to the first and last payment day.  The day spine comes from
    ``sequence`` over the bounds, so its size is the length of the range, not
    of the data.
    """
    p = payments(spark, root).select(F.to_date("payment_date").alias("day"), "amount")
    daily = p.groupBy("day").agg(F.count("*").alias("n_payments"), F.sum("amount").cast(MONEY).alias("amount"))
    bounds = p.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    lo = F.lit(start).cast("date") if start is not None else F.col("lo")
    hi = F.lit(end).cast("date") if end is not None else F.col("hi")
    spine = date_spine(bounds.select(lo.alias("start"), hi.alias("end")))
    return spine.join(daily, "day", "left").select(
        "day",
        F.coalesce("n_payments", F.lit(0).cast("bigint")).alias("n_payments"),
        F.coalesce("amount", F.lit(0).cast(MONEY)).alias("amount"),
    )


DAILY_PAYMENT_COUNTS_SQL = """
WITH b AS (SELECT MIN(CAST(payment_date AS DATE)) lo, MAX(CAST(payment_date AS DATE)) hi FROM payments),
spine AS (SELECT CAST(g.d AS DATE) AS day FROM b, generate_series(b.lo, b.hi, INTERVAL 1 DAY) g(d)),
daily AS (SELECT CAST(payment_date AS DATE) AS day, COUNT(*) n, SUM(amount) a FROM payments GROUP BY 1)
SELECT s.day, CAST(COALESCE(d.n, 0) AS BIGINT) AS n_payments, CAST(COALESCE(d.a, 0) AS DECIMAL(15,2)) AS amount
FROM spine s LEFT JOIN daily d ON s.day = d.day
"""


def staff_per_customer(spark: SparkSession, root: str, min_staff: int = 1) -> DataFrame:
    """Distinct staff members (a null staff counts as one value) and payments per customer."""
    p = payments(spark, root)
    # distinct (customer, staff) pairs first: a partial aggregate, then a per-customer count
    pairs = p.groupBy("customer_id", "staff_id").agg(F.count("*").alias("n"))
    out = pairs.groupBy("customer_id").agg(
        F.count("*").alias("n_staff"), F.sum("n").alias("n_payments")
    )
    return out.where(F.col("n_staff") >= min_staff)


STAFF_PER_CUSTOMER_SQL = """
SELECT customer_id, CAST(COUNT(*) AS BIGINT) AS n_staff, CAST(SUM(n) AS BIGINT) AS n_payments
FROM (SELECT customer_id, staff_id, COUNT(*) n FROM payments GROUP BY customer_id, staff_id) t
GROUP BY customer_id HAVING COUNT(*) >= 1
"""


def customer_payment_ids(spark: SparkSession, root: str) -> DataFrame:
    """Each customer's payment ids in ascending order, with their number."""
    p = payments(spark, root)
    out = p.groupBy("customer_id").agg(F.array_sort(F.collect_list("payment_id")).alias("payment_ids"))
    return out.select("customer_id", "payment_ids", F.size("payment_ids").alias("n"))


CUSTOMER_PAYMENT_IDS_SQL = """
SELECT customer_id, list_sort(list(payment_id)) AS payment_ids, CAST(COUNT(*) AS INTEGER) AS n
FROM payments GROUP BY customer_id
"""


def payment_share_of_customer(spark: SparkSession, root: str) -> DataFrame:
    """Each payment with its customer's exact lifetime total and its share of it."""
    p = payments(spark, root).select("payment_id", "customer_id", "amount")
    totals = p.groupBy("customer_id").agg(F.sum("amount").cast(MONEY).alias("customer_total"))
    joined = p.join(totals, "customer_id")
    share = F.when(F.col("customer_total") != 0, (F.col("amount") / F.col("customer_total")).cast("double"))
    return joined.select("payment_id", "customer_id", "amount", "customer_total", share.alias("share"))


PAYMENT_SHARE_OF_CUSTOMER_SQL = """
SELECT payment_id, customer_id, amount, CAST(t AS DECIMAL(15,2)) AS customer_total,
       CASE WHEN t <> 0 THEN CAST(amount AS DOUBLE) / CAST(t AS DOUBLE) END AS share
FROM (SELECT *, SUM(amount) OVER (PARTITION BY customer_id) AS t FROM payments)
"""


def customer_first_payment(spark: SparkSession, root: str) -> DataFrame:
    """Lowest-id payment beside the earliest payment date, flagging late-entered payments."""
    p = payments(spark, root)
    per = p.groupBy("customer_id").agg(
        F.min_by(F.struct("payment_id", "payment_date", "amount"), "payment_id").alias("f"),
        F.min("payment_date").alias("earliest_date"),
    )
    return per.select(
        "customer_id",
        F.col("f.payment_id").alias("first_id_payment_id"),
        F.col("f.payment_date").alias("first_id_date"),
        F.col("f.amount").alias("first_id_amount"),
        "earliest_date",
        (F.col("f.payment_date") > F.col("earliest_date")).alias("id_not_earliest"),
    )


CUSTOMER_FIRST_PAYMENT_SQL = """
SELECT p.customer_id, p.payment_id AS first_id_payment_id, p.payment_date AS first_id_date,
       p.amount AS first_id_amount, e.earliest_date, p.payment_date > e.earliest_date AS id_not_earliest
FROM payments p
JOIN (SELECT customer_id, MIN(payment_id) AS first_id, MIN(payment_date) AS earliest_date
      FROM payments GROUP BY customer_id) e
  ON p.customer_id = e.customer_id AND p.payment_id = e.first_id
"""


def staff_payment_days(spark: SparkSession, root: str, staff_id: int = 2, start: str | _dt.date | None = None,
                       end: str | _dt.date | None = None) -> DataFrame:
    """One staff member's payments by day, with an empty row for each day on which that person took none.

    The staff filter belongs to the join: applied afterwards, it would drop the
    empty days.  Bounds default to the first and last payment day of anyone.
    """
    p = payments(spark, root)
    days = p.agg(F.to_date(F.min("payment_date")).alias("lo"), F.to_date(F.max("payment_date")).alias("hi"))
    lo = F.lit(start).cast("date") if start is not None else F.col("lo")
    hi = F.lit(end).cast("date") if end is not None else F.col("hi")
    spine = date_spine(days.select(lo.alias("start"), hi.alias("end")))
    own = p.where(F.col("staff_id") == staff_id)
    return spine.join(own, spine["day"] == F.to_date(own["payment_date"]), "left").select("day", *p.columns)


def customer_retention(spark: SparkSession, root: str) -> DataFrame:
    """How many customers of each month's newcomers pay again in the months after, and what they spend.

    A cohort has a row for every month up to the latest payment, months without payments included.
    """
    months = read_table(spark, root, "payments").groupBy("customer_id", F.trunc("payment_date", "month").alias("month")) \
        .agg(F.sum("amount").alias("amount"))
    # a customer has one row per month by now, so no window is large
    own = months.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_id")))
    paid = own.groupBy("cohort_month", "month").agg(F.count("*").alias("n_customers"), F.sum("amount").alias("amount"))
    sizes = paid.where(F.col("month") == F.col("cohort_month")).select("cohort_month", F.col("n_customers").alias("cohort_size"))
    latest = months.agg(F.max("month")).scalar()
    grid = sizes.select("*", F.explode(F.sequence("cohort_month", latest, F.expr("INTERVAL 1 MONTH"))).alias("month"))
    n = F.coalesce("n_customers", F.lit(0))
    return grid.join(paid, ["cohort_month", "month"], "left").select(
        "cohort_month", "month", "cohort_size", n.alias("n_customers"), (n / F.col("cohort_size")).alias("retention"),
        F.coalesce("amount", F.lit(0)).cast("decimal(15,2)").alias("amount"))


CUSTOMER_RETENTION_SQL = """
WITH p AS (SELECT customer_id, CAST(date_trunc('month', payment_date) AS DATE) AS month, amount FROM payments),
c AS (SELECT customer_id, MIN(month) AS cohort_month FROM p GROUP BY 1),
s AS (SELECT cohort_month, COUNT(*) AS cohort_size FROM c GROUP BY 1),
g AS (SELECT cohort_month, cohort_size,
             CAST(unnest(generate_series(cohort_month, (SELECT MAX(month) FROM p), INTERVAL 1 MONTH)) AS DATE) AS month FROM s)
SELECT g.cohort_month, g.month, cohort_size, COUNT(DISTINCT p.customer_id) AS n_customers,
       COUNT(DISTINCT p.customer_id) / cohort_size AS retention, CAST(COALESCE(SUM(amount), 0) AS DECIMAL(15,2)) AS amount
FROM g LEFT JOIN (SELECT p.*, cohort_month FROM p JOIN c USING (customer_id)) p ON p.cohort_month = g.cohort_month AND p.month = g.month
GROUP BY g.cohort_month, g.month, cohort_size
"""
