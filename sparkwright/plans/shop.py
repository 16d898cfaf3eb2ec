"""Web-shop analytics export: traffic by channel, product views and orders, feed checks.

Distinct-visitor counts use Spark's distinct aggregation, which first groups
by (key, visitor) with partial aggregation, so a channel or product holding a
large share of hits is reduced on the map side before any shuffle.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkwright.functions.parsing import parse_compact_date
from sparkwright.operators import profile
from sparkwright.session import fresh_dir, read_table
from sparkwright.sources import partitions, sinks

CHANGE_BANDS = ("green", "blue", "red", "alert")


def sessions(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "shop_sessions")


def visitors_by_channel(spark: SparkSession, root: str) -> DataFrame:
    """Views and distinct visitors per channel, plus one overall row (a two-level rollup)."""
    s = sessions(spark, root)
    out = s.rollup("channelGrouping").agg(
        F.count("*").alias("views"), F.count_distinct("fullVisitorId").alias("unique_visitors"),
        F.grouping("channelGrouping").alias("_g"))
    return out.select("channelGrouping", (F.col("_g") == 1).alias("is_total"), "views", "unique_visitors")


def _page_views(s: DataFrame, once_per_visitor: bool) -> DataFrame:
    pages = s.where(F.col("type") == "PAGE")
    if once_per_visitor:
        return pages.groupBy("v2ProductName").agg(F.count_distinct("fullVisitorId").alias("views"))
    return pages.groupBy("v2ProductName").agg(F.count("*").alias("views"))


def top_products_by_views(spark: SparkSession, root: str, k: int = 5, once_per_visitor: bool = False) -> DataFrame:
    """The ``k`` most viewed products (raw hits or distinct visitors), ties by name, null last."""
    counts = _page_views(sessions(spark, root), once_per_visitor)
    order = [F.col("views").desc(), F.col("v2ProductName").asc_nulls_last()]
    top = counts.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"),
                      F.col("v2ProductName").alias("product_name"), "views")


def product_order_metrics(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Views, orders, units and units per order for the ``k`` most viewed products."""
    pages = sessions(spark, root).where(F.col("type") == "PAGE")
    per = pages.groupBy("v2ProductName").agg(
        F.count("*").alias("views"), F.count("productQuantity").alias("orders"),
        F.sum("productQuantity").alias("units"))
    order = [F.col("views").desc(), F.col("v2ProductName").asc_nulls_last()]
    top = per.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"),
                      F.col("v2ProductName").alias("product_name"), "views", "orders", "units",
                      F.try_divide(F.col("units").cast("double"), F.col("orders").cast("double")).alias("avg_per_order"))


def channel_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Visits, orders, revenue and orders per visit of each channel.

    An order that shows in several hits counts once, with its largest revenue.
    """
    hits = sessions(spark, root)
    visits = hits.groupBy("channelGrouping").agg(F.count_distinct("fullVisitorId", "visitId").alias("visits"))
    orders = hits.where(F.col("transactionId").isNotNull()).groupBy("channelGrouping", "transactionId") \
        .agg(F.max("transactionRevenue").alias("revenue")).groupBy("channelGrouping") \
        .agg(F.count("*").alias("orders"), F.coalesce(F.sum("revenue"), F.lit(0)).alias("revenue"))
    return visits.join(orders, "channelGrouping", "left").select(
        "channelGrouping", "visits", F.coalesce("orders", F.lit(0)).alias("orders"),
        (F.coalesce("revenue", F.lit(0)) / 1_000_000).alias("revenue"), (F.coalesce("orders", F.lit(0)) / F.col("visits")).alias("order_rate"))


FUNNEL = ["visit", "product view", "add to cart", "checkout", "purchase"]
#: The shop's action code that belongs to each step after the first.
FUNNEL_ACTIONS = ["2", "3", "5", "6"]


def shop_funnel(spark: SparkSession, root: str) -> DataFrame:
    """How many visits of each channel reach each step towards a purchase, and their share of the step before.

    A visit reaches a step with an action of that step or a later one, in any order.
    """
    action = F.array_position(F.array(*map(F.lit, FUNNEL_ACTIONS)), F.col("eCommerceAction_type"))
    furthest = sessions(spark, root).groupBy("channelGrouping", "fullVisitorId", "visitId").agg(F.max(F.coalesce(action, F.lit(0))).alias("furthest"))
    reached = furthest.groupBy("channelGrouping").agg(*[F.count_if(F.col("furthest") >= k).alias(f"s{k}") for k in range(len(FUNNEL))])
    rows = [F.struct(F.lit(k).alias("step"), F.lit(name).alias("step_name"), F.col(f"s{k}").alias("visits"),
                     (F.try_divide(f"s{k}", f"s{k - 1}") if k else F.lit(None).cast("double")).alias("step_rate"))
            for k, name in enumerate(FUNNEL)]
    return reached.select("channelGrouping", F.explode(F.array(*rows)).alias("r")).select("channelGrouping", "r.*")


def session_cleanup_job(spark: SparkSession, root: str, output_root: str | None = None) -> DataFrame:
    """Publish the export without repeated hits, and return the published rows once none is found to be repeated."""
    path = sinks.write_parquet(sessions(spark, root).distinct(), output_root or fresh_dir(spark, "clean-sessions"))
    clean = spark.read.parquet(path)
    if not profile.duplicate_groups(clean).isEmpty():
        raise RuntimeError(f"{path} holds repeated rows")
    return clean


def session_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of identical hits (all columns equal, null matching null) occurring more than once."""
    return profile.duplicate_groups(sessions(spark, root))


def column_codebook(spark: SparkSession, root: str) -> DataFrame:
    """Each column's position, name, type and non-null count, with the row count."""
    return profile.codebook(sessions(spark, root))


def drop_empty_columns(spark: SparkSession, root: str) -> DataFrame:
    """Which columns hold no value at all (and so would be dropped)."""
    return profile.empty_columns(sessions(spark, root))


def change_band(change_pct) -> "F.Column":
    """Traffic-light band: green above 100, blue in (-5, 100], red below -5, alert at exactly -5 or null."""
    c = change_pct
    return (F.when(c.isNull() | F.isnan(c), F.lit("alert"))
            .when(c > 100, F.lit("green"))
            .when(c > -5, F.lit("blue"))
            .when(c < -5, F.lit("red"))
            .otherwise(F.lit("alert")))


def snapshot_monitor(spark: SparkSession, root: str) -> DataFrame:
    """Day-over-day change of the daily row count with a dashboard band."""
    s = sessions(spark, root).select(parse_compact_date(F.col("date")).alias("key_date")).where(
        F.col("key_date").isNotNull())
    daily = s.groupBy("key_date").agg(F.count("*").alias("current_count"))
    prev = daily.select(F.date_add("key_date", 1).alias("key_date"), F.col("current_count").alias("reference_count"))
    out = daily.join(prev, "key_date", "left").select(
        "key_date", F.date_sub("key_date", 1).alias("reference_date"), "current_count",
        F.coalesce("reference_count", F.lit(0).cast("bigint")).alias("reference_count"))
    pct = F.when(F.col("reference_count") != 0,
                 (F.col("current_count") - F.col("reference_count")) / F.col("reference_count") * 100.0)
    return out.withColumn("change_pct", pct.cast("double")).withColumn("band", change_band(F.col("change_pct")))


def keyed_by_date(spark: SparkSession, root: str, start: _dt.date | None = None,
                  end: _dt.date | None = None) -> DataFrame:
    """shop_sessions with ``key_date`` parsed from its yyyyMMdd text (unparsable rows dropped).

    With bounds, a plain string range on the raw text is added as well: for
    eight-digit text, string order is date order, so this filter reaches the
    Parquet scan and skips row groups; the parsed-date filter stays exact.
    """
    s = sessions(spark, root)
    if start is not None and end is not None:
        s = s.where(F.col("date").between(start.strftime("%Y%m%d"), end.strftime("%Y%m%d")))
    out = s.select(parse_compact_date(F.col("date")).alias("key_date"), *s.columns).where(
        F.col("key_date").isNotNull())
    if start is not None and end is not None:
        out = out.where(F.col("key_date").between(F.lit(start), F.lit(end)))
    return out


def lookback_window(process_date: str | _dt.date, lookback: int) -> tuple[_dt.date, _dt.date]:
    """[start, end] with end two days before ``process_date`` and start |lookback| days before end."""
    d = _dt.date.fromisoformat(str(process_date))
    end = d - _dt.timedelta(days=2)
    return end - _dt.timedelta(days=abs(int(lookback))), end


def lookback_window_read(spark: SparkSession, root: str, process_date: str = "2024-03-20",
                         lookback: int = -7) -> DataFrame:
    """Rows whose date falls in the look-back window ending two days before ``process_date``."""
    start, end = lookback_window(process_date, lookback)
    return keyed_by_date(spark, root, start, end)


def purge_window(today: str | _dt.date, lookback: int) -> tuple[_dt.date, _dt.date]:
    """The ``lookback + 1`` days ending at ``today``, today included."""
    if lookback < 0:
        raise ValueError("lookback must be non-negative")
    d = _dt.date.fromisoformat(str(today))
    return d - _dt.timedelta(days=int(lookback)), d


def purge_latest_days(spark: SparkSession, root: str, today: str = "2024-03-31", lookback: int = 3, dry_run: bool = True,
                      table: str | None = None) -> DataFrame:
    """The date partitions inside the latest ``lookback + 1`` days, with their row counts.

    ``table`` names the stored feed, partitioned by ``key_date``; unless
    ``dry_run``, exactly the listed partitions are dropped from it, files
    included.  Without a table the days of the raw feed are listed.
    """
    if table is not None:
        return partitions.purge_latest_days(spark, table, "key_date", today, lookback, dry_run)
    if not dry_run:
        raise ValueError("name the table whose partitions are to be dropped")
    start, end = purge_window(today, lookback)
    return keyed_by_date(spark, root, start, end).groupBy("key_date").agg(F.count("*").alias("n_rows"))


VISITORS_BY_CHANNEL_SQL = """
SELECT channelGrouping, false AS is_total, COUNT(*) AS views, COUNT(DISTINCT fullVisitorId) AS unique_visitors
FROM shop_sessions GROUP BY channelGrouping
UNION ALL
SELECT NULL, true, COUNT(*), COUNT(DISTINCT fullVisitorId) FROM shop_sessions
"""

TOP_PRODUCTS_BY_VIEWS_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY views DESC, v2ProductName ASC NULLS LAST) AS INTEGER) AS rank,
       v2ProductName AS product_name, views
FROM (SELECT v2ProductName, COUNT(*) AS views FROM shop_sessions WHERE type = 'PAGE' GROUP BY v2ProductName)
ORDER BY views DESC, v2ProductName ASC NULLS LAST LIMIT 5
"""

PRODUCT_ORDER_METRICS_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY views DESC, v2ProductName ASC NULLS LAST) AS INTEGER) AS rank,
       v2ProductName AS product_name, views, orders, units,
       CASE WHEN orders > 0 THEN CAST(units AS DOUBLE) / orders END AS avg_per_order
FROM (SELECT v2ProductName, COUNT(*) AS views, COUNT(productQuantity) AS orders,
             CAST(SUM(productQuantity) AS BIGINT) AS units
      FROM shop_sessions WHERE type = 'PAGE' GROUP BY v2ProductName)
ORDER BY views DESC, v2ProductName ASC NULLS LAST LIMIT 5
"""

SESSION_DUPLICATE_GROUPS_SQL = """
SELECT *, COUNT(*) AS row_count FROM shop_sessions GROUP BY ALL HAVING COUNT(*) > 1
"""

COLUMN_CODEBOOK_SQL = """
WITH c AS (SELECT column_name, CAST(ordinal_position AS INTEGER) AS position FROM information_schema.columns
           WHERE table_name = 'shop_sessions')
SELECT position, column_name,
  CASE column_name WHEN 'visitId' THEN 'bigint' WHEN 'time' THEN 'bigint' WHEN 'productQuantity' THEN 'bigint'
                   WHEN 'transactionRevenue' THEN 'bigint' ELSE 'string' END AS data_type,
  CASE column_name
    WHEN 'fullVisitorId' THEN (SELECT COUNT(fullVisitorId) FROM shop_sessions)
    WHEN 'visitId' THEN (SELECT COUNT(visitId) FROM shop_sessions)
    WHEN 'date' THEN (SELECT COUNT(date) FROM shop_sessions)
    WHEN 'time' THEN (SELECT COUNT(time) FROM shop_sessions)
    WHEN 'channelGrouping' THEN (SELECT COUNT(channelGrouping) FROM shop_sessions)
    WHEN 'type' THEN (SELECT COUNT(type) FROM shop_sessions)
    WHEN 'productSKU' THEN (SELECT COUNT(productSKU) FROM shop_sessions)
    WHEN 'v2ProductName' THEN (SELECT COUNT(v2ProductName) FROM shop_sessions)
    WHEN 'productQuantity' THEN (SELECT COUNT(productQuantity) FROM shop_sessions)
    WHEN 'eCommerceAction_type' THEN (SELECT COUNT(eCommerceAction_type) FROM shop_sessions)
    WHEN 'transactionRevenue' THEN (SELECT COUNT(transactionRevenue) FROM shop_sessions)
    WHEN 'transactionId' THEN (SELECT COUNT(transactionId) FROM shop_sessions)
    WHEN 'pageTitle' THEN (SELECT COUNT(pageTitle) FROM shop_sessions) END AS n_non_null,
  (SELECT COUNT(*) FROM shop_sessions) AS n_rows
FROM c
"""

SNAPSHOT_MONITOR_SQL = """
WITH d AS (SELECT try_strptime(date, '%Y%m%d')::DATE AS key_date FROM shop_sessions
           WHERE regexp_matches(date, '^[0-9]{8}$')),
c AS (SELECT key_date, COUNT(*) AS n FROM d WHERE key_date IS NOT NULL GROUP BY key_date),
j AS (SELECT a.key_date, CAST(a.key_date - INTERVAL 1 DAY AS DATE) AS reference_date, a.n AS current_count,
             COALESCE(b.n, 0) AS reference_count
      FROM c a LEFT JOIN c b ON b.key_date = a.key_date - INTERVAL 1 DAY),
p AS (SELECT *, CASE WHEN reference_count <> 0 THEN (current_count - reference_count) / reference_count * 100.0 END AS change_pct FROM j)
SELECT key_date, reference_date, current_count, CAST(reference_count AS BIGINT) AS reference_count, change_pct,
  CASE WHEN change_pct IS NULL THEN 'alert' WHEN change_pct > 100 THEN 'green' WHEN change_pct > -5 THEN 'blue'
       WHEN change_pct < -5 THEN 'red' ELSE 'alert' END AS band
FROM p
"""

LOOKBACK_WINDOW_READ_SQL = """
SELECT try_strptime(date, '%Y%m%d')::DATE AS key_date, * FROM shop_sessions
WHERE regexp_matches(date, '^[0-9]{8}$') AND try_strptime(date, '%Y%m%d')::DATE BETWEEN DATE '2024-03-11' AND DATE '2024-03-18'
"""

PURGE_LATEST_DAYS_SQL = """
SELECT try_strptime(date, '%Y%m%d')::DATE AS key_date, COUNT(*) AS n_rows FROM shop_sessions
WHERE regexp_matches(date, '^[0-9]{8}$') AND try_strptime(date, '%Y%m%d')::DATE BETWEEN DATE '2024-03-28' AND DATE '2024-03-31'
GROUP BY 1
"""

CHANNEL_REVENUE_SQL = """
WITH o AS (SELECT channelGrouping, transactionId, MAX(transactionRevenue) AS r FROM shop_sessions WHERE transactionId IS NOT NULL GROUP BY ALL),
v AS (SELECT channelGrouping, COUNT(DISTINCT (fullVisitorId, visitId)) AS visits FROM shop_sessions GROUP BY 1)
SELECT v.channelGrouping, visits, COUNT(transactionId) AS orders, COALESCE(SUM(r), 0) / 1000000 AS revenue, COUNT(transactionId) / visits AS order_rate
FROM v LEFT JOIN o ON o.channelGrouping = v.channelGrouping GROUP BY v.channelGrouping, visits
"""

SHOP_FUNNEL_SQL = """
WITH v AS (SELECT channelGrouping, fullVisitorId, visitId,
                  MAX(CASE eCommerceAction_type WHEN '2' THEN 1 WHEN '3' THEN 2 WHEN '5' THEN 3 WHEN '6' THEN 4 ELSE 0 END) AS top
           FROM shop_sessions GROUP BY ALL),
s AS (SELECT unnest([0, 1, 2, 3, 4]) AS step, unnest(['visit', 'product view', 'add to cart', 'checkout', 'purchase']) AS step_name),
c AS (SELECT channelGrouping, step, step_name, COUNT(*) FILTER (WHERE top >= step) AS visits FROM v, s GROUP BY ALL)
SELECT channelGrouping, step, step_name, visits,
       visits / NULLIF(LAG(visits) OVER (PARTITION BY channelGrouping ORDER BY step), 0) AS step_rate
FROM c
"""

SESSION_CLEANUP_JOB_SQL = "SELECT DISTINCT * FROM shop_sessions"
