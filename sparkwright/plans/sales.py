"""Branch sales feed: parse raw CSV lines, attach cities, and report on the orders.

A line is split on every comma and typed field by field; a line is valid only
when every field it needs parses.  All reports start from the same parsed
projection, so the text is scanned and split once per job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkwright.functions.parsing import parse_decimal, parse_int, parse_short_date
from sparkwright.functions.sampling import key_uniform
from sparkwright.operators import profile
from sparkwright.session import read_table, spread_for_cpu
from sparkwright.sources import sinks
from sparkwright.sources.files import read_lines

HEADER = ["OrderDate", "Region", "Rep", "Item", "Units", "UnitCost", "Total"]


def split_fields(lines: DataFrame) -> DataFrame:
    """Split each line into its first seven comma-separated fields and type them."""
    parts = F.split(F.col("value"), ",", -1)

    def field(i: int):
        return F.get(parts, i)

    return lines.select(
        "file_name", "line_no",
        F.size(parts).alias("n_fields"),
        parse_short_date(field(0)).alias("order_date"),
        field(1).alias("region"), field(2).alias("rep"), field(3).alias("item"),
        parse_int(field(4)).alias("units"),
        parse_decimal(field(5)).alias("unit_cost"),
        parse_decimal(field(5), "decimal(30,8)").alias("unit_cost_exact"),
        parse_decimal(field(6)).alias("total"),
        F.col("value"),
    )


def valid_orders(lines: DataFrame, cost_required: bool = True) -> DataFrame:
    """Typed order lines whose every field parses (header and blank lines never do)."""
    t = split_fields(lines)
    ok = (F.col("n_fields") >= 7) & F.col("order_date").isNotNull() & F.col("units").isNotNull() & F.col("total").isNotNull()
    if cost_required:
        ok = ok & F.col("unit_cost").isNotNull()
    return t.where(ok).drop("n_fields", "value")


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Lines that fail to parse, with their file and line number."""
    t = split_fields(lines)
    ok = ((F.col("n_fields") >= 7) & F.col("order_date").isNotNull() & F.col("units").isNotNull()
          & F.col("unit_cost").isNotNull() & F.col("total").isNotNull())
    return t.where(~ok).select("file_name", "line_no", "value")


def with_city(orders: DataFrame, cities: DataFrame) -> DataFrame:
    """Attach each region's cities; unmatched regions drop, two cities give two rows.

    The lookup is a plain join: adaptive execution broadcasts it at run time
    when its measured size is small, and shuffles otherwise.
    """
    return orders.join(cities.select("region", "city"), "region").select(
        "file_name", "line_no", "order_date", "region", "rep", "item", "units", "unit_cost", "total", "city")


def orders(spark: SparkSession, root: str) -> DataFrame:
    return valid_orders(spread_for_cpu(read_table(spark, root, "sales_feed")))


# ---------------------------------------------------------------- named queries

def sales_feed_etl(spark: SparkSession, root: str) -> DataFrame:
    """Valid, typed order lines with their region's city."""
    return with_city(orders(spark, root), read_table(spark, root, "region_cities"))


def sales_by_region_rep(spark: SparkSession, root: str) -> DataFrame:
    """Lines, units, revenue and rounded mean unit cost per region and rep as written."""
    return orders(spark, root).groupBy("region", "rep").agg(
        F.count("*").alias("n_orders"),
        F.sum("units").cast("bigint").alias("total_units"),
        F.sum("total").alias("revenue"),
        # exact decimal mean, then half-up to cents (a binary double mean can sit just under .5)
        F.round(F.avg("unit_cost_exact"), 2).cast("double").alias("avg_unit_cost"),
    )


def region_item_units(spark: SparkSession, root: str) -> DataFrame:
    """Per region, a map from item to its total units (items summed before the map is built)."""
    per_item = orders(spark, root).groupBy("region", "item").agg(F.sum("units").cast("bigint").alias("u"))
    return per_item.groupBy("region").agg(
        F.map_from_entries(F.collect_list(F.struct("item", "u"))).alias("item_units"))


def sales_cost_impute(spark: SparkSession, root: str) -> DataFrame:
    """Fill a missing unit cost with the mean cost and recompute that line's total."""
    lines = valid_orders(read_table(spark, root, "sales_feed"), cost_required=False)
    fill = lines.agg(F.avg("unit_cost")).scalar()
    imputed = F.col("unit_cost").isNull()
    return lines.select(
        "file_name", "line_no", "units",
        F.coalesce(F.col("unit_cost"), fill).alias("unit_cost"),
        F.when(imputed, F.col("units") * fill).otherwise(F.col("total")).alias("total"),
        imputed.alias("imputed"),
    )


def sales_monthly_totals(spark: SparkSession, root: str) -> DataFrame:
    """Lines, units and revenue per calendar month (yyyy-MM)."""
    return orders(spark, root).groupBy(F.date_format("order_date", "yyyy-MM").alias("month")).agg(
        F.count("*").alias("n_lines"), F.sum("units").cast("bigint").alias("total_units"),
        F.sum("total").alias("revenue"))


def sales_top_orders(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` largest lines by total (ties by file and line)."""
    order = [F.col("total").desc(), F.col("file_name").asc(), F.col("line_no").asc()]
    top = orders(spark, root).orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"),
                      "file_name", "line_no", "order_date", "region", "rep", "item", "units", "total")


def sales_describe(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, sample deviation, extremes and exact quartiles of units, cost and total."""
    return profile.describe(orders(spark, root), ["units", "unit_cost", "total"])


def sales_total_histogram(spark: SparkSession, root: str, bins: int = 10) -> DataFrame:
    """Equal-width histogram of line totals."""
    return profile.histogram(orders(spark, root), "total", bins)


def sales_skew_kurtosis(spark: SparkSession, root: str) -> DataFrame:
    """Population skewness and excess kurtosis of units and totals."""
    return profile.shape_moments(orders(spark, root), ["units", "total"])


def sales_sample_fraction(spark: SparkSession, root: str, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Each valid line kept with probability ``fraction``, decided by a hash of seed and key."""
    o = orders(spark, root)
    return o.where(key_uniform(seed, "file_name", "line_no") < fraction).select(
        "file_name", "line_no", "order_date", "region", "total")


def sales_sample_n(spark: SparkSession, root: str, n: int = 1000, seed: int = 42) -> DataFrame:
    """Exactly min(n, N) distinct valid lines: the n smallest keyed hash draws (a top-n, not a sort)."""
    o = orders(spark, root)
    draw = key_uniform(seed, "file_name", "line_no")
    return o.orderBy(draw, "file_name", "line_no").limit(n).select(
        "file_name", "line_no", "order_date", "region", "total")


def csv_schema_inference(spark: SparkSession, root: str) -> DataFrame:
    """Type of each column in every file of the feed, to find the files whose values break the expected schema."""
    return profile.infer_types(spread_for_cpu(read_table(spark, root, "sales_feed").select("file_name", "value")), HEADER)


# ---------------------------------------------------------------- batch job

def run_sales_feed_etl(spark: SparkSession, input_path: str, cities_path: str, output_root: str) -> dict:
    """Full job: read every CSV file as text lines, keep rejects, attach cities, publish three formats.

    Parquet is partitioned by order year-month and gzip-compressed; JSON lines
    carry dates as yyyy-MM-dd; CSV has no header.
    """
    lines = read_lines(spark, input_path, relative_to=input_path)
    cities = spark.read.parquet(cities_path) if cities_path.endswith(".parquet") else (
        spark.read.option("header", "true").csv(cities_path))
    out = with_city(valid_orders(lines), cities)
    return {
        "rejected": sinks.write_parquet(rejected_lines(lines), f"{output_root}/rejected"),
        "parquet": sinks.write_parquet(out.withColumn("order_month", F.date_format("order_date", "yyyy-MM")),
                                       f"{output_root}/parquet", partition_by=["order_month"], compression="gzip"),
        "json": sinks.write_json(out, f"{output_root}/json", date_format="yyyy-MM-dd"),
        "csv": sinks.write_csv(out, f"{output_root}/csv", header=False),
    }


# ---------------------------------------------------------------- checking SQL (DuckDB)

_VALID_CTE = r"""
WITH f AS (
  SELECT file_name, line_no, string_split(value, ',') AS p FROM sales_feed),
t AS (
  SELECT file_name, line_no, len(p) AS nf,
    CASE WHEN regexp_matches(p[1], '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}$') THEN
      try_strptime(
        CAST(CASE WHEN CAST(split_part(p[1], '/', 3) AS INT) >= 69 THEN 1900 ELSE 2000 END + CAST(split_part(p[1], '/', 3) AS INT) AS VARCHAR)
        || '-' || split_part(p[1], '/', 1) || '-' || split_part(p[1], '/', 2), '%Y-%m-%d')::DATE END AS order_date,
    p[2] AS region, p[3] AS rep, p[4] AS item, trim(p[6], E' \t\r\n\f\x0B') AS unit_cost_text,
    CASE WHEN regexp_matches(trim(p[5], E' \t\r\n\f\x0B'), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(p[5], E' \t\r\n\f\x0B') AS INTEGER) END AS units,
    CASE WHEN regexp_matches(trim(p[6], E' \t\r\n\f\x0B'), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(trim(p[6], E' \t\r\n\f\x0B') AS DOUBLE) END AS unit_cost,
    CASE WHEN regexp_matches(trim(p[7], E' \t\r\n\f\x0B'), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(trim(p[7], E' \t\r\n\f\x0B') AS DOUBLE) END AS total
  FROM f),
v AS (SELECT * FROM t WHERE nf >= 7 AND order_date IS NOT NULL AND units IS NOT NULL AND unit_cost IS NOT NULL AND total IS NOT NULL)
"""

SALES_FEED_ETL_SQL = _VALID_CTE + """
SELECT v.file_name, v.line_no, v.order_date, v.region, v.rep, v.item, v.units, v.unit_cost, v.total, c.city
FROM v JOIN region_cities c ON v.region = c.region
"""

SALES_BY_REGION_REP_SQL = _VALID_CTE + """
SELECT region, rep, COUNT(*) AS n_orders, CAST(SUM(units) AS BIGINT) AS total_units, SUM(total) AS revenue,
       CAST((CAST(SUM(CAST(unit_cost_text AS DECIMAL(30,8))) * 100000000 AS HUGEINT) * 2 + COUNT(*) * 1000000)
            // (2 * COUNT(*) * 1000000) AS DOUBLE) / 100 AS avg_unit_cost
FROM v GROUP BY region, rep
"""

REGION_ITEM_UNITS_SQL = _VALID_CTE + """
SELECT region, map_from_entries(list({'k': item, 'v': u})) AS item_units
FROM (SELECT region, item, CAST(SUM(units) AS BIGINT) AS u FROM v GROUP BY region, item) GROUP BY region
"""

SALES_MONTHLY_TOTALS_SQL = _VALID_CTE + """
SELECT strftime(order_date, '%Y-%m') AS month, COUNT(*) AS n_lines, CAST(SUM(units) AS BIGINT) AS total_units,
       SUM(total) AS revenue
FROM v GROUP BY 1
"""

SALES_TOP_ORDERS_SQL = _VALID_CTE + """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY total DESC, file_name, line_no) AS INTEGER) AS rank,
       file_name, line_no, order_date, region, rep, item, units, total
FROM v ORDER BY total DESC, file_name, line_no LIMIT 10
"""

SALES_DESCRIBE_SQL = _VALID_CTE + """, m AS (
  SELECT 'units' AS column_name, CAST(units AS DOUBLE) AS x FROM v UNION ALL
  SELECT 'unit_cost', unit_cost FROM v UNION ALL SELECT 'total', total FROM v)
SELECT column_name, COUNT(x) AS count, AVG(x) AS mean, STDDEV_SAMP(x) AS std, MIN(x) AS min,
       quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, MAX(x) AS max
FROM m GROUP BY column_name
"""

SALES_TOTAL_HISTOGRAM_SQL = _VALID_CTE + """, r AS (SELECT MIN(total) lo, MAX(total) hi FROM v),
b AS (SELECT CASE WHEN r.hi = r.lo THEN 1 ELSE LEAST(10, CAST(FLOOR((v.total - r.lo) / ((r.hi - r.lo) / 10)) AS INTEGER) + 1) END AS bin
      FROM v, r),
c AS (SELECT bin, COUNT(*) n FROM b GROUP BY bin)
SELECT CAST(s.bin AS INTEGER) AS bin,
       CASE WHEN r.hi = r.lo THEN r.lo ELSE r.lo + (s.bin - 1) * ((r.hi - r.lo) / 10) END AS lo,
       CASE WHEN r.hi = r.lo THEN r.lo WHEN s.bin = 10 THEN r.hi ELSE r.lo + s.bin * ((r.hi - r.lo) / 10) END AS hi,
       CAST(COALESCE(c.n, 0) AS BIGINT) AS n
FROM r, range(1, 11) s(bin) LEFT JOIN c ON c.bin = s.bin
"""

SALES_SKEW_KURTOSIS_SQL = _VALID_CTE + """, m AS (
  SELECT 'units' AS column_name, CAST(units AS DOUBLE) AS x FROM v UNION ALL SELECT 'total', total FROM v),
s AS (SELECT column_name, COUNT(x) n, AVG(x) mu FROM m GROUP BY column_name),
c AS (SELECT m.column_name, s.n, AVG(POWER(x - mu, 2)) m2, AVG(POWER(x - mu, 3)) m3, AVG(POWER(x - mu, 4)) m4
      FROM m JOIN s USING (column_name) GROUP BY m.column_name, s.n)
SELECT column_name, n, CASE WHEN m2 > 0 THEN m3 / POWER(m2, 1.5) END AS skewness,
       CASE WHEN m2 > 0 THEN m4 / (m2 * m2) - 3 END AS kurtosis
FROM c
"""

SALES_COST_IMPUTE_SQL = _VALID_CTE.replace(
    "AND unit_cost IS NOT NULL AND total IS NOT NULL", "AND total IS NOT NULL") + """
SELECT file_name, line_no, units, COALESCE(unit_cost, (SELECT AVG(unit_cost) FROM v)) AS unit_cost,
       CASE WHEN unit_cost IS NULL THEN units * (SELECT AVG(unit_cost) FROM v) ELSE total END AS total,
       unit_cost IS NULL AS imputed
FROM v
"""

CSV_SCHEMA_INFERENCE_SQL = r"""
WITH t AS (SELECT file_name, trim(value, E' \t\r\n\f\x0B') AS v FROM sales_feed),
f AS (SELECT DISTINCT file_name FROM t),
c AS (SELECT f.file_name, n.i AS position, n.name AS column_name FROM f,
      (SELECT unnest(range(1, 8)) AS i, unnest(['OrderDate', 'Region', 'Rep', 'Item', 'Units', 'UnitCost', 'Total']) AS name) n),
x AS (SELECT t.file_name, i.position, trim(coalesce(string_split(v, ',')[i.position], ''), E' \t\r\n\f\x0B') AS field
      FROM t, (SELECT unnest(range(1, 8)) AS position) i WHERE v <> '' AND v <> 'OrderDate,Region,Rep,Item,Units,UnitCost,Total'),
n AS (SELECT file_name, position, COUNT(*) FILTER (WHERE field <> '') AS n_values,
             COUNT(*) FILTER (WHERE regexp_full_match(field, '[+-]?[0-9]+(\.[0-9]+)?')) AS n_numeric,
             COUNT(*) FILTER (WHERE regexp_full_match(field, '[+-]?[0-9]+')) AS n_int
      FROM x GROUP BY file_name, position)
SELECT c.file_name, CAST(c.position AS INTEGER) AS position, c.column_name,
       CASE WHEN coalesce(n_values, 0) = 0 THEN 'string' WHEN n_int = n_values THEN 'int'
            WHEN n_numeric = n_values THEN 'double' ELSE 'string' END AS inferred_type,
       coalesce(n_values, 0) AS n_values, coalesce(n_numeric, 0) AS n_numeric
FROM c LEFT JOIN n USING (file_name, position)
"""
