"""Web-server access logs: parsing, cleaning, audits and traffic reports.

Every report is one scan of the raw lines followed by native projections and,
where needed, a single grouped aggregate with partial aggregation before the
shuffle.  A host sending a large share of all lines is therefore combined on
the map side and never concentrates in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkwright.functions import logs as L
from sparkwright.functions.parsing import parse_iso_date
from sparkwright.functions.sampling import key_uniform
from sparkwright.operators.ranking import group_row_number
from sparkwright.session import fresh_dir, read_table, spread_for_cpu, stored
from sparkwright.sources import sinks
from sparkwright.sources.files import read_lines


def access_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "access_log")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Raw ``(file_name, line_no, value)`` lines to the seven parsed fields; never fails."""
    return lines.select("file_name", "line_no", *L.log_fields(F.col("value")))


def clean(parsed: DataFrame) -> DataFrame:
    """Keep lines with a status, set a missing size to 0 and add the local ``time``."""
    return parsed.where(F.col("status").isNotNull()).select(
        "file_name", "line_no", "host", "method", "endpoint", "protocol", "status",
        F.coalesce("content_size", F.lit(0).cast("bigint")).alias("content_size"),
        L.log_time(F.col("ts_text")).alias("time"),
    )


def malformed(lines: DataFrame) -> DataFrame:
    """Lines missing a status or a size, with which is missing."""
    v = F.col("value")
    return lines.select(
        "file_name", "line_no", "value",
        (~L.has_status(v)).alias("no_status"), (~L.has_size(v)).alias("no_size"),
    ).where(F.col("no_status") | F.col("no_size"))


def null_audit(parsed: DataFrame) -> DataFrame:
    """Null count of every parsed field in one aggregate, one row per field."""
    counts = parsed.agg(
        *[F.count_if(F.col(c).isNull()).alias(c) for c in L.FIELDS], F.count("*").alias("_rows")
    )
    stacked = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("n_null")) for c in L.FIELDS
    ])).alias("s")
    return counts.select(stacked, "_rows").select("s.column_name", "s.n_null", F.col("_rows").alias("n_rows"))


# ---------------------------------------------------------------- named queries

def parse_access_log(spark: SparkSession, root: str, keep: Column | None = None) -> DataFrame:
    """Every raw line, or those that meet ``keep``, split into host, time text, request parts, status and size."""
    lines = spread_for_cpu(access_lines(spark, root))
    return parse_lines(lines if keep is None else lines.where(keep))


def access_log_etl(spark: SparkSession, root: str) -> DataFrame:
    """The clean, typed request table: lines with a status, size defaulted, local time."""
    return clean(parse_access_log(spark, root))


def log_line_search(spark: SparkSession, root: str, text: str = ".gif") -> DataFrame:
    """Raw lines that contain ``text`` literally, with their file and line number."""
    return access_lines(spark, root).where(F.contains(F.col("value"), F.lit(text))).select("file_name", "line_no", "value")


def incomplete_log_rows(spark: SparkSession, root: str) -> DataFrame:
    """Parsed lines with at least one missing field, and the names of the missing ones.

    Most lines are complete, which one search shows; only the others are parsed.
    """
    missing = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in L.FIELDS]))
    parsed = parse_access_log(spark, root, ~L.surely_complete(F.col("value")))
    return parsed.withColumn("missing_fields", missing).where(F.size("missing_fields") > 0)


def malformed_log_lines(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine report: raw lines without a status code or a response size."""
    return malformed(spread_for_cpu(access_lines(spark, root)))


def log_null_audit(spark: SparkSession, root: str) -> DataFrame:
    """Missing values per parsed field, counted in one pass."""
    return null_audit(parse_access_log(spark, root))


def daily_traffic_summary(spark: SparkSession, root: str) -> DataFrame:
    """Requests, distinct hosts, bytes and error responses per day shown in the lines."""
    rows = access_log_etl(spark, root).where(F.col("time").isNotNull())
    return rows.groupBy(F.to_date("time").alias("day")).agg(
        F.count("*").alias("n_requests"),
        F.count_distinct("host").alias("n_hosts"),
        F.sum("content_size").alias("bytes"),
        F.count_if(F.col("status") >= 400).alias("n_errors"),
    )


def top_endpoints(spark: SparkSession, root: str, k: int = 20, status: int | None = None) -> DataFrame:
    """The ``k`` most requested endpoints (optionally for one status), ties by endpoint."""
    rows = access_log_etl(spark, root).where(F.col("endpoint").isNotNull())
    if status is not None:
        rows = rows.where(F.col("status") == status)
    counts = rows.groupBy("endpoint").agg(F.count("*").alias("n_requests"))
    order = [F.col("n_requests").desc(), F.col("endpoint").asc()]
    top = counts.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "endpoint", "n_requests")


def log_file_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Per input file: lines, bytes (UTF-8 plus a line break each) and line-number range."""
    return access_lines(spark, root).groupBy("file_name").agg(
        F.count("*").alias("n_lines"),
        F.sum(F.octet_length("value") + 1).cast("bigint").alias("n_bytes"),
        F.min("line_no").alias("first_line_no"),
        F.max("line_no").alias("last_line_no"),
    )


def approx_distinct_hosts(spark: SparkSession, root: str, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog estimate of distinct hosts per day, with the exact request count."""
    rows = access_log_etl(spark, root).where(F.col("time").isNotNull() & F.col("host").isNotNull())
    return rows.groupBy(F.to_date("time").alias("day")).agg(
        F.approx_count_distinct("host", rsd).cast("double").alias("approx_hosts"),
        F.count("*").alias("n_requests"),
    )


def approx_line_count(spark: SparkSession, root: str, fraction: float = 0.01, seed: int = 42,
                      z: float = 1.959963984540054) -> DataFrame:
    """Estimate the line count from a keyed Bernoulli sample with a 95% interval.

    Each line is kept when a hash of (seed, file, line) falls below the
    fraction, so the same seed keeps the same lines on any cluster.  The
    interval inverts the binomial score test for the total N.
    """
    if not 0 < fraction <= 1:
        raise ValueError("fraction must be in (0, 1]")
    lines = access_lines(spark, root)
    kept = lines.where(key_uniform(seed, "file_name", "line_no") < fraction)
    k = F.col("sampled_rows").cast("double")
    f = F.lit(float(fraction))
    b = 2 * k * f + z * z * f * (1 - f)
    disc = F.sqrt(F.greatest(b * b - 4 * f * f * k * k, F.lit(0.0)))
    return kept.agg(F.count("*").alias("sampled_rows")).select(
        f.alias("fraction"),
        "sampled_rows",
        (k / f).alias("estimate"),
        ((b - disc) / (2 * f * f)).alias("low"),
        ((b + disc) / (2 * f * f)).alias("high"),
    )


def response_size_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of response size per status (mergeable sketch)."""
    rows = parse_access_log(spark, root).where(F.col("status").isNotNull() & F.col("content_size").isNotNull())
    q = F.percentile_approx("content_size", [0.5, 0.9, 0.99], accuracy)
    out = rows.groupBy("status").agg(F.count("*").alias("n"), q.alias("q"))
    return out.select("status", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                      F.col("q")[2].alias("p99"))


#: Requests that one task groups into visits.
TASK_REQUESTS = 250_000


def visits(requests: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Group each host's requests into visits that a silence of more than ``gap_minutes`` separates.

    Requests of a host within one slot of that length always belong together, so
    they are added up before any are put in order.  Only the slots' first and last
    times are then ordered per host and joined where the silence between them is short.
    A longer log is dealt to more tasks, not to larger ones.
    """
    gap = int(gap_minutes)
    slot = F.window("time", f"{gap} minutes" if gap > 0 else "1 microsecond")["start"]
    hits = stored(requests.where(F.col("host").isNotNull() & F.col("time").isNotNull())
                  .select("host", slot.alias("slot"), "time", "endpoint", "content_size"), "visit-requests")
    part = ["host", "slot"]
    tasks = max(int(hits.sparkSession.conf.get("spark.sql.shuffle.partitions")), hits.count() // TASK_REQUESTS + 1)
    dealt = hits.repartition(tasks, *part)
    read = dealt.groupBy(*part, "endpoint").agg(F.max("time").alias("last"), F.count("*").alias("n"), F.sum("content_size").alias("bytes"))
    by_host = Window.partitionBy("host").orderBy("slot")
    silence = F.col("first") - F.lag("last").over(by_host)
    starts = dealt.groupBy(*part).agg(F.min("time").alias("first"), F.max("time").alias("last")) \
        .withColumn("start", F.when(F.coalesce(silence > F.expr(f"INTERVAL {gap} MINUTES"), F.lit(True)), F.col("first"))) \
        .select(*part, F.last("start", ignorenulls=True).over(by_host).alias("visit_start"))
    return read.join(starts, part).groupBy("host", "visit_start").agg(
        F.max("last").alias("visit_end"), F.sum("n").alias("n_requests"), F.count_distinct("endpoint").alias("n_endpoints"),
        F.sum("bytes").alias("bytes"))


def log_visits(spark: SparkSession, root: str, gap_minutes: int = 30) -> DataFrame:
    """Visits of every client to the web server."""
    return visits(access_log_etl(spark, root), gap_minutes)


# ---------------------------------------------------------------- the log as pages and as larger files

def store_pages(lines: DataFrame, path: str, page_size: int = 1000) -> None:
    """Number all lines by file and line number, and store them in that order with their page.

    The order comes from ranges of lines that are sorted side by side: counting
    each range's lines gives its first number, so no task sorts the whole log.
    """
    numbered = group_row_number(lines, [], ["file_name", "line_no"], "position")
    page = F.floor((F.col("position") - 1) / page_size) + 1
    numbered.select("position", page.alias("page_no"), *lines.columns).sortWithinPartitions("position").write.parquet(path)


def read_page(spark: SparkSession, path: str, page_no: int) -> DataFrame:
    """One page of a stored log, counted from 1, or from -1 backwards for the last ones.

    Files and row groups that hold other pages are skipped by their recorded ranges.
    """
    pages = spark.read.parquet(path)
    if page_no < 0:
        page_no += (pages.agg(F.max("page_no")).first()[0] or 0) + 1
    return pages.where(F.col("page_no") == page_no).orderBy("position")


def log_page_index(spark: SparkSession, root: str, page_size: int = 1000) -> DataFrame:
    """Store the numbered log in pages, and return all of it."""
    path = f"{fresh_dir(spark, 'log-pages')}/pages"
    store_pages(access_lines(spark, root), path, page_size)
    return spark.read.parquet(path)


def merge_files(lines: DataFrame, output_root: str, max_lines: int = 5000) -> str:
    """Rewrite the lines of many small files as files of up to ``max_lines`` lines each, in a folder per day.

    The day is the real date at the end of a file's name, or null.  Every day's
    lines are numbered and cut into equal files, so a day takes as few files as
    it can.  Each run publishes a new folder, which it returns.
    """
    day = parse_iso_date(F.regexp_extract("file_name", r"([0-9]{4}-[0-9]{2}-[0-9]{2})\.log\z", 1))
    numbered = group_row_number(lines.withColumn("day", day), ["day"], ["file_name", "line_no"], "position")
    placed = numbered.withColumn("file", F.floor((F.col("position") - 1) / max_lines)).repartition("day", "file")
    return sinks.write_parquet(placed.sortWithinPartitions("day", "position").drop("file", "position"), output_root,
                               partition_by=["day"], max_rows=max_lines)


def log_file_merge(spark: SparkSession, root: str, max_lines: int = 5000, output_root: str | None = None) -> DataFrame:
    """Merge the small log files into larger ones, and count the files and lines of each day."""
    merged = spark.read.schema("file_name string, line_no bigint, value string, day date").parquet(
        merge_files(access_lines(spark, root), output_root or fresh_dir(spark, "merged-logs"), max_lines))
    return merged.select("day", "file_name", F.col("_metadata.file_path").alias("file")).groupBy("day").agg(
        F.count_distinct("file_name").alias("n_source_files"), F.count("*").alias("n_lines"), F.count_distinct("file").alias("n_files"))


# ---------------------------------------------------------------- batch job

def run_access_log_etl(spark: SparkSession, input_path: str, output_root: str) -> dict:
    """Full job: read every log file as text, audit, quarantine, clean and publish.

    Returns the two null audits as small lists of rows and the published folders.
    """
    lines = read_lines(spark, input_path, relative_to=input_path)
    parsed = parse_lines(lines)
    before = {r.column_name: r.n_null for r in null_audit(parsed).collect()}
    cleaned = clean(parsed)
    after = {r.column_name: r.n_null for r in null_audit(
        cleaned.withColumn("ts_text", F.date_format("time", "dd/MMM/yyyy:HH:mm:ss"))
    ).collect()}
    bad = sinks.write_parquet(malformed(lines), f"{output_root}/malformed")
    good = sinks.write_parquet(cleaned, f"{output_root}/requests")
    return {"nulls_before": before, "nulls_after": after, "malformed": bad, "requests": good}


# Checking SQL (DuckDB) stating the same results.  RE2's \d and \s are ASCII as in Java.
_PARSE_CTE = r"""
WITH parsed AS (
  SELECT file_name, line_no,
    NULLIF(regexp_extract(value, '^(\S+)\s', 1), '') AS host,
    NULLIF(regexp_extract(value, '\[(\d{2}/\w{3}/\d{4}:\d{2}:\d{2}:\d{2} [+-]\d{4})]', 1), '') AS ts_text,
    NULLIF(regexp_extract(value, '"(\S+)\s(\S+)\s*(\S*)"', 1), '') AS method,
    NULLIF(regexp_extract(value, '"(\S+)\s(\S+)\s*(\S*)"', 2), '') AS endpoint,
    NULLIF(regexp_extract(value, '"(\S+)\s(\S+)\s*(\S*)"', 3), '') AS protocol,
    TRY_CAST(NULLIF(regexp_extract(value, '\s(\d{3})\s', 1), '') AS INTEGER) AS status,
    TRY_CAST(NULLIF(regexp_extract(value, '\s(\d+)$', 1), '') AS BIGINT) AS content_size
  FROM access_log)
"""

PARSE_ACCESS_LOG_SQL = _PARSE_CTE + "SELECT * FROM parsed"

_CLEAN_CTE = _PARSE_CTE + r""",
clean AS (
  SELECT file_name, line_no, host, method, endpoint, protocol, status,
    COALESCE(content_size, 0) AS content_size,
    CASE WHEN substr(ts_text, 4, 3) IN ('Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec')
         THEN CAST(try_strptime(ts_text[1:20], '%d/%b/%Y:%H:%M:%S') AS TIMESTAMP) END AS time
  FROM parsed WHERE status IS NOT NULL)
"""

ACCESS_LOG_ETL_SQL = _CLEAN_CTE + """
SELECT file_name, line_no, host, method, endpoint, protocol, status, content_size, time FROM clean
"""

MALFORMED_LOG_LINES_SQL = r"""
SELECT file_name, line_no, value, NOT regexp_matches(value, '\s(\d{3})\s') AS no_status,
       NOT regexp_matches(value, '\s(\d+)$') AS no_size
FROM access_log
WHERE NOT regexp_matches(value, '\s(\d{3})\s') OR NOT regexp_matches(value, '\s(\d+)$')
"""

LOG_NULL_AUDIT_SQL = _PARSE_CTE + """
SELECT column_name, CAST(n_null AS BIGINT) AS n_null, CAST((SELECT COUNT(*) FROM parsed) AS BIGINT) AS n_rows FROM (
  SELECT 'host' AS column_name, COUNT(*) - COUNT(host) AS n_null FROM parsed UNION ALL
  SELECT 'ts_text', COUNT(*) - COUNT(ts_text) FROM parsed UNION ALL
  SELECT 'method', COUNT(*) - COUNT(method) FROM parsed UNION ALL
  SELECT 'endpoint', COUNT(*) - COUNT(endpoint) FROM parsed UNION ALL
  SELECT 'protocol', COUNT(*) - COUNT(protocol) FROM parsed UNION ALL
  SELECT 'status', COUNT(*) - COUNT(status) FROM parsed UNION ALL
  SELECT 'content_size', COUNT(*) - COUNT(content_size) FROM parsed)
"""

LOG_FILE_MANIFEST_SQL = """
SELECT file_name, COUNT(*) AS n_lines, CAST(SUM(strlen(value) + 1) AS BIGINT) AS n_bytes,
       MIN(line_no) AS first_line_no, MAX(line_no) AS last_line_no
FROM access_log GROUP BY file_name
"""

TOP_ENDPOINTS_SQL = _CLEAN_CTE + """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY n DESC, endpoint) AS INTEGER) AS rank, endpoint, n AS n_requests
FROM (SELECT endpoint, COUNT(*) AS n FROM clean WHERE endpoint IS NOT NULL GROUP BY endpoint)
ORDER BY n DESC, endpoint LIMIT 20
"""

DAILY_TRAFFIC_SUMMARY_SQL = _CLEAN_CTE + """
SELECT CAST(time AS DATE) AS day, COUNT(*) AS n_requests, COUNT(DISTINCT host) AS n_hosts,
       CAST(SUM(content_size) AS BIGINT) AS bytes, COUNT(*) FILTER (WHERE status >= 400) AS n_errors
FROM clean WHERE time IS NOT NULL GROUP BY 1
"""

ACCESS_STATUS_STREAM_SQL = _CLEAN_CTE + """
SELECT CAST(date_trunc('hour', time) AS TIMESTAMP) AS hour, status, COUNT(*) AS n_requests,
       CAST(SUM(content_size) AS BIGINT) AS bytes
FROM clean WHERE time IS NOT NULL GROUP BY 1, 2
"""

LOG_PAGE_INDEX_SQL = """
SELECT position, CAST((position - 1) // 1000 + 1 AS BIGINT) AS page_no, file_name, line_no, value
FROM (SELECT *, ROW_NUMBER() OVER (ORDER BY file_name, line_no) AS position FROM access_log)
"""

LOG_FILE_MERGE_SQL = r"""
SELECT try_strptime(regexp_extract(file_name, '([0-9]{4}-[0-9]{2}-[0-9]{2})\.log$', 1), '%Y-%m-%d')::DATE AS day,
       COUNT(DISTINCT file_name) AS n_source_files, COUNT(*) AS n_lines, CAST(CEIL(COUNT(*) / 5000) AS BIGINT) AS n_files
FROM access_log GROUP BY 1
"""

LOG_VISITS_SQL = _CLEAN_CTE + """,
r AS (SELECT *, COALESCE(time - LAG(time) OVER w > INTERVAL 30 MINUTE, true) AS new FROM clean
      WHERE host IS NOT NULL AND time IS NOT NULL WINDOW w AS (PARTITION BY host ORDER BY time)),
v AS (SELECT *, SUM(CAST(new AS INTEGER)) OVER (PARTITION BY host ORDER BY time ROWS UNBOUNDED PRECEDING) AS k FROM r)
SELECT host, MIN(time) AS visit_start, MAX(time) AS visit_end, COUNT(*) AS n_requests, COUNT(DISTINCT endpoint) AS n_endpoints,
       CAST(SUM(content_size) AS BIGINT) AS bytes
FROM v GROUP BY host, k
"""
