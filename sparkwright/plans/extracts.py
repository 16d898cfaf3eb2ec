"""Reconciliation of two text extracts.

Both sides are tagged and unioned, then grouped once by line text to give
``(value, n_primary, n_secondary)``.  Every count and both one-sided
differences follow from that single shuffle; no side is shuffled twice and
nothing is compared pairwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwright.operators import profile
from sparkwright.session import fresh_dir, read_table
from sparkwright.sources import sinks
from sparkwright.sources.files import file_manifest

PRIMARY, SECONDARY = "primary", "secondary"


def side_counts(tagged: DataFrame) -> DataFrame:
    """Occurrences of each exact line text on each side."""
    return tagged.groupBy("value").agg(
        F.count_if(F.col("side") == PRIMARY).alias("n_primary"),
        F.count_if(F.col("side") == SECONDARY).alias("n_secondary"),
    )


def summary(counts: DataFrame, run_date: str) -> DataFrame:
    """Rows per side and rows whose text never occurs on the other side."""
    return counts.agg(
        F.sum("n_primary").alias("primary_count"),
        F.sum("n_secondary").alias("secondary_count"),
        F.sum(F.when(F.col("n_secondary") == 0, F.col("n_primary")).otherwise(0)).alias("missing_from_secondary"),
        F.sum(F.when(F.col("n_primary") == 0, F.col("n_secondary")).otherwise(0)).alias("missing_from_primary"),
    ).select(F.lit(run_date).cast("date").alias("run_date"),
             *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in
               ["primary_count", "secondary_count", "missing_from_secondary", "missing_from_primary"]])


def subtract_rows(left: DataFrame, right: DataFrame, on: list[str]) -> DataFrame:
    """Left rows whose key never occurs on the right; left repeats are kept ([a,a,b,b] - [b] = [a,a]).

    A null-safe anti-join: unlike ``subtract`` it keeps duplicates, and unlike
    ``exceptAll`` it removes every occurrence of a matched key.
    """
    cond = [left[c].eqNullSafe(right[c]) for c in on]
    return left.join(right.select(*on).distinct(), cond, "left_anti")


def tagged_extracts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "extract_lines").select("side", "value")


# ---------------------------------------------------------------- named queries

def extract_reconciliation(spark: SparkSession, root: str, run_date: str = "2024-03-31") -> DataFrame:
    """One row: rows per side and rows missing from each side, for ``run_date``."""
    return summary(side_counts(tagged_extracts(spark, root)), run_date)


def extract_line_differences(spark: SparkSession, root: str) -> DataFrame:
    """Distinct lines whose occurrence count differs between the two sides."""
    return side_counts(tagged_extracts(spark, root)).where(F.col("n_primary") != F.col("n_secondary"))


def rows_missing_from_secondary(spark: SparkSession, root: str) -> DataFrame:
    """Primary lines that never occur in the secondary, every repeat kept."""
    t = tagged_extracts(spark, root)
    return subtract_rows(t.where(F.col("side") == PRIMARY).select("value"),
                         t.where(F.col("side") == SECONDARY).select("value"), ["value"])


def extract_duplicate_rate(spark: SparkSession, root: str, threshold: float = 0.005) -> DataFrame:
    """Per side: rows, rows repeating an earlier identical line, their share and an action flag."""
    return profile.duplicate_rate(tagged_extracts(spark, root), ["side"], "value", threshold)


RECORD_FIELDS = ["id", "date", "kind", "account", "amount", "note"]


def record_changes(lines: DataFrame) -> DataFrame:
    """Records that differ between the two sides, by id, with the names of the fields that changed.

    A field has changed if some value of it occurs on one side only.  Values are
    compared one by one, so an id with very many lines is spread over many tasks.
    """
    parts = F.split("value", r"\|", len(RECORD_FIELDS))
    records = lines.where(F.size(parts) == len(RECORD_FIELDS)).select("side", F.get(parts, F.lit(0)).alias("record_id"), parts.alias("parts"))
    values = records.select("side", "record_id", F.posexplode("parts").alias("field", "text")).where("field > 0") \
        .groupBy("record_id", "field", "text").agg(
            F.count_if(F.col("side") == PRIMARY).alias("p"), F.count_if(F.col("side") == SECONDARY).alias("s"))
    one_sided = F.when((F.col("p") == 0) | (F.col("s") == 0), F.col("field"))
    ids = values.groupBy("record_id").agg(
        F.sum(F.when(F.col("field") == 1, F.col("p"))).alias("n_primary"), F.sum(F.when(F.col("field") == 1, F.col("s"))).alias("n_secondary"),
        F.sort_array(F.collect_set(one_sided)).alias("changed"))
    status = F.when(F.col("n_secondary") == 0, "only_primary").when(F.col("n_primary") == 0, "only_secondary").otherwise("changed")
    names = F.transform("changed", lambda i: F.get(F.array(*map(F.lit, RECORD_FIELDS)), i))
    return ids.where(F.size("changed") > 0).select("record_id", status.alias("status"), F.when(status == "changed", names).alias("changed_fields"),
                                                   "n_primary", "n_secondary")


def extract_record_changes(spark: SparkSession, root: str, output_root: str | None = None) -> DataFrame:
    """Match the records of both extracts by id; lines with too few fields are published as a quarantine."""
    lines = tagged_extracts(spark, root)
    short = lines.where(F.size(F.split("value", r"\|", len(RECORD_FIELDS))) < len(RECORD_FIELDS))
    sinks.write_parquet(short, f"{output_root or fresh_dir(spark, 'extract-changes')}/quarantine")
    return record_changes(lines)


# ---------------------------------------------------------------- command-line job

def run_reconciliation(spark: SparkSession, primary_path: str, secondary_path: str, run_date: str,
                       output_root: str) -> dict:
    """Compare two text extracts; publish the dated missing-rows report and an input manifest."""
    p = spark.read.text(primary_path)
    s = spark.read.text(secondary_path)
    tagged = p.select(F.lit(PRIMARY).alias("side"), "value").unionByName(
        s.select(F.lit(SECONDARY).alias("side"), "value"))
    counts = side_counts(tagged).cache()
    result = summary(counts, run_date).collect()[0].asDict()
    missing = subtract_rows(p.select("value"), s.select("value"), ["value"])
    report = sinks.write_text(missing, f"{output_root}/missing_from_secondary_{run_date}", single_file=True)
    manifest = file_manifest(spark, primary_path).unionByName(file_manifest(spark, secondary_path))
    man = sinks.write_csv(manifest, f"{output_root}/manifest_{run_date}", header=True)
    counts.unpersist()
    return {"summary": result, "report": report, "manifest": man}


EXTRACT_RECONCILIATION_SQL = """
WITH c AS (SELECT value, COUNT(*) FILTER (WHERE side = 'primary') np, COUNT(*) FILTER (WHERE side = 'secondary') ns
           FROM extract_lines GROUP BY value)
SELECT DATE '2024-03-31' AS run_date, CAST(SUM(np) AS BIGINT) AS primary_count, CAST(SUM(ns) AS BIGINT) AS secondary_count,
       CAST(SUM(CASE WHEN ns = 0 THEN np ELSE 0 END) AS BIGINT) AS missing_from_secondary,
       CAST(SUM(CASE WHEN np = 0 THEN ns ELSE 0 END) AS BIGINT) AS missing_from_primary
FROM c
"""

EXTRACT_LINE_DIFFERENCES_SQL = """
SELECT value, COUNT(*) FILTER (WHERE side = 'primary') AS n_primary, COUNT(*) FILTER (WHERE side = 'secondary') AS n_secondary
FROM extract_lines GROUP BY value HAVING n_primary <> n_secondary
"""

ROWS_MISSING_FROM_SECONDARY_SQL = """
SELECT value FROM extract_lines p WHERE side = 'primary'
  AND NOT EXISTS (SELECT 1 FROM extract_lines s WHERE s.side = 'secondary' AND s.value = p.value)
"""

EXTRACT_DUPLICATE_RATE_SQL = """
SELECT side, CAST(SUM(c) AS BIGINT) AS n_rows, CAST(SUM(c - 1) AS BIGINT) AS n_repeats,
       SUM(c - 1) / SUM(c) AS dup_rate, SUM(c - 1) / SUM(c) > 0.005 AS needs_action
FROM (SELECT side, value, COUNT(*) c FROM extract_lines GROUP BY side, value) GROUP BY side
"""

EXTRACT_RECORD_CHANGES_SQL = """
WITH r AS (SELECT side, string_split(value, '|') AS f FROM extract_lines),
v AS (SELECT side, f[1] AS id, [f[2], f[3], f[4], f[5], array_to_string(f[6:], '|')] AS x FROM r WHERE len(f) >= 6),
i AS (SELECT id, COUNT(*) FILTER (WHERE side = 'primary') AS n_primary, COUNT(*) FILTER (WHERE side = 'secondary') AS n_secondary FROM v GROUP BY 1),
e AS (SELECT side, id, unnest([1, 2, 3, 4, 5]) AS k, unnest(x) AS t FROM v),
o AS (SELECT id, k, t FROM e GROUP BY ALL HAVING COUNT(DISTINCT side) = 1),
c AS (SELECT id, list(DISTINCT k ORDER BY k) AS ks FROM o GROUP BY id)
SELECT i.id AS record_id, CASE WHEN n_secondary = 0 THEN 'only_primary' WHEN n_primary = 0 THEN 'only_secondary' ELSE 'changed' END AS status,
       CASE WHEN n_primary > 0 AND n_secondary > 0 THEN list_transform(ks, lambda k: ['date', 'kind', 'account', 'amount', 'note'][k]) END AS changed_fields,
       n_primary, n_secondary
FROM i JOIN c ON i.id = c.id
"""
