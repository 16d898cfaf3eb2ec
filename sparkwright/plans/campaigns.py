"""Ad campaigns: unpack coded campaign names and owner JSON, cube summaries, top budgets.

A campaign name is ``TYPE_START_END_AGE_GENDER_CURRENCY``.  Unpacking is one
projection: split, position access and strict date parsing; a name with any
other number of parts yields nulls rather than an error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkwright.functions.parsing import is_json_object, parse_compact_date
from sparkwright.functions.udfs import register_sql_function
from sparkwright.operators.relational import sql_query
from sparkwright.session import fresh_dir, read_table
from sparkwright.sources import sinks

USER_SCHEMA = "username string, name string, gender string, email string, age int, address string"


def campaigns(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "campaigns")


def name_parts(name) -> list:
    """Type, start, end, age band, gender and currency from a coded name (all null unless six parts)."""
    parts = F.split(name, "_", -1)
    ok = F.size(parts) == 6

    def part(i: int):
        return F.when(ok, F.get(parts, i))

    return [part(0).alias("cmp_type"), parse_compact_date(part(1)).alias("start_date"),
            parse_compact_date(part(2)).alias("end_date"), part(3).alias("age_band"),
            part(4).alias("gender"), part(5).alias("currency")]


def campaign_unpack_job(spark: SparkSession, root: str) -> DataFrame:
    """One row per campaign with its name unpacked and its owner's username, gender and age."""
    c = campaigns(spark, root)
    user = F.from_json("user", USER_SCHEMA, {"mode": "PERMISSIVE"})
    return c.select("cmp_name", *name_parts(F.col("cmp_name")), "cmp_bgt", "cmp_spent", "cmp_clicks", "cmp_impr",
                    user.alias("_u")).select(
        "cmp_name", "cmp_type", "start_date", "end_date", "age_band", "gender", "currency",
        "cmp_bgt", "cmp_spent", "cmp_clicks", "cmp_impr",
        F.col("_u.username").alias("username"), F.col("_u.gender").alias("user_gender"),
        F.col("_u.age").alias("user_age"))


def campaign_cube(spark: SparkSession, root: str) -> DataFrame:
    """Count, total budget and mean spend for every subset of (type, gender, currency)."""
    parts = campaigns(spark, root).select(*name_parts(F.col("cmp_name")), "cmp_bgt", "cmp_spent")
    out = parts.cube("cmp_type", "gender", "currency").agg(
        F.grouping_id().cast("int").alias("grouping_id"), F.count("*").alias("n_campaigns"),
        F.sum("cmp_bgt").alias("total_budget"), F.avg("cmp_spent").alias("mean_spent"))
    return out.select("cmp_type", "gender", "currency", "grouping_id", "n_campaigns", "total_budget", "mean_spent")


def campaign_top_budget(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """The ``k`` campaigns with the largest budgets (ties by name, then user)."""
    order = [F.col("cmp_bgt").desc(), F.col("cmp_name").asc(), F.col("user").asc()]
    top = campaigns(spark, root).orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "cmp_name", "cmp_bgt",
                      "cmp_spent", "user")


def campaign_daily_budget(spark: SparkSession, root: str) -> DataFrame:
    """Budget and spend per day and currency, each campaign's spread evenly over the days it runs.

    Campaigns without two real dates, or that end before they start, give no days.
    """
    register_sql_function(spark, "campaign_days", "first DATE, last DATE", "TABLE (day DATE)",
                          "SELECT d FROM explode(CASE WHEN first <= last THEN sequence(first, last) END) AS t (d)")
    named = campaigns(spark, root).select(*name_parts(F.col("cmp_name")), "cmp_bgt", "cmp_spent")
    return sql_query(spark, {"dated_campaigns": named}, """
        SELECT day, upper(currency) AS currency, COUNT(*) AS n_campaigns,
               SUM(cmp_bgt / (datediff(end_date, start_date) + 1)) AS budget,
               SUM(cmp_spent / (datediff(end_date, start_date) + 1)) AS spent
        FROM dated_campaigns, LATERAL campaign_days(start_date, end_date) GROUP BY ALL""")


# ---------------------------------------------------------------- one document per user

CAMPAIGN_FIELDS = ["cmp_name", "cmp_bgt", "cmp_spent", "cmp_clicks", "cmp_impr"]
USER_FIELDS = [f.split()[0] for f in USER_SCHEMA.split(", ")]
USER_DOCUMENT = f"{USER_SCHEMA}, n_campaigns bigint, campaigns array<struct<cmp_name: string, " \
                "cmp_bgt: bigint, cmp_spent: bigint, cmp_clicks: bigint, cmp_impr: bigint>>"


def user_documents(rows: DataFrame) -> DataFrame:
    """One row per user with the profile and all of that user's campaigns, in order of their fields.

    A user is told by all six profile fields together, null matching null.
    Rows whose user is not one valid JSON object are left out.
    """
    profiled = rows.where(is_json_object(F.col("user"))).select(F.from_json("user", USER_SCHEMA).alias("u"), *CAMPAIGN_FIELDS)
    return profiled.select("u.*", F.struct(*CAMPAIGN_FIELDS).alias("campaign")).groupBy(*USER_FIELDS) \
        .agg(F.count("*").alias("n_campaigns"), F.sort_array(F.collect_list("campaign")).alias("campaigns"))


def write_user_documents(rows: DataFrame, output_root: str) -> dict[str, str]:
    """Publish one JSON document per user and line, and the rows without a valid user as a quarantine.

    Every row ends up in exactly one of the two.  Fields that are null are left out of a document.
    """
    documents = user_documents(rows)
    return {
        "documents": sinks.write_text(documents.select(F.to_json(F.struct(*documents.columns)).alias("value")), f"{output_root}/documents"),
        "quarantine": sinks.write_parquet(rows.where(~F.coalesce(is_json_object(F.col("user")), F.lit(False))), f"{output_root}/quarantine"),
    }


def user_campaign_documents(spark: SparkSession, root: str, output_root: str | None = None) -> DataFrame:
    """Write the document of every user, and read the documents back."""
    written = write_user_documents(campaigns(spark, root), output_root or fresh_dir(spark, "user-documents"))
    return spark.read.schema(USER_DOCUMENT).json(written["documents"])


_PARTS = """
  CASE WHEN len(string_split(cmp_name, '_')) = 6 THEN string_split(cmp_name, '_')[1] END AS cmp_type,
  CASE WHEN len(string_split(cmp_name, '_')) = 6 AND regexp_matches(string_split(cmp_name, '_')[2], '^[0-9]{8}$')
       THEN try_strptime(string_split(cmp_name, '_')[2], '%Y%m%d')::DATE END AS start_date,
  CASE WHEN len(string_split(cmp_name, '_')) = 6 AND regexp_matches(string_split(cmp_name, '_')[3], '^[0-9]{8}$')
       THEN try_strptime(string_split(cmp_name, '_')[3], '%Y%m%d')::DATE END AS end_date,
  CASE WHEN len(string_split(cmp_name, '_')) = 6 THEN string_split(cmp_name, '_')[4] END AS age_band,
  CASE WHEN len(string_split(cmp_name, '_')) = 6 THEN string_split(cmp_name, '_')[5] END AS gender,
  CASE WHEN len(string_split(cmp_name, '_')) = 6 THEN string_split(cmp_name, '_')[6] END AS currency
"""

CAMPAIGN_UNPACK_JOB_SQL = f"""
SELECT cmp_name, {_PARTS}, cmp_bgt, cmp_spent, cmp_clicks, cmp_impr,
  CASE WHEN json_valid("user") THEN json_extract_string("user", '$.username') END AS username,
  CASE WHEN json_valid("user") THEN json_extract_string("user", '$.gender') END AS user_gender,
  CASE WHEN json_valid("user") THEN TRY_CAST(json_extract("user", '$.age') AS INTEGER) END AS user_age
FROM campaigns
"""

CAMPAIGN_CUBE_SQL = f"""
SELECT cmp_type, gender, currency, CAST(GROUPING(cmp_type, gender, currency) AS INTEGER) AS grouping_id,
       COUNT(*) AS n_campaigns, CAST(SUM(cmp_bgt) AS BIGINT) AS total_budget, AVG(cmp_spent) AS mean_spent
FROM (SELECT {_PARTS}, cmp_bgt, cmp_spent FROM campaigns)
GROUP BY CUBE (cmp_type, gender, currency)
"""

CAMPAIGN_TOP_BUDGET_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY cmp_bgt DESC, cmp_name, "user") AS INTEGER) AS rank, cmp_name, cmp_bgt, cmp_spent, "user"
FROM campaigns ORDER BY cmp_bgt DESC, cmp_name, "user" LIMIT 3
"""

USER_CAMPAIGN_DOCUMENTS_SQL = """
SELECT json_extract_string("user", '$.username') AS username, json_extract_string("user", '$.name') AS name,
       json_extract_string("user", '$.gender') AS gender, json_extract_string("user", '$.email') AS email,
       TRY_CAST(json_extract("user", '$.age') AS INTEGER) AS age, json_extract_string("user", '$.address') AS address,
       COUNT(*) AS n_campaigns,
       list({'cmp_name': cmp_name, 'cmp_bgt': cmp_bgt, 'cmp_spent': cmp_spent, 'cmp_clicks': cmp_clicks, 'cmp_impr': cmp_impr}
            ORDER BY cmp_name, cmp_bgt, cmp_spent, cmp_clicks, cmp_impr) AS campaigns
FROM campaigns WHERE json_valid("user") AND json_type("user") = 'OBJECT' GROUP BY ALL
"""

_DAILY_SHARES = f"""
WITH p AS (SELECT {_PARTS}, cmp_bgt, cmp_spent FROM campaigns),
r AS (SELECT *, end_date - start_date + 1 AS n FROM p WHERE start_date <= end_date)
SELECT CAST(unnest(generate_series(start_date, end_date, INTERVAL 1 DAY)) AS DATE) AS day,
       upper(currency) AS currency, cmp_bgt / n AS b, cmp_spent / n AS s
FROM r
"""
CAMPAIGN_DAILY_BUDGET_SQL = f"""
SELECT day, currency, COUNT(*) AS n_campaigns, SUM(b) AS budget, SUM(s) AS spent FROM ({_DAILY_SHARES}) GROUP BY day, currency
"""
