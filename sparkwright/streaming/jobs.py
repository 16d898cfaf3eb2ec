"""Streaming jobs: running word counts, hourly status counts and daily payment totals.

Each job aggregates every micro-batch into a batch log, one row per key, and
adds the log up for its running result.  Distinct customers are counted from
the (day, customer) pairs in the log.  The result equals that of a batch job
over the whole input, however the input was split and however often the job
was stopped.  A job started again with the same ``work`` folder goes on where
it stopped; without one it starts afresh.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwright.functions import logs as L
from sparkwright.functions.text import tokens
from sparkwright.session import fresh_dir, table_path
from sparkwright.sources.files import exact_file_glob
from sparkwright.streaming.batchlog import BatchLog, all_batches

AVAILABLE_NOW = {"availableNow": True}


def file_stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """Stream the Parquet files under ``path`` (a folder, a glob or one file)."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(exact_file_glob(path))


def to_completion(spark: SparkSession, log: BatchLog, source: str, work: str | None, purpose: str) -> str:
    """Process everything in ``source`` that the job in ``work`` has not seen yet; returns the folder of its log."""
    work = work or fresh_dir(spark, purpose)
    log.start(file_stream(spark, source), f"{work}/batches", f"{work}/checkpoint", AVAILABLE_NOW).awaitTermination()
    return f"{work}/batches"


# ---------------------------------------------------------------- word counts

def word_batch_counts(batch: DataFrame) -> DataFrame:
    return batch.select(F.explode(tokens(F.col("text"))).alias("token")).groupBy("token").agg(F.count("*").alias("n"))


WORDS = BatchLog("token string, n bigint", word_batch_counts, lambda parts: parts.groupBy("token").agg(F.sum("n").alias("n")))


def start_word_stream(spark: SparkSession, source: str, log: str, checkpoint: str, trigger: dict | None = None,
                      max_files: int | None = None):
    """Start counting tokens of arriving rows (column ``text``); per-batch counts go to ``log``."""
    return WORDS.start(file_stream(spark, source, max_files), log, checkpoint, trigger)


def word_totals(spark: SparkSession, log: str) -> DataFrame:
    """Running totals per token."""
    return WORDS.merge(WORDS.read(spark, log))


def word_batches(spark: SparkSession, log: str) -> DataFrame:
    """Side output: the counts of each micro-batch, with its id."""
    frames = [spark.read.schema(WORDS.schema).parquet(p).withColumn("batch_id", F.lit(b))
              for b, p in all_batches(spark, log).items()]
    return reduce(DataFrame.unionByName, frames) if frames else spark.createDataFrame([], WORDS.schema + ", batch_id int")


def line_word_stream(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Count the tokens of the documents that have arrived, and return the running totals."""
    return word_totals(spark, to_completion(spark, WORDS, table_path(root, "documents"), work, "line-word-stream"))


# ---------------------------------------------------------------- hourly status counts

def status_batch_counts(batch: DataFrame) -> DataFrame:
    parsed = batch.select(*L.log_fields(F.col("value")))
    rows = parsed.where(F.col("status").isNotNull()).withColumn("time", L.log_time(F.col("ts_text"))).where(
        F.col("time").isNotNull())
    return rows.groupBy(F.date_trunc("hour", "time").cast("timestamp_ntz").alias("hour"), "status").agg(
        F.count("*").alias("n_requests"),
        F.sum(F.coalesce("content_size", F.lit(0).cast("bigint"))).alias("bytes"))


STATUSES = BatchLog(
    "hour timestamp_ntz, status int, n_requests bigint, bytes bigint", status_batch_counts,
    lambda parts: parts.groupBy("hour", "status").agg(F.sum("n_requests").alias("n_requests"), F.sum("bytes").alias("bytes")))


def start_status_stream(spark: SparkSession, source: str, log: str, checkpoint: str, trigger: dict | None = None,
                        max_files: int | None = None):
    """Start counting requests and bytes per (hour shown in the line, status)."""
    return STATUSES.start(file_stream(spark, source, max_files), log, checkpoint, trigger)


def status_totals(spark: SparkSession, log: str) -> DataFrame:
    return STATUSES.merge(STATUSES.read(spark, log))


def access_status_stream(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Count the log lines that have arrived by hour and status, and return the running counts."""
    return status_totals(spark, to_completion(spark, STATUSES, table_path(root, "access_log"), work, "access-status-stream"))


# ---------------------------------------------------------------- daily payment totals

def payment_batch_parts(batch: DataFrame) -> DataFrame:
    return batch.groupBy(F.to_date("payment_date").alias("day"), "customer_id").agg(
        F.count("*").alias("n"), F.sum("amount").cast("decimal(25,2)").alias("amount"))


PAYMENTS = BatchLog(
    "day date, customer_id bigint, n bigint, amount decimal(25,2)", payment_batch_parts,
    lambda parts: parts.groupBy("day", "customer_id").agg(F.sum("n").alias("n"), F.sum("amount").cast("decimal(25,2)").alias("amount")))


def start_payment_stream(spark: SparkSession, source: str, log: str, checkpoint: str, trigger: dict | None = None,
                         max_files: int | None = None):
    """Start adding up payments per day and customer; late payments land in their own day."""
    return PAYMENTS.start(file_stream(spark, source, max_files), log, checkpoint, trigger)


def payment_totals(spark: SparkSession, log: str) -> DataFrame:
    return PAYMENTS.read(spark, log).groupBy("day").agg(
        F.sum("n").alias("n_payments"), F.sum("amount").cast("decimal(15,2)").alias("amount"),
        F.count_distinct("customer_id").alias("n_customers"))


def payment_stream_daily_totals(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Add up the payments that have arrived, and return the totals of every day."""
    return payment_totals(spark, to_completion(spark, PAYMENTS, table_path(root, "payments"), work, "payment-stream"))


PAYMENT_STREAM_DAILY_TOTALS_SQL = """
SELECT CAST(payment_date AS DATE) AS day, COUNT(*) AS n_payments, CAST(SUM(amount) AS DECIMAL(15,2)) AS amount,
       COUNT(DISTINCT customer_id) AS n_customers
FROM payments GROUP BY 1
"""
