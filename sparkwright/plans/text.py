"""Prose corpora: token counts and frequent phrases.

Tokenising is a native regular-expression projection; counting is a grouped
aggregate with map-side combining, so very frequent tokens are summed inside
each task before any shuffle.  Phrases are mostly rare, so only those that can
be among the most frequent are counted one by one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkwright.functions.text import ngrams, tokens, words
from sparkwright.operators.frequent import most_frequent
from sparkwright.session import read_table, spread_for_cpu
from sparkwright.sources import sinks


def token_counts(texts: DataFrame, column: str = "text") -> DataFrame:
    """Occurrences of every word token and punctuation run (case kept)."""
    return texts.select(F.explode(tokens(F.col(column))).alias("token")).groupBy("token").agg(
        F.count("*").alias("n"))


def count_lines(counts: DataFrame) -> DataFrame:
    """One text line per token: the token, a space, a tab, then the count."""
    return counts.select(F.format_string("%s \t%d", "token", "n").alias("value"))


def word_count_job(spark: SparkSession, root: str) -> DataFrame:
    """Token counts over every document's text."""
    return token_counts(spread_for_cpu(read_table(spark, root, "documents").select("text")))


def top_phrases(spark: SparkSession, root: str, n: int = 3, k: int = 100) -> DataFrame:
    """The ``k`` most frequent ``n``-word phrases (lower-cased words; phrases stay within a document)."""
    docs = spread_for_cpu(read_table(spark, root, "documents").select("text"))
    phrases = docs.select(F.explode(ngrams(words(F.col("text"), lower=True), n)).alias("phrase"))
    order = [F.col("n_occurrences").desc(), F.col("phrase").asc()]
    return most_frequent(phrases, k).select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "phrase", "n_occurrences")


def run_word_count(spark: SparkSession, input_path: str, output_root: str, column: str = "text") -> str:
    """Count tokens of a Parquet table (``column``) or of text files, and publish token-count lines."""
    if input_path.rstrip("/").endswith(".parquet"):
        texts = spark.read.parquet(input_path).select(F.col(column).alias("text"))
    else:
        texts = spark.read.text(input_path).select(F.col("value").alias("text"))
    return sinks.write_text(count_lines(token_counts(texts)), output_root)


# Checking SQL (DuckDB).  RE2 has no White_Space property, so the Unicode
# white-space characters are listed: tab to carriage return, space, next line,
# no-break space, ogham space, en quad to hair space, line and paragraph
# separators, narrow no-break space, medium mathematical space, ideographic space.
_SPACE = r"\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"

WORD_COUNT_JOB_SQL = rf"""
SELECT token, COUNT(*) AS n FROM (
  SELECT unnest(regexp_extract_all(text, '[\p{{L}}\p{{N}}_]+|[^\p{{L}}\p{{N}}_{_SPACE}]+')) AS token FROM documents
  WHERE text IS NOT NULL)
GROUP BY token
"""

TOP_PHRASES_SQL = r"""
WITH w AS (SELECT regexp_extract_all(lower(text), '[\p{L}\p{N}_]+') AS ws FROM documents WHERE text IS NOT NULL),
p AS (SELECT unnest(list_transform(range(1, len(ws) - 1), lambda i: array_to_string(ws[i:i + 2], ' '))) AS phrase FROM w),
c AS (SELECT phrase, COUNT(*) AS n_occurrences FROM p GROUP BY phrase)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY n_occurrences DESC, phrase) AS INTEGER) AS rank, phrase, n_occurrences
FROM c ORDER BY n_occurrences DESC, phrase LIMIT 100
"""
