"""Intermediate tables in the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from sparkwright.session import fresh_dir


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet to a new shared folder and read it back.

    Later steps then start from files that survive a lost executor, and what
    went into them is not computed again.
    """
    path = f"{fresh_dir(df.sparkSession, purpose)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
