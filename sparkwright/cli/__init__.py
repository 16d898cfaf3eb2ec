"""Command-line entry points: ``python -m sparkwright.cli.<job> --help``."""

from __future__ import annotations

from pyspark.sql import SparkSession


def session(app: str, master: str | None = None) -> SparkSession:
    """The job's session; ``master`` is only set when given (spark-submit normally decides)."""
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    return b.getOrCreate()
