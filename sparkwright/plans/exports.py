"""Copying tables to other formats and catalogs, and registering files as tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkwright.session import fresh_dir, read_table, table_path
from sparkwright.sources import catalog, sinks


def export_table(spark: SparkSession, df: DataFrame, output_root: str, table_name: str) -> dict:
    """Write ``df`` as compressed JSON lines (dates yyyy-MM-dd), as Parquet and as a catalog table.

    Every sink publishes a fresh run folder and only then becomes visible, so a
    rerun after a failure leaves no partial or doubled output.
    """
    return {
        "json": sinks.write_json(df, f"{output_root}/json", date_format="yyyy-MM-dd", compression="gzip"),
        "parquet": sinks.write_parquet(df, f"{output_root}/parquet", compression="snappy"),
        "table": sinks.save_table(df, table_name, f"{output_root}/table"),
    }


def table_export_job(spark: SparkSession, root: str, table_name: str = "payments_export") -> DataFrame:
    """Export the payments table to all three sinks and return the catalog table read back."""
    out = fresh_dir(spark, "table-export")
    export_table(spark, read_table(spark, root, "payments"), out, table_name)
    return spark.table(table_name)


def external_table_registration(spark: SparkSession, root: str, database: str = "staff_store",
                                table: str = "staff_docs") -> DataFrame:
    """Register the staff document files as ``database.table`` in place and scan them through the catalog."""
    schema = spark.read.parquet(table_path(root, "staff_docs")).schema
    return catalog.register_external_table(spark, database, table, table_path(root, "staff_docs"), schema)


# The exported table read back equals its source, row for row.
TABLE_EXPORT_JOB_SQL = "SELECT * FROM payments"

# A table registered over the staff document files scans exactly those rows.
EXTERNAL_TABLE_REGISTRATION_SQL = "SELECT * FROM staff_docs"
