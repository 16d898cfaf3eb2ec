"""Readers and writers: Parquet tables, numbered text lines, catalog tables, JDBC and atomic sinks."""
