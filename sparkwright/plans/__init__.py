"""Named jobs and reports.

Every public function here takes ``(spark, root, **params)`` where ``root`` is
a folder of Parquet tables, and returns a lazy DataFrame.  Checking SQL that
states the same result for checking lives beside each job as a ``*_SQL``
constant, written for DuckDB with each table registered as a view of its name.
"""
