"""sparkwright: everyday data work expressed as Spark DataFrame jobs.

The library is a set of functions from DataFrames (or table folders) to
DataFrames.  Parsing, joining, grouping, windows, statistics, models and
streams all run as Spark plans, so the same code serves a laptop session
and a large cluster.

Sub-packages:

* ``sources``   – readers and sinks (tables, text lines, catalog, JDBC, atomic publishing)
* ``functions`` – Column builders (parsers, tokenisers, dates, hashing-based sampling)
* ``operators`` – reusable DataFrame operators (profiling, statistics, time series,
  documents, matrices, machine learning)
* ``plans``     – the named jobs and reports built from the operators
* ``streaming`` – Structured Streaming jobs with restart-safe sinks
* ``cli``       – command-line entry points for the batch jobs
"""

__version__ = "0.1.0"
