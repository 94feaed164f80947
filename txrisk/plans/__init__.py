"""Named queries: functions that take a SparkSession and a data directory and return a DataFrame.

The data directory holds each input as ``<table>.parquet``. Queries that also write tables or
models take an optional output directory, defaulting to a new one under ``spark.checkpoint.dir``.
The ``*_sql`` modules provide equivalent DuckDB SQL as reference implementations for tests.
"""
