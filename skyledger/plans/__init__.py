"""Predefined queries: each takes a SparkSession and a data directory, and returns a DataFrame.

They wire the library's operators and jobs to the tables of ``skyledger.sources.dataset``. Queries that
write use a new directory under ``spark.checkpoint.dir`` and read their output back, so the data
directory is never modified. A ``.sql`` file next to a query holds the equivalent DuckDB statement.
"""
