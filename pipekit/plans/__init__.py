"""Named queries over a data directory with one Parquet table per source (see ``tables``).

Each query is a function that takes ``(spark, data_dir)`` and returns a DataFrame. The matching
``<QUERY_NAME>_SQL`` constant holds the equivalent DuckDB query; the tests compare their results.
"""
