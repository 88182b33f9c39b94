"""Predefined jobs over a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

The directory contains the Parquet tables defined in :mod:`sheetmill.sources.tables`. Jobs write their output to a
new directory under ``spark.checkpoint.dir``, named after the job. The ``*_sql`` modules provide equivalent DuckDB
SQL queries to verify the results independently.
"""

from datetime import datetime

# Use a fixed timestamp so that results are comparable across runs.
RUN_TIME = datetime(2024, 6, 15, 6, 0, 0)
