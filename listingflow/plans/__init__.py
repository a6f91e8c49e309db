"""Predefined queries: functions that take ``(spark, data_dir)`` and return a DataFrame.

``data_dir`` holds the input tables as ``<name>.parquet``. A query that stores its result writes to
a new scratch directory. To set the location, pass its ``output_dir`` or run its job.

A constant ending in ``_SQL`` is the DuckDB equivalent of the query above it. The tests compare
their results.
"""

from datetime import datetime

# Default reference time for age and retention calculations. It is fixed so that results are
# reproducible; the jobs always take the time from their caller.
AS_OF = datetime(2025, 4, 15, 12)
