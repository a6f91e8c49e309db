"""Reports and retention rules computed from an object store inventory."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listingflow.functions import times
from listingflow.operators.keyed import top_per_key

# Key prefix, file naming convention and retention period for raw snapshots.
RAW_FOLDER = "raw/"
RAW_NAME = "marketplace_raw_"
RAW_EXTENSION = ".csv"
RETENTION_DAYS = 30

# Matches a snapshot's object key: series, timestamp (day, hour or second) and file format.
_SNAPSHOT_KEY = r"(?s)\A(.*)_[0-9]{8}(?:_[0-9]{2}|_[0-9]{6})?\.(csv|parquet|json)\z"


def list_first_objects(buckets: DataFrame, objects: DataFrame, limit: int) -> DataFrame:
    """List the first ``limit`` keys per bucket. An empty bucket has one row with ``key_no`` 0."""
    first_objects = top_per_key(
        objects, ["bucket_name"], ["object_key"], limit, "key_no"
    )
    counts = objects.groupBy("bucket_name").agg(F.count("*").alias("object_count"))
    joined = buckets.join(
        first_objects.join(counts, "bucket_name"), "bucket_name", "left"
    )
    return joined.fillna(0, ["key_no", "object_count"]).select(
        "bucket_name", "key_no", "object_key", "size_bytes", "object_count"
    )


def get_latest_snapshots(objects: DataFrame) -> DataFrame:
    """Return the latest key, file count and total size for each snapshot series."""
    snapshots = objects.where(F.col("object_key").rlike(_SNAPSHOT_KEY))
    return snapshots.groupBy(
        "bucket_name",
        F.regexp_extract("object_key", _SNAPSHOT_KEY, 1).alias("series"),
        F.regexp_extract("object_key", _SNAPSHOT_KEY, 2).alias("file_format"),
    ).agg(
        F.max("object_key").alias("latest_key"),
        F.max_by("size_bytes", "object_key").alias("latest_bytes"),
        F.count("*").alias("snapshots"),
        F.sum("size_bytes").alias("total_bytes"),
    )


def is_expired(
    day: Column, as_of: datetime, retention_days: int = RETENTION_DAYS
) -> Column:
    """Return whether the start of ``day`` is more than ``retention_days`` before ``as_of``."""
    cutoff = times.timestamp_literal(as_of - timedelta(days=retention_days))
    return day.cast("date").cast("timestamp_ntz") < cutoff


def assign_retention_actions(
    objects: DataFrame, as_of: datetime, retention_days: int = RETENTION_DAYS
) -> DataFrame:
    """Mark raw snapshots ``delete`` or ``keep`` by file name date, or ``skip`` if unparseable."""
    name = F.substring_index("object_key", "/", -1)
    snapshots = objects.where(
        F.col("object_key").startswith(RAW_FOLDER) & name.contains(RAW_NAME)
    )
    timestamp = F.replace(F.replace(name, F.lit(RAW_NAME)), F.lit(RAW_EXTENSION))
    dated = snapshots.withColumn(
        "file_date", times.parse_day_stamp(F.substring(timestamp, 1, 8))
    )
    expired = is_expired(F.col("file_date"), as_of, retention_days)
    action = (
        F.when(F.isnull("file_date"), "skip").when(expired, "delete").otherwise("keep")
    )
    return dated.select(
        "bucket_name", "object_key", "file_date", action.alias("verdict"), "size_bytes"
    )
