"""Object store inventory and retention queries."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from listingflow.jobs import raw_retention
from listingflow.operators import inventory
from listingflow.plans import AS_OF
from listingflow.sources.tables import read_table
from listingflow.storage.warehouse import Warehouse


def bucket_inventory(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """List each bucket's first ``limit`` objects with sizes, or a placeholder row if it is empty."""
    buckets = read_table(spark, data_dir, "store_buckets")
    return inventory.list_first_objects(
        buckets, read_table(spark, data_dir, "store_objects"), limit
    )


BUCKET_INVENTORY_SQL = """
SELECT bucket_name,
       (count(object_key) OVER (PARTITION BY bucket_name ORDER BY object_key))::INTEGER AS key_no,
       object_key, size_bytes, count(object_key) OVER (PARTITION BY bucket_name) AS object_count
FROM store_buckets LEFT JOIN store_objects USING (bucket_name)
QUALIFY key_no <= 10
"""


def latest_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest file in each snapshot series, so readers know which one to load."""
    return inventory.get_latest_snapshots(read_table(spark, data_dir, "store_objects"))


LATEST_SNAPSHOTS_SQL = r"""
SELECT bucket_name, left(object_key, -length(ending)) AS series,
       split_part(ending, '.', 2) AS file_format, max(object_key) AS latest_key,
       arg_max(size_bytes, object_key) AS latest_bytes, count(*) AS snapshots,
       sum(size_bytes)::BIGINT AS total_bytes
FROM (SELECT *, regexp_extract(object_key, '_\d{8}(_\d{2}|_\d{6})?\.(csv|parquet|json)$') AS ending
      FROM store_objects)
WHERE ending <> '' GROUP BY ALL
"""


def raw_retention_job(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Evaluate the 30-day retention policy for each raw snapshot in the object store."""
    return raw_retention.run(spark, data_dir, Warehouse.scratch(spark).folder, as_of)


RAW_RETENTION_JOB_SQL = rf"""
WITH named AS (
    SELECT *, split_part(object_key, '/', -1) AS name,
           left(replace(replace(name, 'marketplace_raw_', ''), '.csv', ''), 8) AS stamp
    FROM store_objects
)
SELECT bucket_name, object_key,
       CASE WHEN regexp_full_match(stamp, '\d{{8}}') AND stamp >= '0001'
            THEN try_strptime(stamp, '%Y%m%d')::DATE END AS file_date,
       CASE WHEN file_date IS NULL THEN 'skip'
            WHEN file_date < TIMESTAMP '{AS_OF}' - INTERVAL 30 DAY THEN 'delete'
            ELSE 'keep' END AS verdict,
       size_bytes
FROM named WHERE starts_with(object_key, 'raw/') AND contains(name, 'marketplace_raw_')
"""
