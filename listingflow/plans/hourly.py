"""Queries that build, read and compare hourly snapshots."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from listingflow.jobs import snapshots
from listingflow.operators import hourly
from listingflow.plans import AS_OF
from listingflow.plans.cleaning import TYPED_LISTINGS_SQL
from listingflow.sinks import hourly as stored_hours
from listingflow.sources.tables import read_runs, read_sightings
from listingflow.storage.scratch import new_scratch_path
from listingflow.storage.warehouse import Warehouse


def hourly_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one snapshot per schedule and hour, using the latest run in that hour."""
    return snapshots.hourly(spark, data_dir, new_scratch_path(spark, "hourly"))


HOURLY_SNAPSHOTS_SQL = f"""
SELECT schedule_id, date_trunc('hour', started_at) AS snapshot_hour, sighting.*
FROM (SELECT DISTINCT * FROM ({TYPED_LISTINGS_SQL})) sighting JOIN scrape_runs USING (run_id)
QUALIFY rank() OVER (PARTITION BY schedule_id, snapshot_hour
                     ORDER BY started_at DESC, run_id DESC) = 1
"""


def read_current_snapshots(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Write the hourly snapshots and return the latest per schedule at or before ``as_of``."""
    warehouse = Warehouse.scratch(spark)
    snapshots.hourly(spark, data_dir, warehouse.folder)
    return stored_hours.current(warehouse, as_of)


READ_CURRENT_SNAPSHOTS_SQL = f"""
SELECT *, date_sub('hour', snapshot_hour, TIMESTAMP '{AS_OF}')::INTEGER AS age_hours
FROM ({HOURLY_SNAPSHOTS_SQL}) WHERE snapshot_hour <= TIMESTAMP '{AS_OF}'
QUALIFY snapshot_hour = max(snapshot_hour) OVER (PARTITION BY schedule_id)
"""


def compare_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label listings as added, removed, changed or same since each schedule's previous snapshot."""
    sightings = read_sightings(spark, data_dir)
    latest_runs = hourly.select_latest_runs(
        hourly.get_candidate_runs(sightings, read_runs(spark, data_dir))
    )
    return hourly.compare_with_previous(sightings, latest_runs)


COMPARE_HOURS_SQL = f"""
WITH snapshots AS ({HOURLY_SNAPSHOTS_SQL}), listings AS (
    SELECT schedule_id AS schedule, snapshot_hour AS hour, url, price,
           [title, price, location, condition, description, image_url] AS fields
    FROM snapshots WHERE url IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY schedule_id, snapshot_hour, url ORDER BY row_no) = 1
), steps AS (
    SELECT *, lag(snapshot_hour) OVER (PARTITION BY schedule_id ORDER BY snapshot_hour)
               AS previous_hour
    FROM (SELECT DISTINCT schedule_id, snapshot_hour FROM snapshots)
    QUALIFY previous_hour IS NOT NULL
)
SELECT schedule_id, snapshot_hour, previous_hour, url,
       CASE WHEN earlier.hour IS NULL THEN 'added'
            WHEN later.hour IS NULL THEN 'removed'
            WHEN [coalesce(later.fields[i], earlier.fields[i]) FOR i IN range(1, 7)]
                 IS DISTINCT FROM earlier.fields THEN 'changed'
            ELSE 'same' END AS status,
       earlier.price AS old_price, later.price AS new_price
FROM (FROM steps JOIN listings ON schedule = schedule_id AND hour = snapshot_hour) later
FULL JOIN (FROM steps JOIN listings ON schedule = schedule_id AND hour = previous_hour) earlier
    USING (schedule_id, snapshot_hour, previous_hour, url)
"""
