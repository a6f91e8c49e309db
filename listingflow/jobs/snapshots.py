"""Merge scraped rows into the hourly snapshots and the daily tables.

The input may be incremental or the full history: merges are idempotent, and late-arriving runs are
applied in the correct order.
"""

from pyspark.sql import DataFrame, SparkSession

from listingflow.sinks import daily as stored_days
from listingflow.sinks import hourly as stored_hours
from listingflow.sources.tables import read_runs, read_sightings
from listingflow.storage.warehouse import Warehouse


def hourly(
    spark: SparkSession, input_dir: str, output_dir: str, csv_copy: bool = False
) -> DataFrame:
    """Keep the latest run per schedule and hour, and return all snapshots."""
    warehouse = Warehouse(spark, output_dir)
    sightings = read_sightings(spark, input_dir)
    runs = read_runs(spark, input_dir)
    with warehouse.update() as update:
        stored_hours.merge(update, sightings, runs, csv_copy)
    return stored_hours.read(warehouse)


def daily(
    spark: SparkSession, input_dir: str, output_dir: str, rule: str = "upsert"
) -> DataFrame:
    """Merge the runs into one table per day, and return all days."""
    warehouse = Warehouse(spark, output_dir)
    daily_tables = stored_days.BY_RULE[rule]
    with warehouse.update() as update:
        daily_tables.merge(
            update, read_sightings(spark, input_dir), read_runs(spark, input_dir)
        )
    return daily_tables.read(warehouse)
