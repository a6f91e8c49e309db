"""Archive scraped rows as CSV. Re-archiving a run overwrites its existing rows."""

from pyspark.sql import DataFrame, SparkSession

from listingflow.sinks import raw
from listingflow.sources.tables import read_runs, read_sightings
from listingflow.storage.warehouse import Warehouse


def by_run(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Write one snapshot per logged run, quarantine unmatched rows and return all snapshots."""
    warehouse = Warehouse(spark, output_dir)
    with warehouse.update() as update:
        raw.store_runs(
            update, read_sightings(spark, input_dir), read_runs(spark, input_dir)
        )
    return warehouse.read(raw.RUN_SNAPSHOTS)


def by_keyword(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Write one snapshot per keyword, quarantine rows with no keyword and return all snapshots."""
    warehouse = Warehouse(spark, output_dir)
    with warehouse.update() as update:
        raw.store_by_keyword(update, read_sightings(spark, input_dir))
    return warehouse.read(raw.KEYWORD_SNAPSHOTS)
