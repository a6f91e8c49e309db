"""Streaming jobs that incrementally update the hourly snapshots and daily tables.

Both accept typed sightings in any order. The run log in ``input_dir`` is reloaded for every
micro-batch, so a long-running stream picks up runs logged after it started.
"""

from pyspark.sql import DataFrame

from listingflow.sinks import hourly
from listingflow.sinks.daily import UPSERTED, DailyTables
from listingflow.sources.tables import read_runs
from listingflow.storage.warehouse import Update
from listingflow.streaming.runner import StreamJob


def hourly_snapshots(sightings: DataFrame, input_dir: str) -> StreamJob:
    """Replace or add to the hourly snapshots affected by each micro-batch."""

    def merge_batch(update: Update, batch: DataFrame) -> None:
        hourly.merge(update, batch, read_runs(batch.sparkSession, input_dir))

    return StreamJob("hourly", sightings, merge_batch)


def daily_tables(
    sightings: DataFrame, input_dir: str, tables: DailyTables = UPSERTED
) -> StreamJob:
    """Merge each micro-batch into the daily tables, ordering late-arriving runs correctly."""

    def merge_batch(update: Update, batch: DataFrame) -> None:
        tables.merge(update, batch, read_runs(batch.sparkSession, input_dir))

    return StreamJob(tables.table.name, sightings, merge_batch)
