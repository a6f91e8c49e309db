"""Streaming row counts per landing hour."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listingflow.functions import times
from listingflow.storage.scratch import materialise
from listingflow.storage.table import Table, by_day
from listingflow.storage.warehouse import Update
from listingflow.streaming.runner import StreamJob

_COUNTS = ("sightings", "incomplete", "undated")

LANDINGS = Table(
    "landing_counts",
    {"landed_hour": "timestamp_ntz"} | dict.fromkeys(_COUNTS, "bigint"),
    partition=by_day("landed_hour"),
)


def count_landings(sightings: DataFrame) -> StreamJob:
    """Count rows per landing hour: total, missing a title or URL, and missing a scrape time.

    Each micro-batch is added to the stored counts in the affected daily partitions. There is no
    watermark, so late and out-of-order rows are always counted.
    """
    return StreamJob("landing_counts", sightings, _add_to_counts)


def _add_to_counts(update: Update, batch: DataFrame) -> None:
    grouped_by_hour = batch.groupBy(
        times.hour_start(F.col("landed_at")).alias("landed_hour")
    )
    counts_df = grouped_by_hour.agg(
        F.count("*").alias("sightings"),
        F.expr("count_if(title IS NULL OR url IS NULL) AS incomplete"),
        F.expr("count_if(scraped_at IS NULL) AS undated"),
    )
    counts_df = materialise(counts_df)
    days = LANDINGS.partitions_of(counts_df)
    grouped_counts = (
        update.warehouse.read(LANDINGS, days)
        .unionByName(counts_df)
        .groupBy("landed_hour")
    )
    update.replace(
        LANDINGS,
        grouped_counts.agg(*(F.sum(name).alias(name) for name in _COUNTS)),
        days,
    )
