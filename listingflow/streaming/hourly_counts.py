"""Exact counts of sightings per keyword and scrape hour.

Scraper clocks can be off by weeks and runs can arrive days late, so any watermark on scrape time
would drop rows. Deduplication state is therefore kept in a table partitioned by scrape day rather
than in the state store, and each micro-batch reads only the partitions it affects.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listingflow.functions import prices, times
from listingflow.schemas import ROW_ID
from listingflow.storage.table import Table, by_day
from listingflow.storage.warehouse import Update
from listingflow.streaming.runner import StreamJob

_KEY = {"hour_start": "timestamp_ntz", "keyword": "string"}

COUNTS = Table(
    "hourly_counts",
    _KEY | {"sightings": "bigint", "with_price": "bigint"},
    partition=by_day("hour_start"),
)
COUNTED_ROWS = Table(
    "hourly_counts_rows", COUNTS.columns | ROW_ID, partition=by_day("hour_start")
)


def count_hourly(sightings: DataFrame) -> StreamJob:
    """Count each sighting exactly once in its scrape hour, even if it is late or redelivered."""
    increments_df = sightings.dropna(subset="scraped_at").select(
        *ROW_ID,
        times.hour_start(F.col("scraped_at")).alias("hour_start"),
        "keyword",
        F.lit(1).alias("sightings"),
        prices.amount(F.col("price")).isNotNull().cast("bigint").alias("with_price"),
    )
    return StreamJob("hourly_counts", increments_df, _add_to_counts)


def _add_to_counts(update: Update, rows: DataFrame) -> None:
    counted_df = update.warehouse.read_beside(COUNTED_ROWS, rows)
    update.append(
        COUNTED_ROWS, rows.distinct().join(counted_df, [*ROW_ID], "left_anti")
    )
    new_df = update.written(COUNTED_ROWS)
    days = update.written_folders(COUNTED_ROWS)

    combined_df = update.warehouse.read(COUNTS, days).unionByName(new_df.drop(*ROW_ID))
    sum_exprs = (F.sum(name).alias(name) for name in ("sightings", "with_price"))
    update.replace(COUNTS, combined_df.groupBy(*_KEY).agg(*sum_exprs), days)
