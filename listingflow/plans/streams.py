"""Streaming jobs, run by replaying the stored tables in arrival order.

The input arrives in several batches. After each batch, the stream restarts from its checkpoint,
processes all available data and stops, as it would in a scheduled run.
"""

from collections.abc import Callable
from datetime import datetime
from functools import partial
from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession

from listingflow.operators.ingest import to_typed
from listingflow.plans import AS_OF
from listingflow.plans.cleaning import DERIVED_COLUMNS_SQL, SIGHTINGS_SQL
from listingflow.schemas import LISTING
from listingflow.sinks import hourly
from listingflow.sinks.daily import UPSERTED
from listingflow.sinks.listing_table import LISTINGS
from listingflow.sinks.raw_files import RECORDS
from listingflow.sources.tables import read_table, stream_table
from listingflow.storage.scratch import temporary_folder
from listingflow.storage.warehouse import Warehouse
from listingflow.streaming import (
    detail_matches,
    first_seen,
    hourly_counts,
    landing_counts,
    price_drops,
    raw_files,
    snapshots,
)
from listingflow.streaming.replay import replay_in_batches
from listingflow.streaming.runner import StreamJob

_JobFactory = Callable[..., StreamJob]

_ARRIVAL_TIMES = {
    "raw_files": "landed_at",
    "raw_listings": "landed_at",
    "search_pages": "fetched_at",
    "detail_pages": "fetched_at",
}


def stream_ingest_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate raw files on arrival and append the records of valid files exactly once."""
    return _replay_files(spark, data_dir, raw_files.ingest).read(RECORDS)


def stream_clean_and_load(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Clean and upsert each raw file on arrival; return the listing table."""
    job = partial(raw_files.clean_and_load, as_of=as_of)
    return _replay_files(spark, data_dir, job).read(LISTINGS)


def stream_hourly_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the hourly snapshots from the raw listing stream."""
    job = partial(snapshots.hourly_snapshots, input_dir=data_dir)
    return hourly.read(_replay_sightings(spark, data_dir, job))


def stream_daily_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the raw listing stream into the daily tables, including late-arriving runs."""
    job = partial(snapshots.daily_tables, input_dir=data_dir)
    return UPSERTED.read(_replay_sightings(spark, data_dir, job))


def stream_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one event per listing when it first arrives."""
    job = first_seen.announce
    table = first_seen.ANNOUNCEMENTS
    return _replay_sightings(spark, data_dir, job, *table.columns, bounded=False).read(
        table
    )


STREAM_FIRST_SEEN_SQL = f"""
SELECT url, run_id, row_no, landed_at, scraped_at, title, price, keyword
FROM ({SIGHTINGS_SQL}) WHERE title IS NOT NULL AND url IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY url ORDER BY landed_at, run_id, row_no) = 1
"""


def stream_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sightings per keyword and scrape hour as they arrive."""
    columns = ("scraped_at", "keyword", "price")
    warehouse = _replay_sightings(spark, data_dir, hourly_counts.count_hourly, *columns)
    return warehouse.read(hourly_counts.COUNTS)


STREAM_HOURLY_COUNTS_SQL = f"""
SELECT date_trunc('hour', scraped_at) AS hour_start, keyword, count(*) AS sightings,
       count(price_numeric) AS with_price
FROM (SELECT DISTINCT * FROM ({DERIVED_COLUMNS_SQL})) WHERE scraped_at IS NOT NULL GROUP BY ALL
"""


def stream_landing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and invalid rows per arrival hour, to detect outages."""
    columns = ("title", "url", "scraped_at")
    warehouse = _replay_sightings(
        spark, data_dir, landing_counts.count_landings, *columns
    )
    return warehouse.read(landing_counts.LANDINGS)


STREAM_LANDING_COUNTS_SQL = f"""
SELECT date_trunc('hour', landed_at) AS landed_hour, count(*) AS sightings,
       count(*) FILTER (title IS NULL OR url IS NULL) AS incomplete,
       count(*) - count(scraped_at) AS undated
FROM ({SIGHTINGS_SQL}) GROUP BY ALL
"""


def stream_price_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert whenever a listing arrives with a price below its last known price."""
    job = price_drops.alert_on_drops
    columns = ("url", "scraped_at", "price")
    return _replay_sightings(spark, data_dir, job, *columns, bounded=False).read(
        price_drops.ALERTS
    )


STREAM_PRICE_DROPS_SQL = f"""
WITH accepted AS (
    FROM ({DERIVED_COLUMNS_SQL})
    WHERE url IS NOT NULL AND scraped_at IS NOT NULL AND price_numeric IS NOT NULL
    QUALIFY coalesce(scraped_at > max(scraped_at) OVER (
        PARTITION BY url ORDER BY landed_at, run_id, row_no
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true)
)
SELECT run_id, row_no, url, scraped_at,
       lag(price_numeric) OVER (PARTITION BY url ORDER BY scraped_at) AS old_price,
       price_numeric AS new_price
FROM accepted QUALIFY new_price < old_price
"""


def stream_match_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each listing link to its detail page, if one arrived within an hour."""
    pages = {
        name: read_table(spark, data_dir, name)
        for name in ("search_pages", "detail_pages")
    }
    return _replay(spark, detail_matches.match_details, **pages).read(
        detail_matches.MATCHES
    )


def _replay_files(spark: SparkSession, data_dir: str, job: _JobFactory) -> Warehouse:
    return _replay(spark, job, raw_files=read_table(spark, data_dir, "raw_files"))


def _replay_sightings(
    spark: SparkSession,
    data_dir: str,
    job: _JobFactory,
    *columns: str,
    bounded: bool = True,
) -> Warehouse:
    """Replay raw listings through ``job``. If ``columns`` is given, drop other listing columns."""
    unused_columns = LISTING.keys() - columns if columns else ()
    raw_listings = read_table(spark, data_dir, "raw_listings").drop(*unused_columns)
    return _replay(
        spark, lambda raw: job(to_typed(raw)), bounded, raw_listings=raw_listings
    )


def _replay(
    spark: SparkSession, job: _JobFactory, bounded: bool = True, **tables: DataFrame
) -> Warehouse:
    """Replay each table as a separate input stream to ``job`` and return the output warehouse."""
    warehouse = Warehouse.scratch(spark)
    with temporary_folder(spark) as landing_dir:
        paths = {name: f"{landing_dir}/{name}" for name in tables}
        replays = (
            replay_in_batches(tables[name], _ARRIVAL_TIMES[name], paths[name])
            for name in tables
        )
        for _ in zip_longest(*replays):
            streams = (
                stream_table(spark, paths[name], name, bounded) for name in tables
            )
            job(*streams).catch_up(warehouse.folder)
    return warehouse
