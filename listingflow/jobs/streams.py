"""Run a streaming job on the files that arrive in an input folder."""

from pyspark.sql import DataFrame, SparkSession

from listingflow.functions.urls import DEFAULT_SITE, Site
from listingflow.operators.ingest import to_typed
from listingflow.sources.files import stream_raw_folder
from listingflow.sources.tables import table_path, stream_table
from listingflow.streaming import (
    detail_matches,
    first_seen,
    hourly_counts,
    landing_counts,
    price_drops,
    raw_files,
    snapshots,
)
from listingflow.streaming.runner import StreamJob

STREAM_NAMES = (
    "ingest-raw-files",
    "clean-and-load",
    "first-seen",
    "price-drops",
    "hourly-counts",
    "landing-counts",
    "hourly-snapshots",
    "daily-tables",
    "match-details",
)


def run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    name: str,
    every: str | None = None,
    packed: bool = False,
    site: Site = DEFAULT_SITE,
) -> None:
    """Process the files added since the stream last ran, and keep running if ``every`` is set.

    For raw file streams, ``input_dir`` is the folder containing those files. For the other streams,
    it contains one folder per input table, to which Parquet files are added.
    """
    _build(spark, input_dir, name, packed, site).start(
        output_dir, every
    ).awaitTermination()


def _build(
    spark: SparkSession, input_dir: str, name: str, packed: bool, site: Site
) -> StreamJob:
    def read_stream(table: str, bounded: bool = True) -> DataFrame:
        return stream_table(spark, table_path(input_dir, table), table, bounded)

    def stream_sightings(bounded: bool = True) -> DataFrame:
        return to_typed(read_stream("raw_listings", bounded))

    match name:
        case "ingest-raw-files":
            return raw_files.ingest(stream_raw_folder(spark, input_dir, packed))
        case "clean-and-load":
            return raw_files.clean_and_load(
                stream_raw_folder(spark, input_dir, packed), site=site
            )
        case "first-seen":
            return first_seen.announce(stream_sightings(bounded=False))
        case "price-drops":
            return price_drops.alert_on_drops(stream_sightings(bounded=False))
        case "hourly-counts":
            return hourly_counts.count_hourly(stream_sightings())
        case "landing-counts":
            return landing_counts.count_landings(stream_sightings())
        case "hourly-snapshots":
            return snapshots.hourly_snapshots(stream_sightings(), input_dir)
        case "daily-tables":
            return snapshots.daily_tables(stream_sightings(), input_dir)
        case "match-details":
            return detail_matches.match_details(
                read_stream("search_pages"), read_stream("detail_pages"), site
            )
    raise ValueError(f"Unknown stream {name!r}; choose one of {STREAM_NAMES}.")
