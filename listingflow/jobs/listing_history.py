"""Maintain a version history (SCD Type 2) of every listing for point-in-time lookups."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listingflow.functions import times
from listingflow.operators.daily import TRACKED_FIELDS, assign_snapshot_days
from listingflow.operators.history import build_version_history
from listingflow.schemas import ROW_ID, RUN, RUN_ID
from listingflow.sinks.journal import append_to_journal
from listingflow.sources.tables import read_runs, read_sightings
from listingflow.storage.table import Table, by_bucket
from listingflow.storage.warehouse import Warehouse

_TRACKED_COLUMNS = dict.fromkeys(TRACKED_FIELDS, "string")
_VERSION_COLUMNS = (
    {"url": "string", "version_no": "int"}
    | RUN_ID
    | {"valid_from": "timestamp_ntz", "valid_to": "timestamp_ntz"}
    | _TRACKED_COLUMNS
    | {"sightings": "bigint", "last_seen": "timestamp_ntz"}
)
VERSIONS = Table(
    "listing_versions", _VERSION_COLUMNS, partition=by_bucket("url"), sort_by=("url",)
)
JOURNAL = Table(
    "listing_journal",
    {"url": "string"} | RUN | ROW_ID | _TRACKED_COLUMNS,
    partition=by_bucket("url"),
)


def run(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Merge new rows into the stored history, and return all versions.

    The input may be incremental or complete. Only listings with new rows, including late-arriving
    ones, have their versions rebuilt from the journal.
    """
    warehouse = Warehouse(spark, output_dir)
    incoming = assign_snapshot_days(
        read_sightings(spark, input_dir), read_runs(spark, input_dir)
    )
    with warehouse.update() as update:
        entries = append_to_journal(update, JOURNAL, incoming, ["url"])
        update.merge(VERSIONS, build_version_history(entries.rows), ["url"])
    return warehouse.read(VERSIONS)


def read_versions_as_of(warehouse: Warehouse, as_of: datetime) -> DataFrame:
    """Return each listing's version whose ``[valid_from, valid_to)`` range contains ``as_of``."""
    as_of_ts = times.timestamp_literal(as_of)
    is_expired = F.coalesce(F.col("valid_to") <= as_of_ts, F.lit(False))
    return warehouse.read(VERSIONS).where(
        (F.col("valid_from") <= as_of_ts) & ~is_expired
    )
