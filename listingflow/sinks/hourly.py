"""Hourly snapshot tables.

Each hour contains the snapshots of all schedules, so rewriting it whenever one schedule reruns
would cost far more than the run itself. Rows are therefore append-only, and a small index maps each
snapshot to its current run. Replacing a snapshot updates a single index entry and leaves the files
of all other hours and schedules untouched.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listingflow.functions import times
from listingflow.operators import hourly
from listingflow.operators.keyed import null_safe_join, anti_join
from listingflow.schemas import LISTING, ROW_ID, RUN
from listingflow.storage.scratch import materialise
from listingflow.storage.table import Table, by_day, by_hour
from listingflow.storage.warehouse import Update, Warehouse

_SNAPSHOT = {"schedule_id": "bigint", "snapshot_hour": "timestamp_ntz"}
SNAPSHOT_ROW = _SNAPSHOT | ROW_ID | LISTING
_ORDER = ("snapshot_hour", "schedule_id", "row_no")

INDEX = Table("hourly_index", _SNAPSHOT | RUN, partition=by_day("snapshot_hour"))
ROWS = Table(
    "hourly_rows", SNAPSHOT_ROW, partition=by_day("snapshot_hour"), sort_by=_ORDER
)
# A copy for tools that cannot use the index: partitioned by hour, with current rows only.
CSV_COPY = Table("hourly_csv", SNAPSHOT_ROW, "csv", by_hour("snapshot_hour"), _ORDER)


def merge(
    update: Update, sightings: DataFrame, runs: DataFrame, csv_copy: bool = False
) -> None:
    """Merge sightings into the hourly snapshots, regardless of arrival order.

    A later run replaces its schedule's snapshot, an earlier run is ignored, and additional rows
    from a snapshot's current run are appended to it.
    """
    warehouse = update.warehouse
    candidate_runs = materialise(hourly.get_candidate_runs(sightings, runs))
    days = INDEX.partitions_of(candidate_runs) if warehouse.partitions(INDEX) else ()
    indexed_runs = warehouse.read(INDEX, days)
    update.replace(
        INDEX, hourly.select_latest_runs(indexed_runs.unionByName(candidate_runs)), days
    )
    latest_runs = update.written(INDEX)

    incoming = hourly.get_snapshot_rows(sightings, latest_runs)
    existing = null_safe_join(
        warehouse.read(ROWS, days),
        candidate_runs.select("run_id"),
        ["run_id"],
        "left_semi",
    )
    update.append(ROWS, anti_join(incoming, existing, [*ROW_ID]))
    if csv_copy:
        current_rows = _filter_to_runs(
            existing.unionByName(update.written(ROWS)), latest_runs
        )
        update.merge(CSV_COPY, current_rows, hourly.SNAPSHOT_KEY)


def rebuild(update: Update, sightings: DataFrame, runs: DataFrame) -> None:
    """Rebuild snapshots and their CSV copy, given all of their candidate runs and sightings.

    Unlike :func:`merge`, this handles runs whose rows were updated or deleted.
    """
    snapshots = materialise(hourly.place_runs(runs))
    key = hourly.SNAPSHOT_KEY
    update.merge(
        INDEX,
        hourly.select_latest_runs(hourly.get_candidate_runs(sightings, runs)),
        key,
        snapshots,
    )
    runs_with_duplicates = materialise(hourly.find_runs_with_duplicates(sightings))
    snapshot_rows = hourly.get_snapshot_rows(
        sightings, update.written(INDEX), runs_with_duplicates
    )
    update.merge(ROWS, snapshot_rows, key, snapshots)
    update.merge(CSV_COPY, update.written(ROWS), key, snapshots)


def read(
    warehouse: Warehouse, first: datetime = datetime.min, last: datetime = datetime.max
) -> DataFrame:
    """Read snapshots from the hour of ``first`` through that of ``last``, pruning other days."""
    days = warehouse.days(INDEX, first.date(), last.date())
    first_hour = times.hour_start(times.timestamp_literal(first))
    in_range = F.col("snapshot_hour").between(first_hour, times.timestamp_literal(last))
    snapshot_rows, latest_runs = (
        warehouse.read(table, days).where(in_range) for table in (ROWS, INDEX)
    )
    return _filter_to_runs(snapshot_rows, latest_runs)


def current(warehouse: Warehouse, as_of: datetime) -> DataFrame:
    """Return each schedule's latest snapshot at ``as_of``, with its ``age_hours``.

    The snapshots are looked up in the index, so only partitions that contain one are read.
    """
    latest_runs = hourly.get_current_runs(warehouse.read(INDEX), as_of)
    snapshot_rows = warehouse.read_beside(ROWS, latest_runs)
    return null_safe_join(
        snapshot_rows, latest_runs.select("run_id", "age_hours"), ["run_id"]
    )


def _filter_to_runs(df: DataFrame, runs: DataFrame) -> DataFrame:
    return null_safe_join(df, runs.select("run_id"), ["run_id"], "left_semi")
