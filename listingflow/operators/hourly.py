"""Hourly snapshots: the rows of the latest non-empty run for each schedule and hour."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from listingflow.functions import times
from listingflow.operators.daily import (
    RUN_ORDER,
    TRACKED_FIELDS,
    any_tracked_field_changed,
)
from listingflow.operators.keyed import (
    null_safe_join,
    drop_copies,
    last_per_key,
    semi_join,
    anti_join,
)
from listingflow.schemas import LISTING, ROW_ID

SNAPSHOT_KEY = ("schedule_id", "snapshot_hour")
SNAPSHOT_RUN = (*SNAPSHOT_KEY, *RUN_ORDER)


def place_runs(runs: DataFrame) -> DataFrame:
    """Assign each run to a snapshot by truncating its start time to the hour."""
    with_hour = runs.withColumn("snapshot_hour", times.hour_start(F.col("started_at")))
    return with_hour.select(*SNAPSHOT_RUN)


def get_candidate_runs(sightings: DataFrame, runs: DataFrame) -> DataFrame:
    """Return :func:`place_runs` for the logged runs that have at least one sighting."""
    return semi_join(place_runs(runs), sightings, ["run_id"])


def select_latest_runs(candidates: DataFrame, *tie_breakers: str) -> DataFrame:
    """Return the latest candidate run for each schedule and hour."""
    return last_per_key(candidates, SNAPSHOT_KEY, [*RUN_ORDER, *tie_breakers])


def find_runs_with_duplicates(sightings: DataFrame) -> DataFrame:
    """Return the IDs of runs that contain duplicate rows. Only the row ID columns are read."""
    duplicates = sightings.groupBy(*ROW_ID).count().where("count > 1")
    return duplicates.select("run_id").distinct()


def get_snapshot_rows(
    sightings: DataFrame,
    latest_runs: DataFrame,
    runs_with_duplicates: DataFrame | None = None,
) -> DataFrame:
    """Return the deduplicated rows of ``latest_runs``.

    If duplicates are rare, pass the materialised result of :func:`find_runs_with_duplicates` as
    ``runs_with_duplicates``. Only the rows of those runs are then shuffled for deduplication.
    """
    df = sightings.select(*ROW_ID, *LISTING)
    if runs_with_duplicates is None:
        df = drop_copies(df, [*ROW_ID])
    else:
        deduped = drop_copies(
            semi_join(df, runs_with_duplicates, ["run_id"]), [*ROW_ID]
        )
        df = anti_join(df, runs_with_duplicates, ["run_id"]).unionByName(deduped)
    return null_safe_join(df, latest_runs, ["run_id"])


def get_current_runs(latest_runs: DataFrame, as_of: datetime) -> DataFrame:
    """Return each schedule's run for its latest snapshot hour up to ``as_of``, with ``age_hours``."""
    hour = F.col("snapshot_hour")
    now = times.timestamp_literal(as_of)
    current = last_per_key(
        latest_runs.where(hour <= now), ["schedule_id"], ["snapshot_hour"]
    )
    return current.withColumn(
        "age_hours", times.periods_between(hour, now, times.HOUR).cast("int")
    )


def compare_with_previous(sightings: DataFrame, latest_runs: DataFrame) -> DataFrame:
    """Diff each snapshot against the previous snapshot of the same schedule, by listing.

    Each row is emitted twice: as the new side of its own snapshot's diff and as the old side of
    the next. A listing's first row on each side is compared. The window processes at most one row
    per schedule and calendar hour.
    """
    window = Window.partitionBy("schedule_id").orderBy("snapshot_hour")
    adjacent_hours = latest_runs.select(
        "run_id",
        "schedule_id",
        F.lag("snapshot_hour").over(window).alias("hour_before"),
        F.col("snapshot_hour").alias("hour"),
        F.lead("snapshot_hour").over(window).alias("hour_after"),
    )
    stacked = null_safe_join(
        sightings.dropna(subset="url"), adjacent_hours, ["run_id"]
    ).selectExpr(
        "schedule_id",
        "url",
        "row_no",
        f"struct({', '.join(TRACKED_FIELDS)}) AS fields",
        "stack(2, true, hour, hour_before, false, hour_after, hour)"
        " AS (is_new, snapshot_hour, previous_hour)",
    )
    is_new, row_no = F.col("is_new"), F.col("row_no")
    pairs = (
        stacked.dropna(subset=["snapshot_hour", "previous_hour"])
        .groupBy(*SNAPSHOT_KEY, "previous_hour", "url")
        .agg(
            F.min_by("fields", F.when(is_new, row_no)).alias("new"),
            F.min_by("fields", F.when(~is_new, row_no)).alias("old"),
        )
    )
    status = (
        F.when(F.isnull("old"), "added")
        .when(F.isnull("new"), "removed")
        .when(any_tracked_field_changed("new.", "old."), "changed")
        .otherwise("same")
    )
    diff_cols = {
        "status": status,
        "old_price": F.col("old.price"),
        "new_price": F.col("new.price"),
    }
    return pairs.withColumns(diff_cols).drop("new", "old")
