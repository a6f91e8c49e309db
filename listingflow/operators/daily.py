"""Daily tables: one row per day and listing, built from that day's runs in start time order.

A sequential upsert inserts a new listing, updates an existing one if a tracked field has a new
non-null value, and otherwise skips it. Promoted listings appear in every run and become hot keys,
so this module uses an equivalent formulation that can be computed in parallel slices.

A row *covers* a later row if every non-null tracked value of the later row equals its own.
Covering is transitive, and a row is skipped if and only if the stored row covers it. The stored
row is therefore always the earliest row that covers all subsequent rows.

The functions below take the output of :func:`assign_snapshot_days`. If it is not materialised,
pass the sightings as ``measured`` so that hot keys are detected without executing its join.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from listingflow.functions.text import matching_labels
from listingflow.operators.keyed import null_safe_join, last_per_key
from listingflow.operators.ordered import (
    OrderedGroups,
    RunningAggregate,
    greatest,
    least,
    nearest,
    running_total,
)
from listingflow.schemas import LISTING
from listingflow.storage.scratch import checkpoint

# Fields used for change detection: a change in any of them marks the listing as updated.
TRACKED_FIELDS = ("title", "price", "location", "condition", "description", "image_url")

DAILY_KEY = ("snapshot_day", "url")
RUN_ORDER = ("started_at", "run_id")
OUTCOMES = ("new", "updated", "unchanged")


def differs(new: str = "", old: str = "") -> dict[str, Column]:
    """Return a change predicate for each tracked field. A null new value is never a change.

    ``new`` and ``old`` are the column name prefixes of the two sides, such as ``"stored."``.
    """
    return {
        field: F.isnotnull(new + field) & ~F.equal_null(new + field, old + field)
        for field in TRACKED_FIELDS
    }


def any_tracked_field_changed(new: str = "", old: str = "") -> Column:
    """Return whether any tracked field changed; see :func:`differs`."""
    return reduce(or_, differs(new, old).values())


def last_known_aggregates() -> dict[str, RunningAggregate]:
    """Return ``known_<field>`` aggregates for the nearest non-null value of each tracked field."""
    return {f"known_{field}": nearest(F.col(field)) for field in TRACKED_FIELDS}


def assign_snapshot_days(sightings: DataFrame, runs: DataFrame) -> DataFrame:
    """Add ``started_at`` and ``snapshot_day``, dropping sightings without a URL or logged run."""
    rows = sightings.dropna(subset="url").select("run_id", "row_no", *LISTING)
    joined = null_safe_join(rows, runs.select("run_id", "started_at"), ["run_id"])
    return joined.withColumn("snapshot_day", F.col("started_at").cast("date"))


def upsert(rows: DataFrame, measured: DataFrame | None = None) -> DataFrame:
    """Build the daily tables, with each update overwriting the whole row, including with nulls."""
    min_max_aggs = {
        f"{prefix}_{field}": agg_fn(F.col(field))
        for prefix, agg_fn in {"least": least, "greatest": greatest}.items()
        for field in TRACKED_FIELDS
    }
    scanned = _group_batch_rows(rows, measured).after(**min_max_aggs)
    is_stale = any_tracked_field_changed(new="least_") | any_tracked_field_changed(
        new="greatest_"
    )
    return scanned.where(~is_stale).first().drop(*min_max_aggs)


def upsert_keep_known(rows: DataFrame, measured: DataFrame | None = None) -> DataFrame:
    """Build the daily tables without ever overwriting a non-null value with null."""
    batches = _group_batch_rows(rows, measured)
    scanned = batches.before(
        earlier_run=nearest(F.col("run_id")), **last_known_aggregates()
    )
    writes = scanned.where(
        F.isnull("earlier_run") | any_tracked_field_changed(old="known_")
    )
    return writes.agg(
        *(
            F.max_by(name, F.when(F.isnotnull(name), _run_position())).alias(name)
            for name in rows.columns
            if name not in DAILY_KEY
        )
    )


def keep_last(rows: DataFrame) -> DataFrame:
    """Keep the latest sighting per day and listing. ``rows_replaced`` counts the others."""
    replaced = rows.groupBy(*DAILY_KEY).agg(
        (F.count_distinct("run_id", "row_no") - 1).alias("rows_replaced")
    )
    return last_per_key(rows, DAILY_KEY, [*RUN_ORDER, "row_no"]).join(
        replaced, [*DAILY_KEY], "left"
    )


def classify_upsert_outcomes(
    rows: DataFrame, measured: DataFrame | None = None
) -> DataFrame:
    """Label each row of a run's batch with an ``outcome``: ``new``, ``updated`` or ``unchanged``."""
    scanned = _with_unchanged_until(rows, measured).rows
    return scanned.select(
        *DAILY_KEY, *RUN_ORDER, *TRACKED_FIELDS, _upsert_outcome().alias("outcome")
    )


def compute_merge_stats(
    outcomes: DataFrame, idle_runs: DataFrame | None = None
) -> DataFrame:
    """Count the upsert outcomes per run and add the daily table's row count after that run.

    ``outcomes`` is the output of :func:`classify_upsert_outcomes`. Runs in ``idle_runs`` are
    reported even if they have no rows.
    """
    if idle_runs is not None:
        idle = idle_runs.select(
            *RUN_ORDER, F.col("started_at").cast("date").alias("snapshot_day")
        )
        outcomes = outcomes.unionByName(idle, allowMissingColumns=True)
    counts = outcomes.groupBy("run_id", "snapshot_day", "started_at").agg(
        F.count("outcome").alias("total_scraped"),
        *(
            F.count_if(F.col("outcome") == name).alias(f"{name}_items")
            for name in OUTCOMES
        ),
    )
    totals = running_total(
        counts, ["snapshot_day"], RUN_ORDER, F.col("new_items"), "daily_total"
    )
    return totals.drop("started_at")


def build_change_log(rows: DataFrame, measured: DataFrame | None = None) -> DataFrame:
    """Return one row per update, listing the fields it changed and those it set to null."""
    written = F.when(_upsert_outcome() != "unchanged", F.struct(*TRACKED_FIELDS))
    with_stored = (
        _with_unchanged_until(rows, measured).before(stored=nearest(written)).rows
    )
    nulled = {
        field: F.isnull(field) & F.isnotnull(f"stored.{field}")
        for field in TRACKED_FIELDS
    }
    return with_stored.where(_upsert_outcome() == "updated").select(
        "snapshot_day",
        "run_id",
        "url",
        matching_labels(differs(old="stored.")).alias("changed_fields"),
        matching_labels(nulled).alias("erased_fields"),
        F.col("stored.price").alias("old_price"),
        F.col("price").alias("new_price"),
    )


def find_corrections(original: DataFrame, repaired: DataFrame) -> DataFrame:
    """Return the ``repaired`` daily rows that are new or come from a different sighting."""

    def nest(daily: DataFrame, alias: str) -> DataFrame:
        return daily.select(
            *DAILY_KEY, F.struct("run_id", "row_no", "price").alias(alias)
        )

    joined = nest(repaired, "new").join(nest(original, "old"), [*DAILY_KEY], "left")
    return joined.where("new IS DISTINCT FROM old").selectExpr(
        *DAILY_KEY,
        "if(old IS NULL, 'added', 'replaced') AS correction",
        "old.run_id AS old_run_id",
        "new.run_id AS new_run_id",
        "old.price AS old_price",
        "new.price AS new_price",
    )


def find_new_listings(daily: DataFrame) -> DataFrame:
    """Return the daily rows of listings absent on the previous day, with ``last_seen_day``."""
    return _with_last_seen(daily).where("NOT stayed").drop("stayed")


def compute_turnover(daily: DataFrame) -> DataFrame:
    """Count added, retained and removed listings for every day in the daily tables' date range."""
    by_day = _with_last_seen(daily.select(*DAILY_KEY)).groupBy("snapshot_day")
    counts = by_day.agg(
        F.count("*").alias("listings"), F.count_if("stayed").alias("stayed")
    )
    counts = checkpoint(counts)
    dates = counts.agg(
        F.sequence(F.min("snapshot_day"), F.max("snapshot_day")).alias("days")
    )
    date_spine = dates.select(F.explode("days").alias("snapshot_day"))
    prev_day = counts.select(
        F.date_add("snapshot_day", 1).alias("snapshot_day"),
        F.col("listings").alias("before"),
    )
    joined = date_spine.join(counts, "snapshot_day", "left").join(
        prev_day, "snapshot_day", "left"
    )
    return joined.fillna(0).selectExpr(
        "snapshot_day",
        "listings",
        "listings - stayed AS arrived",
        "stayed",
        "before - stayed AS departed",
    )


def _group_batch_rows(rows: DataFrame, measured: DataFrame | None) -> OrderedGroups:
    """Group rows by day and listing in run order, keeping the first row from each run."""
    return OrderedGroups.of(
        rows, DAILY_KEY, RUN_ORDER, ties=["row_no"], measured=measured
    )


def _with_unchanged_until(rows: DataFrame, measured: DataFrame | None) -> OrderedGroups:
    """Add ``reach``: the furthest run position at which any earlier row's coverage ends.

    A row's coverage ends at the next row that either conflicts with a last known value or
    populates one of its null fields.
    """
    lookahead = {f"next_{field}": F.isnotnull(field) for field in TRACKED_FIELDS}
    lookahead["next_conflict"] = any_tracked_field_changed(old="known_")
    next_fills = (
        F.when(F.isnull(field), F.col(f"next_{field}")) for field in TRACKED_FIELDS
    )
    end = F.least("next_conflict", *next_fills)
    return (
        _group_batch_rows(
            rows.select(*DAILY_KEY, *RUN_ORDER, "row_no", *TRACKED_FIELDS), measured
        )
        .before(**last_known_aggregates())
        .after(
            **{
                name: nearest(F.when(cond, _run_position()))
                for name, cond in lookahead.items()
            }
        )
        .before(
            reach=greatest(F.struct(end.isNull().alias("endless"), end.alias("end")))
        )
    )


def _upsert_outcome() -> Column:
    """Return the upsert outcome. A row is written unless earlier coverage extends past it."""
    is_covered = F.col("reach.endless") | (F.col("reach.end") > _run_position())
    return (
        F.when(F.isnull("reach"), "new")
        .when(is_covered, "unchanged")
        .otherwise("updated")
    )


def _run_position() -> Column:
    return F.struct(*RUN_ORDER)


def _with_last_seen(daily: DataFrame) -> DataFrame:
    """Add ``last_seen_day`` and ``stayed``, which flags listings present on the previous day.

    A plain window is safe from skew here: a listing has at most one row per calendar day.
    """
    last_seen = F.lag("snapshot_day").over(
        Window.partitionBy("url").orderBy("snapshot_day")
    )
    is_retained = F.expr("last_seen_day <=> date_sub(snapshot_day, 1)")
    return daily.withColumn("last_seen_day", last_seen).withColumn(
        "stayed", is_retained
    )
