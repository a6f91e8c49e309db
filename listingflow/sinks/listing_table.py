"""The stored listing table, whose contents are independent of batch arrival order.

Each row records the batch that created it and the batch that last refreshed it. A late batch
overwrites the initial values only if it precedes the creating batch, and the price only if it
follows the last refresh. The table is bucketed by URL. A load reads only the buckets for its URLs
and rewrites only the files that contain them.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listingflow.operators.keyed import semi_join, anti_join
from listingflow.operators.listing_table import (
    TABLE_ROW,
    TYPED_LISTING,
    to_upsert_candidates,
    to_table_rows,
    check_limits,
    merge_upsert_candidates,
)
from listingflow.operators.ordered import running_total
from listingflow.schemas import CLEAN_LISTING, FILE_ID, RUN_ID, Columns
from listingflow.sinks.clean import PROCESSED
from listingflow.sinks.ledger import FINISHED_RUNS, PendingRuns
from listingflow.storage.scratch import materialise
from listingflow.storage.table import Table, by_bucket
from listingflow.storage.warehouse import Update, Warehouse, collect_file_paths

# Columns that determine the order in which batches apply: batch timestamp, then batch key.
BY_RUN = {"started_at": "timestamp_ntz"} | RUN_ID
BY_FILE = {"landed_at": "timestamp_ntz"} | FILE_ID

LISTINGS = Table("listings", TABLE_ROW, partition=by_bucket("url"), sort_by=("url",))
STAGED = Table("listings_staged", TYPED_LISTING)
# The cleaned rows of every loaded run.
BATCHES = PROCESSED["parquet"]

_LAST_ID = "last_listing_id"


def beyond_limits(batch_order: Columns) -> Table:
    """Return the quarantine table for cleaned rows that violate column limits, with their batch."""
    columns = batch_order | CLEAN_LISTING | {"violations": "array<string>"}
    return Table("quarantine/beyond_limits", columns)


def listings_table_with_batch_order(batch_order: Columns) -> Table:
    """Return ``LISTINGS`` as stored, with the batches that created and last refreshed each row."""
    time_type, key_type = batch_order.values()
    lineage_columns = {
        "created_by": key_type,
        "refreshed_at": time_type,
        "refreshed_by": key_type,
    }
    return replace(LISTINGS, columns=TABLE_ROW | lineage_columns)


def load_files(update: Update, listings: DataFrame) -> None:
    """Upsert cleaned rows from files. ``listings`` is evaluated several times."""
    update.append(beyond_limits(BY_FILE), check_limits(listings).where("NOT accepted"))
    _upsert(update, _filter_accepted(listings), BY_FILE)


def load_runs(update: Update, pending: PendingRuns, listings: DataFrame) -> None:
    """Upsert the cleaned rows of pending runs, which this update has written to ``BATCHES``.

    A reprocessed run may no longer produce a listing, because another of its rows now ranks first.
    Only those listings are rebuilt from all stored batches, or deleted if no batch produces them.
    """
    pending.store(
        update, beyond_limits(BY_RUN), check_limits(listings).where("NOT accepted")
    )
    warehouse = update.warehouse
    incoming = _filter_accepted(listings)
    if pending.grown is not None:
        previous_rows = semi_join(
            warehouse.read_beside(BATCHES, pending.grown), pending.grown, ["run_id"]
        )
        retracted = anti_join(
            _filter_accepted(previous_rows), incoming, ["run_id", "url"]
        )
        retracted = materialise(retracted.select("url"))
        if not retracted.isEmpty():
            other_batches = anti_join(
                warehouse.read(BATCHES), pending.grown, ["run_id"]
            )
            history = _filter_accepted(semi_join(other_batches, retracted, ["url"]))
            _upsert(update, incoming.unionByName(history), BY_RUN, rebuilt=retracted)
            return
    _upsert(update, incoming, BY_RUN)


def read_load_stats(warehouse: Warehouse) -> DataFrame:
    """Return each loaded run's inserted, updated and rejected counts, and the table size after it.

    A late run changes these counts for subsequent runs, so they are computed on read.
    """
    checked_by_run = check_limits(warehouse.read(BATCHES)).groupBy("run_id")
    validation_counts = checked_by_run.agg(
        F.count_if("accepted").alias("loaded"),
        F.count_if(~F.col("accepted")).alias("rejected"),
    )
    created_by_run = warehouse.read(listings_table_with_batch_order(BY_RUN)).groupBy(
        F.col("created_by").alias("run_id")
    )
    insert_counts = created_by_run.agg(F.count("*").alias("inserted"))
    runs = warehouse.read(FINISHED_RUNS).select(*BY_RUN).distinct()
    counts = (
        runs.join(validation_counts, "run_id", "left")
        .join(insert_counts, "run_id", "left")
        .fillna(0)
    )
    totals = running_total(counts, [], list(BY_RUN), F.col("inserted"), "table_rows")
    return totals.selectExpr(
        "run_id", "inserted", "loaded - inserted AS updated", "rejected", "table_rows"
    )


def _filter_accepted(listings: DataFrame) -> DataFrame:
    return check_limits(listings).where("accepted").select(*listings.columns)


def _upsert(
    update: Update,
    accepted: DataFrame,
    batch_order: Columns,
    rebuilt: DataFrame | None = None,
) -> None:
    """Upsert by URL. URLs in ``rebuilt`` keep only their IDs and need all batches in ``accepted``."""
    warehouse = update.warehouse
    table = listings_table_with_batch_order(batch_order)
    incoming = to_upsert_candidates(accepted, batch_order, batch_order)
    last_id = warehouse.counter(_LAST_ID)
    if not warehouse.partitions(table):
        update.append(table, to_table_rows(merge_upsert_candidates(incoming), last_id))
    else:
        urls = (
            accepted.select("url")
            if rebuilt is None
            else accepted.select("url").union(rebuilt)
        )
        urls = materialise(urls.distinct())
        bucket_rows = warehouse.read_beside(table, urls).select(
            "url", table.file_of_row()
        )
        files = collect_file_paths(semi_join(bucket_rows, urls, ["url"]))
        matched = semi_join(warehouse.read_files(table, files), urls, ["url"])
        existing = to_upsert_candidates(
            matched, ["created_at", "created_by"], ["refreshed_at", "refreshed_by"]
        )
        if rebuilt is not None:
            rebuilt_ids = semi_join(existing, rebuilt, ["url"]).select("url", "id")
            retained = anti_join(existing, rebuilt, ["url"])
            existing = retained.unionByName(rebuilt_ids, allowMissingColumns=True)
        merged = to_table_rows(
            merge_upsert_candidates(incoming.unionByName(existing)), last_id
        )
        update.merge(table, merged, ["url"], urls, files)
    max_id = F.greatest(F.max("id"), F.lit(last_id))
    update.counters[_LAST_ID] = lambda: update.written(table).agg(max_id).first()[0]
