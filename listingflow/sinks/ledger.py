"""A ledger of the runs a job has processed, used to determine which runs are pending.

A run's rows and pages can arrive over several days, so the ledger records its input row count at
processing time. If that count increases, the whole run is reprocessed and its output is replaced.
"""

import logging
from datetime import datetime
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listingflow.functions import times
from listingflow.operators.keyed import null_safe_join
from listingflow.schemas import RUN
from listingflow.storage.scratch import materialise
from listingflow.storage.table import Table
from listingflow.storage.warehouse import Update

logger = logging.getLogger(__name__)

# Maximum number of run IDs to broadcast (a few megabytes).
BROADCAST_RUNS = 500_000

# A run gets one entry each time it is processed.
FINISHED_RUNS = Table(
    "finished_runs", RUN | {"schedule_id": "bigint", "input_rows": "bigint"}
)


class PendingRuns(NamedTuple):
    """The runs to process, their count, and the subset being reprocessed (``grown``)."""

    runs: DataFrame
    size: int
    grown: DataFrame | None

    def pick(self, df: DataFrame) -> DataFrame:
        """Filter input rows to the pending runs, so finished runs are never parsed again."""
        run_ids = self.runs.select("run_id")
        run_ids = F.broadcast(run_ids) if self.size <= BROADCAST_RUNS else run_ids
        return null_safe_join(df, run_ids, ["run_id"], "left_semi")

    def store(self, update: Update, table: Table, df: DataFrame) -> None:
        """Write the output of these runs to a table, replacing any previous output of theirs."""
        if self.grown is None:
            update.append(table, df)
        else:
            update.merge(table, df, ["run_id"], replacing=self.grown)


def claim_runs(
    update: Update, runs: DataFrame, *row_ids: DataFrame, until: datetime | None = None
) -> PendingRuns | None:
    """Record logged runs with unprocessed input in the ledger and return them, if there are any.

    The entries are committed atomically with the rest of ``update``. Each DataFrame in ``row_ids``
    holds ``run_id`` and the row ID of one input table; a run is due once it has a row in the first.
    If ``until`` is set, only runs started at or before that time are claimed.
    """
    counts_per_input = (
        ids.distinct()
        .groupBy("run_id")
        .count()
        .withColumn("is_due", F.lit(ids is row_ids[0]))
        for ids in row_ids
    )
    input_counts = reduce(DataFrame.union, counts_per_input).groupBy("run_id")
    input_counts = input_counts.agg(
        F.sum("count").alias("input_rows"), F.bool_or("is_due").alias("is_due")
    )
    entries_by_run = update.warehouse.read(FINISHED_RUNS).groupBy("run_id")
    processed_counts = entries_by_run.agg(F.max("input_rows").alias("rows_done"))
    if until is not None:
        runs = runs.where(F.col("started_at") <= times.timestamp_literal(until))

    runs_with_counts = runs.join(input_counts.where("is_due"), "run_id").join(
        processed_counts, "run_id", "left"
    )
    runs = materialise(
        runs_with_counts.where("input_rows > zeroifnull(rows_done)").drop("is_due")
    )
    pending_count, reprocess_count = runs.agg(
        F.count("*"), F.count("rows_done")
    ).first()
    logger.info(
        "Found %d runs to process, of which %d have grown.",
        pending_count,
        reprocess_count,
    )
    if not pending_count:
        return None
    update.append(FINISHED_RUNS, runs)
    return PendingRuns(
        runs,
        pending_count,
        runs.where("rows_done IS NOT NULL") if reprocess_count else None,
    )
