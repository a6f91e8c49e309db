"""Replay a stored table through a landing folder to backfill a stream in arrival order."""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listingflow.functions import times

DEFAULT_BATCH_COUNT = 3


def replay_in_batches(
    df: DataFrame, arrival_col: str, folder: str, num_batches: int = DEFAULT_BATCH_COUNT
) -> Iterator[int]:
    """Write ``df`` to ``folder`` in ``num_batches`` similarly sized batches, yielding after each.

    Batches cover consecutive ranges of ``arrival_col``, so rows with equal timestamps stay
    together. Each batch is written in parallel and may produce any number of Parquet files.
    """
    percentiles = [
        batch_number / num_batches for batch_number in range(1, num_batches + 1)
    ]
    upper_bounds = (
        df.agg(F.percentile_approx(arrival_col, percentiles, 100)).first()[0] or []
    )
    remaining_df = df
    for batch_number, upper_bound in enumerate([*upper_bounds[:-1], None], start=1):
        in_batch = (
            F.lit(True)
            if upper_bound is None
            else F.col(arrival_col) <= times.timestamp_literal(upper_bound)
        )
        remaining_df.where(in_batch).write.mode("append").parquet(folder)
        remaining_df = remaining_df.where(~in_batch)
        yield batch_number
