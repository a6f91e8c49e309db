"""Detect skewed groups that are too large for a single task."""

from collections.abc import Sequence
from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Session config: approximate maximum row count of a group processed by a single task.
GROUP_LIMIT_SETTING = "spark.listingflow.maxGroupRows"
DEFAULT_GROUP_LIMIT = 200_000
# Session config: approximate number of rows that one task sorts and scans, across all its groups.
TASK_ROWS_SETTING = "spark.listingflow.maxTaskRows"
DEFAULT_TASK_ROWS = 200_000

# A group within the limit still causes a straggler if it exceeds one core's share of all rows.
# Splitting costs a few extra jobs, so it is only worthwhile above this fraction of the limit.
_SPLIT_THRESHOLD = 1 / 8
# Expected number of sampled rows for a group at the limit. Determines the sampling fraction.
_SAMPLED_AT_LIMIT = 800
# Maximum number of oversized groups in an IN filter. Above this, all groups count as oversized.
_MAX_LISTED_GROUPS = 1000


class SkewSplit(NamedTuple):
    """Input rows split by group size. ``oversized`` is None if no group is oversized."""

    ordinary: DataFrame
    oversized: DataFrame | None


class GroupSizes(NamedTuple):
    """A predicate matching oversized groups, if any, and estimated row counts for both sides."""

    is_oversized: Column | None
    ordinary_rows: float
    oversized_rows: float

    def split(self, df: DataFrame) -> SkewSplit:
        """Split ``df`` into ordinary and oversized groups."""
        if self.is_oversized is None:
            return SkewSplit(df, None)
        return SkewSplit(df.where(~self.is_oversized), df.where(self.is_oversized))


def split_oversized(
    df: DataFrame,
    keys: Sequence[str],
    measured: DataFrame | None = None,
    fan_out: int = 1,
) -> SkewSplit:
    """Split off the groups that are too large for one task. Costs one scan of the key columns.

    The size estimate only selects the strategy for a group: every row is in exactly one part, and
    both parts give exact results. Each part is a plain filter, which Spark pushes down to the scan.

    If ``df`` comes from a join, pass its large side as ``measured`` to estimate sizes from the keys
    on that side without running the join. ``fan_out`` is the approximate number of output rows per
    input row, such as cards per page.
    """
    return measure_groups(df if measured is None else measured, keys, fan_out).split(df)


def choose_partition_count(spark: SparkSession, row_count: float) -> int | None:
    """Return a partition count for ``row_count`` rows, or None to leave small inputs to Spark.

    Spark sizes tasks by compressed bytes, which underestimates the work for repetitive rows.
    """
    num_tasks = ceil(
        row_count / int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
    )
    return (
        max(num_tasks, spark.sparkContext.defaultParallelism) if num_tasks > 1 else None
    )


def measure_groups(df: DataFrame, keys: Sequence[str], fan_out: int = 1) -> GroupSizes:
    """Estimate group sizes for :func:`split_oversized`, using the ``keys`` present in ``df``.

    Groups are identified by key hash. A collision only makes a small group count as oversized.
    """
    keys = [key for key in keys if key in df.columns]
    spark = df.sparkSession
    limit = int(spark.conf.get(GROUP_LIMIT_SETTING, str(DEFAULT_GROUP_LIMIT))) / fan_out
    fraction = min(1.0, _SAMPLED_AT_LIMIT / limit)
    key_hash = F.xxhash64(*keys)
    sample = df.select(*keys).sample(fraction, seed=0).select(key_hash.alias("group"))
    sizes = sample.rollup("group").agg((F.count("*") / fraction).alias("size"))
    largest = sizes.orderBy(F.desc("size"), "group").take(_MAX_LISTED_GROUPS + 2)
    if not largest:
        return GroupSizes(None, 0, 0)

    total, *groups = largest
    rows_per_core = total.size / spark.sparkContext.defaultParallelism
    threshold = min(limit, max(rows_per_core, limit * _SPLIT_THRESHOLD))
    oversized_groups = {row.group: row.size for row in groups if row.size > threshold}
    if not oversized_groups:
        return GroupSizes(None, total.size, 0)
    if len(oversized_groups) == len(groups):
        return GroupSizes(F.lit(True), 0, total.size)
    oversized_rows = sum(oversized_groups.values())
    return GroupSizes(
        key_hash.isin(*oversized_groups), total.size - oversized_rows, oversized_rows
    )
