"""Skew-tolerant per-key selection, deduplication and joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def prepend_key_hash(keys: Sequence[str]) -> list[str | Column]:
    """Return the keys preceded by their hash, to speed up sort-based grouping.

    Spark's sort prefix is the first eight bytes of the first key, which all URLs share.
    """
    return [F.xxhash64(*keys), *keys]


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows per key, numbered from 1 in ``rank_col``.

    Spark also applies a constant limit of up to 1000 before the shuffle, so each task emits at
    most ``limit`` rows per key regardless of its input size.
    """
    window = Window.partitionBy(*prepend_key_hash(keys)).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(window)).where(
        F.col(rank_col) <= limit
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]
) -> DataFrame:
    """Return the first row per key when sorted by ``order``."""
    return top_per_key(df, keys, order, 1, "_place").drop("_place")


def last_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the last row per key when sorted by ``order``, treating nulls as lowest."""
    return first_per_key(df, keys, [F.desc(name) for name in order])


def first_per_key_in_group(
    df: DataFrame,
    group_keys: Sequence[str],
    keys: Sequence[str],
    order: Sequence[str],
    num_tasks: int | None = None,
) -> DataFrame:
    """Return the first row per key within each group. Use only for groups known to be small.

    Rows are partitioned by ``group_keys`` alone, so downstream windows, aggregates and joins on
    them need no further shuffle or sort. Without ``num_tasks``, Spark chooses the partition count.
    """
    window = Window.partitionBy(*group_keys, *keys).orderBy(*order)
    shuffled = (
        df.repartition(num_tasks, *group_keys)
        if num_tasks
        else df.repartition(*group_keys)
    )
    ranked = shuffled.withColumn("_place", F.row_number().over(window))
    return ranked.where("_place = 1").drop("_place")


def drop_copies(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate by ``keys`` alone, assuming that rows with equal keys are identical."""
    return first_per_key(df, keys, keys[:1])


def null_safe_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to ``lookup``, which must have one row per key. Null keys match each other.

    A null-safe join does not share its shuffle with upstream or downstream steps, so adaptive
    query execution can split a skewed key, or broadcast ``lookup`` once its size is known. With no
    join keys, ``lookup`` must have at most one row and is read as a scalar subquery.
    """
    if not keys:
        scalar_row = lookup.select(F.struct(*lookup.columns)).scalar()
        return df.withColumn("_row", scalar_row).select(*df.columns, "_row.*")
    key_aliases = {key: f"_key_{key}" for key in keys}
    join_condition = " AND ".join(
        f"`{key}` <=> `{alias}`" for key, alias in key_aliases.items()
    )
    joined = df.join(
        lookup.withColumnsRenamed(key_aliases), F.expr(join_condition), how
    )
    return joined.drop(*key_aliases.values())


def semi_join(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``df`` whose key exists in ``other``."""
    return null_safe_join(df, other.select(*keys).distinct(), keys, "left_semi")


def anti_join(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``df`` whose key does not exist in ``other``."""
    return null_safe_join(df, other.select(*keys).distinct(), keys, "left_anti")
