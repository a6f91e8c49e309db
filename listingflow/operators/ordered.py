"""Skew-tolerant running aggregates over ordered groups of any size.

A plain window processes each group in one task, which fails when a hot key, such as a promoted
listing or a runaway run, holds a third of the data. This module measures group sizes first.
Normal-sized groups use a plain window. Oversized groups are range-partitioned into slices; each
slice is scanned independently, and a window over one summary row per slice supplies the carry-over
from the preceding slices.

A task buffers its rows once per sort in a chain of scans, so the partition count scales with the
row count to keep per-task memory bounded.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial
from operator import add
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from listingflow.operators.keyed import (
    null_safe_join,
    first_per_key,
    first_per_key_in_group,
)
from listingflow.operators.skew import measure_groups, choose_partition_count
from listingflow.storage.scratch import materialise

# Groups are sorted by key hash first, which is much cheaper to compare than a URL.
_HASH = "_hash"
_SLICE = "_slice"
_SINGLE_GROUP = "_group"
# ``monotonically_increasing_id`` stores the row index within a partition in this many low bits.
_ROW_BITS = 33
# Slices are hash-partitioned across tasks, which is balanced only if each task gets several.
_SLICES_PER_TASK = 4


class RunningAggregate(NamedTuple):
    """A running aggregate of ``value``.

    ``combine`` merges the partial results for nearer and farther rows. ``if_empty`` is the result
    for an empty frame, and ``needs_order`` marks aggregates that select a row by position.
    """

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    if_empty: int | None = None
    needs_order: bool = False


def total(value: Column) -> RunningAggregate:
    """Build a running sum that is 0 when there are no values."""
    return RunningAggregate(value, F.sum, add, if_empty=0)


def greatest(value: Column) -> RunningAggregate:
    """Build a running maximum that ignores nulls."""
    return RunningAggregate(value, F.max, F.greatest)


def least(value: Column) -> RunningAggregate:
    """Build a running minimum that ignores nulls."""
    return RunningAggregate(value, F.min, F.least)


def nearest(value: Column) -> RunningAggregate:
    """Build a running aggregate that selects the non-null value closest to the current row."""
    return RunningAggregate(
        value, partial(F.last, ignorenulls=True), F.coalesce, needs_order=True
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` and ordered by ``order``, which is unique within a group."""

    keys: tuple[str, ...]
    order: tuple[str, ...]
    whole: DataFrame
    sliced: DataFrame | None
    slice_tasks: int | None = None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        ties: Sequence[str] = (),
        measured: DataFrame | None = None,
    ) -> Self:
        """Group a DataFrame that is cheap to read several times, such as a table scan.

        If ``order`` is not unique, the tie-breaker columns ``ties`` are required: rows with the
        same keys and order values are deduplicated, keeping the lowest by ``ties``. This needs no
        extra shuffle for normal-sized groups.
        See :func:`listingflow.operators.skew.split_oversized` for ``measured``.
        """
        sizes = measure_groups(df if measured is None else measured, keys)
        unsliced, sliced = sizes.split(df.withColumn(_HASH, F.xxhash64(*keys)))
        tasks = choose_partition_count(df.sparkSession, sizes.ordinary_rows)
        slice_tasks = choose_partition_count(df.sparkSession, sizes.oversized_rows)
        keys = (_HASH, *keys)
        unsliced = (
            first_per_key_in_group(unsliced, keys, order, ties, tasks)
            if ties
            else _maybe_repartition(unsliced, keys, tasks)
        )
        if ties and sliced is not None:
            # Repartition first: a group may sit in one file, and deduplication sorts map-side.
            sliced = _maybe_repartition(sliced, [_HASH, *order, *ties], slice_tasks)
            sliced = first_per_key(sliced, [*keys, *order], ties)
        return cls(keys, tuple(order), unsliced, sliced, slice_tasks)

    @classmethod
    def of_result(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> Self:
        """Materialise ``df`` to avoid recomputation, then group it. Empty keys give one group."""
        if not keys:
            df = df.withColumn(_SINGLE_GROUP, F.lit(0))
            keys = [_SINGLE_GROUP]
        return cls.of(materialise(df), keys, order)

    def before(self, **columns: RunningAggregate) -> Self:
        """Add columns that aggregate the preceding rows in each row's group."""
        return self._scan(columns, F.asc, F.max_by)

    def after(self, **columns: RunningAggregate) -> Self:
        """Add columns that aggregate the following rows in each row's group."""
        return self._scan(columns, F.desc, F.min_by)

    def where(self, condition: Column) -> Self:
        """Keep the rows that meet a condition."""
        sliced = None if self.sliced is None else self.sliced.where(condition)
        return replace(self, whole=self.whole.where(condition), sliced=sliced)

    @property
    def rows(self) -> DataFrame:
        """All rows with the columns added so far."""
        return self._finish(lambda df: df)

    def first(self) -> DataFrame:
        """Return the first row of each group."""
        row_number = F.row_number().over(
            Window.partitionBy(*self.keys).orderBy(*self.order)
        )
        first_rows = self._finish(
            lambda df: df.withColumn("_place", row_number).where("_place = 1")
        )
        return first_rows.drop("_place")

    def agg(self, *aggregates: Column, by: Sequence[Column] = ()) -> DataFrame:
        """Aggregate by the group keys and any additional ``by`` columns."""
        return self._finish(lambda df: df.groupBy(*self.keys, *by).agg(*aggregates))

    def _finish(self, transform: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Transform both parts before the union, while unsliced groups are still co-located."""
        result = transform(self.whole)
        if self.sliced is not None:
            result = result.unionByName(transform(self.sliced.drop(_SLICE)))
        return result.drop(_HASH, _SINGLE_GROUP)

    def _scan(
        self,
        columns: dict[str, RunningAggregate],
        direction: Callable,
        last_by: Callable,
    ) -> Self:
        unsliced = self.whole.withColumns(
            _build_window_columns(columns, self.keys, self.order, direction)
        )
        if self.sliced is None:
            return replace(self, whole=unsliced)

        slices = self._slices()
        slice_keys = [*self.keys, _SLICE]
        carry_specs = {f"_carried_{name}": spec for name, spec in columns.items()}
        summaries = slices.groupBy(*slice_keys).agg(
            *(
                self._summary(spec, last_by).alias(name)
                for name, spec in carry_specs.items()
            )
        )
        summary_specs = {
            name: spec._replace(value=F.col(name)) for name, spec in carry_specs.items()
        }
        carry_over = summaries.withColumns(
            _build_window_columns(summary_specs, self.keys, [_SLICE], direction)
        )

        partials = slices.withColumns(
            _build_window_columns(columns, slice_keys, self.order, direction)
        )
        combined_cols = {
            name: spec.combine(F.col(name), F.col(f"_carried_{name}"))
            for name, spec in columns.items()
        }
        sliced = null_safe_join(
            partials, materialise(carry_over), slice_keys
        ).withColumns(combined_cols)
        sliced = _maybe_repartition(
            sliced.drop(*carry_specs), slice_keys, self.slice_tasks
        )
        return replace(self, whole=unsliced, sliced=sliced)

    def _slices(self) -> DataFrame:
        """Range-partition oversized groups on first use, materialising to pin the boundaries."""
        if _SLICE in self.sliced.columns:
            return self.sliced
        partition_args = (
            [self.slice_tasks * _SLICES_PER_TASK] if self.slice_tasks else []
        )
        partitioned = self.sliced.repartitionByRange(
            *partition_args, *self.keys, *self.order
        )
        slices = materialise(partitioned.withColumn(_SLICE, F.spark_partition_id()))
        return _maybe_repartition(slices, [*self.keys, _SLICE], self.slice_tasks)

    def _summary(self, spec: RunningAggregate, last_by: Callable) -> Column:
        """Build an aggregate that summarises a slice regardless of input row order."""
        if not spec.needs_order:
            return spec.aggregate(spec.value)
        return last_by(
            spec.value, F.when(spec.value.isNotNull(), F.struct(*self.order))
        )


def running_total(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], value: Column, name: str
) -> DataFrame:
    """Add the cumulative sum of ``value`` within each group, including the current row."""
    scanned = (
        OrderedGroups.of_result(df, keys, order).before(**{name: total(value)}).rows
    )
    return scanned.withColumn(name, F.col(name) + value)


def number_rows(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], name: str
) -> DataFrame:
    """Number the rows of each group from 1 in the bigint column ``name``."""
    return running_total(df, keys, order, F.lit(1), name)


def row_index_in_partition() -> Column:
    """Return each row's zero-based index within its partition."""
    return F.monotonically_increasing_id().bitwiseAND(2**_ROW_BITS - 1)


def _maybe_repartition(
    df: DataFrame, keys: Sequence[str], num_partitions: int | None
) -> DataFrame:
    return df.repartition(num_partitions, *keys) if num_partitions else df


def _build_window_columns(
    columns: dict[str, RunningAggregate],
    keys: Sequence[str],
    order: Sequence[str],
    direction: Callable,
) -> dict[str, Column]:
    window = Window.partitionBy(*keys).orderBy(*map(direction, order))
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    return {
        name: F.coalesce(
            spec.aggregate(spec.value).over(preceding), F.lit(spec.if_empty)
        )
        for name, spec in columns.items()
    }
