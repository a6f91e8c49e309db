"""NumPy and Arrow idioms for the work that is done inside tasks."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from listingflow.session import register_pickle_by_value

register_pickle_by_value(__name__)

# 2**64 divided by the golden ratio: an odd multiplier that spreads bits well.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def chain_hashes(earlier: np.ndarray, later: np.ndarray) -> np.ndarray:
    """The 64-bit hash of each ordered pair of hashes."""
    mixed = earlier * HASH_MULTIPLIER
    mixed ^= mixed >> 29
    mixed += later
    mixed *= HASH_MULTIPLIER
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where runs of these lengths begin when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_run_indices(lengths: np.ndarray) -> np.ndarray:
    """For each element of runs of these lengths, the number of its run."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``range(start, start + length)`` of each pair, one after the other."""
    bounds = lengths_to_offsets(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it."""
    opens = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=opens[1:])
    return opens


def is_in_duplicate_run(opens: np.ndarray) -> np.ndarray:
    """Whether each element shares its run with another, given where the runs open."""
    alone = opens.copy()
    alone[:-1] &= opens[1:]
    return ~alone


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins, and where the last one ends."""
    return np.append(np.flatnonzero(is_run_start(values)), len(values))


def distinct(values: np.ndarray) -> np.ndarray:
    """The sorted distinct values. For hashes this is many times faster than ``np.unique``."""
    ordered = np.sort(values)
    return ordered[is_run_start(ordered)]


def find_in_sorted(
    values: np.ndarray, known: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Which ``values`` are among the sorted ``known`` ones, and the places of those that are."""
    places = np.searchsorted(known, values)
    found = places < len(known)
    found[found] = known[places[found]] == values[found]
    return found, places[found]


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive rows whose sizes add up to ``limit`` at most. A larger row stands alone."""
    bounds, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1, int(np.searchsorted(bounds, bounds[start] + limit, "right")) - 1
        )
        yield slice(start, stop)
        start = stop


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """``values`` cut into lists of these lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def release_memory() -> None:
    """Give freed memory back. A worker outlives its task, and would otherwise keep its peak."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """The rows of Arrow batches, with lists of numbers as NumPy views."""
    for batch in batches:
        yield from zip(*map(_iter_column_values, batch.columns))
    release_memory()


def _iter_column_values(column: pa.Array) -> Iterable:
    if not pa.types.is_list(column.type):
        return column.to_pylist()
    values = column.values.to_numpy()
    offsets = column.offsets.to_pylist()
    return (values[start:stop] for start, stop in zip(offsets, offsets[1:]))
