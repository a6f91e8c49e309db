"""Shards of concatenated document pieces, and the anchors used to co-locate possible duplicates.

A *window* is a substring of the match length within one piece. Its *anchor* is the minimum hash of
its substrings of a given shorter length (winnowing; Schleimer, Wilkerson and Aiken, 2003). Equal
windows have equal anchors, and adjacent windows usually share an anchor, so one anchor represents a
whole *segment* of windows.
"""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np

from listingflow.llm.arrays import (
    lengths_to_offsets,
    chain_hashes,
    is_run_start,
    concat_ranges,
    find_run_offsets,
)
from listingflow.session import register_pickle_by_value

register_pickle_by_value(__name__)


class Piece(NamedTuple):
    """A slice of a document at byte offset ``start``, with caller-defined metadata in ``notes``."""

    doc_id: int
    start: int
    data: bytes
    notes: tuple = ()


class Segments(NamedTuple):
    """Runs of windows sharing an anchor. ``recurs`` flags anchors that repeat within their run."""

    anchors: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    recurs: np.ndarray


class Shard:
    """Concatenated pieces indexed by a single suffix array."""

    def __init__(self, pieces: list[Piece], length: int):
        doc_ids, starts, data, self.notes = zip(*pieces)
        sizes = np.array([len(chunk) for chunk in data])
        self.text, self.length = b"".join(data), length
        self._doc_ids = np.array(doc_ids)
        self._starts = np.array(starts)
        self._bounds = lengths_to_offsets(sizes)[:-1]
        self.is_window = np.zeros(len(self.text), bool)
        self.is_window[concat_ranges(self._bounds, sizes - length + 1)] = True

    def piece_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the piece containing each position."""
        return np.searchsorted(self._bounds, positions, "right") - 1

    def spans(self, starts: np.ndarray, stops: np.ndarray) -> dict[str, np.ndarray]:
        """Convert runs of windows to document byte ranges: ``doc_id``, ``start`` and ``stop``."""
        piece_ids = self.piece_at(starts)
        shift = self._starts[piece_ids] - self._bounds[piece_ids]
        stops = stops + shift + self.length - 1
        return {
            "doc_id": self._doc_ids[piece_ids],
            "start": starts + shift,
            "stop": stops,
        }

    def marked_spans(self, mask: np.ndarray) -> dict[str, np.ndarray]:
        """Return the :meth:`spans` of the windows selected by ``mask``."""
        edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
        return self.spans(edges[::2], edges[1::2])

    def segments(self, anchor_length: int) -> Segments:
        """Group all windows into runs that share an anchor of ``anchor_length`` bytes."""
        text = np.frombuffer(self.text, np.uint8).astype(np.uint64)
        hashes = _rolling_reduce(chain_hashes(text, text), anchor_length, chain_hashes)
        # Pack the position into the low bits so that the rolling minimum also gives the argmin.
        position_mask = np.uint64((1 << len(text).bit_length()) - 1)
        packed = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
        rolling_min = _rolling_reduce(
            packed, self.length - anchor_length + 1, np.minimum
        )
        rolling_min[~self.is_window[: len(rolling_min)]] = position_mask

        offsets = find_run_offsets(rolling_min)
        is_valid = self.is_window[offsets[:-1]]
        starts = offsets[:-1][is_valid]
        stops = offsets[1:][is_valid]
        anchors = hashes[rolling_min[starts] & position_mask].view(np.int64)
        is_segment_start = is_run_start(anchors)
        is_segment_start[1:] |= starts[1:] != stops[:-1]
        first_idx = np.flatnonzero(is_segment_start)
        last_idx = np.append(first_idx[1:], len(is_segment_start)) - 1
        return Segments(
            anchors[first_idx], starts[first_idx], stops[last_idx], last_idx > first_idx
        )


def build_shards(
    rows: Iterable[tuple], length: int, shard_bytes: int
) -> Iterator[Shard]:
    """Pack rows of ``(doc_id, start, data, *metadata)`` into shards.

    Data longer than a shard is split into overlapping pieces, with each window in exactly one.
    """
    pieces, size = [], 0
    for doc_id, start, data, *metadata in rows:
        for offset in range(0, len(data) - length + 1, shard_bytes - length + 1):
            chunk = data[offset : offset + shard_bytes]
            if size + len(chunk) > shard_bytes:
                yield Shard(pieces, length)
                pieces, size = [], 0
            pieces.append(Piece(doc_id, start + offset, chunk, tuple(metadata)))
            size += len(chunk)
    if pieces:
        yield Shard(pieces, length)


def _rolling_reduce(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Reduce each sliding window of ``width`` values, doubling the covered range on each pass."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered += step
    return values
