"""A suffix array over one shard of text, with suffixes compared only up to the match length."""

import numpy as np

from listingflow.llm.arrays import is_in_duplicate_run, is_run_start
from listingflow.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Two ranks and a position are packed into one 63-bit sort key.
_POSITION_BITS = 21
MAX_BYTES = (1 << _POSITION_BITS) - 1
_INITIAL_PREFIX_BYTES = 5
# Kasai's algorithm is vectorised across lanes of this length.
_LANE = 64
_SEARCH_CHUNK_SIZE = 1 << 15


class SuffixArray:
    """A suffix array whose ``order`` lists the suffixes sorted by their first ``depth`` bytes."""

    def __init__(self, text: bytes, depth: int):
        if not 0 < len(text) <= MAX_BYTES:
            raise ValueError(f"A shard must hold from 1 to {MAX_BYTES} bytes.")
        self.size, self.depth = len(text), depth
        self._padded = text + bytes(depth + 8)
        self.order = self._sort()

    def strings(self) -> np.ndarray:
        """Return a view of the ``depth`` bytes at each position, zero-padded past the end."""
        return np.ndarray(self.size, f"S{self.depth}", self._padded, strides=1)

    def common_prefixes(self) -> np.ndarray:
        """Return each suffix's longest common prefix (LCP) with its predecessor in ``order``.

        Values are byte lengths capped at ``depth``. Advancing one byte in the text shortens the LCP
        by at most one (Kasai et al., 2001), so each comparison resumes where the last one stopped.
        Suffixes are unordered beyond ``depth``, so after a full-depth match this only holds if the
        predecessor also advances by one byte.
        """
        uint64_view = np.ndarray(self.size + self.depth, "<u8", self._padded, strides=1)
        predecessors = np.empty(self.size, np.int64)
        predecessors[self.order] = np.append(self.size, self.order[:-1])
        lcp = np.zeros(self.size, np.int64)
        for step in range(min(_LANE, self.size)):
            pos = np.arange(step, self.size, _LANE)
            pred_pos = predecessors[pos]
            match_lengths = np.zeros(len(pos), np.int64)
            if step:
                prev_lcp = lcp[pos - 1]
                can_resume = (prev_lcp < self.depth) | (
                    pred_pos == predecessors[pos - 1] + 1
                )
                match_lengths = np.maximum(prev_lcp - 1, 0) * can_resume
            lanes = np.arange(len(pos))
            while len(lanes):
                offsets = match_lengths[lanes]
                diff = (
                    uint64_view[pos[lanes] + offsets]
                    ^ uint64_view[pred_pos[lanes] + offsets]
                )
                match_lengths[lanes] = offsets = offsets + (
                    np.bitwise_count(~diff & (diff - 1)) >> 3
                )
                lanes = lanes[(diff == 0) & (offsets < self.depth)]
            lcp[pos] = np.minimum(match_lengths, self.depth)
        lcp[self.order[0]] = 0
        return lcp[self.order]

    def holds(
        self,
        strings: np.ndarray,
        indices: np.ndarray,
        valid_mask: np.ndarray,
        times: int,
    ) -> np.ndarray:
        """Return whether each of ``strings[indices]`` has at least ``times`` occurrences.

        Only start positions in ``valid_mask`` count. A binary search finds the lower bound of each
        string's occurrences in the suffix array.
        """
        prefixes = self.strings()
        order = self.order[valid_mask[self.order]]
        # NumPy requires one sorter entry per position; repeating the last one preserves the order.
        sorter = np.pad(order, (0, self.size - len(order)), "edge").astype(np.intp)
        found = np.zeros(len(indices), bool)
        for start in range(0, len(indices), _SEARCH_CHUNK_SIZE):
            queries = strings[indices[start : start + _SEARCH_CHUNK_SIZE]]
            last_idx = np.searchsorted(prefixes, queries, sorter=sorter) + times - 1
            is_match = prefixes[order.take(last_idx, mode="clip")] == queries
            found[start : start + len(queries)] = is_match & (last_idx < len(order))
        return found

    def _sort(self) -> np.ndarray:
        """Sort by prefix doubling (Larsson and Sadakane, 2007), re-sorting only tied groups."""
        text = np.frombuffer(self._padded, np.uint8)
        prefix_length = min(_INITIAL_PREFIX_BYTES, self.depth)
        keys = np.zeros(self.size, np.int64)
        for offset in range(prefix_length):
            keys <<= 8
            keys |= text[offset : offset + self.size]

        order = np.empty(self.size, np.int32)
        # A suffix's rank is the 1-based first slot of its group. Positions past the end rank 0.
        ranks = np.zeros(self.size + self.depth, np.int32)
        slots = suffixes = np.arange(self.size)
        while True:
            keys <<= _POSITION_BITS
            keys |= suffixes
            keys.sort()
            order[slots] = suffixes = keys & MAX_BYTES
            is_group_start = is_run_start(keys >> _POSITION_BITS)
            if prefix_length == self.depth or is_group_start.all():
                return order
            ranks[suffixes] = np.maximum.accumulate(slots * is_group_start) + 1
            is_tied = is_in_duplicate_run(is_group_start)
            slots = slots[is_tied]
            suffixes = suffixes[is_tied]
            step = min(prefix_length, self.depth - prefix_length)
            keys = (
                ranks[suffixes].astype(np.int64) << _POSITION_BITS
                | ranks[suffixes + step]
            )
            prefix_length += step
