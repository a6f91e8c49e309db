"""Texts as words, and words as character n-grams, for the work that is done inside tasks.

A batch of texts holds far fewer distinct words than words. So whatever is costly, such as hashing,
scoring or tokenising, is done once per distinct word and then looked up.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from listingflow.llm.arrays import (
    lengths_to_offsets,
    chain_hashes,
    lengths_to_run_indices,
    release_memory,
    find_run_offsets,
    slice_by_size,
)
from listingflow.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Tasks work through their texts in steps of about so many bytes, which bounds their memory.
CHUNK_BYTES = 4 << 20
# What a text counts beyond its bytes, so that a step has at most 32,768 of them.
_ROW_BYTES = 128


class TokenizedTexts(NamedTuple):
    """The words of some texts in order, as ``codes`` into the distinct ``vocabulary``."""

    vocabulary: pa.Array
    codes: np.ndarray
    per_text: np.ndarray

    def bags(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The text, code and count of each distinct word of each text, in the order of texts."""
        pairs = np.sort(lengths_to_run_indices(self.per_text) << 32 | self.codes)
        bounds = find_run_offsets(pairs)
        pairs = pairs[bounds[:-1]]
        return pairs >> 32, pairs & 0xFFFFFFFF, np.diff(bounds)


def chunk_texts(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[slice]:
    """Consecutive whole texts of about ``limit`` bytes."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    yield from slice_by_size(sizes + _ROW_BYTES, limit)
    release_memory()


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts at ASCII white space. A null text has no words."""
    lists = pc.ascii_split_whitespace(texts.fill_null(""))
    words = lists.flatten()
    filled = pc.binary_length(words).to_numpy() > 0
    per_text = np.diff(lengths_to_offsets(filled)[lists.offsets.to_numpy()])
    coded = (words if filled.all() else words.filter(filled)).dictionary_encode()
    return TokenizedTexts(coded.dictionary, coded.indices.to_numpy(), per_text)


def character_ngrams(
    vocabulary: pa.Array, sizes: range, is_inside: Callable[[str], bool]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each size, the code of the word and the 64-bit hash of every lower-cased n-gram.

    The two ends of a word, and characters that fail ``is_inside``, count as one boundary mark. An
    n-gram may begin or end with that mark, but never spans it.
    """
    padded = pc.binary_join_element_wise(
        "", pc.utf8_lower(vocabulary).cast("string"), "", " "
    )
    joined = pc.binary_join(pa.ListArray.from_arrays([0, len(padded)], padded), "")[
        0
    ].as_py()
    points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    symbol_of = np.bincount(points).astype(np.uint64)
    for point in np.flatnonzero(symbol_of):
        symbol_of[point] = point if is_inside(chr(point)) else 0

    symbols = symbol_of[points]
    words = lengths_to_run_indices(pc.utf8_length(padded).to_numpy())
    inside = symbols != 0
    hashes = np.ones(len(symbols), np.uint64)
    whole = inside
    for size in range(1, sizes.stop):
        last = symbols[size - 1 :]
        hashes = chain_hashes(hashes[: len(last)], last)
        if size == 2:
            whole = inside[:-1] | inside[1:]
        elif size > 2:
            whole = whole[:-1] & inside[size - 2 : -1]
        if size in sizes:
            yield words[: len(last)][whole], hashes[whole]
