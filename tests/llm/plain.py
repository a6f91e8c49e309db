"""Naive reference implementations used to verify the corpus operators."""

import re
import string
from collections import Counter, defaultdict
from collections.abc import Iterable
from itertools import combinations

import numpy as np

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def connected_components(
    ids: Iterable[int], edges: list[tuple[int, int]]
) -> dict[int, tuple[int, int]]:
    """Return each node's degree and the minimum id in its connected component."""
    labels = {node: node for node in ids}
    while pending_edges := [
        edge for edge in edges if labels[edge[0]] != labels[edge[1]]
    ]:
        for src, dst in pending_edges:
            labels[src] = labels[dst] = min(labels[src], labels[dst])
    degrees = Counter(node for edge in edges for node in edge)
    return {node: (degrees[node], root) for node, root in labels.items()}


def shingles(text: str | None, width: int) -> set[tuple[str, ...]]:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER))
    starts = range(max(len(words) - width + 1, bool(words)))
    return {tuple(words[start : start + width]) for start in starts}


def jaccard_join(
    texts: dict[int, str | None], width: int = 5, percent: int = 80
) -> dict:
    """Return each document's shingle count, degree and component id."""
    sets = {doc_id: shingles(text, width) for doc_id, text in texts.items()}
    inverted_index = defaultdict(list)
    for doc_id, doc_shingles in sets.items():
        for shingle in doc_shingles:
            inverted_index[shingle].append(doc_id)
    overlaps = Counter(
        pair for ids in inverted_index.values() for pair in combinations(ids, 2)
    )
    edges = [
        (left, right)
        for (left, right), overlap in overlaps.items()
        if 100 * overlap >= percent * (len(sets[left]) + len(sets[right]) - overlap)
    ]
    return {
        doc_id: (len(sets[doc_id]), *stats)
        for doc_id, stats in connected_components(sets, edges).items()
    }


def remove_repeats(texts: dict[int, str | None], length: int = 200) -> dict:
    """Remove repeated substrings and return each document's removed spans and remaining bytes."""
    encoded = {doc_id: (text or "").encode() for doc_id, text in texts.items()}

    def get_windows(data: bytes) -> list[bytes]:
        return [data[start : start + length] for start in range(len(data) - length + 1)]

    counts = Counter(w for data in encoded.values() for w in get_windows(data))
    results = {}
    for doc_id, data in encoded.items():
        mask = bytearray(len(data))
        for start, window in enumerate(get_windows(data)):
            if counts[window] > 1:
                mask[start : start + length] = b"x" * length
        spans = [match.span() for match in re.finditer(b"x+", mask)]
        results[doc_id] = spans, bytes(
            byte for byte, removed in zip(data, mask) if not removed
        )
    return results


def cosine_similarities(
    vectors: dict[int, list | None],
) -> tuple[list[int], np.ndarray]:
    """Return the sorted ids of the finite, non-zero vectors and their cosine similarity matrix."""
    arrays = {
        vec_id: np.array(values or [0], float) for vec_id, values in vectors.items()
    }
    ids = sorted(
        vec_id for vec_id, vec in arrays.items() if np.isfinite(vec).all() and vec.any()
    )
    if not ids:
        return ids, np.empty((0, 0))
    dim = max(len(arrays[vec_id]) for vec_id in ids)
    matrix = np.array(
        [np.pad(arrays[vec_id], (0, dim - len(arrays[vec_id]))) for vec_id in ids]
    )
    norms = np.linalg.norm(matrix, axis=1)
    return ids, np.einsum("ik,jk->ij", matrix, matrix) / np.outer(norms, norms)


def range_join(vectors: dict[int, list | None], threshold: float = 0.9) -> dict:
    """Return each vector's degree and component id in the cosine similarity graph."""
    ids, similarity = cosine_similarities(vectors)
    pairs = np.argwhere(np.triu(similarity >= threshold, 1))
    return connected_components(
        vectors, [(ids[left], ids[right]) for left, right in pairs]
    )


def nearest(
    vectors: dict[int, list | None], query_ids: Iterable[int], k: int = 5
) -> dict:
    """Return the top-k ``(id, cosine similarity)`` pairs for each valid query, nearest first."""
    ids, similarity = cosine_similarities(vectors)
    results = {}
    for query_id in set(query_ids).intersection(ids):
        scores = similarity[ids.index(query_id)]
        ranking = (
            idx for idx in np.argsort(-scores, kind="stable") if ids[idx] != query_id
        )
        results[query_id] = [(ids[idx], scores[idx]) for idx in ranking][:k]
    return results
