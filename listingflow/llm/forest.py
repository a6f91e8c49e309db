"""A forest of random-projection trees over one shard of vectors (Dasgupta and Freund, 2008).

Each level of a tree splits its nodes at the median along one random direction. A query runs a
best-first search over all trees with a single priority queue, always expanding the node with the
smallest total squared distance to the splits crossed to reach it.
"""

import heapq
import math
from collections.abc import Iterator
from itertools import islice

import numpy as np

from listingflow.session import register_pickle_by_value

register_pickle_by_value(__name__)


class RandomProjectionForest:
    """Tree index over the rows of a matrix of unit vectors. Node n has children 2n and 2n + 1."""

    def __init__(self, vectors: np.ndarray, trees: int, leaf_size: int, seed: int):
        self._depth = depth = max(0, math.ceil(math.log2(len(vectors) / leaf_size)))
        axes = np.random.default_rng(seed).normal(size=(trees, depth, vectors.shape[1]))
        self._axes = axes / np.linalg.norm(axes, axis=2, keepdims=True)
        # Pad with repeated rows so that all nodes at a level have the same size.
        row_indices = np.arange(
            math.ceil(len(vectors) / 2**depth) * 2**depth
        ) % len(vectors)
        built_trees = [
            _build_tree(row_indices, tree_axes @ vectors.T) for tree_axes in self._axes
        ]
        self._medians = [medians for medians, _ in built_trees]
        self.leaves = np.concatenate([leaves for _, leaves in built_trees])

    def walk(self, query: np.ndarray) -> Iterator[int]:
        """Yield every index into ``leaves`` in best-first order for a unit query vector.

        A node's priority is the sum of the squared distances to the splits crossed to reach it.
        """
        projections = (self._axes @ query).tolist()
        first_leaf = 2**self._depth
        queue = [(0.0, tree, 1) for tree in range(len(projections))]
        while queue:
            cost, tree, node = heapq.heappop(queue)
            medians = self._medians[tree]
            for projection in projections[tree][node.bit_length() - 1 :]:
                margin = projection - medians[node]
                node = 2 * node + (margin > 0)
                heapq.heappush(queue, (cost + margin * margin, tree, node ^ 1))
            yield (tree - 1) * first_leaf + node

    def candidates(self, query: np.ndarray, leaves: int) -> np.ndarray:
        """Return the sorted, distinct row indices in the first ``leaves`` leaves visited."""
        visited_leaves = self.leaves[list(islice(self.walk(query), leaves))]
        return np.flatnonzero(np.bincount(visited_leaves.ravel()))

    def leaves_until_found(
        self, query: np.ndarray, target_rows: np.ndarray
    ) -> list[int]:
        """Return the number of leaves visited to reach each target row, in the order found."""
        missing, counts = set(target_rows.tolist()), []
        for count, leaf in enumerate(self.walk(query), start=1):
            if not missing:
                break
            found = missing.intersection(self.leaves[leaf].tolist())
            missing -= found
            counts += [count] * len(found)
        return counts


def _build_tree(
    row_indices: np.ndarray, projections: np.ndarray
) -> tuple[list[float], np.ndarray]:
    """Build a tree and return each internal node's median (indexed from 1) and each leaf's rows."""
    nodes, medians = row_indices[None, :], [math.nan]
    for level_projections in projections:
        values = level_projections[nodes]
        half = nodes.shape[1] // 2
        order = np.argpartition(values, half, axis=1)
        values = np.take_along_axis(values, order, axis=1)
        medians += ((values[:, :half].max(axis=1) + values[:, half]) / 2).tolist()
        nodes = np.take_along_axis(nodes, order, axis=1).reshape(-1, half)
    return medians, nodes.astype(np.int32)
