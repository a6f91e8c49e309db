"""Compute link counts and connected components from similarity blocks without listing all pairs.

Equivalent rows are collapsed into one representative (*leader*) with a row count (*copies*). A task
that compares two blocks of leaders emits one row per linked leader, regardless of its link count.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listingflow.operators.components import connected_components
from listingflow.operators.keyed import null_safe_join
from listingflow.session import register_pickle_by_value
from listingflow.storage.scratch import materialise

register_pickle_by_value(__name__)

LINK_SUMMARY_SCHEMA = "leader bigint, n_links bigint, root bigint"


class Leaders(NamedTuple):
    """The ids of a block's leaders and the number of rows each represents."""

    ids: np.ndarray
    copies: np.ndarray

    def take(self, indexer: np.ndarray | slice) -> "Leaders":
        """Return the leaders selected by a mask, index array or slice."""
        return Leaders(self.ids[indexer], self.copies[indexer])


def summarise_links(adjacency: np.ndarray, left: Leaders, right: Leaders) -> np.ndarray:
    """Return the ``LINK_SUMMARY_SCHEMA`` columns for a boolean adjacency matrix.

    The matrix must contain each linked pair once. ``root`` is the minimum id reachable from a
    leader within this matrix.
    """
    row_mask = adjacency.any(axis=1)
    column_mask = adjacency.any(axis=0)
    adjacency = adjacency[row_mask][:, column_mask]
    left = left.take(row_mask)
    right = right.take(column_mask)
    ids = np.concatenate([left.ids, right.ids])
    link_counts = [
        np.einsum("ij,j->i", adjacency, right.copies),
        np.einsum("ij,i->j", adjacency, left.copies),
    ]
    return np.stack(
        [ids, np.concatenate(link_counts), _find_min_reachable_ids(adjacency, ids)]
    )


def summaries_to_table(summaries: list[np.ndarray]) -> pa.Table:
    """Concatenate the results of :func:`summarise_links` into one Arrow table."""
    columns = np.concatenate([np.empty((3, 0), np.int64), *summaries], axis=1)
    return pa.table(list(columns), ["leader", "n_links", "root"])


def with_components(
    members: DataFrame, link_summaries: DataFrame, key: str
) -> DataFrame:
    """Replace ``leader`` and ``inner_links`` in ``members`` with ``n_links`` and ``component_id``.

    ``inner_links`` counts a row's links to other rows with the same leader.
    """
    link_summaries = materialise(link_summaries)
    roots = connected_components(link_summaries.select("leader", "root")).toDF(
        "leader", "root"
    )
    link_counts = link_summaries.groupBy("leader").agg(
        F.sum("n_links").alias("outer_links")
    )
    joined = null_safe_join(
        members, link_counts.join(roots, "leader", "left"), ["leader"], "left"
    )
    n_links = F.col("inner_links") + F.coalesce("outer_links", F.lit(0))
    component_id = F.when(n_links > 0, F.coalesce("root", "leader")).otherwise(
        F.col(key)
    )
    resolved = joined.withColumns({"n_links": n_links, "component_id": component_id})
    return resolved.drop("leader", "inner_links", "outer_links", "root")


def _find_min_reachable_ids(adjacency: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Return the minimum id in each node's connected component.

    Uses a breadth-first search that reads each row and column once.
    """
    n_rows = len(adjacency)
    roots = ids.copy()
    unvisited = np.ones(len(ids), bool)
    for start in range(n_rows):
        if not unvisited[start]:
            continue
        rows, visited = np.array([start]), []
        while len(rows):
            unvisited[rows] = False
            columns = np.flatnonzero(adjacency[rows].any(axis=0) & unvisited[n_rows:])
            unvisited[n_rows + columns] = False
            visited += [rows, n_rows + columns]
            rows = np.flatnonzero(
                adjacency[:, columns].any(axis=1) & unvisited[:n_rows]
            )
        component = np.concatenate(visited)
        roots[component] = ids[component].min()
    return roots
