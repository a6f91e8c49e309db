"""Find connected components by alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Long paths shrink
geometrically, and each step is an aggregation and a join, so no task has to hold an entire
component or adjacency list in memory.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listingflow.operators.keyed import null_safe_join
from listingflow.storage.scratch import materialise


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``edges`` must have two columns of the same type and is treated as undirected.
    """
    oriented_edges = edges.toDF("a", "b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS root"
    )
    current_edges = materialise(oriented_edges.where("node != root").distinct())
    while not _is_star_forest(current_edges):
        current_edges = materialise(_small_star(_large_star(current_edges)))
    return current_edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's minimum neighbour, if smaller."""
    min_neighbours = edges.groupBy("node").agg(F.min("root")).toDF("root", "lowest")
    joined_df = null_safe_join(edges, min_neighbours, ["root"], "left")
    return joined_df.selectExpr("node", "coalesce(lowest, root) AS root")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("lowest"))
    joined_df = null_safe_join(edges, min_neighbours, ["node"])
    return joined_df.selectExpr(
        "if(root = lowest, node, root) AS node", "lowest AS root"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every node has either a single edge to a smaller node or only larger neighbours."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, root, false) AS (name, points_down)"
    )
    node_status = endpoints.groupBy("name").agg(
        F.expr("any(points_down) AND count(*) > 1 AS unsettled")
    )
    return node_status.where("unsettled").isEmpty()
