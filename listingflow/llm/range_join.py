"""Exact cosine similarity self-join of embeddings, implemented as a metric space range join.

For unit vectors, a minimum cosine similarity is equivalent to a maximum distance: the *radius*.
Vectors are partitioned into cells by nearest pivot and replicated to other cells that the triangle
inequality cannot prune. Each cell is then joined independently (Das Sarma, He and Chaudhuri,
"ClusterJoin", 2014).

Pruning effectiveness depends on the data. Uniformly distributed high-dimensional vectors are close
to every cell boundary, so an exact join on them takes quadratic time.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listingflow.llm.arrays import to_list_array
from listingflow.llm.links import (
    LINK_SUMMARY_SCHEMA,
    Leaders,
    summaries_to_table,
    summarise_links,
    with_components,
)
from listingflow.llm.tables import deduplicate_by_key, staged
from listingflow.llm.vectors import to_unit_vectors, is_finite_nonzero, to_scaled_matrix
from listingflow.operators.keyed import null_safe_join
from listingflow.session import register_pickle_by_value
from listingflow.storage.scratch import materialise

register_pickle_by_value(__name__)

MAX_PIVOTS = 2048

# Added to the radius when pruning, so that floating-point error never drops a match.
_TOLERANCE = 1e-6
_CHUNK_ROWS = 512


@staged
def cosine_range_join(
    vectors: DataFrame, threshold: float = 0.9, block_size: int = 8192
) -> DataFrame:
    """Link rows whose ``embedding`` cosine similarity (double precision) is at least ``threshold``.

    Returns per ``vec_id``: ``n_links`` (the number of direct neighbours), ``component_id`` (the
    minimum id in its connected component) and ``kept`` (whether it has that id). Each task joins
    about ``block_size`` vectors of a cell with as many probe vectors, regardless of cell skew.

    Null, empty and zero vectors, and vectors with a null or non-finite component, have no links.
    Short vectors are zero-padded. Rows with a null id are dropped, and duplicate ids keep the
    greatest vector. Other columns are ignored. Empty input produces no rows.
    """
    if not -1 <= threshold <= 1 or block_size < 1:
        raise ValueError("threshold must be a cosine, and block_size positive.")
    deduped_df = deduplicate_by_key(vectors, "vec_id", "embedding")
    valid_df = deduped_df.where(is_finite_nonzero("embedding"))
    duplicate_counts = valid_df.groupBy("embedding").agg(F.min("vec_id"), F.count("*"))
    distinct_df = materialise(duplicate_counts.toDF("embedding", "leader", "copies"))
    count, width = distinct_df.selectExpr(
        "count(*)", "coalesce(max(size(embedding)), 0)"
    ).first()

    radius = math.sqrt(2 - 2 * threshold) + _TOLERANCE
    num_cells = min(math.ceil(2 * count / block_size), MAX_PIVOTS)
    pivots = _choose_pivots(distinct_df, num_cells, width, radius)
    assign_cells = partial(_place, pivots=pivots, radius=radius)
    schema = f"{distinct_df.schema.toDDL()}, home bigint, visits array<bigint>"
    assignments = materialise(distinct_df.mapInArrow(assign_cells, schema))

    def join_tile(rows: pa.Table) -> pa.Table:
        return _join_tile(rows, pivots[rows["cell"][0].as_py()], threshold, radius)

    tiles = _build_tiles(assignments, block_size).groupBy(
        "cell", "host_block", "visitor_block"
    )
    link_summaries = tiles.applyInArrow(join_tile, LINK_SUMMARY_SCHEMA)

    members = null_safe_join(valid_df, distinct_df, ["embedding"])
    members = members.selectExpr("vec_id", "leader", "copies - 1 AS inner_links")
    invalid_df = deduped_df.where(~is_finite_nonzero("embedding"))
    singletons = invalid_df.selectExpr(
        "vec_id", "0L AS n_links", "vec_id AS component_id"
    )
    components = with_components(members, link_summaries, "vec_id").unionByName(
        singletons
    )
    return components.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def _cosine_to_euclidean(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))


def _choose_pivots(
    distinct_df: DataFrame, count: int, width: int, radius: float
) -> np.ndarray:
    """Sample up to ``count`` pivots by hash, dropping redundant ones within ``radius``."""
    sample = distinct_df.orderBy(F.xxhash64("leader"), "leader").limit(count).toArrow()
    candidates = to_unit_vectors(sample["embedding"], width)
    within_radius = _cosine_to_euclidean(candidates @ candidates.T) <= radius
    return candidates[~np.tril(within_radius, -1).any(axis=1)]


def _place(
    batches: Iterator[pa.RecordBatch], pivots: np.ndarray, radius: float
) -> Iterator[pa.RecordBatch]:
    """Add each vector's nearest cell (``home``) and the other cells it must probe (``visits``)."""
    cells = np.arange(len(pivots))
    # Replicate in only one direction per pair of cells. Alternating the direction balances load.
    can_probe = (cells[:, None] < cells) == ((cells[:, None] + cells) % 2 == 0)
    inter_pivot_dists = _cosine_to_euclidean(pivots @ pivots.T) + _TOLERANCE
    for batch in batches:
        for start in range(0, len(batch), _CHUNK_ROWS):
            rows = batch[start : start + _CHUNK_ROWS]
            dists = _cosine_to_euclidean(
                to_unit_vectors(rows["embedding"], pivots.shape[1]) @ pivots.T
            )
            home = dists.argmin(axis=1)
            home_dist = dists.min(axis=1, keepdims=True)
            # By the triangle inequality, another cell is at least half the difference of the pivot
            # distances away. Euclidean boundaries are hyperplanes, which tightens it by this factor.
            bound_factor = np.maximum((dists + home_dist) / inter_pivot_dists[home], 1)
            probe_mask = can_probe[home] & (
                (dists - home_dist) / 2 * bound_factor <= radius
            )
            probe_cells = to_list_array(
                np.nonzero(probe_mask)[1], probe_mask.sum(axis=1)
            )
            yield rows.append_column("home", pa.array(home)).append_column(
                "visits", probe_cells
            )


def _build_tiles(assignments: DataFrame, block_size: int) -> DataFrame:
    """Split each cell's build and probe sides into blocks, and create a tile per block pair.

    In its home cell, a vector is on both the build (host) side and the probe (visitor) side.
    """
    cells = F.posexplode(F.concat(F.array("home", "home"), "visits")).alias(
        "stay", "cell"
    )
    exploded = assignments.select("*", cells).withColumn("hosts", F.col("stay") == 0)
    replicas = exploded.drop("visits", "stay")
    block_counts = replicas.groupBy("cell").agg(
        F.expr(f"ceil(count_if(hosts) / {block_size}) AS host_blocks"),
        F.expr(f"ceil(count_if(NOT hosts) / {block_size}) AS visitor_blocks"),
    )
    with_blocks = replicas.join(F.broadcast(block_counts), "cell").selectExpr(
        "*",
        "pmod(hash(leader), if(hosts, host_blocks, visitor_blocks)) AS own",
        "explode(sequence(0, if(hosts, visitor_blocks, host_blocks) - 1)) AS other",
    )
    return with_blocks.selectExpr(
        *replicas.columns,
        "if(hosts, own, other) AS host_block",
        "if(hosts, other, own) visitor_block",
    )


class _Block:
    """The vectors on one side of a tile, sorted by their distance from the cell's pivot."""

    def __init__(self, rows: pa.Table, pivot: np.ndarray):
        vectors = to_scaled_matrix(rows["embedding"], len(pivot))
        norms = np.linalg.norm(vectors, axis=1)
        distances = _cosine_to_euclidean(vectors @ pivot / norms)
        order = np.argsort(distances)
        self.vectors = vectors[order]
        self.lengths = norms[order]
        self.distances = distances[order]
        self.leaders = Leaders(
            rows["leader"].to_numpy(), rows["copies"].to_numpy()
        ).take(order)
        self.at_home = (rows["home"].to_numpy() == rows["cell"].to_numpy())[order]


def _join_tile(
    rows: pa.Table, pivot: np.ndarray, threshold: float, radius: float
) -> pa.Table:
    is_build = rows["hosts"].to_numpy()
    build = _Block(rows.filter(is_build), pivot)
    probe = _Block(rows.filter(~is_build), pivot)
    summaries = []
    for start in range(0, len(probe.vectors), _CHUNK_ROWS):
        chunk = slice(start, start + _CHUNK_ROWS)
        # By the triangle inequality, a matching pair's pivot distances differ by at most the radius.
        bounds = probe.distances[chunk][[0, -1]] + [-radius, radius]
        candidates = slice(*np.searchsorted(build.distances, bounds))
        cosines = probe.vectors[chunk] @ build.vectors[candidates].T
        cosines /= np.outer(probe.lengths[chunk], build.lengths[candidates])
        matches = cosines >= threshold
        if matches.any():
            left = probe.leaders.take(chunk)
            right = build.leaders.take(candidates)
            matches &= ~probe.at_home[chunk, None] | (left.ids[:, None] < right.ids)
            summaries.append(summarise_links(matches, left, right))
    return summaries_to_table(summaries)
