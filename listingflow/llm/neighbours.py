"""Approximate cosine nearest neighbour search, using a random projection forest per shard.

Vectors are hash-partitioned into shards by id, so clusters of duplicates do not cause skew. Each
task builds the forest for one shard, searches it for one block of queries and reranks the
candidates by exact similarity. The per-shard results are then merged into a global top k.

The required search depth depends on the data, so each task calibrates it: a sample of queries is
answered by brute force to find how many leaves every query should probe for the target recall.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listingflow.llm.forest import RandomProjectionForest
from listingflow.llm.tables import deduplicate_by_key
from listingflow.llm.vectors import is_finite_nonzero, to_scaled_matrix
from listingflow.operators.keyed import top_per_key
from listingflow.session import register_pickle_by_value

register_pickle_by_value(__name__)


@dataclass(frozen=True)
class SearchSettings:
    """Forest parameters, target recall and per-task input sizes."""

    trees: int = 64
    leaf_size: int = 32
    recall: float = 0.98
    calibration_queries: int = 48
    shard_size: int = 16_384
    block_size: int = 8_192
    seed: int = 0


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Find the approximate ``k`` nearest ``vectors`` for each query, excluding its own id.

    Both inputs need ``vec_id`` and ``embedding``. Returns ``query_id``, a 1-based ``rank``,
    ``vec_id`` and the exact cosine similarity as ``score``. Ties are broken by the smaller id. If
    there are ``k`` or fewer vectors, all are returned for each query.

    Null, empty and zero vectors, vectors with a null or non-finite component, and rows with a null
    id are dropped. Rows are deduplicated by id, keeping the greatest vector. Short vectors are
    zero-padded, and other columns are ignored. Empty input produces no rows.
    """
    if k < 1:
        raise ValueError("k must be positive.")
    index_df, shards = _assign_partitions(vectors, settings.shard_size, "shard")
    query_df, blocks = _assign_partitions(queries, settings.block_size, "block")
    index_df = index_df.withColumns(
        {"block": _explode_partition_ids(blocks), "asks": F.lit(False)}
    )
    query_df = query_df.withColumns(
        {"shard": _explode_partition_ids(shards), "asks": F.lit(True)}
    )

    def search(rows: pa.Table) -> pa.Table:
        return _search_shard(rows, k, settings)

    tiles = index_df.unionByName(query_df).groupBy("shard", "block")
    candidates = tiles.applyInArrow(
        search, "query_id bigint, vec_id bigint, score double"
    )
    top_k = top_per_key(
        candidates, ["query_id"], [F.desc("score"), "vec_id"], k, "rank"
    )
    return top_k.select("query_id", "rank", "vec_id", "score")


def _assign_partitions(
    df: DataFrame, target_size: int, column: str
) -> tuple[DataFrame, int]:
    """Hash valid rows into partitions of about ``target_size``; also return the partition count."""
    valid_df = deduplicate_by_key(df, "vec_id", "embedding").where(
        is_finite_nonzero("embedding")
    )
    partitions = max(1, math.ceil(df.count() / target_size))
    return (
        valid_df.withColumn(column, F.pmod(F.xxhash64("vec_id"), F.lit(partitions))),
        partitions,
    )


def _explode_partition_ids(partitions: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(partitions - 1)))


class _Vectors:
    """A batch of vectors, sorted by id so that tie-breaking and the forest are deterministic."""

    def __init__(self, rows: pa.Table, width: int):
        rows = rows.sort_by("vec_id")
        self.ids = rows["vec_id"].to_numpy()
        self.matrix = to_scaled_matrix(rows["embedding"], width)
        self.lengths = np.linalg.norm(self.matrix, axis=1)

    def nearest(
        self, query_id: int, query: np.ndarray, candidates: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``k`` nearest ``candidates`` (sorted row indices) and their cosine scores."""
        candidates = candidates[self.ids[candidates] != query_id]
        # Unlike matrix multiplication, einsum gives bit-identical results for identical rows.
        dot_products = np.einsum("ij,j->i", self.matrix[candidates], query)
        cosines = dot_products / (self.lengths[candidates] * np.linalg.norm(query))
        if len(candidates) > k:
            meets_cutoff = cosines >= np.partition(cosines, -k)[-k]
            candidates = candidates[meets_cutoff]
            cosines = cosines[meets_cutoff]
        top_k = np.argsort(-cosines, kind="stable")[:k]
        return candidates[top_k], cosines[top_k]


def _search_shard(rows: pa.Table, k: int, settings: SearchSettings) -> pa.Table:
    dim = pc.max(pc.list_value_length(rows["embedding"])).as_py()
    is_query = rows["asks"].to_numpy()
    shard = _Vectors(rows.filter(~is_query), dim)
    queries = _Vectors(rows.filter(is_query), dim)
    results = [(queries.ids[:0], shard.ids[:0], np.empty(0))]
    if len(shard.ids) and len(queries.ids):
        # Leaves are at least half full, so at this size a single leaf yields k candidates.
        leaf_size = max(settings.leaf_size, 2 * k + 2)
        unit_vectors = shard.matrix / shard.lengths[:, None]
        forest = RandomProjectionForest(
            unit_vectors, settings.trees, leaf_size, settings.seed
        )
        num_leaves = _calibrate_leaf_count(forest, shard, queries, k, settings)
        for query_id, query, norm in zip(queries.ids, queries.matrix, queries.lengths):
            candidates = forest.candidates(query / norm, num_leaves)
            top_k, cosines = shard.nearest(query_id, query, candidates, k)
            results.append((np.full(len(top_k), query_id), shard.ids[top_k], cosines))
    return pa.table(
        list(map(np.concatenate, zip(*results))), ["query_id", "vec_id", "score"]
    )


def _calibrate_leaf_count(
    forest: RandomProjectionForest,
    shard: _Vectors,
    queries: _Vectors,
    k: int,
    settings: SearchSettings,
) -> int:
    """Estimate how many leaves to probe for the target recall, with a minimum of two per tree."""
    leaf_counts = [0]
    all_indices = np.arange(len(shard.ids))
    stride = math.ceil(len(queries.ids) / settings.calibration_queries)
    for query_id, query in zip(queries.ids[::stride], queries.matrix[::stride]):
        ground_truth, _ = shard.nearest(query_id, query, all_indices, k)
        leaf_counts += forest.leaves_until_found(
            query / np.linalg.norm(query), ground_truth
        )
    return max(math.ceil(np.quantile(leaf_counts, settings.recall)), 2 * settings.trees)
