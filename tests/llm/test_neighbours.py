"""Tests for recall and score accuracy of the random projection forest nearest-neighbour search."""

import math
from collections import defaultdict

import numpy as np
import pytest

from listingflow.llm import queries
from listingflow.llm.forest import RandomProjectionForest
from listingflow.llm.neighbours import SearchSettings, nearest_neighbours
from tests.llm import plain
from tests.llm.support import embeddings, stored, with_conflicting_columns


def recall(result_df, vectors, query_ids):
    """Validate all ranks and scores, then return recall@5 against the exact neighbours."""
    ids, similarities = plain.cosine_similarities(vectors)
    actual = defaultdict(list)
    expected = plain.nearest(vectors, query_ids)
    for row in sorted(result_df.collect()):
        exact_score = similarities[ids.index(row.query_id), ids.index(row.vec_id)]
        assert (
            row.score == pytest.approx(exact_score, abs=1e-14)
            and row.vec_id != row.query_id
        )
        actual[row.query_id].append(row)
    assert actual.keys() == expected.keys()
    for rows in actual.values():
        assert [row.rank for row in rows] == [1, 2, 3, 4, 5]
        assert rows == sorted(rows, key=lambda row: (-row.score, row.vec_id))
    hits = (
        len({row.vec_id for row in actual[query_id]} & dict(expected[query_id]).keys())
        for query_id in expected
    )
    return sum(hits) / (5 * len(expected))


def test_query_meets_recall_target(spark, sample_dir):
    vectors = stored(sample_dir, "embeddings", "vec_id", "embedding")
    query_ids = [vec_id for vec_id in vectors if vec_id % 50 == 0]
    assert (
        recall(queries.nearest_vectors(spark, sample_dir), vectors, query_ids) >= 0.95
    )


def test_meets_recall_target_with_near_duplicates_across_shards_and_blocks(spark):
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(3000, 32))
    matrix[::6], matrix[3::6] = matrix[0], rng.normal(matrix[3], 0.05, size=(500, 32))
    vectors = dict(enumerate(matrix.tolist()))
    vectors_df = embeddings(spark, vectors)
    settings = SearchSettings(8, shard_size=1000, block_size=50)
    result_df = nearest_neighbours(
        vectors_df, vectors_df.where("vec_id % 25 = 0"), settings=settings
    )
    assert recall(result_df, vectors, range(0, 3000, 25)) >= 0.95


def test_forest_finds_clustered_neighbours_within_few_leaves():
    rng = np.random.default_rng(0)
    matrix = rng.normal(np.repeat(rng.normal(size=(1000, 32)), 8, axis=0), 0.2)
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    forest = RandomProjectionForest(matrix, trees=16, leaf_size=32, seed=0)
    assert sorted(forest.walk(matrix[0])) == list(range(len(forest.leaves)))
    candidates = forest.candidates(matrix[0], leaves=24)
    assert set(range(8)) <= set(candidates) and len(candidates) < len(matrix) / 10


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    valid_rows = [
        (5, [1.0, 0.0]),
        (5, [1.0, 0.0]),
        (9, [2.0]),
        (7, [4.0, 0.0]),
        (1, [0.0, 1.0]),
    ]
    invalid_vectors = [None, [], [0.0], [1.0, None], [math.nan], [math.inf]]
    invalid_rows = [(None, [1.0]), *enumerate(invalid_vectors, 10)]
    vectors_df = with_conflicting_columns(
        embeddings(spark, valid_rows + invalid_rows), "shard", "score", "rank"
    )
    actual = nearest_neighbours(
        vectors_df, vectors_df.where("vec_id = 5 OR vec_id >= 10")
    ).collect()
    assert sorted(actual) == [(5, 1, 7, 1.0), (5, 2, 9, 1.0), (5, 3, 1, 0.0)]


def test_empty_input_or_single_vector_returns_no_rows(spark):
    empty_df = embeddings(spark, [])
    single_df = embeddings(spark, {1: [1.0]})
    for vectors_df, queries_df in [
        (empty_df, single_df),
        (single_df, empty_df),
        (single_df, single_df),
    ]:
        assert nearest_neighbours(vectors_df, queries_df).collect() == []
