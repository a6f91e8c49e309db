"""Tests that the cosine range join exactly matches a brute-force pairwise comparison."""

import math

import duckdb
import numpy as np
import pytest

from listingflow.llm import queries
from listingflow.llm.range_join import cosine_range_join
from tests.llm import plain
from tests.llm.support import embeddings, with_conflicting_columns


def run_range_join(vectors_df, **options):
    result = cosine_range_join(vectors_df, **options).collect()
    assert len(result) == len({row.vec_id for row in result})
    assert all(row.kept == (row.vec_id == row.component_id) for row in result)
    return {row.vec_id: (row.n_links, row.component_id) for row in result}


def test_query_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as conn:
        conn.execute(
            f"CREATE VIEW embeddings AS FROM '{sample_dir}/embeddings.parquet'"
        )
        expected = conn.sql(queries.NEAR_DUPLICATE_VECTORS_SQL).fetchall()
    assert sorted(
        queries.near_duplicate_vectors(spark, sample_dir).collect()
    ) == sorted(expected)


@pytest.mark.parametrize(("width", "threshold"), [(3, 0.995), (8, 0.9)])
def test_finds_all_pairs_across_cell_boundaries_and_in_dense_cells(
    spark, width, threshold
):
    rng = np.random.default_rng(0)
    scattered = rng.normal(size=(600, width))
    cluster = rng.normal(1, 0.1, size=(300, width))
    matrix = rng.permutation(
        np.concatenate([scattered, cluster, scattered[[0] * 100], 3 * scattered[:20]])
    )
    vectors = dict(enumerate(matrix.tolist()))
    actual = run_range_join(
        embeddings(spark, vectors), threshold=threshold, block_size=64
    )
    assert actual == plain.range_join(vectors, threshold)


def test_handles_invalid_vectors_and_edge_case_rows(spark):
    def make_unit_vector(cosine):
        return [cosine, math.sqrt(1 - cosine**2)]

    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf],
        [-math.inf],
    ] * 2
    rows = [(1, [1.0]), (1, [1.0]), (1, [-1.0]), (2, [1e200, 0.0]), (None, [1.0])]
    rows += [
        (3, make_unit_vector(0.9 + 1e-12)),
        (4, [0.9 - 1e-12, 0.0, make_unit_vector(0.9)[1]]),
    ]
    vectors_df = with_conflicting_columns(
        embeddings(spark, [*rows, *enumerate(invalid_vectors, 10)]), "cell", "leader"
    )
    singletons = {vec_id: (0, vec_id) for vec_id in [4, *range(10, 24)]}
    assert run_range_join(vectors_df) == {1: (2, 1), 2: (2, 1), 3: (2, 1)} | singletons


def test_empty_input_returns_no_rows(spark):
    assert run_range_join(embeddings(spark, [])) == {}
