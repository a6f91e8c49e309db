"""Test that the Jaccard join exactly matches a brute-force all-pairs comparison."""

import random

import duckdb
import pytest

from listingflow.llm import queries, shingles
from listingflow.llm.jaccard import drop_near_duplicates, jaccard_join
from tests.llm import plain
from tests.llm.support import documents, random_text, with_conflicting_columns


def run_jaccard_join(df, **options):
    result = jaccard_join(df, **options).collect()
    assert len(result) == len({row.doc_id for row in result})
    return {
        row.doc_id: (row.n_shingles, row.n_links, row.component_id) for row in result
    }


def test_query_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as conn:
        conn.execute(f"CREATE VIEW documents AS FROM '{sample_dir}/documents.parquet'")
        expected = conn.sql(queries.NEAR_DUPLICATE_DOCUMENTS_SQL).fetchall()
    assert sorted(
        queries.near_duplicate_documents(spark, sample_dir).collect()
    ) == sorted(expected)


def test_handles_edge_cases_transitive_matches_and_threshold_boundary(spark):
    words = random_text(1, 400).split()
    long_text = random_text(2, 200_000)
    texts = [None, None, "", " \t\n", "one", "ONE ", "É", "é"]
    texts += ["one two", "one\x0btwo", "one\xa0two"]
    texts += [
        "a b c d",
        "a b c d e",
        "x " * 500,
        "x x x x x",
        "x x x x",
        long_text,
        f"{long_text} end",
    ]
    # Sharing 8 of 10 shingles meets the threshold; sharing 7 of 9 does not.
    texts += [
        random_text(3, 12),
        random_text(3, 14),
        random_text(4, 11),
        random_text(4, 13),
    ]
    texts += [" ".join(words[start : start + 100]) for start in range(290, -1, -10)]
    texts = dict(enumerate(texts, start=-3))
    df = with_conflicting_columns(
        documents(spark, texts), "signature", "leader", "n_shingles"
    )
    assert run_jaccard_join(df) == plain.jaccard_join(texts)


@pytest.mark.parametrize(("width", "percent"), [(5, 80), (2, 50)])
def test_splitting_large_clusters_preserves_all_edges(
    spark, monkeypatch, width, percent
):
    monkeypatch.setattr(shingles, "BUCKET_BYTES", 20_000)
    rng = random.Random(0)
    texts = [random_text(0, 80)] * 150
    for i in range(300):
        words = random_text(i % 3, 80).split()
        for _ in range(rng.randrange(1, 5)):
            words[rng.randrange(80)] = rng.choice(["this", "that", f"own{i}"])
        texts.append(" ".join(words))
    texts += [f"{random_text(9, 60)} {random_text(100 + i, i // 3)}" for i in range(90)]
    rng.shuffle(texts)
    texts = dict(enumerate(texts))
    actual = run_jaccard_join(
        documents(spark, texts), width=width, percent=percent, group_size=16
    )
    assert actual == plain.jaccard_join(texts, width, percent)


def test_treats_duplicate_ids_as_one_document_and_keeps_null_ids(spark):
    df = documents(
        spark, [(1, "a"), (1, "a"), (2, "a"), (2, "b"), (3, "b"), (None, "b")]
    )
    assert run_jaccard_join(df) == {1: (1, 0, 1), 2: (1, 1, 2), 3: (1, 1, 2)}
    deduplicated = drop_near_duplicates(
        with_conflicting_columns(df, "component_id")
    ).collect()
    assert sorted(str(row.doc_id) for row in deduplicated) == [
        "1",
        "1",
        "2",
        "2",
        "None",
    ]
    assert {row.component_id for row in deduplicated} == {"mine"}


def test_empty_input_returns_no_rows(spark):
    assert run_jaccard_join(documents(spark, [])) == {}


def test_rejects_zero_threshold(spark):
    with pytest.raises(ValueError, match="percent"):
        jaccard_join(documents(spark, []), percent=0)
