"""Tests for source mixing: exact Poisson sampling, target weights and shuffled output."""

import math
import struct
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from listingflow.llm import mixing, queries
from listingflow.llm.mixing import mix_sources
from tests.llm.support import table, with_conflicting_columns
from tests.support import load_table

DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"


def spark_hash(*fields: bytes) -> int:
    value = 42
    for field in fields:
        value = xxhash.xxh64_intdigest(field, value)
    return value


def poisson_count(doc_id: int, rate: float) -> int:
    doc_hash = spark_hash(struct.pack("<i", 0), struct.pack("<q", doc_id))
    remaining = (spark_hash(struct.pack("<Q", doc_hash), bytes(8)) >> 11) / 2**53
    count = 0
    while (
        remaining := remaining - math.exp(-rate) * rate**count / math.factorial(count)
    ) >= 0:
        count += 1
    return count


def test_query_matches_inverse_cdf_reference(spark, sample_dir):
    rows = load_table(sample_dir, "documents")
    sizes = Counter()
    for row in rows:
        sizes[row["source"]] += len(row["text"]) + 1
    size_per_weight = sizes.total() / sum(map(math.sqrt, sizes.values()))
    expected = [
        (*row.values(), copy_no)
        for row in rows
        for copy_no in range(
            poisson_count(
                row["doc_id"], size_per_weight / math.sqrt(sizes[row["source"]])
            )
        )
    ]
    mixed = queries.mixed_sources(spark, sample_dir).collect()
    assert sorted(row[:-1] for row in mixed) == sorted(expected)
    assert [row.shuffle_key for row in mixed] == sorted(
        {row.shuffle_key for row in mixed}
    )
    assert (
        abs(np.corrcoef([row.doc_id for row in mixed], range(len(mixed)))[0, 1]) < 0.15
    )


@pytest.mark.parametrize("broadcast_sources", [0, 100])
def test_skewed_sources_match_target_weights(spark, monkeypatch, broadcast_sources):
    monkeypatch.setattr(mixing, "_BROADCAST_SOURCES", broadcast_sources)
    sources = ["hot"] * 8000 + [None] * 1000 + ["unnamed"] * 998 + ["tiny"] * 2
    docs_df = table(
        spark,
        DOCUMENT_SCHEMA,
        [(doc_id, "text", name) for doc_id, name in enumerate(sources)],
    )
    mixed = mix_sources(
        docs_df, {"hot": 1, None: 1, "tiny": 2, "absent": 5}, scale=2
    ).collect()
    expected = {"hot": 5000, None: 5000, "tiny": 10_000}
    assert Counter(row.source for row in mixed) == pytest.approx(expected, rel=0.05)
    assert len({(row.doc_id, row.copy_no) for row in mixed}) == len(mixed)


def test_replicates_edge_case_rows_intact_regardless_of_partitioning(spark):
    rows = [(1, None, "a"), (2, "", "a"), (3, "x" * 100_000, "a"), (None, "no id", "a")]
    docs_df = with_conflicting_columns(
        table(spark, DOCUMENT_SCHEMA, [*rows, rows[1]]), "rate", "draw", "copy_no"
    )
    mixed = mix_sources(docs_df, F.sqrt, scale=12).collect()
    assert {row[:3] for row in mixed} == set(rows)
    assert {(row.rate, row.draw, row["a.b c"]) for row in mixed} == {("mine",) * 3}
    assert set(Counter(row.copy_no for row in mixed if row.doc_id == 2).values()) == {2}
    assert mix_sources(docs_df.repartition(5), F.sqrt, scale=12).collect() == mixed
    assert mix_sources(docs_df, F.sqrt, scale=12, seed=1).collect() != mixed


def test_empty_input_or_weights_return_no_rows(spark):
    assert mix_sources(table(spark, DOCUMENT_SCHEMA, []), F.sqrt).collect() == []
    assert (
        mix_sources(table(spark, DOCUMENT_SCHEMA, [(1, "text", "a")]), {}).collect()
        == []
    )


def test_rejects_negative_weights(spark):
    with pytest.raises(ValueError, match="negative"):
        mix_sources(table(spark, DOCUMENT_SCHEMA, []), {"a": -1})
