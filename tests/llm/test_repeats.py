"""Tests that suffix array deduplication removes the same bytes as brute-force window counting."""

import hashlib
import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from listingflow.llm import queries
from listingflow.llm.repeats import remove_repeats
from listingflow.llm.suffix_array import SuffixArray
from tests.llm import plain
from tests.llm.support import documents, random_text, stored, with_conflicting_columns

repetitive_chunks = st.lists(
    st.sampled_from([b"\0", b"a", b"\xff", b"ab" * 9]), min_size=1, max_size=90
)


def removed(spark, texts, **options):
    result = remove_repeats(documents(spark, texts), **options).collect()
    assert len(result) == len(texts)
    return {row.doc_id: (row.removed_spans, bytes(row.kept_bytes)) for row in result}


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(repetitive_chunks.map(b"".join), st.integers(1, 40))
def test_suffix_order_lcp_and_search_match_brute_force(text, depth):
    index = SuffixArray(text, depth)
    starts = np.arange(len(text))
    suffixes = [text[start : start + depth].ljust(depth, b"\0") for start in starts]
    ordered = [suffixes[start] for start in index.order]
    assert sorted(index.order) == list(starts) and ordered == sorted(suffixes)
    lcp_lengths = [
        len(os.path.commonprefix(pair)) for pair in zip(ordered, ordered[1:])
    ]
    assert list(index.common_prefixes()) == [0, *lcp_lengths]
    is_repeated = index.holds(index.strings(), starts, starts % 2 == 0, times=2)
    assert list(is_repeated) == [
        suffixes[::2].count(suffix) >= 2 for suffix in suffixes
    ]


def test_query_matches_brute_force(spark, sample_dir):
    texts = stored(sample_dir, "documents", "doc_id", "text")
    expected = []
    for doc_id, (spans, kept_bytes) in plain.remove_repeats(texts).items():
        size = len(texts[doc_id].encode())
        digest = hashlib.sha256(kept_bytes).hexdigest()
        expected.append((doc_id, size, size - len(kept_bytes), len(spans), digest))
    assert sorted(queries.repeat_removal_report(spark, sample_dir).collect()) == sorted(
        expected
    )


def test_handles_edge_case_texts_and_repeats_at_length_threshold(spark):
    passage = random_text(1, 40)
    other = random_text(2, 60)
    long_text = random_text(3, 90_000)
    texts = [
        None,
        "",
        "short",
        "short",
        "a" * 200,
        "b" * 201,
        "xyz" * 67,
        "uvw" * 68,
        "\0" * 300,
    ]
    texts += [
        f"({passage[:200]})",
        f"[{passage[:200]}]",
        f"<{other[:199]}>",
        f"{{{other[:199]}}}",
    ]
    texts += [other[200:350], other[350:], other[250:450]]
    texts += ["é" * 400_000, long_text, long_text[262_000:262_300]]
    texts = dict(enumerate(texts, start=-2))
    assert removed(spark, texts) == plain.remove_repeats(texts)


@pytest.mark.parametrize(("length", "shard_bytes"), [(16, 40), (40, 300)])
def test_matches_brute_force_with_small_shards_and_skewed_anchors(
    spark, length, shard_bytes
):
    rng = random.Random(0)
    phrase = random_text(1, 20)[: length - 1]

    def generate_noise(size):
        return "".join(rng.choices("abcdefghijkl", k=rng.randrange(size)))

    texts = [
        f"{generate_noise(30)}{phrase}{generate_noise(30)}" for _ in range(250)
    ] + [random_text(2, 12)] * 100
    texts += [
        random_text(3, 200)[start:][: rng.randrange(120)]
        for start in range(0, 1500, 25)
    ]
    texts = dict(enumerate(texts))
    actual = removed(spark, texts, length=length, shard_bytes=shard_bytes)
    assert actual == plain.remove_repeats(texts, length)


def test_preserves_valid_utf8_extra_columns_and_null_or_duplicate_ids(spark):
    # The repeat runs from the last byte of "é" and "©" to the first two of "ก" and "ข".
    overlapping_rows = [(1, "oné-middle-กs"), (2, "tw©-middle-ขt")]
    unchanged_rows = [
        (3, None),
        (4, "the same row"),
        (4, "the same row"),
        (None, "-middle-" * 3),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, overlapping_rows + unchanged_rows), "data", "spans", "n_bytes"
    )
    result = remove_repeats(docs_df, length=8).collect()
    texts = [(row.doc_id, row.text) for row in result]
    assert sorted(texts, key=str) == [(1, "ons"), (2, "twt"), *unchanged_rows]
    assert {(row.data, row["a.b c"]) for row in result} == {("mine", "mine")}
    [first] = (row for row in result if row.doc_id == 1)
    assert (first.n_bytes, first.kept_bytes) == (16, b"on\xc3\x81s")


def test_empty_input_returns_no_rows(spark):
    assert removed(spark, {}) == {}
