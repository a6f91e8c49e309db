"""Tests that sequence packing preserves all tokens, minimises padding and balances cost."""

import os
import zlib
from collections import Counter, defaultdict
from operator import attrgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from listingflow.llm import queries
from listingflow.llm.packing import (
    assemble_sequences,
    assign_to_sequences,
    pack_documents,
)
from listingflow.llm.tokens import ID_TYPE, Encoder
from tests.llm.support import (
    documents,
    get_query_plan,
    random_text,
    stored,
    with_conflicting_columns,
)

EDGE_CASE_STRINGS = [*"J_.,!ßÉµªÿ", "\u030c", "<|ENDOFTEXT|>"]
EDGE_CASE_STRINGS += [
    *" \t\n\x0b\x1c\x85\xa0'sAΣİ=7é🙂\0",
    "́",
    "̸",
    "'re",
    "<|endoftext|>",
    "word",
]


def tokenizer_file(name):
    return str(Path(os.environ["TOKENIZER_DIR"]) / name)


def make_reference_encoder(name):
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


@pytest.fixture(scope="module")
def ids_of():
    return make_reference_encoder("word_bpe_49k.json")


@pytest.fixture(scope="module")
def word_encoder():
    return queries.load_word_encoder()


def group_contiguous_pieces(pieces, key_col, position_col):
    """Group pieces by key, asserting that each group is contiguous from position 0."""
    groups = defaultdict(list)
    for piece in sorted(pieces, key=attrgetter(position_col)):
        assert piece[position_col] == sum(
            previous.length for previous in groups[piece[key_col]]
        )
        groups[piece[key_col]].append(piece)
    return groups


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(EDGE_CASE_STRINGS)).map("".join),
        min_size=1,
    )
)
def test_word_encoder_matches_reference_tokenizer(word_encoder, ids_of, texts):
    encoded = word_encoder.encode(pa.array(texts, pa.string()))
    assert [list(np.frombuffer(ids, ID_TYPE)) for ids in encoded] == list(
        map(ids_of, texts)
    )


def test_query_packs_each_token_once_with_minimal_padding(spark, sample_dir, ids_of):
    texts = stored(sample_dir, "documents", "doc_id", "text")
    pieces = queries.packed_pieces(spark, sample_dir).collect()
    by_document = group_contiguous_pieces(pieces, "doc_id", "start")
    assert by_document.keys() == texts.keys()
    for doc_id, group in by_document.items():
        ids = np.array(ids_of(texts[doc_id]), ID_TYPE)
        assert {piece.doc_tokens for piece in group} == {
            len(ids),
            group[-1].start + group[-1].length,
        }
        assert all(
            p.ids_crc32 == zlib.crc32(ids[p.start :][: p.length].tobytes())
            for p in group
        )
    sequences = group_contiguous_pieces(pieces, "sequence_id", "offset").values()
    sizes = [group[-1].offset + group[-1].length for group in sequences]
    assert max(sizes) == 2048 and np.mean(sizes) > 0.99 * 2048


def test_assigns_piece_to_lowest_cost_sequence_with_capacity():
    def get_sequence_ids(attention_weight):
        return [
            piece[0]
            for piece in assign_to_sequences([6, 4, 3, 2, 2, 2], 10, attention_weight)
        ]

    assert get_sequence_ids(0) == [0, 1, 1, 0, 1, 0]
    assert get_sequence_ids(1) == [0, 1, 1, 1, 0, 0]


def test_splits_piece_only_when_no_sequence_has_capacity():
    pieces = list(assign_to_sequences([7, 7, 6], 10, 1))
    assert pieces == [
        (0, 0, 0, 0, 7),
        (1, 0, 1, 0, 7),
        (0, 7, 2, 0, 3),
        (1, 7, 2, 3, 3),
    ]


def test_edge_case_rows_round_trip_through_packed_sequences(spark):
    rows = [(1, None), (2, ""), (3, " twice"), (3, " twice"), (None, "no id")]
    rows += [
        (4, random_text(1, 20_000)),
        *((doc_id, random_text(doc_id, 9)) for doc_id in range(5, 60)),
    ]
    encoder = Encoder(tokenizer_file("byte_bpe_50k.json"), end_id=1)
    docs_df = with_conflicting_columns(documents(spark, rows), "start", "length")
    packed_df = pack_documents(docs_df, encoder, capacity=64, pool_sequences=4)
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    assert all(
        sum(row.lengths) == len(row.token_ids) // 4 <= 64 for row in sequences.values()
    )

    def get_token_ids(piece):
        ids = np.frombuffer(sequences[piece.sequence_id].token_ids, ID_TYPE)
        return ids[piece.offset :][: piece.length]

    groups = group_contiguous_pieces(packed_df.collect(), "row_id", "start").values()
    rebuilt = [
        (group[0].doc_id, *np.concatenate([*map(get_token_ids, group)]))
        for group in groups
    ]
    encode = make_reference_encoder("byte_bpe_50k.json")
    assert Counter(rebuilt) == Counter((doc_id, *encode(text)) for doc_id, text in rows)


def test_empty_input_returns_no_rows_and_plan_has_no_shuffle(spark, capsys):
    packed_df = pack_documents(documents(spark, []), queries.load_word_encoder())
    assert packed_df.collect() == [] and "Exchange" not in get_query_plan(
        packed_df, capsys
    )
