"""Test that each CLI command reads its inputs, applies its options and writes the result."""

import os
from itertools import count
from pathlib import Path

import pytest

from listingflow.llm.cli import main
from tests.llm.support import documents, embeddings, random_text, table


@pytest.fixture
def folders(tmp_path):
    return (str(tmp_path / f"table-{index}") for index in count())


@pytest.fixture
def store(folders):
    def write_parquet(df):
        path = next(folders)
        df.write.parquet(path)
        return path

    return write_parquet


@pytest.fixture
def run(spark, folders):
    def run_command(*args, **options):
        output_path = next(folders)
        main(
            [
                *args,
                output_path,
                *(f"--{name}={value}" for name, value in options.items()),
            ]
        )
        return sorted(spark.read.parquet(output_path).collect(), key=lambda row: row[0])

    return run_command


def test_removes_near_duplicates_and_repeated_substrings(spark, store, run):
    corpus = store(
        documents(spark, {1: random_text(1, 14), 2: random_text(1, 20), 3: "short"})
    )
    assert [row.doc_id for row in run("deduplicate", corpus, percent=60)] == [1, 3]
    suffix = random_text(1, 20).removeprefix(random_text(1, 14))
    assert [row.text for row in run("cut-repeats", corpus, length=50)] == [
        "",
        suffix,
        "short",
    ]


def test_saved_toxicity_model_scores_unseen_documents(spark, folders, store, run):
    # The insults are made up for the test.
    insults = "grobnackle snivelwort"
    model_path = next(folders)
    texts = {n: f"{random_text(n, 40)} {insults * (n % 4 == 0)}" for n in range(200)}
    labels_df = table(
        spark, "doc_id bigint, toxic int", [(n, int(n % 4 == 0)) for n in texts]
    )
    main(
        ["learn-toxicity", store(documents(spark, texts)), store(labels_df), model_path]
    )
    test_path = store(
        documents(
            spark, {1: f"{random_text(900, 30)} {insults}", 2: random_text(901, 30)}
        )
    )
    assert [row.predicted for row in run("toxicity", test_path, model_path)] == [1, 0]


def test_saved_language_model_classifies_unseen_documents(spark, folders, store, run):
    examples = [("th", "สวัสดี ครับ"), ("en", "good morning")]
    model_path = next(folders)
    main(
        [
            "learn-languages",
            store(table(spark, "lang string, text string", examples)),
            model_path,
        ]
    )
    test_path = store(documents(spark, {1: "morning", 2: "ครับ", 3: "42"}))
    assert [row.lang_pred for row in run("languages", test_path, model_path)] == [
        "en",
        "th",
        "und",
    ]


def test_detects_licences_and_packs_documents(spark, store, run):
    corpus = store(
        documents(spark, {1: "Released under the MIT License.", 2: random_text(2, 30)})
    )
    assert [row.licence for row in run("licences", corpus)] == ["MIT", None]
    tokenizer_path = str(Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.json")
    sequences = run("pack", corpus, tokenizer_path, "50256", capacity=32)
    assert {doc_id for row in sequences for doc_id in row.doc_ids} == {1, 2}
    assert max(sum(row.lengths) for row in sequences) == 32


def test_mix_includes_only_weighted_sources(spark, store, run):
    rows = [(n, "text", "web" if n % 2 else "books") for n in range(100)]
    corpus = store(table(spark, "doc_id bigint, text string, source string", rows))
    assert {row.source for row in run("mix", corpus)} == {"web", "books"}
    assert {row.source for row in run("mix", corpus, weights='{"web": 1}')} == {"web"}


def test_builds_preference_pairs_from_conversations(spark, store, run):
    # The chat turns are made up for the test.
    def write_conversation(answer):
        turns = [(1, 0, "user", "Two and two?"), (1, 1, "assistant", answer)]
        return store(
            table(spark, "conv_id bigint, turn int, role string, text string", turns)
        )

    [pair] = run(
        "preferences", write_conversation("Four."), write_conversation("Five.")
    )
    assert (
        "Two and two?" in pair.prompt
        and "Four." in pair.chosen
        and "Five." in pair.rejected
    )


def test_links_similar_vectors_and_finds_nearest_neighbours(spark, store, run):
    vectors = store(embeddings(spark, {1: [1.0, 0.0], 2: [1.0, 0.75], 3: [-1.0, 0.0]}))
    assert [row.kept for row in run("link-vectors", vectors, threshold=0.7)] == [
        True,
        False,
        True,
    ]
    assert [row.vec_id for row in run("neighbours", vectors, vectors, k=1)] == [2, 1, 2]
