"""Tests that the toxicity model generalises to held-out documents and misspellings."""

import random
import string
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest

from listingflow.llm import queries
from listingflow.llm.subword_model import TrainingExamples, build_subword_bags, fit
from listingflow.llm.toxicity import drop_toxic, score_toxicity, train_toxicity_model
from tests.llm.support import (
    documents,
    random_text,
    stored,
    table,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id bigint, toxic int"
# The insults are made up for the test.
INSULTS = "grobnackle snivelwort"


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        (n, f"{random_text(n, 40)} {INSULTS if n % 4 == 0 else ''}") for n in range(200)
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(202)]
    docs_df = documents(
        spark, [*texts, texts[0], (200, None), (None, "no id"), (300, "unlabelled")]
    )
    edge_case_labels = [(0, 0), (None, 1), (1, None), (2, 7)]
    return train_toxicity_model(
        with_conflicting_columns(docs_df, "toxic"),
        table(spark, LABEL_SCHEMA, labels + edge_case_labels),
    )


def test_classifies_held_out_documents_accurately(spark, sample_dir):
    labels = stored(sample_dir, "labels", "doc_id", "toxic")
    scores = queries.toxicity_scores(spark, sample_dir).collect()
    all_docs = stored(sample_dir, "documents", "doc_id", "lang")
    assert sorted(row.doc_id for row in scores) == sorted(all_docs)
    for row in scores:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
    clean_predictions, toxic_predictions = (
        [
            row.predicted
            for row in scores
            if row.held_out and labels.get(row.doc_id) == label
        ]
        for label in (0, 1)
    )
    assert np.mean(toxic_predictions) > 0.7 and np.mean(clean_predictions) < 0.02


@pytest.mark.parametrize("ending", ["", " copy{}"], ids=["exact", "near"])
def test_toxic_duplicates_do_not_prevent_learning_other_insults(spark, ending):
    texts = {
        n: f"{random_text(n, 40)} {INSULTS if n % 4 == 0 else ''}" for n in range(300)
    }
    duplicates = {
        n: random_text(1000, 1500) + ending.format(n) for n in range(300, 400)
    }
    labels = [(n, int(n % 4 == 0)) for n in range(200)] + [(n, 1) for n in duplicates]
    docs_df = documents(spark, texts | duplicates)
    scored_df = score_toxicity(
        docs_df, train_toxicity_model(docs_df, table(spark, LABEL_SCHEMA, labels))
    )
    predicted = dict(scored_df.select("doc_id", "predicted").collect())
    assert [n for n in range(200, 300) if predicted[n]] == list(range(200, 300, 4))


def test_deduplicates_training_texts_before_sampling(spark):
    def train(num_copies):
        texts = {n: random_text(n, 40) for n in range(7)} | dict.fromkeys(
            range(7, 7 + num_copies), INSULTS
        )
        labels_df = table(spark, LABEL_SCHEMA, [(n, int(n >= 7)) for n in texts])
        return train_toxicity_model(documents(spark, texts), labels_df, max_examples=8)

    for baseline, with_duplicates in zip(train(1), train(100)):
        np.testing.assert_array_equal(baseline, with_duplicates)


def test_learns_every_insult_in_large_vocabulary(spark):
    # Each toxic text contains one of 300 made-up insults, which have over 9,000 n-grams in total.
    rng = random.Random(0)
    insults = ["".join(rng.choices(string.ascii_lowercase, k=10)) for _ in range(300)]
    toxic = {n: f"{insults[n % 300]} {'!' * (n // 300)}" for n in range(3000)}
    clean = {-n: f"{'good and very dear ' * 9} friend {n}" for n in range(1, 3001)}
    labels = [(n, 1) for n in toxic] + [(n, 0) for n in clean]
    docs_df = documents(spark, toxic | clean)
    model = train_toxicity_model(docs_df, table(spark, LABEL_SCHEMA, labels))
    baseline_score, *scores = model.probabilities(pa.array(["", *insults]))
    assert min(scores) > baseline_score


def test_training_memory_per_ngram_is_bounded_for_large_vocabulary():
    # 300,000 synthetic words with 50 n-grams each. A four-letter alphabet keeps embedding memory negligible.
    letters = np.random.default_rng(0).integers(
        ord("a"), ord("e"), (300_000, 12), np.uint8
    )
    vocabulary = pa.array(letters.view("S12").ravel().tolist(), pa.string())
    word_ids = np.arange(len(vocabulary), dtype=np.int32)
    examples = TrainingExamples(
        np.arange(1000) % 2,
        vocabulary,
        word_ids // 300,
        word_ids,
        np.ones_like(word_ids),
    )
    tracemalloc.start()
    try:
        trained_model = fit(examples, epochs=2)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert trained_model.embeddings.any()
    assert peak_bytes < 12 * 50 * len(vocabulary)


def test_flags_unseen_misspellings_but_not_edge_case_texts(spark, model):
    misspelt = f"{random_text(900, 30)} GROBNACKEL, snivvelwort! grobnackles snivelw0rt"
    toxic_at_end = f"{random_text(901, 100_000)} {f'{INSULTS} ' * 2000}"
    texts = [
        (1, misspelt),
        (2, toxic_at_end),
        (3, None),
        (4, ""),
        (5, "🙂"),
        (5, "🙂"),
        (None, random_text(9, 40)),
    ]
    docs_df = with_conflicting_columns(documents(spark, texts), "score")
    scored = score_toxicity(docs_df, model).collect()
    assert [row.predicted for row in scored] == [1, 1, 0, 0, 0, 0, 0]
    assert scored[2].score == scored[3].score == scored[4].score
    assert drop_toxic(docs_df, model).collect() == docs_df.collect()[2:]


def test_score_matches_softmax_of_mean_embedding(model):
    texts = pa.array([f"{random_text(7, 60)} grobnack"])
    bags = build_subword_bags(texts, model.subwords)
    exp_logits = np.exp(
        bags.share @ model.embeddings[bags.subword] @ model.weights + model.bias
    )
    assert model.probabilities(texts) == pytest.approx(exp_logits[1] / exp_logits.sum())
    assert model.folded().probabilities(texts) == pytest.approx(
        exp_logits[1] / exp_logits.sum()
    )


@pytest.mark.parametrize(("labelled", "expected"), [(0, 1 / 2), (50, 1 / 10)])
def test_score_falls_back_to_prior_when_a_class_is_missing(spark, labelled, expected):
    docs_df = documents(spark, {n: random_text(n, 5) for n in range(50)})
    labels_df = table(spark, LABEL_SCHEMA, [(n, 0) for n in range(labelled)])
    scored = score_toxicity(
        docs_df, train_toxicity_model(docs_df, labels_df, max_examples=8)
    ).collect()
    assert [row.score for row in scored] == pytest.approx([expected] * 50)


def test_empty_input_returns_no_rows(spark):
    empty_df = documents(spark, [])
    model = train_toxicity_model(empty_df, table(spark, LABEL_SCHEMA, [(1, 1)]))
    assert score_toxicity(empty_df, model).collect() == []
