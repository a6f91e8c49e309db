"""Test language identification on held-out documents, mixed-language texts and edge cases."""

import random

import numpy as np
import pytest

from listingflow.llm import language, queries
from listingflow.llm.language import identify_languages, train_language_model
from tests.llm.support import documents, stored, table, with_conflicting_columns

# Syllables that define three synthetic languages.
SYLLABLES = {
    "ka": ["ka", "ri", "to"],
    "sh": ["sch", "ung", "ei", "ö"],
    "th": ["กา", "ไม", "เล"],
}
LABELLED_SCHEMA = "lang string, text string"


def generate_text(lang, n_words, seed=0):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(n_words))


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (lang, generate_text(lang, 50, seed))
        for lang in SYLLABLES
        for seed in range(1, 6)
    ]
    edge_cases = [
        (None, "no language"),
        ("ka", None),
        ("ka", ""),
        ("digits", "123"),
        rows[0],
    ]
    return train_language_model(
        with_conflicting_columns(
            table(spark, LABELLED_SCHEMA, rows + edge_cases), "slot"
        )
    )


def test_predicts_language_of_held_out_documents(spark, sample_dir):
    labels = stored(sample_dir, "documents", "doc_id", "lang")
    actual = queries.document_languages(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in actual) == sorted(labels)
    assert all(0 <= row.score <= 1 for row in actual)
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in actual if row.held_out])
        > 0.98
    )


def test_reports_language_shares_and_ignores_single_foreign_word(spark, model):
    texts = [
        f"{generate_text('ka', 70)} {generate_text('sh', 30)}",
        f"{generate_text('ka', 20)} {generate_text('sh', 30)} {generate_text('th', 50)}",
        f"{generate_text('sh', 99)} {generate_text('th', 1)}",
        f"{generate_text('ka', 40_000)} {generate_text('th', 160_000)}",
    ]
    actual = identify_languages(documents(spark, enumerate(texts)), model).collect()
    assert [row.lang_pred for row in actual] == ["ka", "th", "sh", "th"]
    expected = [{"ka": 0.7, "sh": 0.3}, {"ka": 0.2, "sh": 0.3, "th": 0.5}, {"sh": 1}]
    for row, shares in zip(actual, [*expected, {"ka": 0.2, "th": 0.8}]):
        assert row.languages == pytest.approx(shares, abs=0.01)
        assert row.score == pytest.approx(max(shares.values()), abs=0.01)


def test_weights_text_without_spaces_by_length(spark, model):
    texts = [
        f"{generate_text('ka', 2)} {generate_text('th', 500).replace(' ', '')}",
        f"{generate_text('th', 70).replace(' ', '')} {generate_text('sh', 30)}",
        f"{generate_text('sh', 20)} {generate_text('ka', 80).replace(' ', '')}",
        f"{generate_text('ka', 40)} "
        + f"{generate_text('th', 3).replace(' ', '')} " * 20,
        None,
    ]
    actual = identify_languages(documents(spark, enumerate(texts)), model).collect()
    assert [row.lang_pred for row in actual] == ["th", "th", "ka", "th", "und"]
    expected = [
        {"th": 1},
        {"th": 0.7, "sh": 0.3},
        {"ka": 0.8, "sh": 0.2},
        {"th": 0.6, "ka": 0.4},
    ]
    for row, shares in zip(actual, expected):
        assert row.languages == pytest.approx(shares, abs=0.01)


def test_text_without_letters_is_undetermined_and_unseen_script_ties(spark, model):
    texts = [
        (1, None),
        (2, ""),
        (3, "12 + ½ = _ 🙂"),
        (3, "12 + ½ = _ 🙂"),
        (None, "жжж"),
    ]
    df = with_conflicting_columns(documents(spark, texts), "score", "lang")
    actual = (
        identify_languages(df, model)
        .select("lang_pred", "score", "languages")
        .collect()
    )
    assert actual == [("und", 0, {})] * 4 + [("ka", pytest.approx(1 / 3), {"ka": 1})]


def test_handles_empty_training_and_inference_inputs(spark, model):
    untrained = train_language_model(table(spark, LABELLED_SCHEMA, []))
    assert (
        identify_languages(documents(spark, {1: "words"}), untrained).first().lang_pred
        == "und"
    )
    assert identify_languages(documents(spark, []), model).collect() == []


def test_rejects_model_exceeding_max_languages(spark, monkeypatch):
    monkeypatch.setattr(language, "MAX_LANGUAGES", 1)
    with pytest.raises(ValueError, match="at most"):
        train_language_model(table(spark, LABELLED_SCHEMA, [("a", "x"), ("b", "y")]))
