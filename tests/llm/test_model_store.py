"""Tests that saving and loading a model preserves its parameters and predictions."""

import numpy as np
import pytest
from pyspark.errors import AnalysisException

from listingflow.llm import model_store
from listingflow.llm.language import identify_languages, train_language_model
from listingflow.llm.subword_model import SubwordModel
from tests.llm.support import documents, table


def random_model(subwords: list[int]) -> SubwordModel:
    rng = np.random.default_rng(0)
    arrays = (rng.normal(size=shape) for shape in [(len(subwords), 8), (8, 2), 2])
    return SubwordModel(np.array(subwords, np.uint64), *arrays)


@pytest.mark.parametrize("subwords", [[], [0, 2**63, 2**64 - 1]])
def test_toxicity_model_round_trips_exactly(spark, tmp_path, subwords):
    model = random_model(subwords)
    model_dir = str(tmp_path / "model")
    model_store.save_toxicity_model(spark, model, model_dir)
    for loaded, saved in zip(model_store.load_toxicity_model(spark, model_dir), model):
        np.testing.assert_array_equal(loaded, saved, strict=True)


@pytest.mark.parametrize(
    "examples", [[], [("th", "สวัสดี ครับ"), ("en", "good morning")]]
)
def test_language_model_round_trip_preserves_predictions(spark, tmp_path, examples):
    model = train_language_model(table(spark, "lang string, text string", examples))
    model_dir = str(tmp_path / "model")
    model_store.save_language_model(spark, model, model_dir)
    loaded = model_store.load_language_model(spark, model_dir)
    assert loaded.log_probabilities.tobytes() == model.log_probabilities.tobytes()
    docs_df = documents(spark, {1: "good", 2: "ครับ", 3: None})
    assert (
        identify_languages(docs_df, loaded).collect()
        == identify_languages(docs_df, model).collect()
    )


def test_save_does_not_overwrite_existing_model(spark, tmp_path):
    model_dir = str(tmp_path / "model")
    model_store.save_toxicity_model(spark, random_model([1]), model_dir)
    with pytest.raises(AnalysisException, match="already exists"):
        model_store.save_toxicity_model(spark, random_model([2]), model_dir)
    assert list(model_store.load_toxicity_model(spark, model_dir).subwords) == [1]
