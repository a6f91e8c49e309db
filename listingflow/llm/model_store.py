"""Persist trained models as Parquet tables for reuse across scoring runs.

Spark writes and reads the tables, so any storage accessible to the cluster works. A model is
always written to a new folder: saving to an existing one fails instead of overwriting it.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from listingflow.llm.arrays import to_list_array
from listingflow.llm.language import LanguageModel
from listingflow.llm.subword_model import SubwordModel


def save_toxicity_model(spark: SparkSession, model: SubwordModel, folder: str) -> None:
    """Write the model as a single row, with each array flattened into a list column."""
    arrays = model._replace(subwords=model.subwords.view(np.int64))
    table = pa.table(
        [to_list_array(a.ravel(), [a.size]) for a in arrays], SubwordModel._fields
    )
    spark.createDataFrame(table).write.parquet(folder)


def load_toxicity_model(spark: SparkSession, folder: str) -> SubwordModel:
    """Load a bit-identical copy of the model written by :func:`save_toxicity_model`."""
    table = spark.read.parquet(folder).select(*SubwordModel._fields).toArrow()
    subwords, embeddings, weights, bias = (
        pc.list_flatten(col).to_numpy() for col in table.columns
    )
    weights = weights.reshape(-1, len(bias))
    embeddings = embeddings.reshape(len(subwords), len(weights))
    return SubwordModel(subwords.view(np.uint64), embeddings, weights, bias)


def save_language_model(spark: SparkSession, model: LanguageModel, folder: str) -> None:
    """Write the model as one 1 MB row per language."""
    languages = pa.array(model.languages, pa.string())
    log_probs = pa.array(list(model.log_probabilities), pa.list_(pa.float32()))
    table = pa.table({"lang": languages, "log_probabilities": log_probs})
    spark.createDataFrame(table).write.parquet(folder)


def load_language_model(spark: SparkSession, folder: str) -> LanguageModel:
    """Load a bit-identical copy of the model written by :func:`save_language_model`."""
    table = (
        spark.read.parquet(folder)
        .select("lang", "log_probabilities")
        .toArrow()
        .sort_by("lang")
    )
    log_probs = [row.values.to_numpy() for row in table["log_probabilities"]]
    return LanguageModel(table["lang"].to_pylist(), np.array(log_probs, np.float32))
