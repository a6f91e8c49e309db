"""Train a toxicity classifier on labelled documents and score a corpus.

Spark samples the training examples and reduces each to a bag of words. Only these are collected to
the driver, where ``subword_model`` trains on all their n-grams. Scoring requires no shuffle.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from listingflow.llm.arrays import to_list_array, release_memory
from listingflow.llm.subword_model import TrainingExamples, SubwordModel, fit
from listingflow.llm.tables import deduplicate_by_key
from listingflow.llm.words import split_words, chunk_texts
from listingflow.session import register_pickle_by_value, limit_arrow_batch_size

register_pickle_by_value(__name__)

THRESHOLD = 0.7


def train_toxicity_model(
    documents: DataFrame, labels: DataFrame, max_examples: int = 10_000
) -> SubwordModel:
    """Fit a model to the ``text`` of documents whose ``toxic`` value in ``labels`` is 0 or 1.

    Identical texts are deduplicated into one example with their minimum ID and maximum label. The
    ``max_examples`` examples with the lowest ID hashes are used, each with all its n-grams.

    Labels with a null ID or a value other than 0 or 1 are ignored. Duplicate IDs count once, with
    their maximum label and text. If either class has no examples, every text gets the same score:
    the fraction of toxic examples with add-one smoothing.
    """
    limit_arrow_batch_size(documents.sparkSession)
    valid_labels = labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)").select(
        "doc_id", "toxic"
    )
    texts = deduplicate_by_key(
        documents.select("doc_id", _valid_utf8_text()), "doc_id", "text"
    )
    # Deduplicate by digest to avoid shuffling the full text.
    digests = texts.select("doc_id", F.sha2("text", 256).alias("digest")).join(
        valid_labels, "doc_id"
    )
    deduped_df = digests.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), F.max("toxic").cast("bigint").alias("toxic")
    )
    sample_df = (
        deduped_df.drop("digest")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    schema = "doc_id bigint, toxic bigint, words array<string>, counts array<int>"
    word_bags = texts.join(F.broadcast(sample_df), "doc_id").mapInArrow(
        _build_word_bags, schema
    )
    return fit(_build_training_examples(word_bags.toArrow()))


def score_toxicity(
    documents: DataFrame, model: SubwordModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 if ``score >= threshold``, otherwise 0).

    Existing columns with these names are overwritten. Each row is scored on its full ``text``
    alone. Null and empty texts get the same score as any text with no known subwords.
    """
    limit_arrow_batch_size(documents.sparkSession)
    scored_df = documents.withColumn(
        "score", _build_score_column(documents.sparkSession, model)
    )
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    documents: DataFrame, model: SubwordModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the documents that :func:`score_toxicity` scores below ``threshold``, unchanged."""
    limit_arrow_batch_size(documents.sparkSession)
    return documents.where(
        _build_score_column(documents.sparkSession, model) < threshold
    )


def _valid_utf8_text() -> Column:
    return F.make_valid_utf8("text").alias("text")


def _build_score_column(spark: SparkSession, model: SubwordModel) -> Column:
    broadcast_model = spark.sparkContext.broadcast(tuple(model.folded()))

    def score(texts: pa.Array) -> pa.Array:
        scoring_model = SubwordModel(*broadcast_model.value)
        scores = [
            scoring_model.probabilities(texts[chunk]) for chunk in chunk_texts(texts)
        ]
        return pa.array(np.concatenate([np.empty(0), *scores]))

    return F.arrow_udf(score, "double")(_valid_utf8_text())


def _build_word_bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in chunk_texts(batch["text"]):
            rows = batch[chunk]
            words = split_words(rows["text"])
            text_indices, codes, counts = words.bags()
            sizes = np.bincount(text_indices, minlength=len(rows))
            yield pa.record_batch(
                {
                    "doc_id": rows["doc_id"],
                    "toxic": rows["toxic"],
                    "words": to_list_array(words.vocabulary.take(codes), sizes),
                    "counts": to_list_array(counts.astype(np.int32), sizes),
                }
            )


def _build_training_examples(bags: pa.Table) -> TrainingExamples:
    """Build examples sorted by document ID and word, so the model is independent of batching."""
    words, counts = (pc.list_flatten(bags[name]) for name in ("words", "counts"))
    vocabulary = words.unique().sort()
    codes = pc.index_in(words, vocabulary).to_numpy()
    release_memory()
    doc_order = np.argsort(bags["doc_id"])
    sizes = pc.list_value_length(bags["words"]).to_numpy()
    order = np.argsort(np.repeat(np.argsort(doc_order) << 32, sizes) | codes)
    text_indices = np.arange(len(bags), dtype=np.int32).repeat(sizes[doc_order])
    labels = bags["toxic"].to_numpy()[doc_order]
    return TrainingExamples(
        labels, vocabulary, text_indices, codes[order], counts.to_numpy()[order]
    )
