"""Preprocess raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py INPUT OUTPUT

``INPUT`` contains ``documents.parquet`` and ``labels.parquet``. Intermediate results are
materialised as Parquet in the shared folder, so losing an executor only recomputes part of a stage.

Every stage except the last returns exactly the ``documents`` columns. See each operator for its
handling of nulls, empty text and duplicate rows. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listingflow.llm.jaccard import drop_near_duplicates
from listingflow.llm.mixing import mix_sources
from listingflow.llm.packing import pack_documents
from listingflow.llm.queries import build_toxicity_model, load_word_encoder
from listingflow.llm.repeats import remove_repeats
from listingflow.llm.tables import (
    CORPUS_TABLES,
    rebalance_small_scan,
    read_corpus_table,
    staged,
)
from listingflow.llm.toxicity import drop_toxic
from listingflow.session import build_session
from listingflow.storage.scratch import materialise


def filter_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled documents."""
    return drop_toxic(
        rebalance_small_scan(_select_document_columns(docs)),
        build_toxicity_model(docs, sf_dir),
    )


def filter_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document from each cluster of exact and near duplicates."""
    return drop_near_duplicates(_select_document_columns(docs))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages (200-byte threshold) and drop documents that lose all their text."""
    # Filtering on the new text would run the removal twice, using two Python workers per task.
    is_fully_removed = F.expr(
        "exists(removed_spans, span -> span.stop - span.start = n_bytes)"
    )
    remaining_docs = remove_repeats(_select_document_columns(docs)).where(
        ~is_fully_removed
    )
    n_chars = F.expr("if(size(removed_spans) = 0, n_chars, length(text))")
    return _select_document_columns(remaining_docs.withColumn("n_chars", n_chars))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Weight sources by the square root of their size and shuffle. Upsampled rows keep their ID."""
    return _select_document_columns(mix_sources(docs, F.sqrt))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack their chunks into 2048-token sequences."""
    chunks = pack_documents(rebalance_small_scan(docs), load_word_encoder())
    return chunks.withColumn("ids_crc32", F.crc32("token_ids"))


def _select_document_columns(docs: DataFrame) -> DataFrame:
    return docs.select(*CORPUS_TABLES["documents"])


STAGES = [
    ("toxicity", filter_toxic),
    ("near_duplicates", filter_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("source_mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packed chunks."""
    return _apply_stages(read_corpus_table(spark, sf_dir, "documents"), sf_dir)


@staged
def _apply_stages(docs: DataFrame, sf_dir: str) -> DataFrame:
    *upstream_stages, (_, last_stage) = STAGES
    for _, stage in upstream_stages:
        docs = materialise(stage(docs.sparkSession, docs, sf_dir))
    return last_stage(docs.sparkSession, docs, sf_dir)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument("input", help="the folder with the documents and their labels")
    parser.add_argument("output", help="a new folder for the packed pieces")
    options = parser.parse_args()
    run(build_session(), options.input).write.parquet(options.output)
