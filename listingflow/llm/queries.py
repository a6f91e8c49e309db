"""Predefined queries over the corpus tables, each a function of ``(spark, data_dir)``.

Each ``_SQL`` constant is the DuckDB equivalent of the query above it. The tests compare the two.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from listingflow.llm.jaccard import jaccard_join
from listingflow.llm.language import identify_languages, train_language_model
from listingflow.llm.licences import scan_licences
from listingflow.llm.mixing import mix_sources
from listingflow.llm.neighbours import nearest_neighbours
from listingflow.llm.packing import pack_documents
from listingflow.llm.range_join import cosine_range_join
from listingflow.llm.repeats import remove_repeats
from listingflow.llm.subword_model import SubwordModel
from listingflow.llm.tables import rebalance_small_scan, read_corpus_table
from listingflow.llm.tokens import WordEncoder
from listingflow.llm.toxicity import score_toxicity, train_toxicity_model
from listingflow.sources.tables import table_path


def is_held_out() -> Column:
    """Flag rows in the holdout set: the third of ids reserved for evaluating all models."""
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1).alias("held_out")


def build_toxicity_model(documents: DataFrame, data_dir: str) -> SubwordModel:
    """Train a toxicity model on the labelled ``documents``, excluding the holdout set."""
    labels = read_corpus_table(documents.sparkSession, data_dir, "labels")
    return train_toxicity_model(documents, labels.where(~is_held_out()))


def load_word_encoder(tokenizer_dir: str | None = None) -> WordEncoder:
    """Load the 49k word tokenizer (end-of-document id 1), from ``TOKENIZER_DIR`` by default."""
    folder = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"])
    return WordEncoder(folder / "word_bpe_49k.json", end_id=1)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents by Jaccard similarity >= 0.8 on five-word shingles."""
    components = jaccard_join(_read_documents(spark, data_dir))
    return components.select("doc_id", "n_shingles", "component_id", "n_links")


NEAR_DUPLICATE_DOCUMENTS_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(words) - 3, 2)), lambda i: array_to_string(words[i:i + 4], ' ')
    )) AS shingle
    FROM worded WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS (
    SELECT one, other FROM (
        SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
        FROM shingles a JOIN shingles b USING (shingle) WHERE a.doc_id != b.doc_id GROUP BY ALL
    ) JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 80 * (a.n_shingles + b.n_shingles - common)
), reached(doc_id, root) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT other, root FROM reached JOIN links ON one = doc_id
)
SELECT doc_id, n_shingles, min(root) AS component_id,
       (SELECT count(*) FROM links WHERE one = doc_id) AS n_links
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n_shingles
"""


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability with a model trained without the holdout set."""
    documents = read_corpus_table(spark, data_dir, "documents")
    scored = score_toxicity(
        rebalance_small_scan(documents), build_toxicity_model(documents, data_dir)
    )
    return scored.select("doc_id", is_held_out(), "score", "predicted")


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate embeddings by cosine similarity >= 0.9 and flag the ones to keep."""
    return cosine_range_join(_read_embeddings(spark, data_dir))


NEAR_DUPLICATE_VECTORS_SQL = """
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
      AND len(list_filter(embedding, lambda x: x != 0)) > 0
), links AS (
    SELECT a.vec_id AS one, b.vec_id AS other FROM usable a JOIN usable b
    ON a.vec_id != b.vec_id AND list_cosine_similarity(a.vector, b.vector) >= 0.9
), reached(vec_id, root) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION SELECT other, root FROM reached JOIN links ON one = vec_id
)
SELECT vec_id, (SELECT count(*) FROM links WHERE one = vec_id) AS n_links,
       min(root) AS component_id, vec_id = min(root) AS kept
FROM reached GROUP BY vec_id
"""


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the corpus in random order, weighting each source by the square root of its size."""
    return mix_sources(read_corpus_table(spark, data_dir, "documents"), F.sqrt)


def repeat_removal_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what 200-byte substring deduplication removes and retains in each document."""
    return remove_repeats(_read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "n_bytes",
        "aggregate(removed_spans, 0L, (bytes, span) -> bytes + span.stop - span.start) n_removed",
        "CAST(size(removed_spans) AS bigint) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return each piece's position and checksum."""
    pieces = pack_documents(_read_documents(spark, data_dir), load_word_encoder())
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "cost",
    )


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences detected in each document and the ids of the matching sentences."""
    scanned = scan_licences(read_corpus_table(spark, data_dir, "documents"))
    return scanned.select(
        "doc_id", "licence", "licence_category", "licences", "sentence_ids"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's languages with a model trained without the holdout set."""
    documents = _read_documents(spark, data_dir)
    predictions = identify_languages(
        documents, train_language_model(documents.where(~is_held_out()))
    )
    return predictions.select(
        "doc_id", is_held_out(), "lang_pred", "score", "languages"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of each embedding whose id is divisible by 50."""
    vectors = _read_embeddings(spark, data_dir)
    return nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return rebalance_small_scan(read_corpus_table(spark, data_dir, "documents"))


def _read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the embeddings, preserving their stored precision (float or double)."""
    return spark.read.parquet(table_path(data_dir, "embeddings"))
