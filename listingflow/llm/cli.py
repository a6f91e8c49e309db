"""Run one corpus operator on Parquet tables and write the result to a new directory."""

import argparse
import inspect
import json
from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from listingflow.llm import model_store
from listingflow.llm.jaccard import drop_near_duplicates
from listingflow.llm.language import identify_languages, train_language_model
from listingflow.llm.licences import scan_licences
from listingflow.llm.mixing import mix_sources
from listingflow.llm.neighbours import nearest_neighbours
from listingflow.llm.packing import assemble_sequences, pack_documents
from listingflow.llm.preferences import format_preferences
from listingflow.llm.range_join import cosine_range_join
from listingflow.llm.repeats import remove_repeats
from listingflow.llm.tables import rebalance_small_scan
from listingflow.llm.tokens import Encoder
from listingflow.llm.toxicity import THRESHOLD, score_toxicity, train_toxicity_model
from listingflow.session import build_session


def deduplicate(
    spark: SparkSession, documents: str, output: str, percent: int = 80
) -> None:
    """Keep one document from each group of exact and near duplicates."""
    drop_near_duplicates(spark.read.parquet(documents), percent=percent).write.parquet(
        output
    )


def cut_repeats(
    spark: SparkSession, documents: str, output: str, length: int = 200
) -> None:
    """Remove repeated passages from the texts and list the removed byte ranges."""
    remove_repeats(spark.read.parquet(documents), length).drop(
        "kept_bytes"
    ).write.parquet(output)


def learn_toxicity(
    spark: SparkSession, documents: str, labels: str, output: str
) -> None:
    """Train a toxicity model on the labelled documents and save it."""
    model = train_toxicity_model(
        spark.read.parquet(documents), spark.read.parquet(labels)
    )
    model_store.save_toxicity_model(spark, model, output)


def toxicity(
    spark: SparkSession,
    documents: str,
    model: str,
    output: str,
    threshold: float = THRESHOLD,
) -> None:
    """Score each document's toxicity with a saved model."""
    loaded_model = model_store.load_toxicity_model(spark, model)
    score_toxicity(
        rebalance_small_scan(spark.read.parquet(documents)), loaded_model, threshold
    ).write.parquet(output)


def learn_languages(spark: SparkSession, documents: str, output: str) -> None:
    """Train a language identification model on the labelled documents and save it."""
    model = train_language_model(rebalance_small_scan(spark.read.parquet(documents)))
    model_store.save_language_model(spark, model, output)


def languages(spark: SparkSession, documents: str, model: str, output: str) -> None:
    """Identify each document's languages with a saved model."""
    loaded_model = model_store.load_language_model(spark, model)
    identify_languages(
        rebalance_small_scan(spark.read.parquet(documents)), loaded_model
    ).write.parquet(output)


def licences(spark: SparkSession, documents: str, output: str) -> None:
    """Detect the licences declared in each document."""
    scan_licences(spark.read.parquet(documents)).write.parquet(output)


def mix(
    spark: SparkSession,
    documents: str,
    output: str,
    weights: str = "",
    scale: float = 1.0,
) -> None:
    """Mix sources using weights from a JSON object, or the square roots of their sizes."""
    target_weights = json.loads(weights) if weights else F.sqrt
    mix_sources(spark.read.parquet(documents), target_weights, scale).write.parquet(
        output
    )


def pack(
    spark: SparkSession,
    documents: str,
    tokenizer: str,
    end_id: int,
    output: str,
    capacity: int = 2048,
) -> None:
    """Tokenise the documents and pack them into training sequences."""
    encoder = Encoder(tokenizer, end_id)
    segments = pack_documents(
        rebalance_small_scan(spark.read.parquet(documents)), encoder, capacity
    )
    assemble_sequences(segments).write.parquet(output)


def preferences(spark: SparkSession, chosen: str, rejected: str, output: str) -> None:
    """Convert chosen and rejected conversations into a prompt and two masked completions."""
    pairs = format_preferences(spark.read.parquet(chosen), spark.read.parquet(rejected))
    pairs.write.parquet(output)


def link_vectors(
    spark: SparkSession, vectors: str, output: str, threshold: float = 0.9
) -> None:
    """Group near-duplicate embeddings and flag the one to keep in each group."""
    cosine_range_join(spark.read.parquet(vectors), threshold).write.parquet(output)


def neighbours(
    spark: SparkSession, vectors: str, queries: str, output: str, k: int = 5
) -> None:
    """Find the k nearest embeddings for each query."""
    matches = nearest_neighbours(
        spark.read.parquet(vectors), spark.read.parquet(queries), k
    )
    matches.write.parquet(output)


JOBS = (
    deduplicate,
    cut_repeats,
    learn_toxicity,
    toxicity,
    learn_languages,
    languages,
    licences,
    mix,
    pack,
    preferences,
    link_vectors,
    neighbours,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command line and run the selected job."""
    options = vars(_build_parser().parse_args(argv))
    job = options.pop("job")
    job(SparkSession.getActiveSession() or build_session(), **options)


def _build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job.

    Required parameters become positional arguments, and parameters with defaults become options.
    """
    parser = argparse.ArgumentParser("python -m listingflow.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        name = job.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        _, *parameters = inspect.signature(job).parameters.values()
        for param in parameters:
            if param.default is param.empty:
                subparser.add_argument(param.name, type=param.annotation)
            else:
                option_kwargs = {
                    "default": param.default,
                    "help": "default: %(default)r",
                }
                subparser.add_argument(
                    f"--{param.name}", type=param.annotation, **option_kwargs
                )
    return parser
