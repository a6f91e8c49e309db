"""Helpers for building small test corpora. All texts, chats and vectors are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import load_table


def documents(spark: SparkSession, texts: dict | Iterable[tuple]) -> DataFrame:
    rows = texts.items() if isinstance(texts, dict) else texts
    return table(spark, "doc_id bigint, text string", rows)


def embeddings(spark: SparkSession, vectors: dict | Iterable[tuple]) -> DataFrame:
    rows = vectors.items() if isinstance(vectors, dict) else vectors
    return table(spark, "vec_id bigint, embedding array<double>", rows)


def table(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame with three partitions from the given rows."""
    return spark.createDataFrame(spark.sparkContext.parallelize(list(rows), 3), schema)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns that may collide with an operator's internal ones, and one that needs quoting."""
    return df.withColumns(
        dict.fromkeys([*names, "row", "count", "a.b c"], F.lit("mine"))
    )


def random_text(seed: int, n_words: int) -> str:
    """Generate random words that are unlikely to overlap with those from another seed."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(10**6)}" for _ in range(n_words))


def stored(data_dir: str, table_name: str, key_column: str, value_column: str) -> dict:
    """Load a table as a mapping from ``key_column`` to ``value_column``."""
    return {
        row[key_column]: row[value_column] for row in load_table(data_dir, table_name)
    }


def get_query_plan(df: DataFrame, capsys) -> str:
    df.explain()
    return capsys.readouterr().out
