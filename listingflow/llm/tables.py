"""Corpus table schemas and DataFrame helpers shared by several operators."""

from collections.abc import Callable
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from listingflow.operators.keyed import first_per_key
from listingflow.sources.tables import table_path
from listingflow.storage.formats import read_files
from listingflow.storage.scratch import new_scratch_path, temporary_tables

CORPUS_TABLES = {
    "documents": {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
    "labels": {"doc_id": "bigint", "quality": "int", "toxic": "int"},
    "conversations": {
        "conv_id": "bigint",
        "turn": "bigint",
        "role": "string",
        "text": "string",
    },
}

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table with its declared schema."""
    return read_files(
        spark, [table_path(data_dir, name)], "parquet", CORPUS_TABLES[name]
    )


def rebalance_small_scan(df: DataFrame) -> DataFrame:
    """Rebalance a scan unless it already has more partitions than there are cores."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df if df.rdd.getNumPartitions() > parallelism else df.hint("rebalance")


def deduplicate_by_key(df: DataFrame, key: str, value: str) -> DataFrame:
    """Return each non-null ``key`` with its maximum ``value``.

    Checks for duplicate keys first to avoid shuffling the values when the keys are already unique.
    """
    keyed_df = df.select(F.col(key).cast("bigint"), value).where(F.col(key).isNotNull())
    if keyed_df.groupBy(key).count().where("count > 1").isEmpty():
        return keyed_df
    return first_per_key(keyed_df, [key], [F.desc(value)])


def unpack_row_struct(df: DataFrame, new_columns: dict[str, Column]) -> DataFrame:
    """Expand the ``row`` struct into columns, adding or overwriting those in ``new_columns``.

    Operators nest their input columns in this struct to avoid name collisions with their own.
    """
    row = F.col("row")
    for name, value in new_columns.items():
        row = row.withField(name, value)
    return df.select(row.alias("row")).select("row.*")


def staged(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a multi-step operator to run eagerly and leave only its result on disk.

    Each step's shuffle files are deleted as soon as its table is written to the shared checkpoint
    directory. These intermediate tables are deleted once the result is written.
    """

    @wraps(operator)
    def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
        spark = df.sparkSession
        path = new_scratch_path(spark, "table")
        previous_conf = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        try:
            with temporary_tables(spark):
                result_df = operator(df, *args, **kwargs)
                result_df.write.parquet(path)
        finally:
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_conf)
        return spark.read.schema(result_df.schema).parquet(path)

    return wrapper
