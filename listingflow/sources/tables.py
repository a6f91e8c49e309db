"""Readers for input tables, stored as ``<table>.parquet`` files or folders in one directory."""

from pyspark.sql import DataFrame, SparkSession

from listingflow.operators.ingest import to_typed
from listingflow.schemas import INPUT_TABLES, to_ddl
from listingflow.storage.folder import Folder
from listingflow.storage.formats import read_files

# Spark config key for the approximate maximum input size of a micro-batch, in bytes.
BATCH_BYTES_SETTING = "spark.listingflow.maxBatchBytes"
BATCH_BYTES_PER_CORE = 512 << 20


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return read_files(
        spark, [table_path(data_dir, table_name)], "parquet", INPUT_TABLES[table_name]
    )


def read_table_or_empty(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    """Read an input table, or return an empty DataFrame if it does not exist yet."""
    if Folder(spark, table_path(data_dir, table_name)).exists():
        return read_table(spark, data_dir, table_name)
    return read_files(spark, [], "parquet", INPUT_TABLES[table_name])


def stream_options(spark: SparkSession, rate_limited: bool = True) -> dict[str, str]:
    """Return file source options that include files of any age and optionally cap batch size."""
    options = {"maxFileAge": "36500d"}
    if rate_limited:
        default_max_bytes = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
        options["maxBytesPerTrigger"] = spark.conf.get(
            BATCH_BYTES_SETTING, str(default_max_bytes)
        )
    return options


def stream_table(
    spark: SparkSession, folder: str, table_name: str, rate_limited: bool = True
) -> DataFrame:
    """Stream an input table's Parquet files as they arrive in ``folder``.

    Rows may be out of order across files that arrive together. Streams that depend on arrival
    order must disable ``rate_limited`` so that all available files are read in one micro-batch.
    """
    reader = spark.readStream.schema(to_ddl(INPUT_TABLES[table_name]))
    return reader.options(**stream_options(spark, rate_limited)).parquet(folder)


def read_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the scrape run log."""
    return read_table(spark, data_dir, "scrape_runs")


def read_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw listings, converting missing-value markers to null and parsing the scrape time."""
    return to_typed(read_table(spark, data_dir, "raw_listings"))
