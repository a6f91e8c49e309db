"""Ingestion helpers that prepare raw text for downstream operators."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listingflow.functions.text import missing_to_null
from listingflow.functions.times import parse_time
from listingflow.schemas import LISTING


def to_typed(df: DataFrame) -> DataFrame:
    """Convert missing-value sentinels in listing columns to null and parse a string scrape time.

    Sentinels are handled only here, so downstream steps just check for null.
    """
    string_cols = [
        name for name, dtype in df.dtypes if name in LISTING and dtype == "string"
    ]
    parsers = {
        name: parse_time if name == "scraped_at" else missing_to_null
        for name in string_cols
    }
    return df.withColumns({name: parse(F.col(name)) for name, parse in parsers.items()})


def repartition_for_parsing(df: DataFrame) -> DataFrame:
    """Repartition a scan with few partitions evenly across all cores before expensive parsing.

    Large inputs already have enough partitions to balance the load and are not shuffled. Streams
    cannot be sized and are returned unchanged; parse their micro-batches to repartition them.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    # Check the file count first, because counting partitions would execute any upstream join.
    if df.isStreaming or len(df.inputFiles()) > 16 * num_cores:
        return df
    return (
        df if df.rdd.getNumPartitions() > 2 * num_cores else df.repartition(num_cores)
    )
