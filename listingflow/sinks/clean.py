"""The processed layer: clean listings as Parquet for analysis and as CSV for exchange."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listingflow.functions.urls import DEFAULT_SITE, Site
from listingflow.operators.cleaning import clean
from listingflow.schemas import CLEAN_LISTING, ROW_ID, RUN, RUN_ID, Columns
from listingflow.storage.table import Partitioner, Table, by_bucket, by_day
from listingflow.storage.warehouse import Update, Warehouse


def published_tables(
    name: str,
    columns: Columns,
    partition: Partitioner | None = None,
    sort_by: tuple[str, ...] = (),
) -> dict[str, Table]:
    """Return the Parquet and CSV definitions of a clean table, keyed by file format."""
    return {
        file_format: Table(
            f"{name}_{file_format}", columns, file_format, partition, sort_by
        )
        for file_format in ("parquet", "csv")
    }


PUBLISHED = published_tables("clean", CLEAN_LISTING)
PROCESSED = published_tables(
    "processed", RUN | CLEAN_LISTING, by_day("started_at"), ("run_id",)
)
CLEAN_RUNS = Table(
    "clean_by_run",
    RUN_ID | CLEAN_LISTING,
    partition=by_bucket("run_id"),
    sort_by=("run_id",),
)
REJECTS = Table(
    "quarantine/cleaning",
    ROW_ID | {"url": "string", "title": "string", "reason": "string"},
)


def overwrite_published_tables(
    update: Update, tables: dict[str, Table], listings: DataFrame
) -> DataFrame:
    """Overwrite the Parquet and CSV tables, and return the rows as stored in Parquet."""
    update.replace(tables["parquet"], listings)
    stored = update.written(tables["parquet"])
    update.replace(tables["csv"], stored)
    return stored


def clean_runs(
    update: Update, sightings: DataFrame, as_of: datetime, site: Site = DEFAULT_SITE
) -> None:
    """Clean each run as a separate batch, overwriting the stored rows for these runs only."""
    cleaned = clean(sightings, as_of, order=["row_no"], batch=["run_id"], site=site)
    update.merge(CLEAN_RUNS, cleaned, ["run_id"], replacing=sightings)


def read_clean_run(
    warehouse: Warehouse, run_id: int, table: Table = CLEAN_RUNS
) -> DataFrame:
    """Read one run's rows, using bucket pruning and data skipping on the sorted files."""
    run_key = warehouse.spark.range(1).select(
        F.lit(run_id).cast("bigint").alias("run_id")
    )
    return warehouse.read_beside(table, run_key).where(F.col("run_id") == run_id)
