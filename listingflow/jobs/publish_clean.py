"""Clean and publish the raw listings, and verify the published output."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from listingflow.functions.urls import DEFAULT_SITE, Site
from listingflow.operators import quality
from listingflow.operators.cleaning import clean
from listingflow.sinks.clean import (
    CLEAN_RUNS,
    PUBLISHED,
    clean_runs,
    overwrite_published_tables,
)
from listingflow.sinks.reports import VERIFICATION, replace_reports
from listingflow.sources.tables import read_sightings
from listingflow.storage.warehouse import Warehouse


def run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    as_of: datetime,
    site: Site = DEFAULT_SITE,
) -> DataFrame:
    """Atomically overwrite the Parquet and CSV copies of the clean table, and return the table."""
    warehouse = Warehouse(spark, output_dir)
    with warehouse.update() as update:
        overwrite_published_tables(
            update, PUBLISHED, clean(read_sightings(spark, input_dir), as_of, site=site)
        )
    return warehouse.read(PUBLISHED["parquet"])


def run_by_run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    as_of: datetime,
    site: Site = DEFAULT_SITE,
) -> DataFrame:
    """Clean each run as a separate batch, overwriting its previous rows, and return all runs."""
    warehouse = Warehouse(spark, output_dir)
    with warehouse.update() as update:
        clean_runs(update, read_sightings(spark, input_dir), as_of, site)
    return warehouse.read(CLEAN_RUNS)


def verify(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    as_of: datetime,
    strict: bool = False,
) -> DataFrame:
    """Verify the published clean table, write the reports and return the verification report.

    The schema is inferred from the files, since it is one of the things being checked. With
    ``strict``, a failed check raises ``VerificationError`` after the reports are written.
    """
    warehouse = Warehouse(spark, output_dir)
    folders = warehouse.folders(PUBLISHED["parquet"])
    published = (
        spark.read.parquet(*folders)
        if folders
        else warehouse.read(PUBLISHED["parquet"])
    )
    raw_counts = quality.count_rows(read_sightings(spark, input_dir))
    with warehouse.update() as update:
        replace_reports(update, quality.verify(raw_counts, published), as_of)
    report = warehouse.read(VERIFICATION)
    if strict:
        quality.require_passed(report)
    return report
