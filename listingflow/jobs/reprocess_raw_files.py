"""Rebuild the processed layer from stored raw CSV snapshots."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from listingflow.functions.urls import DEFAULT_SITE, Site
from listingflow.operators import quality
from listingflow.operators.cleaning import clean
from listingflow.schemas import CLEAN_LISTING, FILE_ID, RECORD_ID
from listingflow.sinks.clean import published_tables, overwrite_published_tables
from listingflow.sinks.quarantine import BAD_RECORDS
from listingflow.sinks.reports import VERIFICATION, replace_reports
from listingflow.sources import raw_csv
from listingflow.sources.files import read_raw_folder
from listingflow.storage.scratch import materialise
from listingflow.storage.warehouse import Warehouse

REPROCESSED = published_tables("reprocessed", CLEAN_LISTING | FILE_ID)


def run(
    spark: SparkSession,
    raw_dir: str,
    output_dir: str,
    as_of: datetime,
    packed: bool = False,
    strict: bool = False,
    site: Site = DEFAULT_SITE,
) -> DataFrame:
    """Clean all snapshots in ``raw_dir`` as one batch, overwrite the output, and return it.

    Set ``packed`` if the files in the folder are packed into Parquet. With ``strict``, a failed
    verification raises ``VerificationError`` after the reports are written.
    """
    warehouse = Warehouse(spark, output_dir)
    with warehouse.update() as update:
        parsed = materialise(
            raw_csv.parse_files(read_raw_folder(spark, raw_dir, packed))
        )
        update.replace(BAD_RECORDS, raw_csv.bad_records(parsed))
        valid_records = raw_csv.get_valid_records(parsed)
        cleaned = clean(valid_records, as_of, [*RECORD_ID], site=site)
        cleaned = overwrite_published_tables(update, REPROCESSED, cleaned)
        replace_reports(
            update, quality.verify(quality.count_rows(valid_records), cleaned), as_of
        )
    if strict:
        quality.require_passed(warehouse.read(VERIFICATION))
    return warehouse.read(REPROCESSED["parquet"])
