"""Streaming jobs for raw CSV files; see :func:`listingflow.sources.files.stream_raw_folder`."""

from datetime import datetime

from pyspark.sql import DataFrame

from listingflow.functions.urls import DEFAULT_SITE, Site
from listingflow.operators.cleaning import clean
from listingflow.schemas import CLEAN_LISTING
from listingflow.sinks.listing_table import BY_FILE, load_files
from listingflow.sinks.quarantine import BAD_RECORDS
from listingflow.sinks.raw_files import ingest_files
from listingflow.sources import raw_csv
from listingflow.storage.scratch import materialise
from listingflow.storage.warehouse import Update
from listingflow.streaming.runner import StreamJob


def ingest(files: DataFrame) -> StreamJob:
    """Validate incoming files and append the records from valid files to a typed table."""
    return StreamJob("ingest_raw_files", files, ingest_files)


def clean_and_load(
    files: DataFrame, as_of: datetime | None = None, site: Site = DEFAULT_SITE
) -> StreamJob:
    """Clean each incoming file independently and upsert its records into the listing table.

    Ages are calculated relative to ``as_of``, which defaults to each micro-batch's processing time.
    """

    def process_batch(update: Update, batch: DataFrame) -> None:
        parsed_df = materialise(raw_csv.parse_files(batch))
        update.append(BAD_RECORDS, raw_csv.bad_records(parsed_df))
        valid_df = raw_csv.get_valid_records(parsed_df)
        reference_time = as_of or datetime.now()
        cleaned_df = clean(
            valid_df, reference_time, ["record_no"], ["object_key"], ["landed_at"], site
        )
        load_files(update, materialise(cleaned_df.select(*BY_FILE, *CLEAN_LISTING)))

    return StreamJob("clean_and_load", files, process_batch)
