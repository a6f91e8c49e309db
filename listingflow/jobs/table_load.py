"""Load scraped runs into the keyed listing table, including runs that arrive late or in parts."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from listingflow.functions.urls import DEFAULT_SITE, Site
from listingflow.operators.cleaning import clean
from listingflow.schemas import ROW_ID, RUN
from listingflow.sinks.ledger import claim_runs
from listingflow.sinks.listing_table import BATCHES, LISTINGS, load_runs
from listingflow.sources.tables import read_runs, read_sightings
from listingflow.storage.warehouse import Warehouse


def run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    as_of: datetime,
    until: datetime | None = None,
    site: Site = DEFAULT_SITE,
) -> DataFrame:
    """Clean and load the logged runs that are new or have new rows, and return the table.

    ``until`` limits the load to runs started by that time, so that a long backfill can be done in
    stages. The next call resumes from the ledger.
    """
    warehouse = Warehouse(spark, output_dir)
    sightings = read_sightings(spark, input_dir)
    runs = read_runs(spark, input_dir)
    load(warehouse, sightings, runs, as_of, until, site)
    return warehouse.read(LISTINGS)


def load(
    warehouse: Warehouse,
    sightings: DataFrame,
    runs: DataFrame,
    as_of: datetime,
    until: datetime | None = None,
    site: Site = DEFAULT_SITE,
) -> None:
    """Load ``sightings`` as in :func:`run`. It must contain all rows to date for each run in it."""
    with warehouse.update() as update:
        if pending := claim_runs(update, runs, sightings.select(*ROW_ID), until=until):
            cleaned = clean(
                pending.pick(sightings), as_of, ["row_no"], ["run_id"], site=site
            )
            pending.store(
                update, BATCHES, cleaned.join(pending.runs.select(*RUN), "run_id")
            )
            load_runs(update, pending, update.written(BATCHES))
