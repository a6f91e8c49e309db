"""Main ETL job: build raw snapshots, clean files, a listing table and reports from search pages."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listingflow.functions.urls import DEFAULT_SITE, Site
from listingflow.operators import quality
from listingflow.operators.cleaning import clean
from listingflow.operators.harvest import MAIN_RULES, harvest, detect_transfer_error
from listingflow.operators.ingest import to_typed
from listingflow.operators.keyed import drop_copies
from listingflow.sinks import listing_table
from listingflow.sinks.clean import PROCESSED
from listingflow.sinks.ledger import PendingRuns, claim_runs
from listingflow.sinks.quarantine import UNUSABLE_PAGES
from listingflow.sinks.raw import HARVESTS
from listingflow.sinks.reports import store_run_reports
from listingflow.sources.tables import read_runs, read_table
from listingflow.storage.scratch import materialise
from listingflow.storage.warehouse import Update, Warehouse


def run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    as_of: datetime,
    until: datetime | None = None,
    site: Site = DEFAULT_SITE,
) -> DataFrame:
    """Process every run with unprocessed pages, and return the listing table.

    Outputs and ledger entries are committed atomically, so a restart neither loses nor repeats a
    run. A run with no clean rows fails its verification report without blocking the others.
    """
    warehouse = Warehouse(spark, output_dir)
    pages = read_table(spark, input_dir, "search_pages")
    runs = read_runs(spark, input_dir)
    with warehouse.update() as update:
        if pending := claim_runs(
            update, runs, pages.select("run_id", "page_id"), until=until
        ):
            _process_runs(update, pending, pending.pick(pages), as_of, site)
    return warehouse.read(listing_table.LISTINGS)


def clean_harvest(raw: DataFrame, as_of: datetime, site: Site) -> DataFrame:
    """Clean each run as a separate batch, ranking duplicates by ascending keyword, then item."""
    typed = to_typed(raw.withColumn("searched_for", F.col("keyword")))
    return clean(
        typed, as_of, ["searched_for", "item_no"], ["run_id"], ["started_at"], site
    )


def _process_runs(
    update: Update, pending: PendingRuns, pages: DataFrame, as_of: datetime, site: Site
) -> None:
    unusable_pages = pages.withColumn(
        "reason", detect_transfer_error(F.col("html"))
    ).dropna(subset="reason")
    pending.store(update, UNUSABLE_PAGES, drop_copies(unusable_pages, ["page_id"]))

    raw = materialise(
        harvest(pages, pending.runs, MAIN_RULES.on(site)).select(*HARVESTS.columns)
    )
    pending.store(update, HARVESTS, raw)
    pending.store(update, PROCESSED["parquet"], clean_harvest(raw, as_of, site))
    cleaned = update.written(PROCESSED["parquet"])
    pending.store(update, PROCESSED["csv"], cleaned)
    listing_table.load_runs(update, pending, cleaned)

    raw_counts = pending.runs.select("run_id").join(
        quality.count_rows(raw, ["run_id"]), "run_id", "left"
    )
    store_run_reports(
        update,
        pending,
        quality.verify(raw_counts.fillna(0), cleaned, ["run_id"]),
        as_of,
    )
