"""Tracking job: extract listings and their details into hourly snapshots and daily tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listingflow.functions.urls import DEFAULT_SITE, Site
from listingflow.operators import daily, quality
from listingflow.operators.details import enrich
from listingflow.operators.harvest import DETAIL_RULES, harvest
from listingflow.operators.hourly import SNAPSHOT_KEY, place_runs
from listingflow.operators.ingest import to_typed
from listingflow.operators.keyed import first_per_key, semi_join
from listingflow.operators.ordered import number_rows
from listingflow.schemas import LISTING, ROW_ID, RUN
from listingflow.sinks import hourly
from listingflow.sinks.daily import UPSERTED
from listingflow.sinks.ledger import FINISHED_RUNS, PendingRuns, claim_runs
from listingflow.sources.tables import read_runs, read_table
from listingflow.storage.scratch import materialise
from listingflow.storage.table import Table, by_day
from listingflow.storage.warehouse import Update, Warehouse

_COUNT_COLUMNS = (
    "total_items",
    "with_condition",
    "with_description",
    "new_items",
    "updated_items",
    "unchanged_items",
    "daily_total",
)
REPORTS = Table(
    "reports/tracking",
    RUN | dict.fromkeys(_COUNT_COLUMNS, "bigint") | {"locations": "array<string>"},
    "json",
    by_day("started_at"),
)


def run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    until: datetime | None = None,
    site: Site = DEFAULT_SITE,
) -> DataFrame:
    """Process every run with unprocessed search or detail pages, and return the daily tables.

    Snapshots, daily tables and reports are committed atomically, so a restart never repeats a run.
    """
    warehouse = Warehouse(spark, output_dir)
    runs = read_runs(spark, input_dir)
    search_pages = read_table(spark, input_dir, "search_pages")
    detail_pages = read_table(spark, input_dir, "detail_pages")
    row_ids = search_pages.select("run_id", "page_id"), detail_pages.select(
        "run_id", "fetch_id"
    )
    with warehouse.update() as update:
        if pending := claim_runs(update, runs, *row_ids, until=until):
            batches = build_harvest_batches(
                pending.pick(search_pages),
                pending.pick(detail_pages),
                pending.runs,
                site,
            )
            _store_batches(update, pending, batches)
    return UPSERTED.read(warehouse)


def build_harvest_batches(
    search_pages: DataFrame,
    detail_pages: DataFrame,
    runs: DataFrame,
    site: Site = DEFAULT_SITE,
) -> DataFrame:
    """Return each run's typed rows with details, deduplicated by URL and numbered by ``row_no``.

    Only rows from runs that fetch details are shuffled for the join with the detail pages.
    """
    order_by = ["keyword", "item_no"]
    harvested = harvest(search_pages, runs, DETAIL_RULES.on(site))
    deduplicated = first_per_key(harvested, ["run_id", "url"], order_by)
    # ``fetch_details`` is constant per run. Adding it to the key lets both filters push down to the scan.
    numbered = number_rows(
        deduplicated, ["run_id", "fetch_details"], order_by, "row_no"
    )
    fetches_details = F.col("fetch_details").eqNullSafe(True)
    enriched = enrich(numbered.where(fetches_details), detail_pages, site)
    rows = enriched.unionByName(
        numbered.where(~fetches_details), allowMissingColumns=True
    )
    return materialise(to_typed(rows.select(*ROW_ID, *LISTING)))


def build_report(runs: DataFrame, batches: DataFrame, journal: DataFrame) -> DataFrame:
    """Build per-run coverage and merge stats. ``journal`` must have all rows for the runs' days."""
    coverage = batches.groupBy("run_id").agg(*quality.detail_coverage_aggregates())
    batch_stats = coverage.join(
        quality.collect_distinct_per_run(batches, "location", "locations"), "run_id"
    )
    merge_stats = daily.compute_merge_stats(
        daily.classify_upsert_outcomes(journal), idle_runs=runs
    )
    run_stats = (
        runs.select(*RUN)
        .join(batch_stats, "run_id", "left")
        .join(merge_stats, "run_id")
        .fillna(0)
    )
    report = run_stats.withColumn("locations", F.coalesce("locations", F.array()))
    return report.select(*REPORTS.columns)


def _store_batches(update: Update, pending: PendingRuns, batches: DataFrame) -> None:
    """Write batches and rebuild their days' reports, since late data affects other runs that day."""
    journal = UPSERTED.replace_runs(update, batches, pending.runs)
    finished_runs = update.warehouse.read(FINISHED_RUNS).unionByName(
        update.written(FINISHED_RUNS)
    )
    days = REPORTS.partitions_of(pending.runs)
    runs = materialise(
        place_runs(finished_runs.where(REPORTS.partition().isin(days))).distinct()
    )
    update.replace(REPORTS, build_report(runs, journal, journal), days)
    hourly.rebuild(
        update, journal, semi_join(runs, place_runs(pending.runs), SNAPSHOT_KEY)
    )
