"""Multi-keyword job: check settings, extract, merge, validate, write, report, list expired files."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listingflow.functions.urls import DEFAULT_SITE, Site
from listingflow.operators import gate, searches
from listingflow.operators.harvest import MULTI_KEYWORD_RULES, harvest
from listingflow.operators.ingest import to_typed
from listingflow.operators.inventory import RETENTION_DAYS
from listingflow.operators.keyed import semi_join
from listingflow.schemas import RUN, RUN_ID
from listingflow.sinks import raw
from listingflow.sinks.ledger import PendingRuns, claim_runs
from listingflow.sources.tables import read_runs, read_table
from listingflow.storage.scratch import materialise
from listingflow.storage.table import Table, by_day
from listingflow.storage.warehouse import Update, Warehouse

INVALID_SETTINGS = "invalid_config"

_SUMMARY_COLUMNS = RUN_ID | {
    "route": "string",
    "keywords_requested": "bigint",
    "items_found": "bigint",
    "duplicates_removed": "bigint",
    "items_stored": "bigint",
    "keywords_stored": "bigint",
}
REPORTS = Table(
    "reports/multi_keyword",
    _SUMMARY_COLUMNS
    | RUN
    | {"issues": "array<string>", "items_per_keyword": "map<string,bigint>"},
    "json",
    by_day("started_at"),
)
EXPIRING_FILES = Table("reports/expired_files", raw.EXPIRED_FILES.columns, "csv")


def run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    as_of: datetime,
    retention_days: int = RETENTION_DAYS,
    until: datetime | None = None,
    site: Site = DEFAULT_SITE,
) -> DataFrame:
    """Process every run with unprocessed pages, and return a summary of all runs.

    Raw files past their retention period are only listed. They can be deleted once
    ``archive_retention`` has retired them.
    """
    warehouse = Warehouse(spark, output_dir)
    pages = read_table(spark, input_dir, "search_pages")
    runs = read_runs(spark, input_dir)
    with warehouse.update() as update:
        if pending := claim_runs(
            update, runs, pages.select("run_id", "page_id"), until=until
        ):
            _process_runs(update, pending, pending.pick(pages), site)
    with warehouse.update() as update:
        expired_days = raw.list_expired_days(
            warehouse, raw.HARVESTS, as_of, retention_days
        )
        update.replace(
            EXPIRING_FILES, raw.list_files(warehouse, raw.HARVESTS, expired_days)
        )
    return warehouse.read(REPORTS).select(*_SUMMARY_COLUMNS)


def _process_runs(
    update: Update, pending: PendingRuns, pages: DataFrame, site: Site
) -> None:
    checked_runs = searches.validate_settings(pending.runs)
    valid_runs = checked_runs.where("is_valid")
    harvested = harvest(pages, valid_runs, MULTI_KEYWORD_RULES.on(site))
    attributed = materialise(searches.attribute_to_keywords(harvested))
    deduplicated = attributed.where("is_kept")
    validation_results = gate.validate_runs(checked_runs, to_typed(deduplicated))
    reports = materialise(
        _build_report(
            validation_results, searches.compute_keyword_yield(attributed, valid_runs)
        )
    )
    pending.store(update, REPORTS, reports)

    batches = semi_join(
        deduplicated, reports.where(F.col("route") == gate.UPLOAD), ["run_id"]
    )
    pending.store(update, raw.HARVESTS, batches)
    raw.replace_runs_and_index(
        update, raw.KEYWORD_HARVESTS, raw.with_slug(batches), pending.runs
    )


def _build_report(validation_results: DataFrame, keyword_stats: DataFrame) -> DataFrame:
    keyword_counts = F.sort_array(F.collect_list(F.struct("keyword", "items_found")))
    totals = keyword_stats.groupBy("run_id").agg(
        F.count("*").alias("keywords_requested"),
        F.sum("items_found").alias("items_found"),
        F.count_if(F.col("items_kept") > 0).alias("keywords_kept"),
        F.map_from_entries(keyword_counts).alias("items_per_keyword"),
    )
    run_stats = validation_results.join(totals, "run_id", "left").fillna(0)
    return run_stats.selectExpr(
        *RUN,
        f"if(is_valid, route, '{INVALID_SETTINGS}') AS route",
        "if(is_valid, issues, problems) AS issues",
        "keywords_requested",
        "items_found",
        "items_per_keyword",
        "items_found - row_count AS duplicates_removed",
        f"if(route = '{gate.UPLOAD}', row_count, 0) AS items_stored",
        f"if(route = '{gate.UPLOAD}', keywords_kept, 0) AS keywords_stored",
    )
