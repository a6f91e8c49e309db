"""Cleaning and verification reports as JSON, one object per batch."""

from datetime import datetime

from pyspark.sql import DataFrame

from listingflow.functions import times
from listingflow.schemas import RUN_ID, to_ddl
from listingflow.sinks.ledger import PendingRuns
from listingflow.storage.table import Table
from listingflow.storage.warehouse import Update

CLEANING_COUNTS = {
    "initial_rows": "bigint",
    "final_rows": "bigint",
    "rows_removed": "bigint",
    "missing_prices": "bigint",
    "price_outliers": "bigint",
    "unique_models": "bigint",
}
_CLEANING_REPORT = CLEANING_COUNTS | {
    "price_range": "struct<min:double,max:double,mean:double,median:double>"
}

VERIFICATION_METRICS = {
    "total_rows": "bigint",
    "price_count": "bigint",
    "mean_price": "double",
    "median_price": "double",
    "std_price": "double",
    "min_price": "double",
    "max_price": "double",
    "title_pct": "double",
    "price_pct": "double",
    "location_pct": "double",
    "outlier_pct": "double",
    "duplicate_urls": "bigint",
    "passed": "boolean",
}
_VERIFICATION_REPORT = VERIFICATION_METRICS | {
    "problems": "array<string>",
    "verified_at": "timestamp_ntz",
    "columns": "array<string>",
    "cleaning_report": f"struct<{to_ddl(_CLEANING_REPORT)}>",
    "model_counts": "map<string,bigint>",
}

QUALITY = Table("reports/quality", _CLEANING_REPORT, "json")
VERIFICATION = Table("reports/verification", _VERIFICATION_REPORT, "json")
RUN_QUALITY = Table("reports/run_quality", RUN_ID | _CLEANING_REPORT, "json")
RUN_VERIFICATION = Table(
    "reports/run_verification", RUN_ID | _VERIFICATION_REPORT, "json"
)


def replace_reports(update: Update, results: DataFrame, as_of: datetime) -> None:
    """Overwrite the verification and quality reports of a single-batch job."""
    update.replace(
        VERIFICATION, results.withColumn("verified_at", times.timestamp_literal(as_of))
    )
    update.replace(QUALITY, update.written(VERIFICATION).select("cleaning_report.*"))


def store_run_reports(
    update: Update, pending: PendingRuns, results: DataFrame, as_of: datetime
) -> None:
    """Write the verification and quality reports for each verified run."""
    pending.store(
        update,
        RUN_VERIFICATION,
        results.withColumn("verified_at", times.timestamp_literal(as_of)),
    )
    written_reports = update.written(RUN_VERIFICATION)
    pending.store(
        update, RUN_QUALITY, written_reports.select("run_id", "cleaning_report.*")
    )
