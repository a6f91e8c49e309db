"""Quality gate output for raw CSV files: their records and each file's validation result."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listingflow.operators import gate
from listingflow.operators.keyed import semi_join
from listingflow.schemas import FILE_ID, LISTING, RECORD_ID
from listingflow.sinks.quarantine import BAD_RECORDS, FAILED_FILES
from listingflow.sources import raw_csv
from listingflow.storage.scratch import materialise
from listingflow.storage.table import Table
from listingflow.storage.warehouse import Update

RECORDS = Table("raw_records", RECORD_ID | LISTING)
VALIDATION_RESULTS = Table(
    "reports/gate",
    FILE_ID
    | {
        "route": "string",
        "issues": "array<string>",
        "row_count": "bigint",
        "missing_titles": "bigint",
        "duplicate_urls": "bigint",
    },
    "json",
)


def ingest_files(update: Update, files: DataFrame) -> None:
    """Append records from files that pass validation; quarantine failed files and bad records."""
    lines = materialise(raw_csv.parse_files(files.select("object_key", "body")))
    validation_results = materialise(gate.validate_files(lines))
    passed = validation_results.where(F.col("route") == gate.UPLOAD)
    failed = validation_results.where(F.col("route") == gate.FAIL)
    update.append(
        RECORDS, semi_join(raw_csv.get_valid_records(lines), passed, ["object_key"])
    )
    update.append(FAILED_FILES, files.join(failed, "object_key"))
    update.append(BAD_RECORDS, raw_csv.bad_records(lines))
    update.append(VALIDATION_RESULTS, validation_results)
