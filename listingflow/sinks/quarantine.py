"""Quarantine tables that store rejected input with the reason, so it can be fixed or refetched."""

from listingflow.schemas import FILE_ID, INPUT_TABLES, RECORD_ID
from listingflow.storage.table import Table

INVALID_RUNS = Table(
    "quarantine/invalid_runs",
    INPUT_TABLES["scrape_runs"] | {"problems": "array<string>"},
)
FAULTY_PAGES = Table(
    "quarantine/faulty_pages",
    {
        "page_kind": "string",
        "source_id": "bigint",
        "run_id": "bigint",
        "reason": "string",
        "recovered": "boolean",
        "html": "string",
    },
)
UNUSABLE_PAGES = Table(
    "quarantine/unusable_pages", INPUT_TABLES["search_pages"] | {"reason": "string"}
)
BAD_RECORDS = Table("quarantine/bad_records", RECORD_ID | {"record": "string"})
FAILED_FILES = Table(
    "quarantine/failed_files", FILE_ID | {"issues": "array<string>", "body": "string"}
)
INVALID_JSON = Table(
    "quarantine/invalid_json", FILE_ID | {"reason": "string", "body": "string"}
)
