"""The raw layer: scraped rows stored as CSV, by run and by keyword.

One file per run would create too many small files, so runs share files, sorted by run, and every
row carries its run ID. CSV does not support efficient lookups, so a Parquet index maps each run to
its files and its row count in each. The index is built by reading back each new file.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listingflow.operators.keyed import (
    null_safe_join,
    drop_copies,
    semi_join,
    anti_join,
)
from listingflow.schemas import CARD_LISTING, LISTING, ROW_ID, RUN, RUN_ID, Columns
from listingflow.storage.formats import read_files
from listingflow.storage.scratch import materialise
from listingflow.storage.table import Table, by_day, by_name
from listingflow.storage.warehouse import Update, Warehouse, collect_file_paths

_SLUG = {"keyword_slug": "string"}
_BY_SLUG = by_name("keyword_slug")
_HARVEST_COLUMNS = RUN | {"item_no": "int"} | CARD_LISTING
_HARVEST_ORDER = ("run_id", "keyword", "item_no")

# Rows delivered by scrapers.
RUN_SNAPSHOTS = Table(
    "raw_runs", RUN | ROW_ID | LISTING, "csv", by_day("started_at"), (*ROW_ID,)
)
KEYWORD_SNAPSHOTS = Table(
    "raw_by_keyword",
    _SLUG | ROW_ID | LISTING,
    "csv",
    sort_by=(*ROW_ID,),
    subfolder=_BY_SLUG,
)
UNKNOWN_RUN_ROWS = Table("quarantine/unknown_run", ROW_ID | LISTING)
NO_KEYWORD_ROWS = Table("quarantine/no_keyword", ROW_ID | LISTING)

# Rows extracted from pages by a job.
HARVESTS = Table(
    "harvests", _HARVEST_COLUMNS, "csv", by_day("started_at"), _HARVEST_ORDER
)
KEYWORD_HARVESTS = Table(
    "harvests_by_keyword",
    _SLUG | _HARVEST_COLUMNS,
    "csv",
    sort_by=_HARVEST_ORDER,
    subfolder=_BY_SLUG,
)

EXPIRED_FILES = Table(
    "expired_files", {"address": "string", "size_bytes": "bigint"}, "csv"
)


def replace_runs_and_index(
    update: Update, table: Table, df: DataFrame, runs: DataFrame
) -> None:
    """Replace all of a table's rows for ``runs`` with ``df``, and index the new files."""
    warehouse = update.warehouse
    index = _get_index_table(table)
    index_entries = semi_join(warehouse.read(index), runs, ["run_id"])
    files = collect_file_paths(index_entries) if warehouse.partitions(index) else ()
    update.merge(table, df, ["run_id"], runs, files)
    row_locations = update.new_files(table).select(
        *_run_columns(table), table.file_of_row()
    )
    update.append(
        index,
        row_locations.groupBy(*row_locations.columns).agg(
            F.count("*").alias("row_count")
        ),
    )


def store_runs(update: Update, sightings: DataFrame, runs: DataFrame) -> None:
    """Archive each logged run, replacing its previous snapshot, and quarantine unknown runs."""
    raw_rows = sightings.select(*ROW_ID, *LISTING)
    unknown_runs = materialise(
        anti_join(raw_rows.select("run_id").distinct(), runs, ["run_id"])
    )
    update.merge(
        UNKNOWN_RUN_ROWS,
        semi_join(raw_rows, unknown_runs, ["run_id"]),
        ["run_id"],
        replacing=raw_rows,
    )
    matched_rows = null_safe_join(
        drop_copies(raw_rows, [*ROW_ID]), runs.select(*RUN), ["run_id"]
    )
    replace_runs_and_index(
        update, RUN_SNAPSHOTS, matched_rows, semi_join(runs, raw_rows, ["run_id"])
    )


def read_run(
    warehouse: Warehouse, run_id: int, table: Table = RUN_SNAPSHOTS
) -> DataFrame:
    """Read one run's rows from an indexed table, scanning only the files that contain them."""
    run_filter = F.col("run_id") == run_id
    files = collect_file_paths(
        warehouse.read(_get_index_table(table)).where(run_filter)
    )
    return warehouse.read_files(table, files).where(run_filter)


def read_index(
    warehouse: Warehouse, table: Table, days: list[str] | None = None
) -> DataFrame:
    """Return the ``row_count`` per run and active ``file``, optionally limited to ``days``."""
    return warehouse.read(_get_index_table(table)).where(
        warehouse.file_is_in_use(table, days)
    )


def read_run_ids(warehouse: Warehouse, table: Table, days: list[str]) -> DataFrame:
    """Return the run IDs in ``days``, with duplicates. Uses the index, if any, to avoid a scan."""
    if warehouse.partitions(_get_index_table(table)):
        return read_index(warehouse, table, days).select("run_id")
    return warehouse.read(table, days).select("run_id")


def with_slug(df: DataFrame) -> DataFrame:
    """Add ``keyword_slug``: the keyword with spaces replaced by underscores."""
    return df.withColumn("keyword_slug", F.translate("keyword", " ", "_"))


def store_by_keyword(update: Update, sightings: DataFrame) -> None:
    """Store rows by keyword slug, and quarantine rows with a null keyword.

    A redelivered run replaces its previous rows across all keywords.
    """
    update.merge(
        NO_KEYWORD_ROWS, sightings.where("keyword IS NULL"), ["run_id"], sightings
    )
    replace_runs_and_index(
        update,
        KEYWORD_SNAPSHOTS,
        with_slug(sightings.dropna(subset="keyword")),
        sightings,
    )


def read_keyword(
    warehouse: Warehouse, slug: str, table: Table = KEYWORD_SNAPSHOTS
) -> DataFrame:
    """Read the rows for one keyword slug, scanning only that slug's files."""
    slug_df = warehouse.spark.range(1).select(F.lit(slug).alias("keyword_slug"))
    subfolder = slug_df.select(_BY_SLUG()).first()[0]
    return warehouse.read_subfolder(table, subfolder).where(
        F.col("keyword_slug") == slug
    )


def list_expired_days(
    warehouse: Warehouse, table: Table, as_of: datetime, days: int
) -> list[str]:
    """List a table's day partitions that start more than ``days`` days before ``as_of``."""
    if days < 0:
        raise ValueError(
            f"The retention period must not be negative, but is {days} days."
        )
    return warehouse.days(
        table, last=(as_of - timedelta(days=days, microseconds=1)).date()
    )


def list_files(warehouse: Warehouse, table: Table, days: list[str]) -> DataFrame:
    """List the full path (``address``) and ``size_bytes`` of files in ``days``. No data is read."""
    folders = warehouse.folders(table, days)
    if not folders:
        return read_files(warehouse.spark, [], "csv", EXPIRED_FILES.columns)
    files = warehouse.spark.read.format("binaryFile").load(folders)
    return files.selectExpr("path AS address", "length AS size_bytes")


def _get_index_table(table: Table) -> Table:
    columns = _run_columns(table) | {"file": "string", "row_count": "bigint"}
    return Table(f"{table.name}_index", columns, sort_by=("run_id",))


def _run_columns(table: Table) -> Columns:
    return RUN if "started_at" in table.columns else RUN_ID
