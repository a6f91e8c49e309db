"""Publish each daily table as CSV under a date-stamped path, for consumers outside Spark."""

import hashlib
import re
import uuid
from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listingflow.functions import times
from listingflow.schemas import LISTING
from listingflow.sinks.daily import BY_RULE
from listingflow.storage.folder import Folder
from listingflow.storage.formats import read_files, write_files
from listingflow.storage.warehouse import Warehouse

# Paths, relative to the output directory, of a day's CSV part files and of replaced versions.
OBJECT_KEY_TEMPLATE = "daily/marketplace_{}.csv"
SUPERSEDED = "superseded"

_FILE_NAME_PATTERN = r"marketplace_(\d{8})\.csv"


def run(
    spark: SparkSession, warehouse_dir: str, output_dir: str, rule: str = "upsert"
) -> DataFrame:
    """Publish the daily partitions that changed since the last publish, and return all days.

    Partitions are staged in a single write and then moved into place one at a time, so a day is
    never partially published. Its previous version is moved to ``SUPERSEDED``. If the job is
    interrupted, rerun it.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    daily_tables = BY_RULE[rule]
    days = warehouse.partitions(daily_tables.table)
    markers = {
        day: _marker_file_name(warehouse.folders(daily_tables.table, [day]))
        for day in days
    }
    targets = {
        day: Folder(spark, f"{output_dir}/{OBJECT_KEY_TEMPLATE.format(day)}")
        for day in days
    }
    changed_days = [day for day in days if not targets[day].holds(markers[day])]
    if not changed_days:
        return read(spark, output_dir)

    day_col = times.format_day_stamp(F.col("snapshot_day")).alias("day")
    rows = (
        daily_tables.current(warehouse, changed_days)
        .select(*LISTING, day_col)
        .hint("rebalance", "day")
    )
    with Folder.temporary(spark, output_dir) as staging_dir:
        write_files(rows, staging_dir, "csv", ["day"])
        for day in changed_days:
            staged, target = Folder(spark, f"{staging_dir}/day={day}"), targets[day]
            staged.create_text(markers[day], "")
            if target.exists():
                target.move_to(f"{output_dir}/{SUPERSEDED}/{day}-{uuid.uuid4().hex}")
            staged.move_to(target.address())
    return read(spark, output_dir)


def read(
    spark: SparkSession, output_dir: str, days: Iterable[date] | None = None
) -> DataFrame:
    """The given published days, or all, with their types. The day is taken from the address."""
    matches = (
        re.fullmatch(_FILE_NAME_PATTERN, name)
        for name in Folder(spark, f"{output_dir}/daily").names()
    )
    day_stamps = {match[1] for match in matches if match}
    if days is not None:
        day_stamps &= {f"{day:%Y%m%d}" for day in days}
    folders = [
        f"{output_dir}/{OBJECT_KEY_TEMPLATE.format(day_stamp)}"
        for day_stamp in sorted(day_stamps)
    ]
    day_col = F.regexp_extract(F.input_file_name(), f"{_FILE_NAME_PATTERN}/[^/]+$", 1)
    return read_files(spark, folders, "csv", LISTING).select(
        F.format_string(OBJECT_KEY_TEMPLATE.format("%s"), day_col).alias("object_key"),
        times.parse_day_stamp(day_col).alias("snapshot_day"),
        *LISTING,
    )


def _marker_file_name(folders: list[str]) -> str:
    """Build an empty marker file's name by hashing the paths of a partition's immutable folders."""
    return f"_source-{hashlib.sha256(' '.join(folders).encode()).hexdigest()[:32]}"
