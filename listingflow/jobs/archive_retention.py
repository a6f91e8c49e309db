"""Apply the retention policy to the raw layer written by this package's jobs."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listingflow.functions import times
from listingflow.operators.inventory import RETENTION_DAYS
from listingflow.operators.keyed import anti_join
from listingflow.sinks import raw
from listingflow.storage.table import Table
from listingflow.storage.warehouse import Warehouse

REPORT = Table(
    "reports/archive_retention",
    {"as_of": "timestamp_ntz", "expired_runs": "bigint", "retired_runs": "bigint"},
    "json",
)


def run(
    spark: SparkSession,
    archive_dir: str,
    output_dir: str,
    as_of: datetime,
    retention_days: int = RETENTION_DAYS,
    retire: bool = False,
) -> DataFrame:
    """List the files of expired runs, optionally soft-delete those runs, and report run counts.

    Retired (soft-deleted) runs are hidden from readers, so their files can be bulk-deleted from
    storage. Files are recorded beforehand and stay listed, so an interrupted job orphans no files.
    """
    archive = Warehouse(spark, archive_dir)
    output = Warehouse(spark, output_dir)
    tables = (raw.RUN_SNAPSHOTS, raw.HARVESTS)
    expired = [
        (table, raw.list_expired_days(archive, table, as_of, retention_days))
        for table in tables
    ]
    expired_files = reduce(
        DataFrame.union, (raw.list_files(archive, *entry) for entry in expired)
    )
    run_ids = reduce(
        DataFrame.union, (raw.read_run_ids(archive, *entry) for entry in expired)
    )
    expired_run_count = run_ids.distinct().count()
    with output.update() as update:
        recorded_files = output.read(raw.EXPIRED_FILES)
        update.append(
            raw.EXPIRED_FILES, anti_join(expired_files, recorded_files, ["address"])
        )

    with archive.update() as update:
        for table, days in expired:
            if retire and days:
                update.retire(table, days)

    metrics = (
        times.timestamp_literal(as_of),
        F.lit(expired_run_count),
        F.lit(expired_run_count if retire else 0),
    )
    with output.update() as update:
        update.replace(REPORT, spark.range(1).select(*metrics).toDF(*REPORT.columns))
    return output.read(REPORT)
