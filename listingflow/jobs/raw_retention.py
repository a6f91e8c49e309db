"""Retention job: find the raw snapshots that are past their retention period."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listingflow.operators.inventory import RETENTION_DAYS, assign_retention_actions
from listingflow.sources.tables import read_table
from listingflow.storage.table import Table
from listingflow.storage.warehouse import Warehouse

EXPIRED_OBJECTS = Table(
    "expired_objects",
    {
        "bucket_name": "string",
        "object_key": "string",
        "file_date": "date",
        "size_bytes": "bigint",
    },
    "csv",
)
REPORTS = Table(
    "reports/retention",
    {"bucket_name": "string"}
    | dict.fromkeys(["expired_objects", "expired_bytes", "kept", "skipped"], "bigint"),
    "json",
)


def run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    as_of: datetime,
    retention_days: int = RETENTION_DAYS,
) -> DataFrame:
    """Write the expired object list and per-bucket reports; return each object's retention action.

    The job deletes nothing. Deletion is deliberately a separate step: pass the list to the object
    store's bulk delete operation.
    """
    if retention_days < 0:
        raise ValueError(
            f"retention_days must not be negative, but is {retention_days}."
        )
    objects = read_table(spark, input_dir, "store_objects")
    retention_actions = assign_retention_actions(objects, as_of, retention_days)
    report = retention_actions.groupBy("bucket_name").agg(
        F.expr("count_if(verdict = 'delete') AS expired_objects"),
        F.expr("sum(if(verdict = 'delete', size_bytes, 0)) AS expired_bytes"),
        F.expr("count_if(verdict = 'keep') AS kept"),
        F.expr("count_if(verdict = 'skip') AS skipped"),
    )
    with Warehouse(spark, output_dir).update() as update:
        update.replace(EXPIRED_OBJECTS, retention_actions.where("verdict = 'delete'"))
        update.replace(REPORTS, report)
    return retention_actions
