"""Queries that read, validate and archive CSV and JSON files."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listingflow.functions import times
from listingflow.jobs import archive, archive_retention, convert_records
from listingflow.plans import AS_OF
from listingflow.plans.cleaning import SIGHTINGS_SQL
from listingflow.schemas import FILE_ID
from listingflow.sinks import raw_files
from listingflow.sinks.quarantine import BAD_RECORDS, INVALID_JSON
from listingflow.sinks.raw import RUN_SNAPSHOTS, read_index
from listingflow.sources import json_files, raw_csv
from listingflow.sources.tables import read_table
from listingflow.storage.scratch import materialise, new_scratch_path
from listingflow.storage.table import Table
from listingflow.storage.warehouse import Warehouse

DOCUMENT_ITEMS = Table(
    "document_items",
    FILE_ID
    | {"item_no": "int", "item_id": "bigint", "item_value": "string"}
    | {"created_at": "timestamp_ntz", "source": "string", "version": "string"},
)


def read_raw_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read raw CSV snapshots of all layouts into one typed table, quarantining bad records."""
    files = read_table(spark, data_dir, "raw_files").select("object_key", "body")
    records = materialise(raw_csv.parse_files(files))
    with Warehouse.at(spark, output_dir).update() as update:
        update.replace(BAD_RECORDS, raw_csv.bad_records(records))
        if output_dir:
            update.replace(raw_files.RECORDS, raw_csv.get_valid_records(records))
    return raw_csv.get_valid_records(records)


def gate_raw_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate raw files, store the records that pass and return each file's status and reason."""
    warehouse = Warehouse.at(spark, output_dir)
    with warehouse.update() as update:
        raw_files.ingest_files(update, read_table(spark, data_dir, "raw_files"))
    return warehouse.read(raw_files.VALIDATION_RESULTS)


def read_document_items(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten nested JSON documents to one row per item, quarantining invalid documents."""
    documents = json_files.parse_documents(
        read_table(spark, data_dir, "json_documents")
    )
    warehouse = Warehouse.at(spark, output_dir)
    with warehouse.update() as update:
        update.replace(INVALID_JSON, json_files.get_invalid_files(documents))
        update.replace(DOCUMENT_ITEMS, json_files.document_items(documents))
    return warehouse.read(DOCUMENT_ITEMS)


def convert_record_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the JSON record files as CSV, JSON and Parquet, then read all three back."""
    return convert_records.run(spark, data_dir, Warehouse.scratch(spark).folder)


def write_run_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive each run as CSV, read it back and return its row and character counts."""
    archived = archive.by_run(spark, data_dir, new_scratch_path(spark, "archive"))
    run_stamp = times.format_second_stamp(F.col("started_at")).alias("run_stamp")
    return archived.groupBy("run_id", run_stamp).agg(
        F.count("*").alias("row_count"),
        F.expr("sum(zeroifnull(length(title))) AS title_chars"),
        F.expr("sum(zeroifnull(length(description))) AS description_chars"),
    )


WRITE_RUN_SNAPSHOTS_SQL = f"""
SELECT run_id, strftime(started_at, '%Y%m%d_%H%M%S') AS run_stamp, count(*) AS row_count,
       coalesce(sum(length(title)), 0)::BIGINT AS title_chars,
       coalesce(sum(length(description)), 0)::BIGINT AS description_chars
FROM (SELECT DISTINCT * FROM ({SIGHTINGS_SQL})) JOIN scrape_runs USING (run_id)
GROUP BY run_id, started_at
"""


def archive_retention_job(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Archive all runs, apply the retention policy and count each run's rows before and after.

    ``rows_before`` comes from the index, which is built by reading the archive back.
    ``rows_after`` comes from a new scan.
    """
    warehouse = Warehouse.scratch(spark)
    archive.by_run(spark, data_dir, warehouse.folder)
    index_df = read_index(warehouse, RUN_SNAPSHOTS)
    archive_retention.run(spark, warehouse.folder, warehouse.folder, as_of, retire=True)
    before = index_df.groupBy("run_id", "started_at").agg(
        F.sum("row_count").alias("rows_before")
    )
    after = (
        warehouse.read(RUN_SNAPSHOTS)
        .groupBy("run_id")
        .agg(F.count("*").alias("rows_after"))
    )
    return before.join(after, "run_id", "left").selectExpr(
        "run_id",
        "date(started_at) AS snapshot_day",
        "if(rows_after IS NULL, 'retired', 'kept') AS verdict",
        "rows_before",
        "zeroifnull(rows_after) AS rows_after",
    )


ARCHIVE_RETENTION_JOB_SQL = f"""
SELECT run_id, started_at::DATE AS snapshot_day,
       if(snapshot_day < TIMESTAMP '{AS_OF}' - INTERVAL 30 DAYS, 'retired', 'kept') AS verdict,
       count(DISTINCT row_no) AS rows_before, if(verdict = 'kept', rows_before, 0) AS rows_after
FROM raw_listings JOIN scrape_runs USING (run_id) GROUP BY run_id, started_at
"""


def write_by_keyword(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one raw CSV dataset per keyword, read it back and count its rows and distinct URLs."""
    archived = archive.by_keyword(spark, data_dir, new_scratch_path(spark, "archive"))
    grouped = archived.groupBy("keyword", "keyword_slug")
    return grouped.agg(
        F.count("*").alias("row_count"), F.count_distinct("url").alias("distinct_urls")
    )


WRITE_BY_KEYWORD_SQL = f"""
SELECT keyword, replace(keyword, ' ', '_') AS keyword_slug, count(*) AS row_count,
       count(DISTINCT url) AS distinct_urls
FROM ({SIGHTINGS_SQL}) WHERE keyword IS NOT NULL GROUP BY keyword
"""
