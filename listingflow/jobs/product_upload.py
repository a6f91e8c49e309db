"""Upload job: write product snapshots as CSV and nested documents as JSON to two storage areas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listingflow.schemas import FILE_ID, PRODUCT
from listingflow.sinks.quarantine import INVALID_JSON
from listingflow.sources import json_files
from listingflow.sources.tables import read_table
from listingflow.storage.formats import JSON_DOCUMENTS
from listingflow.storage.table import Table, by_name
from listingflow.storage.warehouse import Warehouse

RAW_AREA = "raw-data"
PROCESSED_AREA = "processed-data"

SNAPSHOTS = Table(RAW_AREA, PRODUCT, "csv", by_name("file_key"))
DOCUMENTS = Table(PROCESSED_AREA, FILE_ID | {"body": "string"}, JSON_DOCUMENTS)


def run(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Upsert every snapshot and valid document by key, and list the files in both areas."""
    warehouse = Warehouse(spark, output_dir)
    files = read_table(spark, input_dir, "json_documents")
    documents = json_files.parse_documents(files)
    with warehouse.update() as update:
        update.merge(
            SNAPSHOTS, read_table(spark, input_dir, "product_rows"), ["file_key"]
        )
        update.merge(DOCUMENTS, documents.where("content IS NOT NULL"), ["object_key"])
        update.merge(
            INVALID_JSON, json_files.get_invalid_files(documents), ["object_key"], files
        )
    return list_stored_files(warehouse)


def list_stored_files(warehouse: Warehouse) -> DataFrame:
    """List every stored snapshot and document with its row or item count."""
    snapshot_counts = warehouse.read(SNAPSHOTS).groupBy("file_key").count()
    item_count = F.array_size("content.items")
    document_counts = json_files.parse_documents(warehouse.read(DOCUMENTS)).select(
        F.lit(PROCESSED_AREA).alias("area"),
        "object_key",
        F.zeroifnull(item_count).alias("records"),
    )
    return document_counts.union(
        snapshot_counts.select(F.lit(RAW_AREA), "file_key", "count")
    )
