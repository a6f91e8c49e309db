"""Convert JSON record files to CSV, JSON lines and Parquet."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from listingflow.schemas import RECORD_ID
from listingflow.sinks.quarantine import INVALID_JSON
from listingflow.sources import json_files
from listingflow.sources.tables import read_table
from listingflow.storage.formats import FILE_FORMATS
from listingflow.storage.scratch import materialise
from listingflow.storage.table import Table
from listingflow.storage.warehouse import Warehouse

_RECORD_COLUMNS = RECORD_ID | {
    "record_id": "bigint",
    "record_name": "string",
    "record_value": "double",
}


def run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    formats: Sequence[str] = FILE_FORMATS,
) -> DataFrame:
    """Write all records in each format and return the stored rows, tagged with ``file_format``.

    An unknown format raises ``ValueError`` before anything is read.
    """
    tables = [
        Table(f"records_{file_format}", _RECORD_COLUMNS, file_format)
        for file_format in formats
    ]
    warehouse = Warehouse(spark, output_dir)
    files = json_files.parse_record_files(read_table(spark, input_dir, "json_exports"))
    with warehouse.update() as update:
        update.replace(INVALID_JSON, json_files.get_invalid_files(files))
        records = materialise(json_files.explode_records(files))
        for table in tables:
            update.replace(table, records)
    return warehouse.read_copies(tables)
