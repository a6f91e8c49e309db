"""Parsers for JSON files containing nested documents or arrays of flat records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listingflow.functions.json_text import with_parsed_content
from listingflow.functions.times import parse_time

DOCUMENT_SCHEMA = (
    "struct<metadata:struct<created_at:string,source:string,version:string>,"
    "items:array<struct<id:bigint,value:string>>>"
)
RECORDS_SCHEMA = "array<struct<id:bigint,name:string,value:double>>"


def parse_documents(files: DataFrame) -> DataFrame:
    """Add ``content``: the body's schema fields if it is a single valid JSON object, else null."""
    return with_parsed_content(files, DOCUMENT_SCHEMA)


def parse_record_files(files: DataFrame) -> DataFrame:
    """Add ``content``: the body's records if it is a single valid JSON array, else null."""
    return with_parsed_content(files, RECORDS_SCHEMA)


def get_invalid_files(parsed: DataFrame) -> DataFrame:
    """Return the files whose parsed ``content`` is null, with the failure reason."""
    reason = "if(coalesce(body, '') = '', 'no_content', 'invalid_json') AS reason"
    return parsed.where("content IS NULL").selectExpr("object_key", reason, "body")


def document_items(documents: DataFrame) -> DataFrame:
    """Explode parsed documents into one row per item, including the document's metadata."""
    flattened = documents.select("object_key", "content.metadata.*", "content.items")
    with_timestamp = flattened.withColumn("created_at", parse_time(F.col("created_at")))
    return with_timestamp.select(
        "*", F.posexplode("items").alias("position", "item")
    ).selectExpr(
        "object_key",
        "position + 1 AS item_no",
        "item.id AS item_id",
        "item.value AS item_value",
        "created_at",
        "source",
        "version",
    )


def explode_records(record_files: DataFrame) -> DataFrame:
    """Explode parsed files into one row per record. Mistyped fields and empty strings are null."""
    records = record_files.select(
        "object_key", F.posexplode("content").alias("position", "record")
    )
    return records.selectExpr(
        "object_key",
        "position + 1 AS record_no",
        "record.id AS record_id",
        "nullif(record.name, '') AS record_name",
        "record.value AS record_value",
    )
