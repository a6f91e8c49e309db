"""Convert a folder of individual files into the input tables that the other jobs read."""

from pyspark.sql import SparkSession

from listingflow.sources import files
from listingflow.storage.formats import write_files


def pack_files(
    spark: SparkSession, folder: str, table_dir: str, pattern: str = "*"
) -> None:
    """Pack CSV or JSON files into a new Parquet table, such as ``json_exports.parquet``."""
    write_files(files.read_folder(spark, folder, pattern), table_dir, "parquet")


def list_objects(spark: SparkSession, folder: str, table_dir: str) -> None:
    """List a bucket or folder into a new table, such as ``store_objects.parquet``."""
    bucket_name = folder.rstrip("/").rpartition("/")[2]
    write_files(files.list_objects(spark, folder, bucket_name), table_dir, "parquet")
