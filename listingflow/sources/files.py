"""Readers that load a folder of files as a DataFrame with one row per file.

All file parsers take rows of ``object_key``, ``landed_at`` and ``body``, which these readers build
from individual files. Millions of small files are better packed into a Parquet table with the same
schema, which avoids listing them and is read in large splits.

Spark's built-in file sources skip empty files and names starting with ``_`` or ``.``, so tasks list
and read folders through PyArrow file systems instead: local disk, HDFS, S3, GCS or Azure.
"""

import os
import re
from collections.abc import Iterator
from fnmatch import fnmatchcase
from functools import partial, reduce
from itertools import batched

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listingflow.schemas import INPUT_TABLES, to_ddl
from listingflow.session import register_pickle_by_value
from listingflow.sources.tables import stream_options, stream_table
from listingflow.storage.folder import Folder
from listingflow.storage.scratch import materialise

register_pickle_by_value(__name__)

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_ENTRY_SCHEMA = (
    "object_key string, is_folder boolean, size_bytes bigint, modified_at timestamp"
)
# A task emits a record batch once its buffered file contents reach this size.
_BATCH_BYTES = 32 << 20
# Maximum number of directory entries per record batch.
_BATCH_ENTRIES = 10_000


def read_folder(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """Recursively read all files under ``folder`` whose names match a glob pattern."""
    files = _list_files(spark, folder, pattern).select("object_key", "modified_at")
    repartitioned = files.repartition(
        4 * spark.sparkContext.defaultParallelism, "object_key"
    )
    schema = "object_key string, modified_at timestamp_ntz, body string"
    with_bodies = repartitioned.mapInArrow(
        partial(_read_bodies, folder=_resolve_folder_uri(folder)), schema
    )
    return with_bodies.withColumnRenamed("modified_at", "landed_at")


def read_raw_folder(
    spark: SparkSession, folder: str, packed: bool = False
) -> DataFrame:
    """Read the raw CSV snapshots in a folder, as individual files or packed in Parquet."""
    if packed:
        return spark.read.schema(to_ddl(INPUT_TABLES["raw_files"])).parquet(folder)
    return read_folder(spark, folder, "*.csv")


def stream_raw_folder(
    spark: SparkSession, folder: str, packed: bool = False
) -> DataFrame:
    """Stream the raw CSV snapshots that land in a folder, as individual files or packed in Parquet.

    Empty files produce no rows, and a leading ``_`` or ``.`` marks a file that is still being
    written. Pack the files to run these through the quality gate as well.
    """
    if packed:
        return stream_table(spark, folder, "raw_files")
    options = {
        "recursiveFileLookup": "true",
        "pathGlobFilter": "*.csv",
        **stream_options(spark),
    }
    reader = spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    files = reader.options(**options).load(folder)
    root_pattern = re.escape(Folder(spark, folder).address())
    return files.select(
        F.regexp_replace("path", f"^{root_pattern}/?", "").alias("object_key"),
        F.col("modificationTime").cast("timestamp_ntz").alias("landed_at"),
        F.make_valid_utf8(F.col("content").cast("string")).alias("body"),
    )


def list_objects(spark: SparkSession, folder: str, bucket_name: str) -> DataFrame:
    """List all files under ``folder`` as a ``store_objects`` table. No content is read."""
    return _list_files(spark, folder, "*").select(
        F.lit(bucket_name).alias("bucket_name"), "*"
    )


def _resolve_folder_uri(folder: str) -> str:
    """Return a URI or absolute path any task can open, mapping s3a and s3n to s3 for PyArrow."""
    return (
        re.sub(r"^s3[an]:", "s3:", folder)
        if ":/" in folder
        else os.path.abspath(folder)
    )


def _list_files(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """List files breadth-first, distributing each level's folders across tasks."""
    list_level = partial(
        _list_entries, folder=_resolve_folder_uri(folder), pattern=pattern
    )
    folders = spark.range(1).selectExpr("'' AS object_key")
    files_by_level = []
    while not folders.isEmpty():
        repartitioned = folders.repartition(
            spark.sparkContext.defaultParallelism, "object_key"
        )
        entries = materialise(repartitioned.mapInArrow(list_level, _ENTRY_SCHEMA))
        files_by_level.append(entries.where("NOT is_folder"))
        folders = entries.where("is_folder").selectExpr(
            "object_key || '/' AS object_key"
        )
    files = reduce(DataFrame.union, files_by_level)
    return files.select(
        "object_key", "size_bytes", F.col("modified_at").cast("timestamp_ntz")
    )


def _list_entries(
    batches: Iterator[pa.RecordBatch], folder: str, pattern: str
) -> Iterator[pa.RecordBatch]:
    filesystem, root = fs.FileSystem.from_uri(folder)
    types = [pa.string(), pa.bool_(), pa.int64(), pa.timestamp("us", "UTC")]
    for prefix in (key for batch in batches for key in batch["object_key"].to_pylist()):
        entries = (
            (prefix + name, is_folder, size, modified_at)
            for name, is_folder, size, modified_at in _scan(
                filesystem, f"{root}/{prefix}"
            )
            if is_folder or fnmatchcase(name, pattern)
        )
        for chunk in batched(entries, _BATCH_ENTRIES):
            columns = list(map(pa.array, zip(*chunk), types))
            yield pa.record_batch(
                columns, ["object_key", "is_folder", "size_bytes", "modified_at"]
            )


def _scan(filesystem: fs.FileSystem, path: str) -> Iterator[tuple]:
    """Yield files and subfolders. Local listings are lazy; PyArrow loads other listings in full."""
    if not isinstance(filesystem, fs.LocalFileSystem):
        for entry in filesystem.get_file_info(fs.FileSelector(path)):
            if entry.is_file or entry.type == fs.FileType.Directory:
                yield entry.base_name, not entry.is_file, entry.size, entry.mtime
        return
    with os.scandir(path) as entries:
        for entry in entries:
            try:
                stat_result = entry.stat()
            except FileNotFoundError:
                # A dangling symlink, or a file that was renamed after it was listed.
                continue
            if entry.is_file() or entry.is_dir():
                yield entry.name, entry.is_dir(), stat_result.st_size, stat_result.st_mtime_ns // 1000


def _read_bodies(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    filesystem, root = fs.FileSystem.from_uri(folder)
    for batch in batches:
        bodies, buffered_size = [], 0
        for files_read, key in enumerate(batch["object_key"].to_pylist(), start=1):
            with filesystem.open_input_stream(
                f"{root}/{key}", compression=None
            ) as file:
                bodies.append(file.read().decode(errors="replace"))
            buffered_size += len(bodies[-1])
            if buffered_size >= _BATCH_BYTES or files_read == len(batch):
                yield batch[files_read - len(bodies) : files_read].append_column(
                    "body", pa.array(bodies)
                )
                bodies, buffered_size = [], 0
