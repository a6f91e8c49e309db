"""CSV, JSON and Parquet readers and writers configured for lossless round trips."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listingflow.schemas import Columns, to_ddl

_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
_CSV_OPTIONS = _TIMESTAMP_OPTIONS | {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# CSV encodes null as an empty field and an empty string as "". The reader only distinguishes them
# if nullValue is set to something else, so use a sentinel made of Unicode noncharacters.
_NULL_SENTINEL = "\ufdd0\ufdd1null\ufdd1\ufdd0"

_WRITE_OPTIONS = {
    "csv": _CSV_OPTIONS,
    "json": _TIMESTAMP_OPTIONS | {"ignoreNullFields": "false"},
    "parquet": {"compression": "snappy"},
}
_READ_OPTIONS = {
    "csv": _CSV_OPTIONS
    | {"multiLine": "true", "nullValue": _NULL_SENTINEL, "mode": "FAILFAST"},
    "json": _TIMESTAMP_OPTIONS | {"mode": "FAILFAST"},
    "parquet": {},
}
FILE_FORMATS = tuple(_WRITE_OPTIONS)

# JSON Lines format for rows with an ``object_key`` and a valid JSON ``body``. The body is embedded
# unparsed under "content", which preserves numeric precision and duplicate keys.
JSON_DOCUMENTS = "json-documents"
TABLE_FORMATS = (*FILE_FORMATS, JSON_DOCUMENTS)
_CONTENT = ',"content":'


def check_format(file_format: str, supported: Sequence[str] = FILE_FORMATS) -> None:
    """Raise ``ValueError`` if the file format is not supported."""
    if file_format not in supported:
        raise ValueError(
            f"Unknown file format {file_format!r}; choose one of {supported}."
        )


def write_files(
    df: DataFrame, folder: str, file_format: str, partition_by: Sequence[str] = ()
) -> None:
    """Write ``df`` to ``folder``, which must not already exist."""
    if file_format == JSON_DOCUMENTS:
        json_prefix = F.rtrim(F.to_json(F.struct("object_key")), F.lit("}"))
        # Line breaks in valid JSON are always whitespace, so they are safe to replace.
        line = F.concat(
            json_prefix, F.lit(_CONTENT), F.translate("body", "\r\n", "  "), F.lit("}")
        )
        df.select(line, *partition_by).write.partitionBy(*partition_by).text(folder)
        return
    check_format(file_format)
    writer = df.write.format(file_format).options(**_WRITE_OPTIONS[file_format])
    writer.partitionBy(*partition_by).save(folder)


def read_files(
    spark: SparkSession,
    folders: Sequence[str],
    file_format: str,
    columns: Columns,
    nested: bool = False,
) -> DataFrame:
    """Read folders written by :func:`write_files`. Return an empty DataFrame if none are given.

    If ``nested`` is set, subfolders are read recursively with partition discovery disabled.
    """
    check_format(file_format, TABLE_FORMATS)
    if not folders:
        null_exprs = (
            f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in columns.items()
        )
        return spark.range(0).selectExpr(*null_exprs).limit(0)
    reader = spark.read.option("recursiveFileLookup", nested)
    if file_format == JSON_DOCUMENTS:
        split_df = reader.text(list(folders)).select(
            F.split("value", _CONTENT, 2).alias("halves")
        )
        return split_df.selectExpr(
            "get_json_object(halves[0] || '}', '$.object_key') AS object_key",
            "left(halves[1], length(halves[1]) - 1) AS body",
        )
    reader = reader.format(file_format).options(**_READ_OPTIONS[file_format])
    return reader.schema(to_ddl(columns)).load(list(folders))
