"""A parser that turns raw CSV snapshots with any column layout into one typed DataFrame."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listingflow.functions.csv_text import split_fields, split_records
from listingflow.functions.text import extract
from listingflow.operators.ingest import repartition_for_parsing, to_typed
from listingflow.schemas import LISTING

# Exports write the radius as 20, or as 20.0 if the column has contained a missing value.
_RADIUS_PATTERN = r"\A([0-9]{1,9})(?:\.0)?\z"


def parse_files(files: DataFrame) -> DataFrame:
    """Parse each file into one row per line, matching the listing columns by header name.

    ``record_no`` is 0 for the header row, whose column names are in ``header``, and null for the
    single row emitted for a file with no lines. ``verdict`` is ``good`` if a record's field count
    matches the header, ``bad`` if it does not (its raw text is in ``record``), and null for all
    other rows. All columns of ``files`` except ``body`` are passed through.
    """
    passthrough_columns = [name for name in files.columns if name != "body"]
    with_lines = repartition_for_parsing(files).select(
        *passthrough_columns,
        F.expr("coalesce(body, '') = '' AS is_empty"),
        split_records(F.col("body")).alias("lines"),
    )
    layout_columns = {
        f"{name}_at": F.array_position("names", name).cast("int") - 1
        for name in LISTING
    }
    layout_columns["width"] = F.size("names")
    with_layout = with_lines.withColumn(
        "names", split_fields(F.get("lines", 0))
    ).withColumns(layout_columns)
    records = with_layout.select(
        "*", F.posexplode_outer("lines").alias("record_no", "record")
    )

    record_no = F.col("record_no")
    field_count_matches = F.size("fields") == F.col("width")
    parsed = records.withColumn("fields", split_fields(F.col("record"))).select(
        *passthrough_columns,
        "is_empty",
        F.when(record_no == 0, F.col("fields")).alias("header"),
        "record_no",
        F.when(
            record_no > 0, F.when(field_count_matches, "good").otherwise("bad")
        ).alias("verdict"),
        F.when(~field_count_matches, F.col("record")).alias("record"),
        *(F.get("fields", f"{name}_at").alias(name) for name in LISTING),
    )
    radius = extract(F.col("radius_km"), _RADIUS_PATTERN, 1).cast("int")
    return to_typed(parsed.withColumn("radius_km", radius))


def get_valid_records(lines: DataFrame) -> DataFrame:
    """Return the valid listing records from the output of :func:`parse_files`."""
    return lines.where("verdict = 'good'").drop(
        "is_empty", "header", "verdict", "record"
    )


def bad_records(lines: DataFrame) -> DataFrame:
    """Return the records from :func:`parse_files` whose field count differs from the header's."""
    return lines.where("verdict = 'bad'").select("object_key", "record_no", "record")
