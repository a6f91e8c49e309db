"""Data quality gate that validates raw batches before they are stored."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listingflow.functions.text import matching_labels
from listingflow.operators.quality import duplicate_urls

# Possible routes for a batch after validation.
UPLOAD = "upload_to_storage"
SKIP = "skip_upload"
FAIL = "handle_failure"

# Requirements for a batch to pass validation.
MIN_ROWS = 3
REQUIRED_COLUMNS = ("title", "price", "url", "keyword")
MAX_MISSING_TITLE_SHARE = 0.5


def validate_files(lines: DataFrame) -> DataFrame:
    """Return the route, issues and counts per parsed CSV file. Duplicate URLs only warn."""
    is_valid = F.col("verdict") == "good"
    counts = lines.groupBy("object_key").agg(
        F.count_if(is_valid).alias("row_count"),
        F.count_if(is_valid & F.isnull("title")).alias("missing_titles"),
        duplicate_urls(among=is_valid),
    )
    headers = lines.where("verdict IS NULL").select("object_key", "is_empty", "header")
    files = counts.join(headers, "object_key").withColumns(
        {
            "missing_titles": F.expr(
                "if(array_contains(header, 'title'), missing_titles, 0)"
            ),
            "duplicate_urls": F.expr(
                "if(array_contains(header, 'url'), duplicate_urls, 0)"
            ),
        }
    )
    validated = _apply_quality_checks(
        files, columns=F.col("header"), is_empty=F.col("is_empty")
    )
    return validated.select(
        "object_key", "route", "issues", "row_count", "missing_titles", "duplicate_urls"
    )


def validate_runs(runs: DataFrame, listings: DataFrame) -> DataFrame:
    """Add the route, issues and counts of each run's typed listings, including for empty runs."""
    counts = listings.groupBy("run_id").agg(
        F.count("*").alias("row_count"),
        F.expr("count_if(title IS NULL) AS missing_titles"),
    )
    run_stats = runs.join(counts, "run_id", "left").fillna(
        0, ["row_count", "missing_titles"]
    )
    return _apply_quality_checks(
        run_stats, columns=F.lit(listings.columns), is_empty=F.lit(False)
    )


def _apply_quality_checks(
    batches: DataFrame, columns: Column, is_empty: Column
) -> DataFrame:
    missing_cols = F.array_except(F.lit(list(REQUIRED_COLUMNS)), columns)
    issues = matching_labels(
        {
            "no_data": F.expr("row_count = 0"),
            "too_few": F.expr(f"row_count > 0 AND row_count < {MIN_ROWS}"),
            "missing_columns": columns.isNull() | (F.size(missing_cols) > 0),
            "missing_titles": F.expr(
                f"missing_titles > row_count * {MAX_MISSING_TITLE_SHARE}"
            ),
        }
    )
    with_issues = batches.withColumn(
        "issues", F.when(is_empty, F.array()).otherwise(issues)
    )
    route = F.when(is_empty, SKIP).when(F.size("issues") > 0, FAIL).otherwise(UPLOAD)
    return with_issues.withColumn("route", route)
