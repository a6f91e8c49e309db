"""Data quality: profiling of raw data, and summary and verification reports for cleaned data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from listingflow.functions import times
from listingflow.functions.prices import percent
from listingflow.functions.text import matching_labels, missing_to_null
from listingflow.operators.keyed import null_safe_join, top_per_key
from listingflow.operators.quantiles import compute_quantiles
from listingflow.schemas import CLEAN_LISTING, LISTING

# The required columns of cleaned data and their accepted types.
REQUIRED_TYPES = {
    "url": StringType,
    "title_clean": DataType,
    "price_numeric": NumericType,
    "phone_model": DataType,
    "scraped_at": (TimestampType, TimestampNTZType),
}
DESCRIBED_COLUMNS = ("phone_model", "price_numeric", "is_price_outlier")
PRICE_RANGE = ("min", "max", "mean", "median")
UNKNOWN_FLOW = "unknown"
MAX_LOCATIONS_SHOWN = 5


class VerificationError(Exception):
    """Published data failed verification."""


def duplicate_urls(among: Column | None = None) -> Column:
    """Build an aggregate counting rows beyond the first per URL, treating nulls as one URL."""
    among = F.lit(True) if among is None else among
    distinct_urls = F.count_distinct(F.when(among, F.col("url")))
    null_url_indicator = F.least(F.count_if(among & F.isnull("url")), F.lit(1))
    return (F.count_if(among) - distinct_urls - null_url_indicator).alias(
        "duplicate_urls"
    )


def detail_coverage_aggregates() -> list[Column]:
    """Build aggregates counting all rows, rows with a condition and rows with a description."""
    return [
        F.count("*").alias("total_items"),
        F.count("condition").alias("with_condition"),
        F.count("description").alias("with_description"),
    ]


def price_aggregates() -> list[Column]:
    """Build aggregates for the min, max, mean and sample standard deviation of the price."""
    return [
        F.min("price_numeric").alias("min_price"),
        F.max("price_numeric").alias("max_price"),
        F.avg("price_numeric").alias("mean_price"),
        F.stddev_samp("price_numeric").alias("std_price"),
    ]


def profile_missing_values(raw: DataFrame, runs: DataFrame) -> DataFrame:
    """Count missing values per raw column and scraper, with totals under a null ``flow_name``.

    Rows are pre-aggregated, so only one row per run is joined with the run log.
    """
    non_null_counts = (
        F.count(missing_to_null(F.col(name).cast("string"))).alias(name)
        for name in LISTING
    )
    per_run = raw.groupBy("run_id").agg(
        F.count("*").alias("row_count"), *non_null_counts
    )
    with_flow = per_run.join(runs.select("run_id", "flow_name"), "run_id", "left")
    sums = (F.expr(f"sum({name}) AS {name}") for name in ["row_count", *LISTING])
    per_flow = (
        with_flow.fillna({"flow_name": UNKNOWN_FLOW}).rollup("flow_name").agg(*sums)
    )
    profile = per_flow.unpivot(
        ["flow_name", "row_count"], [*LISTING], "column_name", "present"
    )
    return profile.withColumns(
        {
            "missing": F.expr("row_count - present"),
            "completeness_pct": percent(F.col("present"), F.col("row_count")),
        }
    )


def summarise_runs(sightings: DataFrame) -> DataFrame:
    """Summarise each run's row count, duplicate URLs, detail coverage, keywords and locations."""
    total, *coverage = detail_coverage_aggregates()
    counts = sightings.groupBy("run_id").agg(total, duplicate_urls(), *coverage)
    keywords = collect_distinct_per_run(sightings, "keyword", "keywords")
    locations = sightings.select("run_id", "location").dropna().distinct()
    location_counts = locations.groupBy("run_id").agg(
        F.count("location").alias("distinct_locations")
    )
    ranked_locations = top_per_key(
        locations, ["run_id"], ["location"], MAX_LOCATIONS_SHOWN, "place"
    )
    first_locations = ranked_locations.groupBy("run_id").agg(
        _sorted_list("location").alias("first_locations")
    )
    summary = counts
    for metric_df in (keywords, location_counts, first_locations):
        summary = summary.join(metric_df, "run_id", "left")
    location_defaults = {"first_locations": F.coalesce("first_locations", F.array())}
    return summary.fillna({"distinct_locations": 0}).withColumns(location_defaults)


def collect_distinct_per_run(df: DataFrame, column: str, output_col: str) -> DataFrame:
    """Collect each run's non-null values into a sorted array, deduplicating before collecting."""
    distinct = df.select("run_id", column).distinct()
    return distinct.groupBy("run_id").agg(_sorted_list(column).alias(output_col))


def compute_schedule_health(sightings: DataFrame, runs: DataFrame) -> DataFrame:
    """Compute each schedule's total, empty and late run counts and its longest delivery delay."""
    deliveries = sightings.groupBy("run_id").agg(
        F.count_distinct("row_no").alias("row_count"),
        F.max("landed_at").alias("landed_at"),
    )
    delay = times.periods_between(F.col("started_at"), F.col("landed_at"), times.HOUR)
    schedules = runs.join(deliveries, "run_id", "left").groupBy("schedule_id")
    return schedules.agg(
        F.count("*").alias("runs"),
        F.expr("count_if(row_count IS NULL) AS empty_runs"),
        F.expr("count_if(date(landed_at) > date(started_at)) AS late_runs"),
        F.expr("sum(zeroifnull(row_count)) AS rows_delivered"),
        F.max(delay).alias("longest_delay_hours"),
        F.max("landed_at").alias("last_delivery"),
    )


def find_schema_errors(schema: StructType) -> dict[str, str]:
    """Map each required column that is missing or has the wrong type to its error code."""
    return {
        name: "wrong_type" if name in schema.names else "missing_column"
        for name, accepted_types in REQUIRED_TYPES.items()
        if name not in schema.names
        or not isinstance(schema[name].dataType, accepted_types)
    }


def count_rows(df: DataFrame, batch_keys: Sequence[str] = ()) -> DataFrame:
    """Count rows per batch as ``initial_rows``, the input expected by :func:`describe`."""
    return df.groupBy(*batch_keys).agg(F.count("*").alias("initial_rows"))


def describe(
    batches: DataFrame, listings: DataFrame, batch_keys: Sequence[str] = ()
) -> DataFrame:
    """Add statistics of the cleaned listings to each batch, including empty batches.

    ``batches`` provides ``initial_rows``, the count before cleaning. The ``cleaning_report``
    struct holds the main metrics. ``listings`` is read more than once.
    """
    model_count = F.count_distinct("phone_model").alias("unique_models")
    statistics = listings.groupBy(*batch_keys).agg(
        *_clean_count_aggregates(), *price_aggregates(), model_count
    )
    medians = compute_quantiles(listings, batch_keys, "price_numeric", median_price=0.5)
    return _with_cleaning_report(
        _join_batches(batches, batch_keys, statistics, medians)
    )


def verify(
    batches: DataFrame, listings: DataFrame, batch_keys: Sequence[str] = ()
) -> DataFrame:
    """Build the :func:`describe` report plus completeness, model counts and a ``passed`` flag.

    A batch passes if it is non-empty and has the required columns and types; ``problems`` lists
    any failures. A column that is missing or has the wrong type is treated as all null.
    """
    columns = listings.columns
    schema_errors = find_schema_errors(listings.schema)
    null_cols = {
        name: F.lit(None).cast(dtype)
        for name, dtype in CLEAN_LISTING.items()
        if name in schema_errors or name not in columns
    }
    listings = listings.withColumns(null_cols)
    statistics = listings.groupBy(*batch_keys).agg(
        *_clean_count_aggregates(),
        *price_aggregates(),
        *_completeness_aggregates(),
        duplicate_urls(),
    )
    medians = compute_quantiles(listings, batch_keys, "price_numeric", median_price=0.5)
    report = _join_batches(
        batches, batch_keys, statistics, medians, _count_models(listings, batch_keys)
    )

    is_empty = F.col("final_rows") == 0
    problems = {f"{error}:{name}": F.lit(True) for name, error in schema_errors.items()}
    return _with_cleaning_report(report).withColumns(
        {
            "total_rows": F.col("final_rows"),
            "duplicate_urls": F.zeroifnull("duplicate_urls"),
            "problems": matching_labels({"no_rows": is_empty} | problems),
            "passed": ~is_empty & (not schema_errors),
            "columns": F.lit(columns),
        }
    )


def require_passed(reports: DataFrame) -> None:
    """Raise :class:`VerificationError` if any verification report did not pass."""
    failed = reports.where("NOT passed").select("problems").first()
    if failed is not None:
        raise VerificationError(", ".join(failed.problems))


def _clean_count_aggregates() -> list[Column]:
    return [
        F.count("*").alias("final_rows"),
        F.count("price_numeric").alias("price_count"),
        F.count_if("is_price_outlier").alias("price_outliers"),
    ]


def _completeness_aggregates() -> list[Column]:
    counts = {
        "title_pct": F.count("title_clean"),
        "price_pct": F.count("price_numeric"),
        "location_pct": F.count("location_clean"),
        "outlier_pct": F.count_if("is_price_outlier"),
    }
    return [percent(count, F.count("*")).alias(name) for name, count in counts.items()]


def _count_models(listings: DataFrame, batch_keys: Sequence[str]) -> DataFrame:
    model_counts = (
        listings.dropna(subset="phone_model")
        .groupBy(*batch_keys, "phone_model")
        .count()
    )
    return model_counts.groupBy(*batch_keys).agg(
        F.count("*").alias("unique_models"),
        F.map_from_entries(_sorted_list(F.struct("phone_model", "count"))).alias(
            "model_counts"
        ),
    )


def _join_batches(
    batches: DataFrame, batch_keys: Sequence[str], *metric_dfs: DataFrame
) -> DataFrame:
    """Join per-batch metrics onto ``batches``.

    Every input has one row per batch, so a plain join can reuse the upstream shuffles.
    """
    for df in metric_dfs:
        batches = (
            batches.join(df, [*batch_keys], "left")
            if batch_keys
            else null_safe_join(batches, df, batch_keys)
        )
    return batches


def _with_cleaning_report(statistics: DataFrame) -> DataFrame:
    price_range = (F.col(f"{name}_price").alias(name) for name in PRICE_RANGE)
    report = F.struct(
        "initial_rows",
        "final_rows",
        (F.col("initial_rows") - F.col("final_rows")).alias("rows_removed"),
        (F.col("final_rows") - F.col("price_count")).alias("missing_prices"),
        "price_outliers",
        "unique_models",
        F.struct(*price_range).alias("price_range"),
    )
    count_cols = ["final_rows", "price_count", "price_outliers", "unique_models"]
    return statistics.fillna(0, count_cols).withColumn("cleaning_report", report)


def _sorted_list(value: str | Column) -> Column:
    return F.sort_array(F.collect_list(value))
