"""Transform typed sightings into the sixteen-column clean listing table.

Step order affects the result: drop incomplete rows, deduplicate by URL, flag outliers among the
remaining rows, then drop rows with invalid listing URLs or overlong titles.

``batch`` names the columns that partition the rows into independently cleaned batches, such as runs
or files. If it is omitted, all rows form one batch.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from listingflow.functions import prices, text, times
from listingflow.functions.phones import phone_model
from listingflow.functions.urls import DEFAULT_SITE, Site, is_listing_url
from listingflow.operators.keyed import (
    null_safe_join,
    first_per_key,
    first_per_key_in_group,
)
from listingflow.operators.quantiles import compute_quantiles
from listingflow.operators.skew import split_oversized
from listingflow.schemas import CARD_LISTING
from listingflow.storage.scratch import materialise

ROW_ORDER = ("run_id", "row_no")
NO_LOCATION = "Unknown"
# Titles with at least this many characters are treated as scraping errors.
MAX_TITLE_LENGTH = 200
# Prices outside these quantiles of their batch are flagged.
OUTLIER_QUANTILES = {"low_bound": 0.01, "high_bound": 0.99}


def with_numeric_price(rows: DataFrame) -> DataFrame:
    """Add ``price_numeric``."""
    return rows.withColumn("price_numeric", prices.amount(F.col("price")))


def with_price_labels(rows: DataFrame) -> DataFrame:
    """Derive ``price_category`` from ``price_numeric`` and fill null ``price`` with a placeholder."""
    filled_df = rows.fillna({"price": prices.NO_PRICE})
    return filled_df.withColumn(
        "price_category", prices.category(F.col("price_numeric"))
    )


def with_models(rows: DataFrame) -> DataFrame:
    """Add ``title_clean`` and ``phone_model``."""
    normalised_df = rows.withColumn("title_clean", text.collapse_spaces(F.col("title")))
    return normalised_df.withColumn("phone_model", phone_model(F.col("title_clean")))


def with_places(rows: DataFrame) -> DataFrame:
    """Fill null ``location`` with a placeholder and add ``location_clean``."""
    filled_df = rows.fillna({"location": NO_LOCATION})
    return filled_df.withColumn(
        "location_clean", text.title_case(text.strip(F.col("location")))
    )


def deduplicate_listings(
    rows: DataFrame, order: Sequence[str] = ROW_ORDER, batch: Sequence[str] = ()
) -> DataFrame:
    """Drop rows with a null title or URL, then keep the first row per URL in each batch."""
    return first_per_key(rows.where(_has_required_fields()), [*batch, "url"], order)


def deduplicate_and_flag_outliers(
    rows: DataFrame, order: Sequence[str] = ROW_ORDER, batch: Sequence[str] = ()
) -> DataFrame:
    """Apply :func:`deduplicate_listings` and add ``price_numeric`` and ``is_price_outlier``.

    A normal-sized batch is shuffled once to a single task that runs both steps. Oversized batches,
    and a whole table treated as one batch, stay distributed and are joined to their outlier bounds.
    """
    if not batch:
        return _flag_outliers_by_join(deduplicate_listings(rows, order), batch)
    normal_df, oversized_df = split_oversized(rows, batch)
    deduped_df = first_per_key_in_group(
        normal_df.where(_has_required_fields()), batch, ["url"], order
    )
    flagged_df = _flag_outliers_by_window(deduped_df, batch)
    if oversized_df is None:
        return flagged_df
    return flagged_df.unionByName(
        _flag_outliers_by_join(deduplicate_listings(oversized_df, order, batch), batch)
    )


def standardise(listings: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Derive the remaining columns and drop invalid listings. Requires ``price_numeric``."""
    enriched_df = (
        listings.transform(with_price_labels)
        .transform(with_models)
        .transform(with_places)
    )
    return enriched_df.where(_rejection_reason(site).isNull())


def clean(
    rows: DataFrame,
    as_of: datetime,
    order: Sequence[str] = ROW_ORDER,
    batch: Sequence[str] = (),
    passthrough_cols: Sequence[str] = (),
    site: Site = DEFAULT_SITE,
) -> DataFrame:
    """Run all cleaning steps and return the clean columns plus those named in the arguments.

    Other columns are dropped first, because Spark cannot prune through an intermediate table.
    """
    pruned_df = rows.select(
        *dict.fromkeys([*batch, *order, *passthrough_cols, *CARD_LISTING])
    )
    listings = standardise(deduplicate_and_flag_outliers(pruned_df, order, batch), site)
    age_days = times.periods_between(
        F.col("scraped_at"), times.timestamp_literal(as_of), times.DAY
    )
    return listings.withColumn("days_since_scraped", age_days.cast("int"))


def get_rejected_rows(
    rows: DataFrame, order: Sequence[str] = ROW_ORDER, batch: Sequence[str] = ()
) -> DataFrame:
    """Return every row that :func:`clean` removes, including each duplicate, with its ``reason``.

    Each row gets a unique ID to use as the join key. With ``exceptAll``, a single task would emit
    all duplicates of a row.
    """
    indexed_df = materialise(
        rows.withColumn("copy_id", F.monotonically_increasing_id())
    )
    deduped_df = with_models(
        deduplicate_listings(indexed_df, [*order, "copy_id"], batch)
    )
    validation_df = deduped_df.select(
        "copy_id", F.lit(True).alias("is_first"), _rejection_reason().alias("defect")
    )
    reason = (
        F.when(~_has_required_fields(), "missing_field")
        .when(F.isnull("is_first"), "duplicate_url")
        .otherwise(F.col("defect"))
    )
    annotated_df = indexed_df.join(validation_df, "copy_id", "left").select(
        *rows.columns, reason.alias("reason")
    )
    return annotated_df.dropna(subset="reason")


def count_rows_by_step(
    rows: DataFrame, order: Sequence[str], batch: Sequence[str]
) -> DataFrame:
    """Count the rows removed, filled or flagged by each step of :func:`clean`, per batch."""
    is_complete = _has_required_fields()
    input_counts = rows.groupBy(*batch).agg(
        F.count("*").alias("initial_rows"),
        F.count_if(~is_complete).alias("incomplete_rows"),
        F.count_if(is_complete & F.isnull("location")).alias("locations_filled"),
        F.count_if(is_complete & F.isnull("price")).alias("prices_filled"),
    )
    annotated_df = with_models(
        deduplicate_and_flag_outliers(rows, order, batch)
    ).withColumn("defect", _rejection_reason())
    deduped_counts = annotated_df.groupBy(*batch).agg(
        F.count("*").alias("distinct_urls"),
        F.count_if("is_price_outlier").alias("outliers_flagged"),
        F.count_if(F.col("defect") == "invalid_url").alias("invalid_urls"),
        F.count_if(F.col("defect") == "long_title").alias("long_titles"),
        F.count_if(F.isnull("defect")).alias("final_rows"),
    )
    counts = input_counts.join(deduped_counts, [*batch], "left").fillna(0)
    return counts.selectExpr(
        *input_counts.columns,
        "initial_rows - incomplete_rows - distinct_urls AS duplicate_urls",
        *deduped_counts.drop(*batch, "distinct_urls").columns,
    )


def _flag_outliers_by_window(listings: DataFrame, batch: Sequence[str]) -> DataFrame:
    bounds = F.percentile("price_numeric", [*OUTLIER_QUANTILES.values()])
    with_bounds_df = with_numeric_price(listings).withColumn(
        "bounds", bounds.over(Window.partitionBy(*batch))
    )
    return _with_outlier_flag(with_bounds_df, "bounds[0]", "bounds[1]").drop("bounds")


def _flag_outliers_by_join(listings: DataFrame, batch: Sequence[str]) -> DataFrame:
    priced_df = materialise(with_numeric_price(listings))
    bounds = compute_quantiles(priced_df, batch, "price_numeric", **OUTLIER_QUANTILES)
    return _with_outlier_flag(
        null_safe_join(priced_df, bounds, batch, "left"), *OUTLIER_QUANTILES
    ).drop(*OUTLIER_QUANTILES)


def _with_outlier_flag(listings: DataFrame, low: str, high: str) -> DataFrame:
    is_outlier = F.expr(f"(price_numeric < {low} OR price_numeric > {high}) IS TRUE")
    return listings.withColumn("is_price_outlier", is_outlier)


def _has_required_fields() -> Column:
    return F.isnotnull("title") & F.isnotnull("url")


def _rejection_reason(site: Site = DEFAULT_SITE) -> Column:
    """Return the reason a listing is invalid, or null if it is valid.

    Checking the raw title length first avoids evaluating a regex for most rows.
    """
    is_too_long = F.expr(
        f"length(title) >= {MAX_TITLE_LENGTH} AND length(title_clean) >= {MAX_TITLE_LENGTH}"
    )
    return F.when(~is_listing_url(F.col("url"), site), "invalid_url").when(
        is_too_long, "long_title"
    )
