"""Market supply and pricing: listing distributions and price guides per phone model."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from listingflow.functions import times
from listingflow.functions.prices import percent
from listingflow.operators.cleaning import (
    OUTLIER_QUANTILES,
    with_numeric_price,
    with_models,
)
from listingflow.operators.history import get_latest_sightings
from listingflow.operators.keyed import null_safe_join
from listingflow.operators.quality import price_aggregates
from listingflow.operators.quantiles import (
    count_values,
    quantile_from_ranks,
    compute_quantiles,
    rank_values,
)
from listingflow.storage.scratch import checkpoint, materialise


def compute_shares(listings: DataFrame, column: str) -> DataFrame:
    """Count ``listings`` per value of a column and compute their ``share_pct`` of the total."""
    counts = checkpoint(listings.groupBy(column).agg(F.count("*").alias("listings")))
    total_count = counts.agg(F.sum("listings")).scalar()
    return counts.withColumn("share_pct", percent(F.col("listings"), total_count))


def get_top_values(listings: DataFrame, column: str, limit: int) -> DataFrame:
    """Return the top ``limit`` rows of :func:`compute_shares`, with their rank in ``place``.

    Ties are broken by ascending value.
    """
    top = (
        compute_shares(listings, column)
        .orderBy(F.desc("listings"), column)
        .limit(limit)
    )
    entry = F.struct(
        F.negative("listings").alias("rank"), column, "listings", "share_pct"
    )
    sorted_entries = top.agg(F.sort_array(F.collect_list(entry)).alias("entries"))
    ranked = sorted_entries.select(F.posexplode("entries").alias("position", "entry"))
    return ranked.selectExpr("position + 1 AS place", "entry.*").drop("rank")


def build_price_guide(listings: DataFrame) -> DataFrame:
    """Compute price statistics per model, by area and overall, excluding outliers."""
    inliers = listings.where("price_numeric IS NOT NULL AND NOT is_price_outlier")
    prices = materialise(
        inliers.select("phone_model", "search_location", "price_numeric")
    )
    scoped = prices.selectExpr(
        "phone_model",
        "price_numeric",
        "stack(2, 'area', search_location, 'all', NULL) AS (scope, search_location)",
    )
    keys = ["scope", "phone_model", "search_location"]
    statistics = scoped.groupBy(*keys).agg(
        F.count("*").alias("listings"), *price_aggregates()
    )
    return null_safe_join(
        statistics,
        compute_quantiles(scoped, keys, "price_numeric", median_price=0.5),
        keys,
    )


def compute_price_trend(daily_tables: DataFrame) -> DataFrame:
    """Compute each model's daily supply, median price, trailing-week median and daily change.

    Daily price counts are exploded to their own day and the seven trailing weeks that contain it,
    so one ranking yields all medians. The window has at most one row per model and calendar day.
    """
    keys = ["snapshot_day", "phone_model"]
    priced = with_models(with_numeric_price(daily_tables.dropna(subset="title")))
    day = F.col("snapshot_day")
    periods = count_values(priced, keys, "price_numeric").select(
        "phone_model",
        "value",
        "copies",
        F.posexplode(F.array_prepend(times.trailing_week_end_dates(day), day)).alias(
            "position", "snapshot_day"
        ),
    )
    grouped = periods.groupBy(*keys, (F.col("position") > 0).alias("weekly"), "value")
    medians = _count_and_median(
        grouped.agg(F.sum("copies").alias("copies")), [*keys, "weekly"]
    )
    trend = medians.groupBy(*keys).agg(
        F.expr("max(listings) FILTER (WHERE NOT weekly) AS listings"),
        F.expr("max(median_price) FILTER (WHERE NOT weekly) AS median_price"),
        F.expr("max(median_price) FILTER (WHERE weekly) AS week_median"),
    )
    model_window = Window.partitionBy("phone_model").orderBy(
        F.unix_date("snapshot_day")
    )
    prev_day_median = F.max("median_price").over(model_window.rangeBetween(-1, -1))
    change = percent(F.col("median_price") - prev_day_median, prev_day_median)
    return trend.dropna(subset="listings").withColumn("change_pct", change)


def find_model_outliers(listings: DataFrame) -> DataFrame:
    """Return the cleaned listings priced strictly outside their model's outlier bounds."""
    priced = materialise(
        listings.select("url", "phone_model", "price_numeric", "is_price_outlier")
    )
    bounds = compute_quantiles(
        priced, ["phone_model"], "price_numeric", **OUTLIER_QUANTILES, median_price=0.5
    )
    price = F.col("price_numeric")
    side = F.when(price < F.col("low_bound"), "low").when(
        price > F.col("high_bound"), "high"
    )
    return (
        null_safe_join(priced, bounds, ["phone_model"])
        .withColumn("side", side)
        .dropna(subset="side")
    )


def compute_prices_by_condition(sightings: DataFrame) -> DataFrame:
    """Compute the median price per model and stated condition, and its ratio to the model median."""
    keys = ["phone_model", "condition"]
    priced = with_numeric_price(sightings.dropna(subset=["title", "condition"])).where(
        "price_numeric > 0"
    )
    exploded = with_models(get_latest_sightings(priced)).selectExpr(
        "phone_model", "price_numeric", "explode(array(condition, NULL)) AS condition"
    )
    medians = checkpoint(
        _count_and_median(count_values(exploded, keys, "price_numeric"), keys)
    )
    model_medians = medians.where("condition IS NULL").selectExpr(
        "phone_model", "median_price AS usual"
    )
    joined = null_safe_join(
        medians.dropna(subset="condition"), model_medians, ["phone_model"]
    )
    return joined.withColumn(
        "price_ratio", F.col("median_price") / F.col("usual")
    ).drop("usual")


def _count_and_median(counts: DataFrame, keys: list[str]) -> DataFrame:
    median = quantile_from_ranks(0.5).alias("median_price")
    return (
        rank_values(counts, keys)
        .groupBy(*keys)
        .agg(F.sum("copies").alias("listings"), median)
    )
