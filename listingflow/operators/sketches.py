"""Single-pass approximate aggregates over all sightings, using bounded-size sketches.

Sketches are merged in two stages, because merging them all at once would overload the final task.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listingflow.functions import times
from listingflow.operators.cleaning import with_numeric_price, with_models
from listingflow.operators.keyed import null_safe_join
from listingflow.storage.scratch import checkpoint

# A KLL sketch of this size has a rank error below 0.04 percent.
QUANTILE_SKETCH_SIZE = 8192
# HyperLogLog sketches use 2^16 registers, for a standard error of about 0.4 percent.
DISTINCT_PRECISION = 16
# Number of tasks whose sketches are combined in each first-stage merge.
TASKS_PER_MERGE = 256


def estimate_price_bounds(sightings: DataFrame) -> DataFrame:
    """Estimate the p1, p50 and p99 prices per keyword, and overall under a null keyword."""
    priced = with_numeric_price(sightings).select(
        "keyword", "price_numeric", _partial_merge_group()
    )
    partials = priced.groupBy("keyword", "part").agg(
        F.count("price_numeric").alias("price_count"),
        F.kll_sketch_agg_double("price_numeric", QUANTILE_SKETCH_SIZE).alias("sketch"),
    )
    groups = partials.where("price_count > 0").rollup("keyword")
    merged = groups.agg(
        F.grouping("keyword").alias("overall"),
        F.sum("price_count").alias("price_count"),
        F.kll_merge_agg_double("sketch", QUANTILE_SKETCH_SIZE).alias("sketch"),
    )
    bounds = (
        F.kll_sketch_get_quantile_double("sketch", F.lit(percentile / 100)).alias(
            f"p{percentile:02}"
        )
        for percentile in (1, 50, 99)
    )
    filtered = merged.where("keyword IS NOT NULL OR overall = 1")
    return filtered.select("keyword", "price_count", *bounds)


def estimate_market_size(sightings: DataFrame) -> DataFrame:
    """Estimate distinct URLs and models per day, and distinct URLs over the trailing week."""
    df = with_models(sightings.dropna(subset=["url", "scraped_at"]))
    daily = df.groupBy(F.col("scraped_at").cast("date").alias("day")).agg(
        F.count("*").alias("sightings"),
        F.hll_sketch_agg("url", DISTINCT_PRECISION).alias("urls"),
        F.hll_sketch_estimate(
            F.hll_sketch_agg("phone_model", DISTINCT_PRECISION)
        ).alias("models"),
    )
    trailing_weeks = daily.withColumn(
        "scrape_day", F.explode(times.trailing_week_end_dates(F.col("day")))
    )
    estimates = trailing_weeks.groupBy("scrape_day").agg(
        F.expr("max(sightings) FILTER (WHERE day = scrape_day) AS sightings"),
        F.expr(
            "max(hll_sketch_estimate(urls)) FILTER (WHERE day = scrape_day) AS day_urls"
        ),
        F.expr("max(models) FILTER (WHERE day = scrape_day) AS day_models"),
        F.hll_sketch_estimate(F.hll_union_agg("urls")).alias("week_urls"),
    )
    return estimates.dropna(subset="sightings")


def estimate_frequent_values(
    df: DataFrame, columns: Sequence[str], share: float = 0.01
) -> DataFrame:
    """Find heavy hitters: values making up at least ``share`` of a string column's non-null values.

    Counts are approximate, so the threshold is 75% of ``share`` to avoid false negatives. A value
    omitted from a first-stage summary accounts for less than a tenth of ``share`` in that merge
    group, and sketch error adds less than another tenth.
    """
    top_k = math.ceil(10 / share)
    summaries = (
        F.expr(
            f"named_struct('total', count(`{name}`),"
            f" 'top', approx_top_k(`{name}`, {top_k}, {2 * top_k})"
            f" FILTER (WHERE `{name}` IS NOT NULL))"
        ).alias(name)
        for name in columns
    )
    partials = (
        df.select(*columns, _partial_merge_group()).groupBy("part").agg(*summaries)
    )
    partials = checkpoint(partials.unpivot([], list(columns), "column_name", "summary"))
    totals = partials.groupBy("column_name").agg(F.sum("summary.total").alias("total"))
    candidates = partials.select("column_name", F.inline("summary.top")).groupBy(
        "column_name", "item"
    )
    counts = null_safe_join(
        candidates.agg(F.sum("count").alias("est_rows")), totals, ["column_name"]
    )
    frequent = counts.where(F.col("est_rows") >= 0.75 * share * F.col("total"))
    return frequent.selectExpr("column_name", "item AS frequent_value", "est_rows")


def _partial_merge_group() -> Column:
    return F.floor(F.spark_partition_id() / TASKS_PER_MERGE).alias("part")
