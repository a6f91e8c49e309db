"""Keyword searches: validating run settings, planning searches and merging their results."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from listingflow.functions.text import matching_labels
from listingflow.functions.urls import DEFAULT_SITE, Site, search_url
from listingflow.operators.harvest import SEARCH_KEY

# The minimum and maximum number of listings that a run may request per keyword.
MIN_ITEMS = 1
MAX_ITEMS = 200


def validate_settings(runs: DataFrame) -> DataFrame:
    """Add ``problems`` (validation errors in each run's settings) and an ``is_valid`` flag."""
    problems = matching_labels(
        {
            "max_items_out_of_range": ~F.col("max_items").between(MIN_ITEMS, MAX_ITEMS),
            "no_keywords": F.expr("keywords IS NULL OR size(keywords) = 0"),
        }
    )
    return runs.withColumn("problems", problems).withColumn(
        "is_valid", F.size("problems") == 0
    )


def build_search_plan(runs: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Return one row per keyword of each valid run, with ``keyword_no`` and ``search_url``."""
    url = search_url(
        F.col("search_location"), F.col("keyword"), F.col("radius_km"), site
    )
    return _explode_keywords(validate_settings(runs).where("is_valid")).withColumn(
        "search_url", url
    )


def get_requested_keywords(runs: DataFrame) -> DataFrame:
    """Return each run's distinct keywords, with their first list position in ``keyword_no``."""
    is_first = F.col("keyword_no") == F.array_position("keywords", F.col("keyword"))
    return _explode_keywords(runs).where(is_first).select(*SEARCH_KEY, "keyword_no")


def attribute_to_keywords(listings: DataFrame) -> DataFrame:
    """Filter scraped listings to the requested keywords and add ``found_by`` and ``is_kept``.

    ``found_by`` counts the run's keywords that returned the URL, and ``is_kept`` flags the first.
    A plain window is safe from skew here: a URL has at most one row per keyword in its run.
    """
    url_window = Window.partitionBy("run_id", "url")
    return listings.dropna(subset="keyword_no").withColumns(
        {
            "found_by": F.count("*").over(url_window),
            "is_kept": F.col("keyword_no") == F.min("keyword_no").over(url_window),
        }
    )


def compute_keyword_yield(attributed: DataFrame, runs: DataFrame) -> DataFrame:
    """Count listings per requested keyword before and after deduplication, defaulting to 0."""
    counts = attributed.groupBy(*SEARCH_KEY).agg(
        F.count("*").alias("items_found"), F.count_if("is_kept").alias("items_kept")
    )
    return get_requested_keywords(runs).join(counts, [*SEARCH_KEY], "left").fillna(0)


def _explode_keywords(runs: DataFrame) -> DataFrame:
    exploded = runs.select("*", F.posexplode("keywords").alias("keyword_no", "keyword"))
    return exploded.dropna(subset="keyword").withColumn(
        "keyword_no", F.col("keyword_no") + 1
    )
