"""Listing counts and prices by model, category, location and condition."""

from pyspark.sql import DataFrame, SparkSession

from listingflow.operators import cleaning, daily, market, sketches, trimming
from listingflow.plans.cleaning import CLEAN_LISTINGS_SQL, DERIVED_COLUMNS_SQL
from listingflow.plans.daily import dated_sightings
from listingflow.schemas import ROW_ID
from listingflow.sources.tables import read_sightings


def price_category_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and share of clean listings in each price category."""
    return market.compute_shares(_unflagged_listings(spark, data_dir), "price_category")


PRICE_CATEGORY_SHARE_SQL = f"""
SELECT price_category, count(*) AS listings, 100 * count(*) / sum(count(*)) OVER () AS share_pct
FROM ({CLEAN_LISTINGS_SQL}) GROUP BY price_category
"""


def top_models(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """Return the ``limit`` most listed phone models, with their share of all clean listings."""
    return market.get_top_values(
        _unflagged_listings(spark, data_dir), "phone_model", limit
    )


TOP_MODELS_SQL = f"""
SELECT (row_number() OVER (ORDER BY count(*) DESC, phone_model))::INTEGER AS place, phone_model,
       count(*) AS listings, 100 * count(*) / sum(count(*)) OVER () AS share_pct
FROM ({CLEAN_LISTINGS_SQL}) GROUP BY phone_model QUALIFY place <= 10
"""


def top_locations(spark: SparkSession, data_dir: str, limit: int = 5) -> DataFrame:
    """Return the ``limit`` locations with the most clean listings."""
    listings = _unflagged_listings(spark, data_dir)
    return market.get_top_values(listings, "location_clean", limit).drop("share_pct")


TOP_LOCATIONS_SQL = f"""
SELECT (row_number() OVER (ORDER BY count(*) DESC, location_clean))::INTEGER AS place,
       location_clean, count(*) AS listings
FROM ({CLEAN_LISTINGS_SQL}) GROUP BY location_clean QUALIFY place <= 5
"""


def model_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price statistics per phone model, by search location and overall."""
    stats = market.build_price_guide(_flagged_listings(spark, data_dir))
    price_columns = (
        f"{name}_price" for name in ("min", "max", "mean", "median", "std")
    )
    return stats.select(
        "scope", "phone_model", "search_location", "listings", *price_columns
    )


MODEL_PRICE_STATS_SQL = f"""
SELECT if(grouping(search_location) = 1, 'all', 'area') AS scope, phone_model, search_location,
       count(*) AS listings, min(price_numeric) AS min_price, max(price_numeric) AS max_price,
       avg(price_numeric) AS mean_price, median(price_numeric) AS median_price,
       stddev_samp(price_numeric) AS std_price
FROM ({CLEAN_LISTINGS_SQL}) WHERE price_numeric IS NOT NULL AND NOT is_price_outlier
GROUP BY phone_model, ROLLUP (search_location)
"""


def model_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily listing count and median asking price for each phone model."""
    return market.compute_price_trend(daily.keep_last(dated_sightings(spark, data_dir)))


MODEL_PRICE_TREND_SQL = f"""
WITH lasts AS (
    SELECT started_at::DATE AS snapshot_day, phone_model, price_numeric
    FROM ({DERIVED_COLUMNS_SQL}) JOIN scrape_runs USING (run_id) WHERE url IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY snapshot_day, url
                               ORDER BY started_at DESC, run_id DESC, row_no DESC) = 1
), days AS (
    SELECT DISTINCT snapshot_day, phone_model, count(*) OVER same_day AS listings,
           median(price_numeric) OVER same_day AS median_price,
           median(price_numeric) OVER (PARTITION BY phone_model ORDER BY snapshot_day
                                       RANGE INTERVAL 6 DAY PRECEDING) AS week_median
    FROM lasts WHERE phone_model IS NOT NULL AND price_numeric IS NOT NULL
    WINDOW same_day AS (PARTITION BY snapshot_day, phone_model)
)
SELECT today.*, 100 * (today.median_price - yesterday.median_price)
                    / nullif(yesterday.median_price, 0) AS change_pct
FROM days today LEFT JOIN days yesterday
    ON yesterday.phone_model = today.phone_model AND yesterday.snapshot_day = today.snapshot_day - 1
"""


def outliers_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price outliers within each model, along with the batch-level outlier flag."""
    outliers = market.find_model_outliers(_flagged_listings(spark, data_dir))
    price_columns = ["price_numeric", *cleaning.OUTLIER_QUANTILES, "median_price"]
    return outliers.select(
        "url", "phone_model", *price_columns, "side", "is_price_outlier"
    )


OUTLIERS_BY_MODEL_SQL = f"""
SELECT url, phone_model, price_numeric,
       round(quantile_cont(price_numeric, 0.01) OVER same_model, 4) AS low_bound,
       round(quantile_cont(price_numeric, 0.99) OVER same_model, 4) AS high_bound,
       median(price_numeric) OVER same_model AS median_price,
       if(price_numeric < low_bound, 'low', 'high') AS side, is_price_outlier
FROM ({CLEAN_LISTINGS_SQL}) WINDOW same_model AS (PARTITION BY phone_model)
QUALIFY price_numeric NOT BETWEEN low_bound AND high_bound
"""


def condition_price_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare median asking prices by stated condition for each phone model."""
    return market.compute_prices_by_condition(read_sightings(spark, data_dir))


CONDITION_PRICE_LEVELS_SQL = f"""
WITH graded AS (
    FROM ({DERIVED_COLUMNS_SQL})
    WHERE url IS NOT NULL AND title IS NOT NULL AND condition IS NOT NULL AND price_numeric > 0
    QUALIFY row_number() OVER (PARTITION BY url
                               ORDER BY scraped_at DESC NULLS LAST, run_id DESC, row_no DESC) = 1
)
SELECT phone_model, condition, count(*) AS listings, median(price_numeric) AS median_price,
       median_price / usual AS price_ratio
FROM (SELECT *, median(price_numeric) OVER (PARTITION BY phone_model) AS usual FROM graded)
GROUP BY phone_model, condition, usual
"""


def trimmed_model_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's price range after iterative IQR outlier trimming.

    Trimming targets joke prices, accessory listings and parsing errors.
    """
    return trimming.compute_trimmed_ranges(_unflagged_listings(spark, data_dir))


TRIMMED_MODEL_PRICES_SQL = f"""
WITH RECURSIVE trims AS (
    SELECT phone_model, list(price_numeric) AS amounts, count(*) AS offered, 0 AS rounds
    FROM ({CLEAN_LISTINGS_SQL}) WHERE price_numeric IS NOT NULL GROUP BY phone_model
    UNION ALL
    SELECT phone_model,
           [x FOR x IN amounts IF x BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)]
               AS inside,
           offered, rounds + 1
    FROM (SELECT *, list_aggr(amounts, 'quantile_cont', 0.25) AS q1,
                 list_aggr(amounts, 'quantile_cont', 0.75) AS q3 FROM trims)
    WHERE len(inside) < len(amounts)
)
SELECT phone_model, len(amounts) AS kept, offered - kept AS removed, rounds,
       list_min(amounts) AS low_price, list_median(amounts) AS median_price,
       list_max(amounts) AS high_price
FROM trims QUALIFY rounds = max(rounds) OVER (PARTITION BY phone_model)
"""


def approx_price_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the outlier bounds and median of all observed prices, per keyword and overall."""
    return sketches.estimate_price_bounds(read_sightings(spark, data_dir))


def approx_market_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct listing and phone model counts per day and over the trailing week."""
    return sketches.estimate_market_size(read_sightings(spark, data_dir))


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate frequent raw values, such as promoted listings, placeholders and default locations."""
    columns = ["url", "image_url", "title", "location"]
    return sketches.estimate_frequent_values(read_sightings(spark, data_dir), columns)


def _flagged_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clean listings with outlier flags, limited to the columns used in price analysis."""
    columns = ["url", "title", "price", "location", "search_location"]
    sightings = read_sightings(spark, data_dir).select(*ROW_ID, *columns)
    return cleaning.standardise(cleaning.deduplicate_and_flag_outliers(sightings))


def _unflagged_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clean listings without outlier flags, avoiding an extra pass over the data."""
    deduplicated = cleaning.deduplicate_listings(read_sightings(spark, data_dir))
    return cleaning.standardise(cleaning.with_numeric_price(deduplicated))
