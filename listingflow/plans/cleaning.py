"""Queries that cast, parse and clean raw listing rows."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listingflow.functions.prices import strict_amount
from listingflow.jobs import publish_clean
from listingflow.operators import cleaning
from listingflow.plans import AS_OF
from listingflow.schemas import CLEAN_LISTING, LISTING, ROW_ID
from listingflow.sinks.clean import PUBLISHED, REJECTS
from listingflow.sources.tables import read_sightings
from listingflow.storage.scratch import new_scratch_path
from listingflow.storage.warehouse import Warehouse


def typed_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw rows with missing-value placeholders set to null and ``scraped_at`` parsed."""
    return read_sightings(spark, data_dir).select(*ROW_ID, *LISTING)


SIGHTINGS_SQL = r"""
SELECT run_id, row_no, radius_km, landed_at,
       nullif(nullif(nullif(nullif(
           COLUMNS(* EXCLUDE (run_id, row_no, radius_km, landed_at, scraped_at)),
           ''), 'N/A'), 'null'), 'None') AS '\0',
       CASE WHEN scraped_at NOT LIKE '0000%' AND regexp_full_match(
                scraped_at, '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
            THEN try_cast(scraped_at AS TIMESTAMP) END AS scraped_at
FROM raw_listings
"""
TYPED_LISTINGS_SQL = f"SELECT {', '.join(ROW_ID | LISTING)} FROM ({SIGHTINGS_SQL})"

# All typed rows, plus the columns derived during cleaning.
DERIVED_COLUMNS_SQL = rf"""
WITH parts AS (
    SELECT *,
           try_cast(regexp_extract(translate(regexp_replace(price, '[฿,THB\t-\r\x85\pZ]', '', 'g'),
                                             '๐๑๒๓๔๕๖๗๘๙', '0123456789'), '\d+') AS DOUBLE)
               AS price_numeric,
           trim(regexp_replace(title, '[\t-\r\x85\pZ]+', ' ', 'g'), ' ') AS title_clean,
           regexp_extract_all(
               regexp_replace(coalesce(location, 'Unknown'),
                              '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'),
               '(?s)[\p{{Lu}}\p{{Ll}}\p{{Lt}}]+|.') AS place_runs
    FROM ({SIGHTINGS_SQL})
), models AS (
    SELECT *,
           regexp_extract(lower(title_clean),
                          'iphone ?(\p{{Nd}}+ ?(pro max|promax|pro|plus)?)', 1) AS iphone,
           regexp_extract(lower(title_clean), '[sa]\p{{Nd}}+') AS samsung
    FROM parts
)
SELECT * EXCLUDE (place_runs, iphone, samsung),
       coalesce(list_aggr([upper(run[1]) || lower(run[2:]) FOR run IN place_runs],
                          'string_agg', ''), '') AS location_clean,
       CASE WHEN iphone <> '' THEN 'iPhone ' || rtrim(iphone, ' ')
            WHEN samsung <> '' AND regexp_matches(lower(title_clean), 'samsung|galaxy')
                THEN 'Samsung ' || upper(samsung)
            WHEN title IS NOT NULL THEN 'Other' END AS phone_model,
       CASE WHEN price_numeric IS NULL THEN 'Unknown'
            WHEN price_numeric < 5000 THEN 'Budget (<5K)'
            WHEN price_numeric < 15000 THEN 'Mid-Range (5K-15K)'
            WHEN price_numeric < 30000 THEN 'Premium (15K-30K)'
            ELSE 'Luxury (>30K)' END AS price_category
FROM models
"""


def parse_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price in baht and the price category of each distinct raw row."""
    df = read_sightings(spark, data_dir).select(*ROW_ID, "price").distinct()
    return cleaning.with_price_labels(cleaning.with_numeric_price(df))


PARSE_PRICES_SQL = f"""
SELECT DISTINCT run_id, row_no, coalesce(price, 'Price Not Listed') AS price,
       price_numeric, price_category
FROM ({DERIVED_COLUMNS_SQL})
"""


def parse_prices_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare default and strict parsing of each distinct price string to flag misparsed prices."""
    df = read_sightings(spark, data_dir).dropna(subset="price")
    counts = cleaning.with_numeric_price(
        df.groupBy("price").agg(F.count("*").alias("row_count"))
    )
    parsed = counts.withColumn("price_strict", strict_amount(F.col("price")))
    return parsed.withColumn(
        "differs", F.expr("price_numeric IS DISTINCT FROM price_strict")
    )


PARSE_PRICES_STRICT_SQL = rf"""
WITH texts AS (
    SELECT price, count(*) AS row_count, price_numeric FROM ({DERIVED_COLUMNS_SQL})
    WHERE price IS NOT NULL GROUP BY ALL
), amounts AS (
    SELECT *, regexp_extract(
               regexp_replace(translate(price, '๐๑๒๓๔๕๖๗๘๙', '0123456789'), '\d+', '\0;', 'g'),
               '\d+;([,\t-\r\x85\pZ]\d\d\d;)*(\.\d+)?') AS money
    FROM texts
)
SELECT price, row_count, price_numeric,
       try_cast(regexp_replace(money, '[^\d.]', '', 'g') AS DOUBLE) AS price_strict,
       price_numeric IS DISTINCT FROM price_strict AS differs
FROM amounts
"""


def standardise_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise the title and location of each distinct raw row."""
    df = read_sightings(spark, data_dir).select(*ROW_ID, "title", "location").distinct()
    return cleaning.with_places(cleaning.with_models(df)).selectExpr(
        *ROW_ID, "title_clean", "lower(title_clean) AS title_lower", "location_clean"
    )


STANDARDISE_TEXT_SQL = f"""
SELECT DISTINCT run_id, row_no, title_clean, lower(title_clean) AS title_lower, location_clean
FROM ({DERIVED_COLUMNS_SQL})
"""


def extract_phone_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the phone model from the title of each distinct raw row."""
    df = cleaning.with_models(
        read_sightings(spark, data_dir).select(*ROW_ID, "title").distinct()
    )
    return df.select(*ROW_ID, "phone_model")


EXTRACT_PHONE_MODELS_SQL = f"""
SELECT DISTINCT run_id, row_no, phone_model FROM ({DERIVED_COLUMNS_SQL})
"""


def clean_listings(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Clean all raw rows as one batch and return one ``CLEAN_LISTING`` row per listing."""
    return cleaning.clean(read_sightings(spark, data_dir), as_of).select(*CLEAN_LISTING)


def _cleaning_sql(batch: str) -> str:
    return f"""
    WITH firsts AS (
        SELECT * FROM ({DERIVED_COLUMNS_SQL})
        WHERE title IS NOT NULL AND url IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY {batch}, url ORDER BY run_id, row_no) = 1
    ), bounded AS (
        SELECT *, quantile_cont(price_numeric, [0.01, 0.99]) OVER (PARTITION BY {batch}) AS bounds
        FROM firsts
    )
    SELECT run_id, url, title, title_clean, phone_model,
           coalesce(price, 'Price Not Listed') AS price, price_numeric, price_category,
           coalesce(price_numeric NOT BETWEEN round(bounds[1], 4) AND round(bounds[2], 4), false)
               AS is_price_outlier,
           coalesce(location, 'Unknown') AS location, location_clean,
           keyword, search_location, radius_km, image_url, scraped_at,
           floor((epoch_us(TIMESTAMP '{AS_OF}') - epoch_us(scraped_at)) / 86400e6)::INTEGER
               AS days_since_scraped
    FROM bounded
    WHERE contains(url, 'market.example/marketplace/item/') AND length(title_clean) < 200
    """


CLEAN_LISTINGS_SQL = f"SELECT * EXCLUDE (run_id) FROM ({_cleaning_sql(batch='true')})"


def clean_each_run(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Backfill the processed layer, cleaning and storing each run as a separate batch."""
    return publish_clean.run_by_run(
        spark, data_dir, new_scratch_path(spark, "clean-runs"), as_of
    )


CLEAN_EACH_RUN_SQL = _cleaning_sql(batch="run_id")


def cleaning_rejects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the raw rows rejected by cleaning, each with its rejection reason."""
    df = read_sightings(spark, data_dir).select(*ROW_ID, "url", "title")
    warehouse = Warehouse.at(spark, output_dir)
    with warehouse.update() as update:
        update.replace(REJECTS, cleaning.get_rejected_rows(df))
    return warehouse.read(REJECTS)


CLEANING_REJECTS_SQL = f"""
SELECT run_id, row_no, url, title,
       CASE WHEN title IS NULL OR url IS NULL THEN 'missing_field'
            WHEN row_number() OVER (PARTITION BY url, title IS NULL ORDER BY run_id, row_no) > 1
                THEN 'duplicate_url'
            WHEN NOT contains(url, 'market.example/marketplace/item/') THEN 'invalid_url'
            WHEN length(title_clean) >= 200 THEN 'long_title' END AS reason
FROM ({DERIVED_COLUMNS_SQL})
QUALIFY reason IS NOT NULL
"""


def publish_clean_formats(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Publish the clean listings as Parquet and CSV, then read both back as typed rows."""
    warehouse = Warehouse.scratch(spark)
    publish_clean.run(spark, data_dir, warehouse.folder, as_of)
    return warehouse.read_copies(PUBLISHED.values())


PUBLISH_CLEAN_FORMATS_SQL = f"""
SELECT unnest(['parquet', 'csv']) AS file_format, * FROM ({CLEAN_LISTINGS_SQL})
"""
