"""Queries that track listing history across all sightings."""

from pyspark.sql import DataFrame, SparkSession

from listingflow.jobs import listing_history
from listingflow.operators import history, overlap, relisting
from listingflow.plans.cleaning import (
    DERIVED_COLUMNS_SQL,
    SIGHTINGS_SQL,
    TYPED_LISTINGS_SQL,
)
from listingflow.plans.daily import DATED_SIGHTINGS_SQL
from listingflow.schemas import LISTING, ROW_ID
from listingflow.sources.tables import read_sightings
from listingflow.storage.scratch import new_scratch_path


def latest_listing_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest sighting and the sighting count for each listing."""
    latest = history.get_latest_state(read_sightings(spark, data_dir))
    return latest.select(*ROW_ID, *LISTING, "sightings")


LATEST_LISTING_STATE_SQL = f"""
SELECT *, count(*) OVER (PARTITION BY url) AS sightings
FROM (SELECT DISTINCT * FROM ({TYPED_LISTINGS_SQL}) WHERE url IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY url
                           ORDER BY scraped_at DESC NULLS LAST, run_id DESC, row_no DESC) = 1
"""


def listing_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the SCD Type 2 history: each listing version with its validity period."""
    return listing_history.run(
        spark, data_dir, new_scratch_path(spark, "listing-history")
    )


LISTING_HISTORY_JOB_SQL = rf"""
WITH batches AS (
    FROM ({DATED_SIGHTINGS_SQL})
    QUALIFY row_number() OVER (PARTITION BY run_id, url ORDER BY row_no) = 1
), filled AS (
    SELECT url, run_id, started_at,
           last_value(COLUMNS('^(title|price|location|condition|description|image_url)$')
                      IGNORE NULLS) OVER (PARTITION BY url ORDER BY started_at, run_id) AS '\0',
           row_number() OVER (PARTITION BY url ORDER BY started_at, run_id) AS turn
    FROM batches
), openings AS (
    SELECT *, [title, price, location, condition, description, image_url] AS state FROM filled
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY url ORDER BY turn)
), spans AS (
    SELECT opening.url, opening.turn, count(*) AS sightings, max(filled.started_at) AS last_seen
    FROM filled ASOF JOIN openings opening
      ON filled.url = opening.url AND filled.turn >= opening.turn
    GROUP BY ALL
)
SELECT url, row_number() OVER in_order::INT AS version_no, run_id, started_at AS valid_from,
       lead(started_at) OVER in_order AS valid_to,
       title, price, location, condition, description, image_url, sightings, last_seen
FROM openings JOIN spans USING (url, turn) WINDOW in_order AS (PARTITION BY url ORDER BY turn)
"""


def price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per change in a listing's asking price."""
    return history.find_price_changes(read_sightings(spark, data_dir))


PRICE_CHANGES_SQL = f"""
SELECT url, run_id, row_no, lag(scraped_at) OVER series AS previous_at, scraped_at AS changed_at,
       lag(price_numeric) OVER series AS old_price, price_numeric AS new_price,
       100 * (new_price - old_price) / nullif(old_price, 0) AS change_pct
FROM ({DERIVED_COLUMNS_SQL})
WHERE url IS NOT NULL AND scraped_at IS NOT NULL AND price_numeric IS NOT NULL
WINDOW series AS (PARTITION BY url ORDER BY scraped_at, run_id, row_no)
QUALIFY old_price <> new_price
"""


def listing_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how long each listing was visible, with its first, last and lowest prices."""
    return history.compute_lifetimes(read_sightings(spark, data_dir))


LISTING_LIFETIMES_SQL = f"""
SELECT * EXCLUDE (amounts), amounts[1] AS first_price, amounts[-1] AS last_price,
       list_min(amounts) AS lowest_price
FROM (SELECT url, min(scraped_at) AS first_seen, max(scraped_at) AS last_seen,
             date_sub('hour', first_seen, last_seen) AS hours_listed,
             count(DISTINCT run_id) AS runs_seen, count(DISTINCT scraped_at::DATE) AS days_seen,
             list(price_numeric ORDER BY scraped_at, run_id, row_no)
                 FILTER (price_numeric IS NOT NULL) AS amounts
      FROM ({DERIVED_COLUMNS_SQL}) WHERE url IS NOT NULL AND scraped_at IS NOT NULL GROUP BY url)
"""


def newest_listings(spark: SparkSession, data_dir: str, limit: int = 20) -> DataFrame:
    """Return the ``limit`` most recently discovered listings for each keyword."""
    listings = history.get_newest_listings(read_sightings(spark, data_dir), limit)
    return listings.select("keyword", "place", "url", "first_seen", "title", "price")


NEWEST_LISTINGS_SQL = f"""
SELECT keyword,
       (row_number() OVER (PARTITION BY keyword ORDER BY scraped_at DESC, url))::INTEGER AS place,
       url, scraped_at AS first_seen, title, price
FROM (FROM ({SIGHTINGS_SQL})
      WHERE keyword IS NOT NULL AND url IS NOT NULL AND scraped_at IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY keyword, url ORDER BY scraped_at, run_id, row_no) = 1)
QUALIFY place <= 20
"""


def keyword_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Jaccard similarity between keywords' results to identify redundant searches."""
    return overlap.compute_keyword_overlap(read_sightings(spark, data_dir))


KEYWORD_OVERLAP_SQL = f"""
WITH found AS (
    SELECT *, count(*) OVER (PARTITION BY keyword) AS urls
    FROM (SELECT DISTINCT keyword, url FROM ({SIGHTINGS_SQL}) WHERE url IS NOT NULL)
)
SELECT a.keyword AS keyword_a, b.keyword AS keyword_b, count(*) AS shared_urls,
       a.urls AS urls_a, b.urls AS urls_b, count(*) / (a.urls + b.urls - count(*)) AS overlap
FROM found a JOIN found b ON a.url = b.url AND a.keyword < b.keyword
GROUP BY a.keyword, b.keyword, a.urls, b.urls
"""


def relisting_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group listings that represent the same item posted under different URLs."""
    groups = relisting.find_relisting_groups(read_sightings(spark, data_dir))
    return groups.select("url", "group_url", "group_size")


RELISTING_GROUPS_SQL = f"""
WITH RECURSIVE sightings AS (FROM ({SIGHTINGS_SQL}) WHERE url IS NOT NULL), marks AS (
    FROM (SELECT url, 'picture ' || split_part(image_url, '?', 1) AS mark
          FROM sightings WHERE image_url IS NOT NULL
          UNION SELECT url, 'text ' || description FROM sightings WHERE length(description) > 50)
    QUALIFY count(*) OVER (PARTITION BY mark) <= 20
), links AS MATERIALIZED (
    SELECT DISTINCT a.url AS source, b.url AS target FROM marks a JOIN marks b USING (mark)
), labels(url, group_url) USING KEY (url) AS (
    SELECT DISTINCT url, url FROM sightings
    UNION ALL
    SELECT target, min(changed.group_url)
    FROM labels changed JOIN links ON source = changed.url
    JOIN recurring.labels held ON held.url = target
    WHERE changed.group_url < held.group_url GROUP BY target
)
SELECT url, group_url, count(*) OVER (PARTITION BY group_url) AS group_size FROM labels
"""
