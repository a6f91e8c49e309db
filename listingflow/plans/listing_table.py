"""Loading the keyed listing table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listingflow.functions import times
from listingflow.jobs import export_table, table_load
from listingflow.operators.listing_table import (
    PRICE_TYPE,
    check_limits,
    require_unique_urls,
)
from listingflow.plans import AS_OF
from listingflow.plans.cleaning import (
    CLEAN_EACH_RUN_SQL,
    CLEAN_LISTINGS_SQL,
    clean_listings,
)
from listingflow.sinks.listing_table import STAGED, beyond_limits, read_load_stats
from listingflow.sources.tables import read_runs, read_sightings
from listingflow.storage.scratch import materialise
from listingflow.storage.warehouse import Warehouse

# Assumed time of the last sync to the relational replica.
LAST_EXPORT = datetime(2025, 4, 1)

VIOLATIONS_SQL = """
list_filter([if(length(keyword) > 100, 'keyword', NULL),
             if(length(location_clean) > 100, 'location_clean', NULL),
             if(length(phone_model) > 50, 'phone_model', NULL),
             if(length(price) > 50, 'price', NULL),
             if(length(price_category) > 50, 'price_category', NULL),
             if(price_numeric >= 1e8, 'price_numeric', NULL),
             if(length(search_location) > 100, 'search_location', NULL)],
            lambda name: name IS NOT NULL)
"""
LOAD_OFFERS_SQL = f"""
SELECT *, row_number() OVER (PARTITION BY url, accepted ORDER BY started_at, run_id) AS turn
FROM (SELECT *, len({VIOLATIONS_SQL}) = 0 AS accepted FROM ({CLEAN_EACH_RUN_SQL}))
JOIN (SELECT run_id, started_at FROM scrape_runs) USING (run_id)
"""


def conform_to_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Validate clean listings against column limits; stage valid rows and quarantine the rest."""
    checked = materialise(check_limits(clean_listings(spark, data_dir, as_of)))
    with Warehouse.at(spark, output_dir).update() as update:
        update.replace(STAGED, checked.where("accepted"))
        update.replace(beyond_limits({}), checked.where("NOT accepted"))
        require_unique_urls(checked)
    price = F.col("price_numeric").try_cast(PRICE_TYPE)
    return checked.select("url", price, "accepted", "violations")


CONFORM_TO_TABLE_SQL = f"""
SELECT url, try_cast(price_numeric AS DECIMAL(10, 2)) AS price_numeric,
       len(violations) = 0 AS accepted, violations
FROM (SELECT *, {VIOLATIONS_SQL} AS violations FROM ({CLEAN_LISTINGS_SQL}))
"""


def table_upsert(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Upsert all runs into the listing table, updating only numeric price and scrape time on match."""
    return table_load.run(spark, data_dir, Warehouse.scratch(spark).folder, as_of)


# Excludes ``id``, whose values depend on how rows are partitioned across tasks.
TABLE_VALUES_SQL = f"""
WITH loaded AS (FROM ({LOAD_OFFERS_SQL}) WHERE accepted), lasts AS (
    SELECT url, price_numeric::DECIMAL(10, 2) AS last_price, scraped_at AS last_time FROM loaded
    QUALIFY turn = max(turn) OVER (PARTITION BY url)
)
SELECT loaded.* EXCLUDE (run_id, accepted, started_at, turn)
                REPLACE (last_price AS price_numeric, last_time AS scraped_at),
       started_at AS created_at
FROM loaded JOIN lasts USING (url) WHERE turn = 1
"""


def resume_table_load(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Stop a table load halfway, resume it from stored state, and return the load statistics."""
    median_start = (
        read_runs(spark, data_dir)
        .agg(F.percentile_approx("started_at", 0.5))
        .first()[0]
    )
    warehouse = Warehouse.scratch(spark)
    table_load.run(spark, data_dir, warehouse.folder, as_of, until=median_start)
    table_load.run(spark, data_dir, warehouse.folder, as_of)
    return read_load_stats(warehouse)


RESUME_TABLE_LOAD_SQL = f"""
SELECT run_id, count(*) FILTER (accepted AND turn = 1) AS inserted,
       count(*) FILTER (accepted AND turn > 1) AS updated,
       count(*) FILTER (NOT accepted) AS rejected,
       (sum(inserted) OVER (ORDER BY run.started_at, run_id))::BIGINT AS table_rows
FROM scrape_runs run LEFT JOIN ({LOAD_OFFERS_SQL}) USING (run_id)
WHERE run_id IN (SELECT run_id FROM raw_listings) GROUP BY run_id, run.started_at
"""


def export_listing_table(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    last_export: datetime = LAST_EXPORT,
) -> DataFrame:
    """Return the rows to insert or update in a replica last synced at ``last_export``."""
    sightings = read_sightings(spark, data_dir)
    runs = read_runs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    exports = Warehouse.scratch(spark)
    for snapshot in (
        sightings.where(F.col("landed_at") < times.timestamp_literal(last_export)),
        sightings,
    ):
        table_load.load(warehouse, snapshot, runs, as_of)
        changes = export_table.run(spark, warehouse.folder, exports.folder)
    return changes


EXPORTED_VALUES_SQL = f"""
WITH landed AS (FROM raw_listings WHERE landed_at < TIMESTAMP '{LAST_EXPORT}'),
     copied AS (WITH raw_listings AS (FROM landed) FROM ({TABLE_VALUES_SQL}))
SELECT if(url IN (SELECT url FROM copied), 'refresh', 'insert') AS action, *
FROM (FROM ({TABLE_VALUES_SQL}) EXCEPT FROM copied)
"""
