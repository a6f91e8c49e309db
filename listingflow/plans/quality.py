"""Raw data profiles and data quality reports for clean listings."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from listingflow.functions.urls import DEFAULT_SITE, Site
from listingflow.jobs import detail_tracking, publish_clean
from listingflow.operators import cleaning, daily, quality
from listingflow.operators.keyed import semi_join
from listingflow.operators.profile import TOP_N_BY_SECTION, profile_runs
from listingflow.plans import AS_OF
from listingflow.plans.cleaning import (
    CLEAN_EACH_RUN_SQL,
    CLEAN_LISTINGS_SQL,
    DERIVED_COLUMNS_SQL,
    SIGHTINGS_SQL,
)
from listingflow.schemas import ROW_ID
from listingflow.sinks.reports import CLEANING_COUNTS, RUN_QUALITY, VERIFICATION_METRICS
from listingflow.sources.tables import read_runs, read_sightings, read_table
from listingflow.storage.scratch import materialise
from listingflow.storage.warehouse import Warehouse


def raw_missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values in each raw column, per scraper and overall."""
    raw = read_table(spark, data_dir, "raw_listings")
    profile = quality.profile_missing_values(raw, read_runs(spark, data_dir))
    return profile.select(
        "flow_name", "column_name", "row_count", "missing", "completeness_pct"
    )


RAW_MISSING_PROFILE_SQL = """
WITH cells AS (
    UNPIVOT (SELECT run_id, coalesce(COLUMNS(* EXCLUDE (run_id, row_no, landed_at))::VARCHAR, '')
             FROM raw_listings)
    ON COLUMNS(* EXCLUDE (run_id)) INTO NAME column_name VALUE cell
)
SELECT flow AS flow_name, column_name, count(*) AS row_count,
       count(*) FILTER (cell IN ('', 'N/A', 'null', 'None')) AS missing,
       100 * (row_count - missing) / row_count AS completeness_pct
FROM (SELECT cells.*, coalesce(flow_name, 'unknown') AS flow
      FROM cells LEFT JOIN scrape_runs USING (run_id))
GROUP BY column_name, ROLLUP (flow)
"""


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each run's raw row count, duplicate URLs, detail coverage, keywords and locations."""
    return quality.summarise_runs(read_sightings(spark, data_dir))


RUN_SUMMARY_SQL = f"""
SELECT run_id, count(*) AS total_items, count(*) - count(DISTINCT [url]) AS duplicate_urls,
       count(condition) AS with_condition, count(description) AS with_description,
       list_sort(list_distinct(list(keyword))) AS keywords,
       count(DISTINCT location) AS distinct_locations,
       list_sort(list_distinct(list(location)))[:5] AS first_locations
FROM ({SIGHTINGS_SQL}) GROUP BY run_id
"""


def run_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each run: missing values per raw column, price categories, top models and locations."""
    sightings = read_sightings(spark, data_dir).select(
        *ROW_ID, "url", "title", "price", "location"
    )
    deduplicated = cleaning.with_numeric_price(
        cleaning.deduplicate_listings(sightings, ["row_no"], ["run_id"])
    )
    cleaned = materialise(
        cleaning.standardise(deduplicated).select("run_id", *TOP_N_BY_SECTION)
    )
    return profile_runs(read_table(spark, data_dir, "raw_listings"), cleaned)


RUN_PROFILE_SQL = f"""
WITH cells AS (
    UNPIVOT (SELECT run_id, coalesce(COLUMNS(* EXCLUDE (run_id, row_no, landed_at))::VARCHAR, '')
             FROM raw_listings)
    ON COLUMNS(* EXCLUDE (run_id)) INTO NAME item VALUE cell
), labels AS (
    UNPIVOT (SELECT run_id, price_category, phone_model, location_clean FROM ({CLEAN_EACH_RUN_SQL}))
    ON price_category, phone_model, location_clean INTO NAME section VALUE item
), counts AS (
    SELECT run_id, 'missing' AS section, item,
           count(*) FILTER (cell IN ('', 'N/A', 'null', 'None')) AS row_count, count(*) AS all_rows
    FROM cells GROUP BY run_id, item
    UNION ALL
    SELECT run_id, section, item, count(*), sum(count(*)) OVER (PARTITION BY run_id, section)
    FROM labels GROUP BY run_id, section, item
)
SELECT run_id, section, item,
       row_number() OVER (PARTITION BY run_id, section ORDER BY row_count DESC, item)::INT AS place,
       row_count, 100 * row_count / all_rows AS share_pct
FROM counts
QUALIFY place <= CASE section WHEN 'phone_model' THEN 10 WHEN 'location_clean' THEN 5 ELSE place END
"""


def schedule_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each schedule's empty runs and runs that arrived too late for their daily table."""
    return quality.compute_schedule_health(
        read_sightings(spark, data_dir), read_runs(spark, data_dir)
    )


SCHEDULE_HEALTH_SQL = """
SELECT schedule_id, count(DISTINCT run_id) AS runs, count(*) FILTER (row_no IS NULL) AS empty_runs,
       count(DISTINCT run_id) FILTER (landed_at::DATE > started_at::DATE) AS late_runs,
       count(row_no) AS rows_delivered,
       floor(max(epoch_us(landed_at) - epoch_us(started_at)) / 3600e6)::BIGINT
           AS longest_delay_hours,
       max(landed_at) AS last_delivery
FROM scrape_runs
LEFT JOIN (SELECT DISTINCT run_id, row_no, landed_at FROM raw_listings) USING (run_id)
GROUP BY schedule_id
"""


def cleaning_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows affected by each cleaning step per run, to show where rows are dropped."""
    sightings = read_sightings(spark, data_dir).select(
        *ROW_ID, "url", "title", "price", "location"
    )
    return cleaning.count_rows_by_step(sightings, ["row_no"], batch=["run_id"])


CLEANING_STEPS_SQL = f"""
WITH ranked AS (
    SELECT *, title IS NOT NULL AND url IS NOT NULL AS complete,
           complete AND row_number() OVER (PARTITION BY run_id, url, complete ORDER BY row_no) = 1
               AS kept,
           contains(url, 'market.example/marketplace/item/') AS on_site
    FROM ({DERIVED_COLUMNS_SQL})
), bounded AS (
    SELECT *, quantile_cont(price_numeric, [0.01, 0.99]) FILTER (kept) OVER (PARTITION BY run_id)
               AS bounds
    FROM ranked
)
SELECT run_id, count(*) AS initial_rows, count(*) FILTER (NOT complete) AS incomplete_rows,
       count(*) FILTER (complete AND location IS NULL) AS locations_filled,
       count(*) FILTER (complete AND price IS NULL) AS prices_filled,
       count(*) FILTER (complete AND NOT kept) AS duplicate_urls,
       count(*) FILTER (
           kept AND price_numeric NOT BETWEEN round(bounds[1], 4) AND round(bounds[2], 4))
           AS outliers_flagged,
       count(*) FILTER (kept AND NOT on_site) AS invalid_urls,
       count(*) FILTER (kept AND on_site AND length(title_clean) >= 200) AS long_titles,
       count(*) FILTER (kept AND on_site AND length(title_clean) < 200) AS final_rows
FROM bounded GROUP BY run_id
"""


def tracking_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the tracking job's report for each run with search pages, without writing output."""
    pages = read_table(spark, data_dir, "search_pages")
    runs = semi_join(read_runs(spark, data_dir), pages, ["run_id"])
    details = read_table(spark, data_dir, "detail_pages")
    batches = detail_tracking.build_harvest_batches(pages, details, runs)
    return detail_tracking.build_report(
        runs, batches, daily.assign_snapshot_days(batches, runs)
    )


def quality_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    site: Site = DEFAULT_SITE,
) -> DataFrame:
    """Write each run's cleaning report as JSON and read it back."""
    sightings = read_sightings(spark, data_dir).select(
        *ROW_ID, "url", "title", "price", "location"
    )
    flagged = cleaning.deduplicate_and_flag_outliers(sightings, ["row_no"], ["run_id"])
    cleaned = cleaning.standardise(flagged, site)
    cleaned = materialise(cleaned.select("run_id", *quality.DESCRIBED_COLUMNS))
    report = quality.describe(
        quality.count_rows(sightings, ["run_id"]), cleaned, ["run_id"]
    )
    warehouse = Warehouse.at(spark, output_dir)
    with warehouse.update() as update:
        update.replace(RUN_QUALITY, report.select("run_id", "cleaning_report.*"))
    price_range = (
        f"price_range.{name} AS {name}_price" for name in quality.PRICE_RANGE
    )
    return warehouse.read(RUN_QUALITY).selectExpr(
        "run_id", *CLEANING_COUNTS, *price_range
    )


QUALITY_REPORT_SQL = f"""
SELECT run_id, initial_rows, count(url) AS final_rows, initial_rows - count(url) AS rows_removed,
       count(url) - count(price_numeric) AS missing_prices,
       count(*) FILTER (is_price_outlier) AS price_outliers,
       count(DISTINCT phone_model) AS unique_models,
       min(price_numeric) AS min_price, max(price_numeric) AS max_price,
       avg(price_numeric) AS mean_price, median(price_numeric) AS median_price
FROM (SELECT run_id, count(*) AS initial_rows FROM raw_listings GROUP BY run_id)
LEFT JOIN ({CLEAN_EACH_RUN_SQL}) USING (run_id) GROUP BY run_id, initial_rows
"""


def verification_report(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, strict: bool = False
) -> DataFrame:
    """Publish the clean listings, verify the stored files, and return the verification metrics.

    With ``strict``, a failed check raises ``VerificationError``.
    """
    output_dir = Warehouse.scratch(spark).folder
    publish_clean.run(spark, data_dir, output_dir, as_of)
    report = publish_clean.verify(spark, data_dir, output_dir, as_of, strict)
    return report.select(*VERIFICATION_METRICS)


VERIFICATION_REPORT_SQL = f"""
SELECT count(*) AS total_rows, count(price_numeric) AS price_count,
       avg(price_numeric) AS mean_price, median(price_numeric) AS median_price,
       stddev_samp(price_numeric) AS std_price,
       min(price_numeric) AS min_price, max(price_numeric) AS max_price,
       avg(100 * (title_clean IS NOT NULL)::INTEGER) AS title_pct,
       avg(100 * (price_numeric IS NOT NULL)::INTEGER) AS price_pct,
       avg(100 * (location_clean IS NOT NULL)::INTEGER) AS location_pct,
       avg(100 * is_price_outlier::INTEGER) AS outlier_pct,
       count(*) - count(DISTINCT url) AS duplicate_urls, count(*) > 0 AS passed
FROM ({CLEAN_LISTINGS_SQL})
"""
