"""End-to-end jobs, each run once against an empty output directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from listingflow.functions.urls import Site
from listingflow.jobs import (
    basic_scrape,
    crawl_backlog,
    detail_tracking,
    listing_etl,
    multi_keyword,
    multi_site,
    product_etl,
    product_upload,
    reprocess_raw_files,
)
from listingflow.plans import AS_OF
from listingflow.sources.tables import table_path
from listingflow.storage.scratch import new_scratch_path

# A mirror of the marketplace, and the advertising network that links into it.
PARTNER_SITES = (
    Site("mirror.example", "/marketplace/item/", "https://mirror.example/marketplace/"),
    Site(
        "ads.example", "/out/marketplace/item/", "https://ads.example/out/marketplace/"
    ),
)


def listing_etl_job(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Extract, archive, clean, load and verify every run; return the keyed listing table."""
    return listing_etl.run(
        spark, data_dir, new_scratch_path(spark, "listing-etl"), as_of
    )


def multi_keyword_job(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Extract, merge, validate and store listings for all keywords; return a summary per run."""
    return multi_keyword.run(
        spark, data_dir, new_scratch_path(spark, "multi-keyword"), as_of
    )


def multi_site_job(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Plan, extract and clean every run for each partner site; return the clean rows."""
    return multi_site.run(
        spark, data_dir, new_scratch_path(spark, "sites"), as_of, PARTNER_SITES
    )


def crawl_backlog_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the URLs still to be fetched; return the crawl status of every target URL."""
    return crawl_backlog.run(spark, data_dir, new_scratch_path(spark, "crawl-backlog"))


def detail_tracking_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track listings and their details by hour and day; return the daily tables."""
    return detail_tracking.run(
        spark, data_dir, new_scratch_path(spark, "detail-tracking")
    )


def basic_scrape_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract and store listings; return each run's row count, locations and price range."""
    return basic_scrape.run(spark, data_dir, new_scratch_path(spark, "basic-scrape"))


def reprocess_raw_files_job(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Rebuild and verify the processed layer from the raw CSV snapshots; return its rows."""
    raw_dir = table_path(data_dir, "raw_files")
    output_dir = new_scratch_path(spark, "reprocess")
    return reprocess_raw_files.run(spark, raw_dir, output_dir, as_of, packed=True)


def product_upload_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upload product snapshots and JSON documents; return an inventory of both storage areas."""
    return product_upload.run(
        spark, data_dir, new_scratch_path(spark, "product-upload")
    )


PRODUCT_UPLOAD_JOB_SQL = """
SELECT 'raw-data' AS area, file_key AS object_key, count(*) AS records
FROM product_rows GROUP BY ALL
UNION ALL
SELECT 'processed-data', object_key, coalesce(json_array_length(content, '$.items'), 0)::BIGINT
FROM (SELECT object_key, try_cast(body AS JSON) AS content FROM json_documents)
WHERE json_type(content) = 'OBJECT'
"""


def product_etl_job(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Add taxed and discounted prices to the latest product snapshot; return the stored rows."""
    return product_etl.run(
        spark, data_dir, new_scratch_path(spark, "product-etl"), as_of
    )


PRODUCT_ETL_JOB_SQL = f"""
SELECT *, price * 1.07::DOUBLE AS price_with_tax, price * 0.9::DOUBLE AS discount_price,
       TIMESTAMP '{AS_OF}' AS processed_at
FROM product_rows
WHERE file_key = (SELECT max(file_key) FROM product_rows WHERE starts_with(file_key, 'sample_data'))
  AND product_id IS NOT NULL AND price IS NOT NULL
  AND COLUMNS('product_name|category|created_at') NOT IN ('', 'N/A', 'null', 'None')
"""
