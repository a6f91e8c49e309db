"""Build the backlog of search and detail pages that the crawler still needs to fetch."""

from pyspark.sql import DataFrame, SparkSession

from listingflow.functions.urls import DEFAULT_SITE, Site
from listingflow.operators import backlog, searches
from listingflow.operators.harvest import MULTI_KEYWORD_RULES, SEARCH_KEY, harvest
from listingflow.sinks.searches import CRAWL_STATUS, PENDING_PAGES
from listingflow.sources.tables import read_runs, read_table_or_empty
from listingflow.storage.scratch import materialise
from listingflow.storage.warehouse import Warehouse


def run(
    spark: SparkSession, input_dir: str, output_dir: str, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Overwrite the list of pending URLs and return the crawl status of every requested URL.

    The page tables need not exist yet: before the first crawl, every planned search is pending.
    """
    runs = read_runs(spark, input_dir)
    pages = read_table_or_empty(spark, input_dir, "search_pages")
    detail_pages = read_table_or_empty(spark, input_dir, "detail_pages")
    valid_runs = searches.validate_settings(runs).where("is_valid")
    warehouse = Warehouse(spark, output_dir)
    with warehouse.update() as update:
        planned_results = harvest(
            pages, valid_runs, MULTI_KEYWORD_RULES.on(site)
        ).dropna(subset="keyword_no")
        listings = materialise(
            planned_results.select(*SEARCH_KEY, "scroll_no", "url", "fetch_details")
        )
        search_status = backlog.get_search_status(
            searches.build_search_plan(runs, site), pages, listings
        )
        update.replace(
            CRAWL_STATUS,
            search_status.union(backlog.get_detail_status(listings, detail_pages)),
        )
        update.replace(PENDING_PAGES, update.written(CRAWL_STATUS).where("pending"))
    return warehouse.read(CRAWL_STATUS)
