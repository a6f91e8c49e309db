"""Queries that plan searches and extract listings from fetched pages."""

from pyspark.sql import DataFrame, SparkSession

from listingflow.functions.urls import DEFAULT_SITE, Site
from listingflow.operators import details, harvest, searches
from listingflow.operators.keyed import semi_join
from listingflow.schemas import CARD_LISTING, LISTING
from listingflow.sinks.quarantine import FAULTY_PAGES, INVALID_RUNS
from listingflow.sinks.searches import PLANNED_SEARCHES
from listingflow.sources.tables import read_runs, read_table
from listingflow.storage.warehouse import Warehouse


def plan_searches(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    site: Site = DEFAULT_SITE,
) -> DataFrame:
    """Build the search URLs to fetch for each valid run, quarantining invalid runs."""
    warehouse = Warehouse.at(spark, output_dir)
    runs = read_runs(spark, data_dir)
    with warehouse.update() as update:
        update.replace(PLANNED_SEARCHES, searches.build_search_plan(runs, site))
        update.replace(
            INVALID_RUNS, searches.validate_settings(runs).where("NOT is_valid")
        )
    return warehouse.read(PLANNED_SEARCHES)


PLAN_SEARCHES_SQL = """
SELECT run_id, keyword_no::INTEGER AS keyword_no, keyword,
       'https://market.example/marketplace/' || url_encode(search_location) || '/search?query='
           || url_encode(keyword) || '&sortBy=creation_time_descend&radius=' || radius_km
           AS search_url,
       max_items
FROM (SELECT *, unnest(keywords) AS keyword, generate_subscripts(keywords, 1) AS keyword_no
      FROM scrape_runs)
WHERE max_items BETWEEN 1 AND 200 AND keyword IS NOT NULL
"""


def harvest_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract listing links and their canonical URLs from the complete search pages."""
    links = harvest.extract_links(read_table(spark, data_dir, "search_pages"))
    return links.select("page_id", "link_no", "href", "url").distinct()


def harvest_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the title, price, location and image URL from the card enclosing each listing link."""
    cards = harvest.extract_cards(read_table(spark, data_dir, "search_pages"))
    columns = ["page_id", "link_no", "url", "title", "price", "location", "image_url"]
    return cards.select(*columns).distinct()


def harvest_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract listings with valid titles per search, deduplicated by URL, up to the run's limit."""
    pages = read_table(spark, data_dir, "search_pages")
    runs = read_runs(spark, data_dir)
    return harvest.harvest(pages, runs).select("run_id", "item_no", *CARD_LISTING)


def merge_keyword_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each run's results, attributing each listing to the first keyword that found it."""
    pages = read_table(spark, data_dir, "search_pages")
    runs = read_runs(spark, data_dir)
    attributed = searches.attribute_to_keywords(
        harvest.harvest(pages, runs, harvest.MULTI_KEYWORD_RULES)
    )
    return attributed.where("is_kept").select(
        "run_id", "keyword_no", *CARD_LISTING, "found_by"
    )


def keyword_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the listings found and kept per requested keyword, including those with no results."""
    pages = read_table(spark, data_dir, "search_pages")
    runs = read_runs(spark, data_dir)
    attributed = searches.attribute_to_keywords(
        harvest.harvest(pages, runs, harvest.MULTI_KEYWORD_RULES)
    )
    return searches.compute_keyword_yield(
        attributed, semi_join(runs, pages, ["run_id"])
    ).drop("keyword_no")


def scroll_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the new links per additional scroll to find the point of diminishing returns."""
    return harvest.compute_scroll_yield(read_table(spark, data_dir, "search_pages"))


def extract_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the item condition from each complete detail page, with the rule that matched."""
    page_details = details.extract_page_details(
        read_table(spark, data_dir, "detail_pages")
    )
    columns = ["fetch_id", "url", "condition", "condition_found_by AS found_by"]
    return page_details.selectExpr(*columns).distinct()


def extract_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the description from each complete detail page, with the rule that matched."""
    page_details = details.extract_page_details(
        read_table(spark, data_dir, "detail_pages")
    )
    columns = ["fetch_id", "url", "description", "description_found_by AS found_by"]
    return page_details.selectExpr(*columns).distinct()


def enrich_with_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each listing with the condition and description from its detail page, if any."""
    pages = read_table(spark, data_dir, "search_pages")
    runs = read_runs(spark, data_dir)
    listings = harvest.harvest(pages, runs, harvest.DETAIL_RULES)
    enriched = details.enrich(listings, read_table(spark, data_dir, "detail_pages"))
    return enriched.select("run_id", "item_no", *LISTING, "fetch_id")


def quarantine_pages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    site: Site = DEFAULT_SITE,
) -> DataFrame:
    """Quarantine unusable pages with their failure reason so that they can be refetched."""
    pages = (
        read_table(spark, data_dir, name) for name in ("search_pages", "detail_pages")
    )
    faulty_pages = harvest.faulty_pages(*pages, site)
    warehouse = Warehouse.at(spark, output_dir)
    with warehouse.update() as update:
        update.replace(FAULTY_PAGES, faulty_pages)
    return warehouse.read(FAULTY_PAGES).drop("html")
