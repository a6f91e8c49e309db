"""Extract listings from search pages, write each run as CSV and summarise it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listingflow.functions.urls import DEFAULT_SITE, Site
from listingflow.operators.cleaning import with_numeric_price
from listingflow.operators.harvest import BASIC_RULES, harvest
from listingflow.operators.keyed import semi_join
from listingflow.operators.quality import collect_distinct_per_run
from listingflow.schemas import RUN
from listingflow.sinks.raw import HARVESTS
from listingflow.sources.tables import read_runs, read_table
from listingflow.storage.warehouse import Warehouse


def run(
    spark: SparkSession, input_dir: str, output_dir: str, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Write the listings of every logged run that has pages, overwriting its existing rows.

    Returns each run's listing count, locations and price range, computed from the stored rows.
    """
    warehouse = Warehouse(spark, output_dir)
    pages = read_table(spark, input_dir, "search_pages")
    logged_runs = read_runs(spark, input_dir)
    runs = semi_join(logged_runs.select(*RUN), pages, ["run_id"])
    with warehouse.update() as update:
        update.merge(
            HARVESTS,
            harvest(pages, logged_runs, BASIC_RULES.on(site)),
            ["run_id"],
            runs,
        )
    return _summarise(runs, warehouse.read_beside(HARVESTS, runs))


def _summarise(runs: DataFrame, listings: DataFrame) -> DataFrame:
    priced_listings = with_numeric_price(listings)
    run_stats = priced_listings.groupBy("run_id").agg(
        F.count("*").alias("total_items"),
        F.min("price_numeric").alias("min_price"),
        F.max("price_numeric").alias("max_price"),
    )
    locations = collect_distinct_per_run(listings, "location", "locations")
    summary = runs.join(run_stats, "run_id", "left").join(locations, "run_id", "left")
    return summary.select(
        "run_id",
        F.zeroifnull("total_items").alias("total_items"),
        F.coalesce("locations", F.array()).alias("locations"),
        "min_price",
        "max_price",
    )
