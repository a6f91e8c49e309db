"""Plan searches, then extract and clean listings for several sites, with one output folder each."""

import hashlib
import re
from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listingflow.functions.urls import Site
from listingflow.jobs.listing_etl import clean_harvest
from listingflow.operators import searches
from listingflow.operators.harvest import MAIN_RULES, harvest
from listingflow.sinks.clean import CLEAN_RUNS
from listingflow.sinks.raw import HARVESTS
from listingflow.sinks.searches import PLANNED_SEARCHES
from listingflow.sources.tables import read_runs, read_table
from listingflow.storage.warehouse import Warehouse

RAW_RUNS = replace(CLEAN_RUNS, name="raw_by_run", columns=HARVESTS.columns)


def run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    as_of: datetime,
    sites: Sequence[Site],
) -> DataFrame:
    """Overwrite each site's search plan, raw rows and clean rows, and return all clean rows.

    Every page is parsed once per site, extracting the links that match that site's listing path.
    """
    if not sites:
        raise ValueError("Describe at least one site.")
    pages = read_table(spark, input_dir, "search_pages")
    runs = read_runs(spark, input_dir)
    results = []
    for site in dict.fromkeys(sites):
        warehouse = get_site_warehouse(spark, output_dir, site)
        with warehouse.update() as update:
            update.replace(PLANNED_SEARCHES, searches.build_search_plan(runs, site))
            update.replace(RAW_RUNS, harvest(pages, runs, MAIN_RULES.on(site)))
            update.replace(
                CLEAN_RUNS, clean_harvest(update.written(RAW_RUNS), as_of, site)
            )
        results.append(
            warehouse.read(CLEAN_RUNS).select(F.lit(site.host).alias("site_host"), "*")
        )
    return reduce(DataFrame.unionByName, results)


def get_site_warehouse(spark: SparkSession, output_dir: str, site: Site) -> Warehouse:
    """Return a site's warehouse. ``read_clean_run`` reads a run from ``CLEAN_RUNS`` or ``RAW_RUNS``."""
    sanitised_host = re.sub(r"[^A-Za-z0-9.-]", "_", site.host)
    digest = hashlib.sha256(f"{site.host}\n{site.listing_path}".encode()).hexdigest()
    return Warehouse(spark, f"{output_dir}/site-{sanitised_host}-{digest[:12]}")
