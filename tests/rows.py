"""Factories for the synthetic runs, sightings and pages used in the scenario tests."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from listingflow.operators.ingest import to_typed
from listingflow.schemas import INPUT_TABLES
from tests.support import make_df

AS_OF = datetime(2025, 4, 15, 12)


def url(item: int) -> str:
    return f"https://market.example/marketplace/item/{item}/"


def run(run_id: int, started_at: str, **overrides) -> dict:
    return {
        "run_id": run_id,
        "schedule_id": 1,
        "flow_name": "main",
        "started_at": datetime.fromisoformat(started_at),
        "keywords": ["iphone 13"],
        "search_location": "bangkok",
        "radius_km": 20,
        "max_items": 50,
        "fetch_details": True,
    } | overrides


def sighting(run_id: int, item: int, **overrides) -> dict:
    return {
        "run_id": run_id,
        "row_no": item,
        "title": "iPhone 13",
        "price": "฿9,000",
        "url": url(item),
        "scraped_at": "2025-03-01 09:00:00",
        "keyword": "iphone 13",
        "landed_at": datetime(2025, 3, 1, 10),
    } | overrides


def result_html(*items: int, price: str = "฿9,000") -> str:
    card_template = '<div><a href="{}"><span>iPhone 13</span></a><span>{}</span></div>'
    return f"<html>{''.join(card_template.format(url(item), price) for item in items)}</html>"


def search_page(run_id: int, html: str | None, **overrides) -> dict:
    return {
        "page_id": run_id,
        "run_id": run_id,
        "keyword": "iphone 13",
        "scroll_no": 1,
        "fetched_at": datetime(2025, 3, 1, run_id),
        "html": html,
    } | overrides


def make_runs_df(spark: SparkSession, *runs: dict) -> DataFrame:
    return make_df(spark, INPUT_TABLES["scrape_runs"], runs)


def make_typed_sightings_df(spark: SparkSession, *sightings: dict) -> DataFrame:
    return to_typed(make_df(spark, INPUT_TABLES["raw_listings"], sightings))
