"""Tests for streaming jobs under restarts, replays and out-of-order data."""

from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from listingflow.jobs import streams
from listingflow.operators.ingest import to_typed
from listingflow.sinks import hourly
from listingflow.sinks.daily import UPSERTED
from listingflow.sinks.listing_table import LISTINGS
from listingflow.sinks.raw_files import RECORDS
from listingflow.sources.tables import BATCH_BYTES_SETTING, stream_table
from listingflow.storage.folder import Folder
from listingflow.streaming.detail_matches import MATCHES
from listingflow.streaming.first_seen import ANNOUNCEMENTS
from listingflow.streaming.hourly_counts import COUNTS
from listingflow.streaming.landing_counts import LANDINGS
from listingflow.streaming.price_drops import ALERTS
from listingflow.streaming.snapshots import daily_tables
from tests.rows import result_html, run, search_page, sighting, url
from tests.support import session_settings, values, write_rows


class LandingZone:
    """Test helper that writes files to an input folder and runs streaming jobs on it."""

    def __init__(self, warehouse, folder: Path):
        self.warehouse = warehouse
        self.folder = folder
        self.files = 0

    def add(self, table, *rows):
        """Write rows to a temporary file and rename it, so streams never read a partial file."""
        self.files += 1
        staging_path = self.folder / f"{table}.parquet" / "_draft"
        write_rows(staging_path, table, rows)
        staging_path.rename(staging_path.with_name(f"{self.files}.parquet"))

    def catch_up(self, stream_name):
        streams.run(
            self.warehouse.spark, str(self.folder), self.warehouse.folder, stream_name
        )

    def values(self, table, *columns):
        return sorted(map(tuple, self.warehouse.read(table).select(*columns).collect()))


@pytest.fixture
def landing(warehouse, tmp_path):
    (tmp_path / "input").mkdir()
    return LandingZone(warehouse, tmp_path / "input")


def land_run(landing, stream_name, run_id, items, price):
    """Write a scrape run to the landing zone in the given stream's input format."""
    if stream_name in ("ingest-raw-files", "clean-and-load"):
        records = "".join(f"iPhone 13,{price},{url(item)},k\n" for item in items)
        (landing.folder / f"{run_id}.csv").write_text(
            f"title,price,url,keyword\n{records}"
        )
        return
    ts = f"2025-03-0{run_id} 09:00:00"
    landing.add("scrape_runs", run(run_id, ts))
    landing.add(
        "raw_listings",
        *(sighting(run_id, n, price=price, scraped_at=ts) for n in items),
    )
    landing.add("search_pages", search_page(run_id, result_html(*items)))
    landing.add("detail_pages")


@pytest.mark.parametrize(
    ("name", "table", "column", "expected"),
    [
        ("ingest-raw-files", RECORDS, "record_no", [1, 1, 2, 2, 3, 3]),
        ("clean-and-load", LISTINGS, "price_numeric", [8000, 8000, 8000, 9000, 9000]),
        ("first-seen", ANNOUNCEMENTS, "run_id", [1, 1, 1, 2, 2]),
        ("price-drops", ALERTS, "new_price", [8000]),
        ("hourly-counts", COUNTS, "sightings", [3, 3]),
        ("landing-counts", LANDINGS, "sightings", [6]),
        ("hourly-snapshots", hourly.ROWS, "run_id", [1, 1, 1, 2, 2, 2]),
        ("daily-tables", UPSERTED.table, "run_id", [1, 1, 1, 2, 2, 2]),
        ("match-details", MATCHES, "run_id", [1, 1, 1, 2, 2, 2]),
    ],
)
def test_writes_exactly_once_despite_failures_before_and_after_commit(
    landing, monkeypatch, name, table, column, expected
):
    original_create_text = Folder.create_text

    def inject_failure(*args):
        if fail_after_commit:
            original_create_text(*args)
        raise InterruptedError

    land_run(landing, name, 1, [1, 2, 3], "฿9000")
    landing.catch_up(name)
    land_run(landing, name, 2, [3, 4, 5], "฿8000")
    for fail_after_commit in (False, True):
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(Folder, "create_text", inject_failure)
            landing.catch_up(name)
    landing.catch_up(name)
    assert [value for (value,) in landing.values(table, column)] == expected


def test_splits_backlog_into_micro_batches_and_counts_late_rows(spark, landing):
    for day in (4, 30, 1, 4):
        landing.add("raw_listings", sighting(day, 1, landed_at=datetime(2025, 3, day)))
    with session_settings(spark, {BATCH_BYTES_SETTING: 1}):
        landing.catch_up("landing-counts")
    assert landing.warehouse.last_batch("landing_counts") == 3
    assert [
        count for _, count in landing.values(LANDINGS, "landed_hour", "sightings")
    ] == [1, 2, 1]


def test_hourly_counts_ignore_duplicates_and_tolerate_future_timestamps(landing):
    landing.add(
        "raw_listings", sighting(1, 1), sighting(1, 2, scraped_at="2099-01-01 00:00:00")
    )
    landing.catch_up("hourly-counts")
    landing.add("raw_listings", sighting(1, 1), sighting(2, 1, price="Free"))
    landing.catch_up("hourly-counts")
    assert landing.values(COUNTS, "hour_start", "sightings", "with_price") == [
        (datetime(2025, 3, 1, 9), 2, 1),
        (datetime(2099, 1, 1), 1, 1),
    ]


def test_running_stream_picks_up_runs_logged_after_startup(spark, landing):
    landing.add("scrape_runs")
    landing.add("raw_listings")
    sightings_df = stream_table(
        spark, str(landing.folder / "raw_listings.parquet"), "raw_listings"
    )
    job = daily_tables(to_typed(sightings_df), str(landing.folder))
    query = job.start(landing.warehouse.folder, every="1 second")
    try:
        for run_id, price in {2: "฿8,000", 1: "฿9,000"}.items():
            landing.add("scrape_runs", run(run_id, f"2025-03-01 0{run_id}:00"))
            landing.add(
                "raw_listings",
                sighting(run_id, 7, price=price),
                sighting(run_id, run_id),
            )
            query.processAllAvailable()
    finally:
        query.stop()
    current_df = UPSERTED.current(landing.warehouse)
    assert values(current_df, "row_no", "run_id") == [(1, 1), (2, 2), (7, 2)]


def test_detail_match_is_updated_when_earlier_search_page_arrives_late(landing):
    fetch = {"run_id": 1, "url": url(1), "html": "<html></html>"}
    landing.add(
        "detail_pages", fetch | {"fetch_id": 7, "fetched_at": datetime(2025, 3, 2, 1)}
    )
    landing.add("search_pages")
    results = []
    for page_id, fetched_at in enumerate(
        [None, datetime(2025, 3, 2), datetime(2025, 3, 1, 23)]
    ):
        if fetched_at:
            page = search_page(
                1, result_html(1), page_id=page_id, fetched_at=fetched_at
            )
            landing.add("search_pages", page)
        landing.catch_up("match-details")
        results.append(landing.values(MATCHES, "first_seen", "fetch_id"))
    assert results == [
        [],
        [(datetime(2025, 3, 2), 7)],
        [(datetime(2025, 3, 1, 23), None)],
    ]


@pytest.mark.parametrize(
    ("name", "table", "rows"),
    [("ingest-raw-files", RECORDS, 6), ("clean-and-load", LISTINGS, 4)],
)
def test_raw_csv_files_are_ingested_exactly_once(landing, name, table, rows):
    for first_item in (1, 2):
        records = (
            f"iPhone 13,฿1,{url(item)},k\n"
            for item in range(first_item, first_item + 3)
        )
        body = "title,price,url,keyword\n" + "".join(records)
        (landing.folder / f"{first_item}.csv").write_text(body)
        landing.catch_up(name)
    landing.catch_up(name)
    assert len(landing.values(table, "url")) == rows
