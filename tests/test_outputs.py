"""Tests for job output locations, compatibility with external readers, and retention."""

import csv
from datetime import date
from pathlib import Path

import pytest

from listingflow import cli
from listingflow.functions.urls import Site
from listingflow.jobs import (
    archive,
    archive_retention,
    crawl_backlog,
    daily_csv,
    multi_site,
    product_upload,
    snapshots,
)
from listingflow.plans import files
from listingflow.schemas import LISTING
from listingflow.sinks import (
    clean,
    listing_table,
    quarantine,
    raw,
    raw_files,
    reports,
    searches,
)
from listingflow.storage.warehouse import Warehouse
from tests import brute_force
from tests.rows import AS_OF, result_html, run, search_page, sighting
from tests.support import (
    assert_same_rows,
    load_table,
    collect_rows,
    values,
    write_tables,
)

SHOP = Site("shop.example", "/offer/", "https://shop.example/find%20/")


@pytest.mark.parametrize(
    ("job", "tables"),
    {
        "plan-searches": [searches.PLANNED_SEARCHES, quarantine.INVALID_RUNS],
        "read-raw-files": [raw_files.RECORDS, quarantine.BAD_RECORDS],
        "read-documents": [files.DOCUMENT_ITEMS, quarantine.INVALID_JSON],
        "cleaning-rejects": [clean.REJECTS],
        "conform-to-table": [listing_table.STAGED, listing_table.beyond_limits({})],
        "quality-report": [reports.RUN_QUALITY],
    }.items(),
)
def test_side_outputs_are_written_to_output_folder(warehouse, odd_dir, job, tables):
    cli.main([job, odd_dir, warehouse.folder])
    assert all(collect_rows(warehouse.read(table)) for table in tables)
    assert all(
        row.problems for row in warehouse.read(quarantine.INVALID_RUNS).collect()
    )
    assert all(
        len(row.price) <= 50 for row in warehouse.read(listing_table.STAGED).collect()
    )


def test_quarantined_pages_include_source_html(warehouse, odd_dir):
    cli.main(["quarantine-pages", odd_dir, warehouse.folder])
    html_by_page_id = {
        page["page_id"]: page["html"] for page in load_table(odd_dir, "search_pages")
    }
    quarantined = (
        warehouse.read(quarantine.FAULTY_PAGES).where("page_kind = 'search'").collect()
    )
    assert quarantined and all(
        row.html == html_by_page_id[row.source_id] for row in quarantined
    )


def test_cli_extracts_listings_from_custom_site(spark, warehouse, tmp_path):
    html = (
        '<html><div><a href="/offer/7?from=x"><span>Galaxy S9</span></a></div></html>'
    )
    pages = [search_page(1, html), search_page(1, result_html(1), page_id=2)]
    folder = write_tables(
        tmp_path / "in", scrape_runs=[run(1, "2025-03-01")], search_pages=pages
    )
    shop_arg = f"{SHOP.host},{SHOP.listing_path},{SHOP.search_address}"
    cli.main(["listing-etl", folder, warehouse.folder, "--site", shop_arg])
    listings_df = warehouse.read(listing_table.LISTINGS)
    assert values(listings_df, "url") == [("https://shop.example/offer/7",)]

    for site in (
        shop_arg,
        "market.example,/marketplace/item/,https://market.example/",
        shop_arg,
    ):
        cli.main(["multi-site", folder, str(tmp_path / "sites"), "--sites", site])
    site_warehouse = multi_site.get_site_warehouse(spark, str(tmp_path / "sites"), SHOP)
    assert (site_warehouse.version(), len(list((tmp_path / "sites").iterdir()))) == (
        2,
        2,
    )
    assert (
        site_warehouse.read(searches.PLANNED_SEARCHES)
        .first()
        .search_url.startswith(SHOP.search_address)
    )
    for table in (multi_site.RAW_RUNS, clean.CLEAN_RUNS):
        assert values(clean.read_clean_run(site_warehouse, 1, table), "title") == [
            ("Galaxy S9",)
        ]


def test_backlog_reports_stop_reason_for_each_search(spark, warehouse, tmp_path):
    items_by_keyword = {
        "exhausted": [1] * 6,
        "full": range(101),
        "scroll_limit": range(100),
        "unfinished": [1] * 5 + [2] * 5,
    }
    pages = [search_page(1, "<html>", keyword="failed", page_id=0)]
    for keyword, items in items_by_keyword.items():
        for page_id, item in enumerate(items, start=len(pages)):
            page_fields = {
                "keyword": keyword,
                "page_id": page_id,
                "scroll_no": 2 * page_id,
            }
            pages.append(search_page(1, result_html(item), **page_fields))
    keywords = [*items_by_keyword, "failed", "never_fetched"]
    runs = [run(1, "2025-03-01", keywords=keywords, max_items=101, fetch_details=False)]
    folder = write_tables(tmp_path / "in", scrape_runs=runs, search_pages=pages)

    statuses = crawl_backlog.run(spark, folder, warehouse.folder).collect()
    assert len(statuses) == 6 and all(
        f"query={row.status}&" in row.url for row in statuses
    )
    assert warehouse.read(searches.PENDING_PAGES).count() == 3


def test_retention_drops_expired_runs_only_on_request_and_keeps_others_readable(
    spark, tmp_path
):
    runs = [run(1, "2025-03-16 23:59"), run(2, "2025-03-17"), run(3, "2025-03-18")]
    rows = [sighting(run_id, 1) for run_id in (1, 2, 3, 9)]
    archive_warehouse, output_warehouse = (
        Warehouse(spark, str(tmp_path / name)) for name in ("archive", "lists")
    )
    folder = write_tables(tmp_path, scrape_runs=runs, raw_listings=rows)
    archive.by_run(spark, folder, archive_warehouse.folder)

    def run_retention(retire):
        report = archive_retention.run(
            spark,
            archive_warehouse.folder,
            output_warehouse.folder,
            AS_OF,
            retire=retire,
        )
        return *report.first()[1:], raw.read_run(archive_warehouse, 1).count()

    assert [run_retention(False), run_retention(True), run_retention(True)] == [
        (1, 0, 1),
        (1, 1, 0),
        (0, 0, 0),
    ]
    [(file_uri,)] = values(output_warehouse.read(raw.EXPIRED_FILES), "address")
    Path(file_uri.removeprefix("file:")).unlink()
    assert values(archive_warehouse.read(raw.RUN_SNAPSHOTS), "run_id") == [(2,), (3,)]
    assert (
        len(raw.read_run(archive_warehouse, 2).inputFiles())
        == raw.read_run(archive_warehouse, 2).count()
        == 1
    )
    assert archive_warehouse.read(raw.UNKNOWN_RUN_ROWS).count() == 1


def test_daily_csv_is_readable_externally_and_overwrites_only_changed_days(
    spark, warehouse, odd_dir, tmp_path
):
    output_dir = tmp_path / "published days"
    snapshots.daily(spark, odd_dir, warehouse.folder)
    published = collect_rows(
        daily_csv.run(spark, warehouse.folder, str(output_dir)).select(*LISTING)
    )
    part_files = set(output_dir.glob("daily/marketplace_*.csv/*.csv"))
    texts = [file.read_bytes().decode() for file in part_files]
    assert all(next(csv.reader(text.split("\n"))) == list(LISTING) for text in texts)
    parsed = (brute_force.parse_csv({"object_key": "", "body": text}) for text in texts)
    records = [row for _, rows in parsed for row in rows]
    assert_same_rows([brute_force.pick(row, *LISTING) for row in records], published)

    late_tables = {
        "scrape_runs": [run(999, "2025-03-09 12:00")],
        "raw_listings": [sighting(999, 999)],
    }
    snapshots.daily(
        spark, write_tables(tmp_path / "late", **late_tables), warehouse.folder
    )
    assert (
        daily_csv.run(spark, warehouse.folder, str(output_dir)).count()
        == len(published) + 1
    )
    assert {file.parent.name for file in part_files if not file.exists()} == {
        "marketplace_20250309.csv"
    }
    object_keys_df = (
        daily_csv.read(spark, str(output_dir), [date(2025, 3, 9)])
        .select("object_key")
        .distinct()
    )
    assert object_keys_df.collect() == [("daily/marketplace_20250309.csv",)]


def test_document_exceeding_native_parser_limit_is_read_and_uploaded(
    spark, warehouse, tmp_path
):
    body = (
        f'{{"padding": "{"x" * 21_000_000}", "items": [{{"id": 1, "value": "kept"}}]}}'
    )
    folder = write_tables(
        tmp_path / "in", json_documents=[{"object_key": "large", "body": body}]
    )
    assert values(files.read_document_items(spark, folder), "item_value") == [("kept",)]
    assert values(product_upload.run(spark, folder, warehouse.folder), "records") == [
        (1,)
    ]


def test_quality_gate_skips_empty_raw_file(spark, tmp_path):
    (tmp_path / "raw").mkdir()
    (tmp_path / "raw" / "empty.csv").touch()
    cli.main(["pack-files", str(tmp_path / "raw"), str(tmp_path / "raw_files.parquet")])
    assert values(files.gate_raw_files(spark, str(tmp_path)), "route") == [
        ("skip_upload",)
    ]
