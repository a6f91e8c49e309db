"""Tests for batch job outputs and restart behavior."""

import csv
import inspect
import json
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from listingflow import cli
from listingflow.jobs import (
    basic_scrape,
    convert_records,
    detail_tracking,
    listing_etl,
    multi_keyword,
    product_etl,
    product_upload,
    publish_clean,
    raw_retention,
    reprocess_raw_files,
    table_load,
)
from listingflow.operators import quality
from listingflow.plans.listing_table import TABLE_VALUES_SQL
from listingflow.plans.market import TOP_LOCATIONS_SQL
from listingflow.sinks import hourly, ledger, listing_table, quarantine, raw, reports
from listingflow.sources.tables import read_runs, read_table
from listingflow.storage.folder import Folder
from tests.rows import AS_OF, result_html, run, search_page, sighting, url
from tests.support import (
    assert_same_rows,
    make_df,
    load_table,
    collect_rows,
    run_sql,
    values,
    without_ids,
    write_tables,
)

RUNS = [
    run(1, "2025-03-01 09:00"),
    run(2, "2025-03-01 09:30"),
    run(3, "2025-03-01 11:00"),
    run(4, "2025-04-14 09:00"),
]
PAGES = [
    search_page(1, result_html(1, 2, 3)),
    search_page(2, result_html(3, 4, price="฿8,000")),
    search_page(3, "<html>cut off"),
    search_page(4, result_html(5, 6, 7, price="฿100,000,000")),
]
DETAIL_PAGE = {
    "fetch_id": 1,
    "run_id": 1,
    "url": url(1),
    "fetched_at": datetime(2025, 3, 1, 9),
    "html": "<html><span>Condition</span><span>New</span></html>",
}


@pytest.fixture
def inputs(tmp_path):
    """Return two input folders: one as of the first run, and one as of all four runs."""
    shared_tables = {"scrape_runs": RUNS, "detail_pages": [DETAIL_PAGE]}
    return [
        write_tables(tmp_path / name, search_pages=pages, **shared_tables)
        for name, pages in {"early": PAGES[:1], "late": PAGES}.items()
    ]


@pytest.fixture
def run_with_restarts(spark, warehouse, inputs, monkeypatch):
    """Run a job on partial input, fail the full load before commit, then rerun it twice."""

    def raise_interrupt(*_):
        raise InterruptedError

    def run_job(job, *args):
        partial_dir, full_dir = inputs
        job.run(spark, partial_dir, warehouse.folder, *args)
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(Folder, "create_text", raise_interrupt)
            job.run(spark, full_dir, warehouse.folder, *args)
        result = collect_rows(job.run(spark, full_dir, warehouse.folder, *args))
        assert_same_rows(job.run(spark, full_dir, warehouse.folder, *args), result)
        return result

    return run_job


def data_files(warehouse, table):
    return [
        file
        for folder in warehouse.folders(table)
        for file in Path(folder).glob("part-*")
    ]


def test_listing_etl_writes_each_layer_exactly_once(warehouse, run_with_restarts):
    listings = run_with_restarts(listing_etl, AS_OF)
    assert values(without_ids(listings), "url", "price", "price_numeric") == [
        (url(1), "฿9,000", 9000),
        (url(2), "฿9,000", 9000),
        (url(3), "฿9,000", 8000),
        (url(4), "฿8,000", 8000),
    ]
    for table in (raw.HARVESTS, *listing_etl.PROCESSED.values()):
        assert warehouse.read(table).count() == 8
    assert (
        warehouse.read(listing_table.beyond_limits(listing_table.BY_RUN)).count() == 3
    )
    quarantined_df = warehouse.read(quarantine.UNUSABLE_PAGES)
    assert values(quarantined_df, "page_id", "reason") == [(3, "cut_off")]
    check_results = values(
        warehouse.read(reports.RUN_VERIFICATION), "run_id", "passed", "problems"
    )
    assert check_results == [
        (1, True, []),
        (2, True, []),
        (3, False, ["no_rows"]),
        (4, True, []),
    ]

    with data_files(warehouse, raw.HARVESTS)[0].open(newline="") as file:
        assert next(csv.reader(file)) == list(raw.HARVESTS.columns)
    metadata = pq.read_metadata(
        data_files(warehouse, listing_etl.PROCESSED["parquet"])[0]
    )
    assert metadata.row_group(0).column(0).compression == "SNAPPY"
    json_lines = "".join(
        file.read_text() for file in data_files(warehouse, reports.RUN_QUALITY)
    )
    medians = [
        json.loads(line)["price_range"]["median"] for line in json_lines.splitlines()
    ]
    assert sorted(medians, key=str) == [1e8, 8000, 9000, None]


def test_multi_keyword_writes_only_valid_batches_and_lists_expiring_files(
    warehouse, run_with_restarts
):
    summary = run_with_restarts(multi_keyword, AS_OF)
    assert values(summary, "run_id", "items_stored") == [(1, 3), (2, 0), (3, 0), (4, 3)]
    assert values(warehouse.read(raw.HARVESTS), "run_id") == [(1,)] * 3 + [(4,)] * 3
    assert raw.read_keyword(warehouse, "iphone_13", raw.KEYWORD_HARVESTS).count() == 6
    report = warehouse.read(multi_keyword.REPORTS).where("run_id = 2").first()
    assert (report.issues, report.items_per_keyword) == (["too_few"], {"iphone 13": 2})
    [old_file, _] = sorted(
        data_files(warehouse, raw.HARVESTS), key=lambda file: file.parent.name
    )
    expiring_df = warehouse.read(multi_keyword.EXPIRING_FILES)
    assert values(expiring_df, "address") == [(f"file:{old_file}",)]


def test_detail_tracking_reports_each_run_once(warehouse, run_with_restarts):
    daily_rows = run_with_restarts(detail_tracking)
    assert [run_id for _, run_id in values(daily_rows, "url", "run_id")] == [
        1,
        1,
        2,
        2,
        4,
        4,
        4,
    ]
    for snapshots_df in (hourly.read(warehouse), warehouse.read(hourly.CSV_COPY)):
        assert values(snapshots_df, "run_id") == [(2,)] * 2 + [(4,)] * 3
    metric_cols = (
        "total_items",
        "with_condition",
        "new_items",
        "updated_items",
        "daily_total",
    )
    assert values(
        warehouse.read(detail_tracking.REPORTS), "run_id", *metric_cols, "locations"
    ) == [
        (1, 3, 1, 3, 0, 3, ["Bangkok"]),
        (2, 2, 0, 1, 1, 4, ["Bangkok"]),
        (3, 0, 0, 0, 0, 4, []),
        (4, 3, 0, 3, 0, 3, ["Bangkok"]),
    ]


def test_basic_scrape_overwrites_previous_output(warehouse, run_with_restarts):
    summary = run_with_restarts(basic_scrape)
    assert values(summary, "run_id", "total_items") == [(1, 3), (2, 2), (3, 0), (4, 3)]
    assert warehouse.read(raw.HARVESTS).count() == 8


@pytest.mark.parametrize("broadcast_runs", [0, 100])
def test_incremental_load_matches_full_load(
    spark, warehouse, odd_dir, monkeypatch, broadcast_runs
):
    monkeypatch.setattr(ledger, "BROADCAST_RUNS", broadcast_runs)
    for until in (datetime(2025, 3, 9, 2, 30), datetime(2025, 3, 10), None):
        listings_df = table_load.run(spark, odd_dir, warehouse.folder, AS_OF, until)
    assert_same_rows(without_ids(listings_df), run_sql(TABLE_VALUES_SQL, odd_dir))
    version = warehouse.version()
    table_load.run(spark, odd_dir, warehouse.folder, AS_OF)
    assert warehouse.version() == version


@pytest.mark.parametrize("broadcast_runs", [0, 100])
def test_skips_completed_runs_and_runs_after_cutoff(
    spark, warehouse, inputs, monkeypatch, broadcast_runs
):
    monkeypatch.setattr(ledger, "BROADCAST_RUNS", broadcast_runs)
    claimed_run_ids = []
    for folder in inputs:
        runs = read_runs(spark, folder)
        pages = read_table(spark, folder, "search_pages")
        with warehouse.update() as update:
            ids = pages.select("run_id", "page_id")
            claim = ledger.claim_runs(update, runs, ids, until=datetime(2025, 4, 1))
            claimed_run_ids.append(values(claim.pick(pages), "run_id"))
    assert claimed_run_ids == [[(1,)], [(2,), (3,)]]


def test_product_etl_writes_one_partition_per_run_timestamp(spark, warehouse, odd_dir):
    for hour in (9, 10, 9):
        row_count = product_etl.run(
            spark, odd_dir, warehouse.folder, datetime(2025, 4, 1, hour)
        ).count()
    partitions = warehouse.partitions(product_etl.PRICED_PRODUCTS)
    assert partitions == ["20250401_090000", "20250401_100000"]
    assert warehouse.read(product_etl.PRICED_PRODUCTS).count() == 2 * row_count > 0
    report = values(
        warehouse.read(product_etl.REPORTS), "source_file", "rows_processed", "status"
    )
    assert report == [("sample_data_๒.csv", row_count, "SUCCESS")] * 2
    outputs = [
        output for (output,) in values(warehouse.read(product_etl.REPORTS), "output")
    ]
    assert outputs == warehouse.folders(product_etl.PRICED_PRODUCTS)


def test_product_etl_without_a_snapshot_writes_nothing(spark, warehouse, empty_dir):
    assert product_etl.run(spark, empty_dir, warehouse.folder, AS_OF).isEmpty()
    assert not Path(warehouse.folder).exists()


def test_upload_is_idempotent_and_preserves_nested_documents(spark, warehouse, odd_dir):
    first_result = collect_rows(product_upload.run(spark, odd_dir, warehouse.folder))
    assert_same_rows(product_upload.run(spark, odd_dir, warehouse.folder), first_result)
    text = "".join(
        file.read_text() for file in data_files(warehouse, product_upload.DOCUMENTS)
    )
    document = next(json.loads(line) for line in text.splitlines() if "ไม้" in line)
    assert document["content"]["items"][0] == {"id": 1, "value": 'café "ไม้"\n🙂'}
    assert warehouse.read(quarantine.INVALID_JSON).count() == 16

    lossless_options = {"parse_float": Decimal, "object_pairs_hook": list}
    source_bodies = dict(
        values(load_table(odd_dir, "json_documents"), "object_key", "body")
    )
    for line in text.splitlines():
        (_, key), (_, content) = json.loads(line, **lossless_options)
        assert content == json.loads(source_bodies[key], **lossless_options)


def test_conversion_rejects_unknown_format(spark, warehouse, odd_dir):
    with pytest.raises(ValueError, match="xml"):
        convert_records.run(spark, odd_dir, warehouse.folder, ["csv", "xml"])


def test_reprocessing_reads_raw_files_and_overwrites_output(spark, warehouse, tmp_path):
    folder = tmp_path / "raw"
    folder.mkdir()
    (folder / "b.csv").write_text(f"url,title\n{url(1)},later\n{url(2)},only\nbad\n")
    reprocess_raw_files.run(spark, str(folder), warehouse.folder, AS_OF)
    (folder / "a.csv").write_text(f"title,url\nearlier,{url(1)}\n")
    result_df = reprocess_raw_files.run(
        spark, str(folder), warehouse.folder, AS_OF, strict=True
    )
    assert values(result_df, "object_key", "title") == [
        ("a.csv", "earlier"),
        ("b.csv", "only"),
    ]
    bad_records = warehouse.read(quarantine.BAD_RECORDS)
    assert values(bad_records, "object_key", "record_no") == [("b.csv", 3)]
    assert values(warehouse.read(reports.QUALITY), "initial_rows", "final_rows") == [
        (3, 2)
    ]


def test_verification_report_includes_columns_model_counts_and_cleaning_stats(
    spark, warehouse, tmp_path
):
    rows = [sighting(1, 1), sighting(2, 1), sighting(2, 2, title="sofa")]
    args = (
        spark,
        write_tables(tmp_path / "in", raw_listings=rows),
        warehouse.folder,
        AS_OF,
    )
    published_df = publish_clean.run(*args)
    report = publish_clean.verify(*args, strict=True).first()
    assert report.columns == published_df.columns
    assert report.model_counts == {"iPhone 13": 1, "Other": 1}
    assert report.cleaning_report.rows_removed == 1


def test_strict_verification_fails_the_job_after_reporting(spark, warehouse, empty_dir):
    with pytest.raises(quality.VerificationError, match="no_rows"):
        publish_clean.verify(spark, empty_dir, warehouse.folder, AS_OF, strict=True)
    assert values(warehouse.read(reports.VERIFICATION), "passed") == [(False,)]


def test_verification_reports_missing_columns_and_type_mismatches(spark):
    schema = dict.fromkeys(
        ["url", "title_clean", "price_numeric", "scraped_at"], "string"
    )
    listings_df = make_df(spark, schema, [("u", "t", "cheap", "today")])
    report = quality.verify(quality.count_rows(listings_df), listings_df).first()
    assert not report.passed
    assert report.problems == [
        "wrong_type:price_numeric",
        "missing_column:phone_model",
        "wrong_type:scraped_at",
    ]


def test_cli_builds_job_input_tables_from_raw_files(spark, warehouse, tmp_path):
    store_dir = tmp_path / "store"
    tables_dir = str(tmp_path / "tables")
    (store_dir / "raw").mkdir(parents=True)
    (store_dir / "raw" / "marketplace_raw_20250101_090000.csv").write_text("title\n")
    (store_dir / "export.json").write_text(
        '[\n  {"id": 1, "name": "ไม้", "value": 2}\n]'
    )
    cli.main(
        [
            "pack-files",
            str(store_dir),
            f"{tables_dir}/json_exports.parquet",
            "--pattern",
            "*.json",
        ]
    )
    cli.main(["list-objects", str(store_dir), f"{tables_dir}/store_objects.parquet"])

    records_df = convert_records.run(spark, tables_dir, warehouse.folder, ["csv"])
    assert records_df.collect() == [("csv", "export.json", 1, 1, "ไม้", 2)]
    retention_df = raw_retention.run(spark, tables_dir, warehouse.folder, AS_OF)
    assert values(retention_df, "bucket_name", "verdict") == [("store", "delete")]


def test_cli_saves_query_result_and_rejects_unknown_query(spark, odd_dir, tmp_path):
    command = ["save-query", odd_dir, str(tmp_path / "top"), "--query"]
    cli.main([*command, "market.top_locations"])
    saved_df = spark.read.parquet(str(tmp_path / "top"))
    assert_same_rows(saved_df, run_sql(TOP_LOCATIONS_SQL, odd_dir))
    with pytest.raises(SystemExit):
        cli.main([*command, "market.nothing"])


@pytest.mark.parametrize("job", cli.JOBS.values(), ids=cli.JOBS)
def test_cli_options_cover_required_job_parameters(job):
    params = list(inspect.signature(job).parameters.values())[3:]
    assert {param.name for param in params if param.default is param.empty} <= set(
        cli.OPTIONS
    )


def test_cli_passes_options_to_retention_job(warehouse, odd_dir):
    options = ["--as-of", "2025-03-18", "--retention-days", "1"]
    cli.main(["raw-retention", odd_dir, warehouse.folder, *options])
    expired_df = warehouse.read(raw_retention.EXPIRED_OBJECTS)
    assert max(values(expired_df, "file_date"))[0].isoformat() == "2025-03-16"
    report = values(
        warehouse.read(raw_retention.REPORTS), "bucket_name", "expired_objects", "kept"
    )
    assert report == [("a", 3, 1), ("unlisted", 3, 1)]
