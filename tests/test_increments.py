"""Incremental loads of late or partial input match a full load and process only the new data."""

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from listingflow.functions.times import timestamp_literal
from listingflow.jobs import (
    detail_tracking,
    export_table,
    listing_etl,
    listing_history,
    multi_keyword,
    snapshots,
    table_load,
)
from listingflow.plans.history import LISTING_HISTORY_JOB_SQL
from listingflow.plans.listing_table import RESUME_TABLE_LOAD_SQL, TABLE_VALUES_SQL
from listingflow.sinks import daily, hourly, quarantine, raw, reports
from listingflow.sinks.clean import PROCESSED
from listingflow.sinks.listing_table import LISTINGS, read_load_stats
from listingflow.sources.tables import read_runs, read_sightings
from listingflow.storage import warehouse as storage
from listingflow.storage.folder import Folder
from listingflow.storage.table import label_of
from listingflow.storage.warehouse import Warehouse
from tests.rows import AS_OF, run, sighting, url
from tests.support import (
    assert_same_rows,
    load_table,
    run_sql,
    values,
    without_ids,
    write_tables,
)

RUNS = [run(day, f"2025-03-{day:02} 09:00") for day in range(1, 11)] + [
    run(11, "2025-03-10 12:00")
]
HISTORY = [sighting(day, 20 * day + n) for day in range(1, 11) for n in range(30)]


@pytest.fixture
def folder_with(tmp_path_factory):
    """Return a factory that writes the given sightings and the run log to a new input folder."""

    def write_input(rows):
        return write_tables(
            tmp_path_factory.mktemp("in"), scrape_runs=RUNS, raw_listings=rows
        )

    return write_input


@pytest.fixture
def opened(monkeypatch):
    """Record the warehouse paths passed to ``read_files``."""
    paths, read_files = [], storage.read_files

    def spy_read_files(spark, folders, *args):
        paths.extend(folders)
        return read_files(spark, folders, *args)

    monkeypatch.setattr(storage, "read_files", spy_read_files)
    return paths


def files(warehouse, table):
    return set(map(table.path_of, warehouse.read(table).inputFiles()))


def test_incremental_load_in_arrival_order_matches_full_load_table_and_ledger(
    spark, warehouse, sample_dir
):
    sightings = read_sightings(spark, sample_dir)
    runs = read_runs(spark, sample_dir)
    ids = set()
    for cutoff in (
        datetime(2025, 3, 12),
        datetime(2025, 3, 25),
        datetime(2025, 4, 6),
        datetime.max,
    ):
        table_load.load(
            warehouse,
            sightings.where(F.col("landed_at") < timestamp_literal(cutoff)),
            runs,
            AS_OF,
        )
        previous_ids = ids
        ids = set(values(warehouse.read(LISTINGS), "url", "id"))
        assert previous_ids < ids
    assert_same_rows(
        without_ids(warehouse.read(LISTINGS)), run_sql(TABLE_VALUES_SQL, sample_dir)
    )
    assert_same_rows(
        read_load_stats(warehouse), run_sql(RESUME_TABLE_LOAD_SQL, sample_dir)
    )


def test_runs_split_across_batches_are_fully_loaded(spark, warehouse, odd_dir):
    sightings = read_sightings(spark, odd_dir)
    runs = read_runs(spark, odd_dir)
    for landed_df in (sightings.where("pmod(hash(run_id, row_no), 2) = 0"), sightings):
        table_load.load(warehouse, landed_df, runs, AS_OF)
    assert_same_rows(
        without_ids(warehouse.read(LISTINGS)), run_sql(TABLE_VALUES_SQL, odd_dir)
    )
    assert_same_rows(
        read_load_stats(warehouse), run_sql(RESUME_TABLE_LOAD_SQL, odd_dir)
    )


def test_listing_invalidated_by_late_rows_is_reverted_or_deleted(
    spark, warehouse, folder_with
):
    initial_rows = [sighting(1, 5), sighting(2, 5, price="฿8,000"), sighting(2, 6)]
    invalid_rows = [sighting(2, item, row_no=-item, title="x" * 200) for item in (5, 6)]
    [(_, original_id), _] = values(
        table_load.run(spark, folder_with(initial_rows), warehouse.folder, AS_OF),
        "url",
        "id",
    )
    listings_df = table_load.run(
        spark, folder_with(initial_rows + invalid_rows), warehouse.folder, AS_OF
    )
    assert values(listings_df, "id", "url", "price_numeric") == [
        (original_id, url(5), 9000)
    ]


@pytest.mark.parametrize(
    ("job", "arguments", "tables"),
    [
        (
            listing_etl,
            [AS_OF],
            [
                raw.HARVESTS,
                *PROCESSED.values(),
                reports.RUN_QUALITY,
                quarantine.UNUSABLE_PAGES,
            ],
        ),
        (
            multi_keyword,
            [AS_OF],
            [raw.HARVESTS, raw.KEYWORD_HARVESTS, multi_keyword.REPORTS],
        ),
        (detail_tracking, [], [hourly.INDEX, hourly.CSV_COPY, detail_tracking.REPORTS]),
    ],
    ids=["listing_etl", "multi_keyword", "detail_tracking"],
)
def test_incremental_pages_with_late_details_match_full_load(
    spark, warehouse, odd_dir, tmp_path, job, arguments, tables
):
    runs = load_table(odd_dir, "scrape_runs")
    pages = load_table(odd_dir, "search_pages")
    full_load_warehouse = Warehouse.scratch(spark)
    with ThreadPoolExecutor() as pool:
        expected = pool.submit(
            job.run, spark, odd_dir, full_load_warehouse.folder, *arguments
        )
        for name, landed_pages in {"half": pages[1::2], "searches": pages}.items():
            folder = write_tables(
                tmp_path / name, scrape_runs=runs, search_pages=landed_pages
            )
            job.run(spark, folder, warehouse.folder, *arguments)
        result = job.run(spark, odd_dir, warehouse.folder, *arguments)
    assert_same_rows(without_ids(result), without_ids(expected.result()))
    for table in tables:
        assert_same_rows(warehouse.read(table), full_load_warehouse.read(table))


def test_new_run_reads_two_buckets_and_rewrites_one_file(
    spark, warehouse, folder_with, opened
):
    table_load.run(spark, folder_with(HISTORY), warehouse.folder, AS_OF)
    bucket_dirs = set(warehouse.folders(LISTINGS))
    files_before = files(warehouse, LISTINGS)
    batch_dirs = set(warehouse.folders(PROCESSED["parquet"]))
    new_input_dir = folder_with(
        [*HISTORY, sighting(11, 20, price="฿5"), sighting(11, 998)]
    )
    opened.clear()
    table_load.load(
        warehouse,
        read_sightings(spark, new_input_dir),
        read_runs(spark, new_input_dir),
        AS_OF,
    )

    assert len(bucket_dirs.intersection(opened)) == 2 and not batch_dirs.intersection(
        opened
    )
    [replaced_file] = files_before - files(warehouse, LISTINGS)
    unused_dir = Path(warehouse.folder, LISTINGS.name, replaced_file).parent
    assert warehouse.unused_paths(LISTINGS) == [str(unused_dir)]


def test_new_run_reads_and_appends_to_only_its_daily_partition(
    spark, warehouse, folder_with, opened, monkeypatch
):
    tables = daily.UPSERTED
    snapshots.daily(spark, folder_with(HISTORY), warehouse.folder)
    files_before = files(warehouse, tables.table)
    new_input_dir = folder_with([sighting(11, 200, price="฿5")])
    opened.clear()
    with warehouse.update() as update:
        tables.merge(
            update,
            read_sightings(spark, new_input_dir),
            read_runs(spark, new_input_dir),
        )
    assert {(Path(path).parts[-3], label_of(path)) for path in opened} == {
        (tables.journal.name, "20250310")
    }
    assert files_before < files(warehouse, tables.table)
    assert warehouse.read(tables.table).count() == len(HISTORY) + 1

    monkeypatch.setattr(daily, "WRITES_PER_DAY", 2)
    compacted_df = snapshots.daily(
        spark, folder_with([sighting(11, 201, price="฿6")]), warehouse.folder
    )
    assert len(warehouse.folders(tables.table, ["20250310"])) == 1
    assert len(
        warehouse.unused_paths(tables.table)
    ) == 2 and compacted_df.count() == len(HISTORY)
    assert values(compacted_df.where("run_id = 11"), "price") == [("฿5",), ("฿6",)]


def test_export_emits_each_change_exactly_once_after_failure(
    spark, warehouse, folder_with, tmp_path, monkeypatch
):
    def export_changes():
        changes_df = export_table.run(
            spark, warehouse.folder, str(tmp_path / "exports")
        )
        return values(changes_df, "url", "action", "price_numeric", "id")

    initial_rows = [sighting(1, 1), sighting(1, 2)]
    table_load.run(spark, folder_with(initial_rows), warehouse.folder, AS_OF)
    (_, action, _, first_id), _ = export_changes()
    new_rows = [sighting(10, 1, price="฿5"), sighting(10, 2), sighting(10, 3)]
    table_load.run(spark, folder_with(initial_rows + new_rows), warehouse.folder, AS_OF)
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(Folder, "create_text", None)
        export_changes()

    refreshed, inserted = export_changes()
    assert (action, refreshed) == ("insert", (url(1), "refresh", 5, first_id))
    assert inserted[:2] == (url(3), "insert") and export_changes() == []


def test_history_handles_late_rows_and_point_in_time_queries(
    spark, warehouse, odd_dir, tmp_path
):
    runs = load_table(odd_dir, "scrape_runs")
    rows = load_table(odd_dir, "raw_listings")
    for name, batch in {"first": rows[1::2], "second": rows[::2]}.items():
        folder = write_tables(tmp_path / name, scrape_runs=runs, raw_listings=batch)
        versions_df = listing_history.run(spark, folder, warehouse.folder)
    expected = run_sql(LISTING_HISTORY_JOB_SQL, odd_dir)
    assert_same_rows(versions_df, expected)

    files_before = files(warehouse, listing_history.VERSIONS)
    as_of = datetime(2025, 3, 10)
    listing_history.run(spark, odd_dir, warehouse.folder)
    assert files(warehouse, listing_history.VERSIONS) == files_before
    started_versions = (row for row in expected if row["valid_from"] <= as_of)
    active_versions = [
        row for row in started_versions if as_of < (row["valid_to"] or datetime.max)
    ]
    assert_same_rows(
        listing_history.read_versions_as_of(warehouse, as_of), active_versions
    )
