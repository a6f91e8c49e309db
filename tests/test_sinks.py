"""Tests for how sinks handle incremental, replayed and late-arriving data."""

from datetime import date, datetime
from functools import partial

import pytest

from listingflow.sinks import clean, hourly, raw, raw_files
from listingflow.sinks.daily import KEEP_KNOWN, KEEP_LAST, UPSERTED
from listingflow.sinks.quarantine import BAD_RECORDS, FAILED_FILES
from listingflow.sources.tables import read_runs, read_sightings
from listingflow.storage.warehouse import Warehouse
from tests.rows import AS_OF, run, make_runs_df, sighting, make_typed_sightings_df
from tests.support import assert_same_rows, make_df


@pytest.fixture
def runs(spark):
    return make_runs_df(
        spark,
        run(1, "2025-03-01 09:00"),
        run(2, "2025-03-01 09:30"),
        run(3, "2025-03-01 10:00"),
        run(4, "2025-03-01 09:00", schedule_id=2),
        run(5, "2025-03-02 09:00"),
    )


@pytest.fixture
def offer(spark, warehouse):
    """Return a helper that writes sightings to a sink, using one warehouse update per call."""

    def write_to_sink(sink, sightings, *args):
        with warehouse.update() as update:
            sink(update, make_typed_sightings_df(spark, *sightings), *args)

    return write_to_sink


def values(df, *columns):
    return sorted(map(tuple, df.select(*columns).collect()))


def test_daily_table_accumulates_while_hourly_snapshots_are_replaced(
    warehouse, offer, runs
):
    row_counts = []
    for run_id, items in {1: range(10), 2: range(8, 18), 3: range(15, 25)}.items():
        for sink in (hourly.merge, UPSERTED.merge):
            offer(sink, [sighting(run_id, item) for item in items], runs)
        row_counts.append(
            (hourly.read(warehouse).count(), UPSERTED.read(warehouse).count())
        )
    assert row_counts == [(10, 10), (10, 18), (20, 25)]


def test_replacing_snapshot_preserves_other_hours_and_schedules(warehouse, offer, runs):
    merge = partial(hourly.merge, csv_copy=True)
    offer(merge, [sighting(1, 1), sighting(3, 3), sighting(4, 4)], runs)
    hour_10_folders = warehouse.folders(hourly.CSV_COPY, ["20250301_10"])
    [initial_folder] = warehouse.folders(hourly.ROWS)
    offer(merge, [sighting(2, 2)], runs)
    offer(merge, [sighting(1, 1), sighting(2, 2), sighting(2, 7)], runs)

    assert values(hourly.read(warehouse), "run_id", "row_no") == [
        (2, 2),
        (2, 7),
        (3, 3),
        (4, 4),
    ]
    assert_same_rows(warehouse.read(hourly.CSV_COPY), hourly.read(warehouse))
    assert warehouse.folders(hourly.CSV_COPY, ["20250301_10"]) == hour_10_folders
    assert initial_folder in warehouse.folders(hourly.ROWS)
    assert values(
        hourly.read(warehouse, first=datetime(2025, 3, 1, 10, 5)), "run_id"
    ) == [(3,)]
    current_df = hourly.current(warehouse, datetime(2025, 3, 1, 11, 59))
    assert values(current_df, "run_id", "age_hours") == [(3, 1), (4, 2)]


@pytest.mark.parametrize(
    "tables", [UPSERTED, KEEP_KNOWN, KEEP_LAST], ids=lambda t: t.table.name
)
def test_incremental_daily_merges_match_single_batch(spark, warehouse, odd_dir, tables):
    sightings_df = read_sightings(spark, odd_dir)
    runs_df = read_runs(spark, odd_dir)
    bucket_expr = "pmod(hash(run_id, row_no), 3)"
    for overlapping_filter in (f"{bucket_expr} > 0", f"{bucket_expr} < 2"):
        with warehouse.update() as update:
            tables.merge(update, sightings_df.where(overlapping_filter), runs_df)
    single_batch_warehouse = Warehouse.scratch(spark)
    with single_batch_warehouse.update() as update:
        tables.merge(update, sightings_df, runs_df)
    assert_same_rows(tables.read(warehouse), tables.read(single_batch_warehouse))


def test_daily_merge_does_not_rewrite_finished_runs_or_other_days(
    warehouse, offer, runs
):
    offer(UPSERTED.merge, [sighting(1, 1), sighting(5, 1)], runs)
    first_day_folder, second_day_folder = warehouse.folders(UPSERTED.table)
    offer(UPSERTED.merge, [sighting(5, 1), sighting(2, 1, price="฿8,000")], runs)

    assert first_day_folder in warehouse.folders(UPSERTED.table)
    assert warehouse.folders(UPSERTED.table, ["20250302"]) == [second_day_folder]
    first_day_df = UPSERTED.read(warehouse, [date(2025, 3, 1)])
    assert values(first_day_df, "run_id", "price") == [(2, "฿8,000")]


def test_rearchiving_run_overwrites_only_that_run(warehouse, offer, runs):
    offer(
        raw.store_runs,
        [sighting(1, 1), sighting(1, 2), sighting(4, 1), sighting(9, 1)],
        runs,
    )
    offer(raw.store_runs, [sighting(1, 3)], runs)
    assert values(raw.read_run(warehouse, 1), "row_no") == [(3,)]
    assert values(raw.read_run(warehouse, 4), "row_no") == [(1,)]
    assert values(warehouse.read(raw.UNKNOWN_RUN_ROWS), "run_id") == [(9,)]


def test_keyword_snapshots_are_read_by_slug_and_written_idempotently(warehouse, offer):
    keywords = ["a b", "a_b", "a b", "ไอโฟน 11/12", None]
    rows = [sighting(1, item, keyword=keyword) for item, keyword in enumerate(keywords)]
    offer(raw.store_by_keyword, rows)
    offer(raw.store_by_keyword, rows)
    assert values(raw.read_keyword(warehouse, "a_b"), "keyword") == [
        ("a b",),
        ("a b",),
        ("a_b",),
    ]
    assert values(raw.read_keyword(warehouse, "ไอโฟน_11/12"), "row_no") == [(3,)]
    assert values(warehouse.read(raw.NO_KEYWORD_ROWS), "row_no") == [(4,)]


def test_correcting_keyword_removes_run_from_old_keyword(warehouse, offer):
    rows = [
        sighting(1, 1, keyword="ipone"),
        sighting(2, 1, keyword="ipone"),
        sighting(3, 1),
    ]
    offer(raw.store_by_keyword, rows)
    for keyword in ("iphoen", "iphone 13"):
        offer(raw.store_by_keyword, [sighting(1, 1, keyword=keyword)])
    assert values(warehouse.read(raw.KEYWORD_SNAPSHOTS), "run_id") == [(1,), (2,), (3,)]
    assert values(raw.read_keyword(warehouse, "iphone_13"), "run_id") == [(1,), (3,)]
    assert len(raw.read_keyword(warehouse, "ipone").inputFiles()) == 1


def test_recleaning_run_overwrites_only_that_run(warehouse, offer):
    offer(clean.clean_runs, [sighting(run_id, 1) for run_id in (1, 2, 3)], AS_OF)
    offer(
        clean.clean_runs,
        [sighting(1, 1, price="฿5"), sighting(2, 1, title=None)],
        AS_OF,
    )
    cleaned_df = warehouse.read(clean.CLEAN_RUNS)
    assert values(cleaned_df, "run_id", "price_numeric") == [(1, 5), (3, 9000)]
    assert values(clean.read_clean_run(warehouse, 3), "run_id") == [(3,)]


def test_ingest_stores_valid_files_and_quarantines_invalid_data(spark, warehouse):
    header = "title,price,url,keyword\n"
    record = "t,p,u,k\n"
    bodies = {
        "good": header + record * 3 + "short\n",
        "small": header + record,
        "empty": "",
    }
    with warehouse.update() as update:
        files_df = make_df(
            spark, {"object_key": "string", "body": "string"}, bodies.items()
        )
        raw_files.ingest_files(update, files_df)
    assert values(warehouse.read(raw_files.RECORDS), "object_key") == [("good",)] * 3
    assert values(warehouse.read(BAD_RECORDS), "*") == [("good", 4, "short")]
    assert values(warehouse.read(FAILED_FILES), "*") == [
        ("small", ["too_few"], bodies["small"])
    ]
