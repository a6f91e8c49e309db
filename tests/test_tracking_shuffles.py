"""The detail tracking job avoids unnecessary shuffles of listing text columns."""

from datetime import datetime

from listingflow.jobs import detail_tracking
from listingflow.operators import hourly as snapshots
from listingflow.operators.details import enrich
from listingflow.operators.keyed import drop_copies
from listingflow.schemas import INPUT_TABLES
from listingflow.sinks import hourly
from listingflow.sinks.daily import UPSERTED
from tests.rows import (
    result_html,
    run,
    make_runs_df,
    search_page,
    sighting,
    make_typed_sightings_df,
    url,
)
from tests.support import assert_same_rows, make_df, values

RUNS = [
    run(1, "2025-03-01 09:00"),
    run(2, "2025-03-01 10:00"),
    run(3, "2025-03-01 11:00"),
]


def test_deduplication_shuffles_only_runs_with_duplicates(
    spark, warehouse, monkeypatch
):
    shuffled_keys = []

    def deduplicate_spy(df, keys):
        shuffled_keys.extend(values(df, *keys))
        return drop_copies(df, keys)

    monkeypatch.setattr(snapshots, "drop_copies", deduplicate_spy)
    df = make_typed_sightings_df(
        spark, sighting(1, 1), sighting(1, 1), sighting(1, 2), sighting(2, 1)
    )
    with warehouse.update() as update:
        hourly.rebuild(update, df, make_runs_df(spark, *RUNS))

    assert shuffled_keys == [(1, 1), (1, 1), (1, 2)]
    for stored_df in (
        hourly.read(warehouse, datetime(2025, 3, 1)),
        warehouse.read(hourly.CSV_COPY),
    ):
        assert values(stored_df, "run_id", "row_no") == [(1, 1), (1, 2), (2, 1)]


def test_selective_and_full_deduplication_produce_same_snapshots(spark):
    snapshot_runs_df = snapshots.place_runs(
        make_runs_df(spark, *RUNS, run(None, "2025-03-01 12:00"))
    )
    duplicates = [
        sighting(1, 1),
        sighting(2, 1, row_no=None, url=None),
        sighting(None, 1),
    ]
    edge_case_df = make_typed_sightings_df(
        spark, *duplicates, *duplicates, sighting(1, 2, title=None), sighting(3, 1)
    )
    for df, expected_count in ((edge_case_df, 5), (make_typed_sightings_df(spark), 0)):
        result_df = snapshots.get_snapshot_rows(
            df, snapshot_runs_df, snapshots.find_runs_with_duplicates(df)
        )
        assert_same_rows(result_df, snapshots.get_snapshot_rows(df, snapshot_runs_df))
        assert result_df.count() == expected_count


def test_journal_clusters_sightings_by_url(spark, warehouse):
    sightings = [sighting(run_id, item) for run_id in (1, 2, 3) for item in (2, 1)]
    df = make_typed_sightings_df(
        spark, *sightings, sightings[0], sighting(3, 3, url=None)
    )
    with warehouse.update() as update:
        UPSERTED.replace_runs(update, df, make_runs_df(spark, *RUNS))

    journal_urls = [row.url for row in warehouse.read(UPSERTED.journal).collect()]
    assert journal_urls == [url(1)] * 3 + [url(2)] * 4
    assert values(UPSERTED.read(warehouse), "url", "run_id") == [
        (url(1), 1),
        (url(2), 1),
    ]


def test_only_runs_that_fetch_details_are_joined_with_detail_pages(spark, monkeypatch):
    joined_run_ids = []

    def enrich_spy(listings_df, *args):
        joined_run_ids.extend(values(listings_df, "run_id"))
        return enrich(listings_df, *args)

    monkeypatch.setattr(detail_tracking, "enrich", enrich_spy)
    runs = [
        run_row | {"fetch_details": flag}
        for run_row, flag in zip(RUNS, (True, False, None))
    ]
    # These pages are synthetic test data.
    html = "<html><span>Condition</span><span>Used</span></html>"
    search_pages = [search_page(run_id, result_html(8, 7)) for run_id in (1, 2, 3)]
    detail_pages = [
        (run_id, run_id, url(7), datetime(2025, 3, 1, 12), html) for run_id in (1, 2, 3)
    ]
    detail_pages.append((4, 1, url(8), datetime(2025, 3, 1, 12), None))
    batches_df = detail_tracking.build_harvest_batches(
        make_df(spark, INPUT_TABLES["search_pages"], search_pages * 2),
        make_df(spark, INPUT_TABLES["detail_pages"], detail_pages * 2),
        make_runs_df(spark, *runs, *runs),
    )

    assert joined_run_ids == [(1,), (1,)]
    assert values(batches_df, "run_id", "row_no", "url", "condition") == [
        (run_id, row_no, url(item), "Used" if (run_id, item) == (1, 7) else None)
        for run_id in (1, 2, 3)
        for row_no, item in enumerate((8, 7), start=1)
    ]
