"""Merges into the daily tables avoid redundant scans of the input batch and the journal."""

from datetime import date

import pytest

from listingflow.operators import ordered
from listingflow.operators.skew import measure_groups
from listingflow.sinks.daily import UPSERTED
from tests.rows import run, make_runs_df, sighting, make_typed_sightings_df, url
from tests.support import values

RUNS = [
    run(1, "2025-03-01 09:00"),
    run(2, "2025-03-01 10:00"),
    run(3, "2025-03-02 09:00"),
]


@pytest.fixture
def merge(spark, warehouse):
    """Return a function that merges a batch into the daily tables in a separate update."""

    def merge_batch(batch_df):
        with warehouse.update() as update:
            UPSERTED.merge(update, batch_df, make_runs_df(spark, *RUNS))

    return merge_batch


def test_batch_is_scanned_once_for_keys_and_once_for_rows(spark, merge):
    rows_read = spark.sparkContext.accumulator(0)

    def count_reads(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    merge(make_typed_sightings_df(spark, sighting(1, 1)))
    batch_df = make_typed_sightings_df(spark, sighting(2, 1), sighting(3, 1))
    merge(batch_df.mapInArrow(count_reads, batch_df.schema))
    assert rows_read.value == 2 * batch_df.count()


def test_detects_skewed_keys_across_existing_and_new_rows_without_join(
    spark, merge, monkeypatch, capsys
):
    measured_run_ids = []

    def spy_measure_groups(df, keys):
        df.explain()
        measured_run_ids.extend(values(df, "run_id"))
        return measure_groups(df, keys)

    merge(make_typed_sightings_df(spark, sighting(1, 1), sighting(1, 2)))
    monkeypatch.setattr(ordered, "measure_groups", spy_measure_groups)
    merge(make_typed_sightings_df(spark, sighting(2, 1), sighting(3, 1)))
    assert (
        measured_run_ids == [(1,), (2,), (3,)] and "Join" not in capsys.readouterr().out
    )


def test_writes_revisions_only_for_listings_with_new_rows(spark, warehouse, merge):
    initial_rows = [sighting(2, 1), sighting(2, 2, title=None)]
    late_row = sighting(1, 1)
    next_day_row = sighting(3, 1, price=None)
    invalid_rows = [sighting(1, 3, url=None), sighting(9, 4), sighting(None, 5)]
    for batch in (
        initial_rows,
        [],
        [next_day_row],
        [*initial_rows, late_row, late_row, next_day_row, *invalid_rows],
    ):
        merge(make_typed_sightings_df(spark, *batch))

    assert values(UPSERTED.read(warehouse), "snapshot_day", "url", "run_id") == [
        (date(2025, 3, 1), url(1), 1),
        (date(2025, 3, 1), url(2), 2),
        (date(2025, 3, 2), url(1), 3),
    ]
    revisions = values(warehouse.read(UPSERTED.table), "run_id", "row_no")
    assert revisions == [(1, 1), (2, 1), (2, 2), (3, 1)]
