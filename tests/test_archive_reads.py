"""Test that the archive index provides run IDs and row counts without scanning the CSV files."""

from datetime import date
from pathlib import Path

from listingflow.jobs import archive_retention
from listingflow.plans.files import archive_retention_job
from listingflow.schemas import RUN_ID
from listingflow.sinks import raw
from listingflow.storage import warehouse as storage
from listingflow.storage.table import Table, label_of
from tests.rows import AS_OF, run, make_runs_df, sighting, make_typed_sightings_df
from tests.support import make_df, session_settings, values, write_tables

RUNS = [
    run(1, "2025-03-16 08:00"),
    run(2, "2025-03-16 23:59"),
    run(3, "2025-03-17 00:00"),
]


def store(warehouse, *sightings):
    spark = warehouse.spark
    with warehouse.update() as update:
        raw.store_runs(
            update,
            make_typed_sightings_df(spark, *sightings),
            make_runs_df(spark, *RUNS),
        )


def expired_runs(warehouse):
    report_df = archive_retention.run(
        warehouse.spark, warehouse.folder, warehouse.folder, AS_OF
    )
    return report_df.first().expired_runs


def test_retention_counts_rescan_only_retained_partitions(spark, tmp_path):
    edge_cases = [
        {},
        {},
        {"row_no": None},
        {"row_no": 2, "title": None, "description": 'a,"b"\n1,c'},
    ]
    rows = [
        sighting(run_id, 1, **overrides)
        for run_id in (1, 3, 9, None)
        for overrides in edge_cases
    ]
    data_dir = write_tables(tmp_path, scrape_runs=RUNS, raw_listings=rows)
    counts_df = archive_retention_job(spark, data_dir)

    assert values(counts_df, *counts_df.columns) == [
        (1, date(2025, 3, 16), "retired", 3, 0),
        (3, date(2025, 3, 17), "kept", 3, 3),
    ]
    assert {
        label_of(path) for path in counts_df.inputFiles() if path.endswith(".csv")
    } == {"20250317"}


def test_expired_runs_are_counted_without_opening_indexed_files(
    spark, warehouse, monkeypatch
):
    store(warehouse, sighting(1, 1), sighting(1, 2), sighting(3, 1))
    with warehouse.update() as update:
        update.append(raw.HARVESTS, make_df(spark, raw.HARVESTS.columns, RUNS))
    tables_read = set()
    original_read_files = storage.read_files

    def spy_read_files(spark, folders, *args):
        tables_read.update(
            Path(folder).relative_to(warehouse.folder).parts[0] for folder in folders
        )
        return original_read_files(spark, folders, *args)

    monkeypatch.setattr(storage, "read_files", spy_read_files)
    assert expired_runs(warehouse) == 2
    assert (
        raw.HARVESTS.name in tables_read and raw.RUN_SNAPSHOTS.name not in tables_read
    )


def test_index_counts_only_active_files(spark, warehouse):
    with session_settings(spark, {"spark.sql.files.maxRecordsPerFile": 3}):
        store(
            warehouse,
            *(sighting(run_id, item) for run_id in (1, 2, 3) for item in (1, 2))
        )
    store(warehouse, sighting(1, 7))

    counts_df = (
        raw.read_index(warehouse, raw.RUN_SNAPSHOTS).groupBy("run_id").sum("row_count")
    )
    assert values(counts_df, *counts_df.columns) == [(1, 1), (2, 2), (3, 2)]
    assert raw.read_index(warehouse, raw.RUN_SNAPSHOTS, days=[]).isEmpty()


def test_supports_index_with_only_run_id_and_file_columns(warehouse):
    store(warehouse, sighting(1, 1), sighting(3, 1))
    index_table = Table("raw_runs_index", RUN_ID | {"file": "string"})
    with warehouse.update() as update:
        update.replace(index_table, warehouse.read(index_table))
    store(warehouse, sighting(2, 1))
    assert expired_runs(warehouse) == 2 and raw.read_run(warehouse, 1).count() == 1
