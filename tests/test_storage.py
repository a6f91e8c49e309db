"""Tests for file formats, scratch storage and atomic warehouse updates."""

from dataclasses import replace
from datetime import date, datetime
from pathlib import Path
from urllib.parse import urlparse

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from listingflow.sources.files import _list_entries, list_objects, read_folder
from listingflow.storage.formats import FILE_FORMATS, read_files, write_files
from listingflow.storage.scratch import materialise, new_scratch_path
from listingflow.storage.table import Table, by_day, by_name
from listingflow.storage.warehouse import Warehouse
from tests.support import assert_same_rows, make_df

NOTES = Table(
    "notes", {"day": "date", "key": "int", "note": "string"}, partition=by_day("day")
)
COPY = Table("copy", NOTES.columns)
MONDAY = date(2025, 3, 3)
TUESDAY = date(2025, 3, 4)


def notes(spark, *rows):
    return make_df(spark, NOTES.columns, rows)


def stored(warehouse, table=NOTES):
    return sorted(map(tuple, warehouse.read(table).collect()))


@pytest.fixture
def filled(spark, warehouse):
    with warehouse.update() as update:
        update.append(
            NOTES, notes(spark, (MONDAY, 1, "a"), (MONDAY, 2, "b"), (TUESDAY, 3, "c"))
        )
    return warehouse


edge_case_text = st.none() | st.text(
    " \t\r\n\",\\#'\x00\x1a\x85\u2028\ufeffก🔥N/A", max_size=5
)
edge_case_row = st.tuples(
    edge_case_text,
    st.none() | st.datetimes(),
    st.floats(allow_nan=False),
    edge_case_text,
)


@pytest.mark.parametrize("file_format", FILE_FORMATS)
@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(st.lists(edge_case_row, min_size=150, max_size=150))
def test_file_format_round_trip(spark, file_format, rows):
    columns = {
        "first": "string",
        "time": "timestamp_ntz",
        "amount": "double",
        "last": "string",
    }
    folder = new_scratch_path(spark, "round-trip")
    write_files(make_df(spark, columns, rows), folder, file_format)
    expected = [dict(zip(columns, row)) for row in rows]
    assert_same_rows(read_files(spark, [folder], file_format, columns), expected)


def test_rejects_unsupported_file_format():
    with pytest.raises(ValueError, match="xlsx"):
        Table("sheet", NOTES.columns, "xlsx")


def test_missing_table_reads_as_empty_with_declared_schema(warehouse):
    assert stored(warehouse) == []
    assert dict(warehouse.read(NOTES).dtypes) == NOTES.columns


def test_merge_rewrites_only_partitions_with_matched_rows(spark, filled):
    monday_folder, tuesday_folder = filled.folders(NOTES)
    with filled.update() as update:
        update.merge(NOTES, notes(spark, (MONDAY, 2, "B"), (TUESDAY, 4, "d")), ["key"])
    assert stored(filled) == [
        (MONDAY, 1, "a"),
        (MONDAY, 2, "B"),
        (TUESDAY, 3, "c"),
        (TUESDAY, 4, "d"),
    ]
    assert tuesday_folder in filled.folders(NOTES)
    assert monday_folder not in filled.folders(NOTES)


@pytest.mark.parametrize(
    "table", [replace(NOTES, rebalance=False), COPY], ids=["by day", "whole"]
)
def test_merge_rewrites_only_files_with_matched_rows(spark, tmp_path, table):
    warehouse = Warehouse(spark, str(tmp_path / "my store"))
    df = notes(spark, *((MONDAY, key, "old") for key in range(4)))
    with warehouse.update() as update:
        update.append(table, df.repartitionByRange(4, "key"))
    original_files = set(warehouse.read(table).inputFiles())
    for key in (1, 2):
        with warehouse.update() as update:
            update.merge(table, notes(spark, (MONDAY, key, "new")), ["key"])

    assert [note for _, _, note in stored(warehouse, table)] == [
        "old",
        "new",
        "new",
        "old",
    ]
    assert len(original_files.intersection(warehouse.read(table).inputFiles())) == 2
    replaced_files = original_files.difference(warehouse.read(table).inputFiles())
    unused_files = [
        path for path in warehouse.unused_paths(table) if path.endswith(".parquet")
    ]
    assert set(map(table.path_of, unused_files)) == set(
        map(table.path_of, replaced_files)
    )


def test_partition_overwrite_preserves_and_appends_to_other_partitions(spark, filled):
    with filled.update() as update:
        update.replace(NOTES, notes(spark, (TUESDAY, 4, "d")), partitions=["20250303"])
        assert list(update.written_folders(NOTES)) == ["20250304"]
    assert stored(filled) == [(TUESDAY, 3, "c"), (TUESDAY, 4, "d")]


def test_open_reader_sees_later_commits(spark, filled):
    reader = Warehouse(spark, filled.folder)
    for key in (1, 2):
        with filled.update() as update:
            update.append(COPY, notes(spark, (MONDAY, key, "new")))
    assert stored(reader, COPY) == [(MONDAY, 1, "new"), (MONDAY, 2, "new")]
    assert reader.days(NOTES, first=TUESDAY) == ["20250304"]


def test_merge_can_delete_rows(spark, filled):
    with filled.update() as update:
        update.merge(
            NOTES, notes(spark), ["key"], replacing=notes(spark, (TUESDAY, 3, None))
        )
    assert filled.partitions(NOTES) == ["20250303"]


def test_failed_write_commits_no_changes(spark, filled):
    original_rows = stored(filled)
    updates_df = notes(spark, (MONDAY, 1, "A"))
    with pytest.raises(PySparkException), filled.update() as update:
        update.merge(NOTES, updates_df, ["key"])
        update.append(
            COPY,
            updates_df.withColumn("note", F.raise_error("disk full").cast("string")),
        )
    assert stored(filled) == original_rows
    assert stored(filled, COPY) == []
    assert len(filled.unused_paths(NOTES)) == 2


def test_earlier_read_keeps_its_snapshot_after_overwrite(spark, filled):
    snapshot_df = filled.read(NOTES)
    with filled.update() as update:
        update.replace(NOTES, snapshot_df.where("key = 3"))
    assert snapshot_df.count() == 3
    assert stored(filled) == [(TUESDAY, 3, "c")]


def test_concurrent_write_conflict_rejects_later_commit(spark, filled):
    with pytest.raises(FileExistsError), filled.update() as stale_update:
        stale_update.append(COPY, notes(spark, (MONDAY, 1, "slower")))
        with Warehouse(spark, filled.folder).update() as concurrent_update:
            concurrent_update.append(COPY, notes(spark, (MONDAY, 1, "faster")))
    assert stored(filled, COPY) == [(MONDAY, 1, "faster")]


def test_update_rejects_second_write_to_same_table(spark, warehouse):
    with pytest.raises(ValueError, match="already"), warehouse.update() as update:
        update.append(NOTES, notes(spark))
        update.replace(NOTES, notes(spark))


def test_partition_values_can_be_arbitrary_strings(spark, warehouse):
    names = [
        "",
        ".",
        "..",
        "_x",
        "a",
        "A",
        "a/b",
        "a%2Fb",
        "a=b",
        "a:*?[{",
        "ก" * 300,
        "a\n",
    ]
    table = Table("named", {"name": "string"}, "csv", by_name("name"))
    with warehouse.update() as update:
        update.append(table, make_df(spark, table.columns, [(name,) for name in names]))
    assert len({label.lower() for label in warehouse.partitions(table)}) == len(names)
    assert stored(warehouse, table) == [(name,) for name in sorted(names)]


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_after_their_update(
    spark, warehouse
):
    session_file = materialise(spark.range(1)).inputFiles()[0]
    with warehouse.update():
        update_file = materialise(spark.range(1)).inputFiles()[0]
    checkpoint_dir = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)
    session_file, update_file = (
        Path(urlparse(uri).path) for uri in (session_file, update_file)
    )
    assert session_file.is_relative_to(checkpoint_dir) and update_file.is_relative_to(
        checkpoint_dir
    )
    assert session_file.exists() and not update_file.exists()


def test_raw_files_are_read_and_listed_by_relative_key(spark, tmp_path):
    folder = tmp_path / "my store+"
    (folder / "raw").mkdir(parents=True)
    (folder / "raw" / "a 100%.csv").write_bytes("\ufeffไม้\r\n".encode() + b"\xff")
    (folder / "b.json").write_text("{}")
    (folder / "empty.csv").touch()
    (folder / "_draft.csv").write_text("x")
    draft_file, empty_file, raw_file = sorted(
        read_folder(spark, str(folder), "*.csv").collect()
    )
    assert (draft_file.body, empty_file.body) == ("x", "")
    assert (raw_file.object_key, raw_file.body) == (
        "raw/a 100%.csv",
        "\ufeffไม้\r\n\ufffd",
    )
    assert isinstance(raw_file.landed_at, datetime)
    objects_df = list_objects(spark, str(folder), "bucket").select(
        "object_key", "size_bytes"
    )
    assert sorted(objects_df.collect()) == [
        ("_draft.csv", 1),
        ("b.json", 2),
        ("empty.csv", 0),
        ("raw/a 100%.csv", 15),
    ]


def test_large_flat_folder_is_fully_listed_in_bounded_batches(tmp_path):
    names = {f"{n}.csv" for n in range(10_001)}
    for name in names:
        (tmp_path / name).touch()
    batches = list(
        _list_entries([pa.record_batch({"object_key": [""]})], str(tmp_path), "*")
    )
    assert [len(batch) for batch in batches] == [10_000, 1]
    assert set(pa.Table.from_batches(batches)["object_key"].to_pylist()) == names
