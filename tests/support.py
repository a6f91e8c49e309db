"""Helpers for building test inputs and comparing results."""

import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from listingflow.schemas import INPUT_TABLES, Columns, to_ddl

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}


@contextmanager
def session_settings(
    spark: SparkSession, settings: dict[str, object]
) -> Iterator[None]:
    """Temporarily override Spark settings. On exit they reset to defaults, not previous values."""
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in settings:
            spark.conf.unset(name)


def make_df(
    spark: SparkSession, columns: Columns, rows: Iterable[dict | tuple]
) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    return spark.createDataFrame(_arrow_table(columns, rows), to_ddl(columns))


def write_tables(folder: Path, **tables: Iterable[dict]) -> str:
    """Write all input tables to ``folder``; omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in INPUT_TABLES:
        write_rows(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def write_rows(path: Path, table_name: str, rows: Iterable[dict]) -> None:
    """Write rows of an input table as one Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_arrow_table(INPUT_TABLES[table_name], rows), path)


def load_table(data_dir: str, table_name: str) -> list[dict]:
    """Read an input table as a list of dicts."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def collect_rows(df: DataFrame) -> list[dict]:
    """Collect a DataFrame as a list of dicts."""
    return [row.asDict(recursive=True) for row in df.collect()]


def without_ids(listings: DataFrame | list[dict]) -> list[dict]:
    """Assert that any IDs are unique and non-null, then return the rows without ``id``."""
    rows = collect_rows(listings) if isinstance(listings, DataFrame) else listings
    ids = [row["id"] for row in rows if "id" in row]
    assert len(ids) == len(set(ids) - {None})
    return [
        {name: value for name, value in row.items() if name != "id"} for row in rows
    ]


def values(rows: DataFrame | list[dict], *columns: str) -> list[tuple]:
    """Return the selected columns as a sorted list of tuples."""
    rows = collect_rows(rows) if isinstance(rows, DataFrame) else rows
    return sorted(tuple(row[name] for name in columns) for row in rows)


def run_sql(sql: str, data_dir: str) -> list[dict]:
    """Run a DuckDB query over the Parquet tables in ``data_dir`` and return the rows as dicts."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        result = connection.sql(sql)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def assert_same_rows(
    actual: DataFrame | list[dict], expected: DataFrame | list[dict]
) -> None:
    """Assert that rows match in any order, including duplicates, with a tolerance for floats."""
    actual, expected = (
        sorted(
            collect_rows(rows) if isinstance(rows, DataFrame) else rows, key=_sort_key
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        close_floats = {
            name: expected_row[name]
            for name in actual_row
            if _is_close(actual_row[name], expected_row.get(name))
        }
        assert actual_row | close_floats == expected_row, (actual_row, expected_row)
    assert len(actual) == len(expected)


def _arrow_table(columns: Columns, rows: Iterable[dict | tuple]) -> pa.Table:
    schema = pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in columns.items()})
    records = [
        row if isinstance(row, dict) else dict(zip(columns, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def _is_close(left: object, right: object) -> bool:
    both_floats = isinstance(left, float) and isinstance(right, float)
    return both_floats and math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)


def _sort_key(row: dict) -> tuple:
    row_values = [row[name] for name in sorted(row)]
    non_float_key = [
        repr(value) for value in row_values if not isinstance(value, float)
    ]
    return non_float_key, [value for value in row_values if isinstance(value, float)]
