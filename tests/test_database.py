"""Test the database export against an in-process DuckDB database."""

from datetime import datetime
from decimal import Decimal

import duckdb
import pytest

from listingflow.operators.listing_table import TABLE_ROW
from listingflow.sinks.database import DEFAULT_TABLE, JdbcDatabase, export_listings
from tests.rows import url
from tests.support import make_df


class RetryingDatabase:
    """Test double that stages every row twice to simulate a task retry after a commit."""

    def __init__(self):
        self.connection = duckdb.connect()

    def execute(self, statement):
        self.connection.execute(statement)

    def append(self, table, df):
        placeholders = ", ".join("?" * len(df.columns))
        for row in df.collect() * 2:
            self.connection.execute(
                f"INSERT INTO {table} VALUES ({placeholders})", list(row)
            )

    def query(self, statement):
        return self.connection.sql(statement).fetchall()


@pytest.fixture
def database():
    return RetryingDatabase()


def listings(spark, *rows):
    rows = (
        {"url": url(row["id"]), "created_at": datetime(2025, 3, 1)} | row
        for row in rows
    )
    return make_df(spark, TABLE_ROW | {"price_numeric": "double"}, rows)


def test_export_upserts_listings(spark, database):
    export_listings(
        database, listings(spark, {"id": 1, "title": "old", "price_numeric": 9000})
    )
    updated_row = {"id": 1, "title": "new", "scraped_at": datetime(2025, 3, 2)}
    export_listings(
        database, listings(spark, updated_row, {"id": 2, "price_numeric": 820.5})
    )

    select_sql = (
        f"SELECT id, title, price_numeric, scraped_at FROM {DEFAULT_TABLE} ORDER BY id"
    )
    assert database.query(select_sql) == [
        (1, "new", None, datetime(2025, 3, 2)),
        (2, None, Decimal("820.50"), None),
    ]
    assert database.query("SHOW TABLES") == [(DEFAULT_TABLE,)]


def test_failed_export_leaves_target_unchanged_and_drops_staging_table(spark, database):
    with pytest.raises(duckdb.ConstraintException):
        export_listings(database, listings(spark, {"id": 1}, {"id": 2, "url": None}))
    assert database.query(f"SELECT count(*) FROM {DEFAULT_TABLE}") == [(0,)]
    assert database.query("SHOW TABLES") == [(DEFAULT_TABLE,)]


def test_export_rejects_sql_injection_in_table_name(spark, database):
    with pytest.raises(ValueError, match="plain table name"):
        export_listings(database, listings(spark), "listings; --")


def test_connection_repr_hides_credentials():
    # The JDBC URL and credentials are dummy values; no connection is opened.
    connection = JdbcDatabase(
        None, "jdbc:postgresql://db/x?password=made-up", {"user": "made-up"}
    )
    assert "made-up" not in repr(connection)
