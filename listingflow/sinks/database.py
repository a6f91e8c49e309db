"""Export of the listing table to a relational database for SQL-only tools.

Executors load a staging table over a limited number of connections, then a single statement upserts
it into the target table, so the export is atomic for readers. The SQL uses the PostgreSQL dialect.
"""

import re
import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from listingflow.operators.listing_table import TABLE_ROW, TEXT_LIMITS

DEFAULT_TABLE = "marketplace_listings"
ROWS_PER_INSERT = 1000

# Spark types with a different SQL name, and the table's two key columns with their constraints.
_SQL_TYPES = {"string": "text", "timestamp_ntz": "timestamp"}
_KEY_NAMES = ("id", "url")
_KEY_CONSTRAINTS = "PRIMARY KEY (id), UNIQUE (url), CHECK (url IS NOT NULL)"


class Database(Protocol):
    """The database operations required by an export."""

    def execute(self, statement: str) -> None:
        """Execute one statement and commit it."""

    def append(self, table: str, df: DataFrame) -> None:
        """Append rows to an existing table."""


@dataclass(frozen=True)
class JdbcDatabase:
    """A database accessed through a JDBC URL. Its driver must be on Spark's classpath."""

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    def execute(self, statement: str) -> None:
        """Execute one statement and commit it."""
        java = self.spark._jvm.java
        properties = java.util.Properties()
        properties.putAll(dict(self.properties))
        connection = java.sql.DriverManager.getConnection(self.url, properties)
        try:
            connection.createStatement().execute(statement)
        finally:
            connection.close()

    def append(self, table: str, df: DataFrame) -> None:
        """Append rows to an existing table using at most ``connections`` concurrent connections."""
        writer = df.write.options(
            batchsize=ROWS_PER_INSERT, numPartitions=self.connections
        )
        writer.jdbc(self.url, table, "append", dict(self.properties))


def export_listings(
    database: Database, listings: DataFrame, table: str = DEFAULT_TABLE
) -> None:
    """Upsert listings by URL, creating ``table`` if it does not exist.

    A retried task may stage its rows twice, so the upsert deduplicates them.
    """
    if not re.fullmatch(r"(\w+\.)?\w+", table, re.ASCII):
        raise ValueError(f"{table!r} is not a plain table name.")
    staging_table = f"{table}_{uuid.uuid4().hex[:12]}"
    column_names = ", ".join(TABLE_ROW)
    column_defs = ", ".join(f"{name} {_sql_type(name)}" for name in TABLE_ROW)
    non_key_columns = (name for name in TABLE_ROW if name not in _KEY_NAMES)
    set_clause = ", ".join(f"{name} = excluded.{name}" for name in non_key_columns)

    database.execute(
        f"CREATE TABLE IF NOT EXISTS {table} ({column_defs}, {_KEY_CONSTRAINTS})"
    )
    database.execute(f"CREATE TABLE {staging_table} ({column_defs})")
    try:
        database.append(staging_table, listings.select(*TABLE_ROW))
        database.execute(
            f"INSERT INTO {table} ({column_names}) SELECT DISTINCT {column_names} FROM {staging_table}"
            f" ON CONFLICT (url) DO UPDATE SET {set_clause}"
        )
    finally:
        database.execute(f"DROP TABLE {staging_table}")


def _sql_type(column: str) -> str:
    if column in TEXT_LIMITS:
        return f"varchar({TEXT_LIMITS[column]})"
    return _SQL_TYPES.get(TABLE_ROW[column], TABLE_ROW[column])
