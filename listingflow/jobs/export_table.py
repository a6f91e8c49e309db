"""Incrementally export a stored listing table for its replica in a relational database.

The output directory keeps every export and the resulting state of the replica. Each export reads
only the files written since the previous one, and compares their rows with that state.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listingflow.operators.keyed import semi_join
from listingflow.operators.listing_table import TABLE_ROW
from listingflow.sinks.database import DEFAULT_TABLE, JdbcDatabase, export_listings
from listingflow.sinks.listing_table import LISTINGS
from listingflow.storage.table import Table, by_bucket, by_name
from listingflow.storage.warehouse import Warehouse

_CHANGE_COLUMNS = {"action": "string"} | TABLE_ROW
EXPORTS = Table(
    "exports", {"export": "string"} | _CHANGE_COLUMNS, partition=by_name("export")
)
EXPORTED_LISTINGS = Table(
    "exported_listings", TABLE_ROW, partition=by_bucket("url"), sort_by=("url",)
)

_EXPORTED_VERSION_KEY = "exported_version"


def run(
    spark: SparkSession,
    warehouse_dir: str,
    output_dir: str,
    jdbc_url: str | None = None,
    table: str = DEFAULT_TABLE,
) -> DataFrame:
    """Write and return the listings that are new or changed since the last export.

    If ``jdbc_url`` is set, they are also upserted into the database before the export is committed.
    An interruption therefore loses no changes: the next export includes them again.
    """
    source = Warehouse(spark, warehouse_dir)
    output = Warehouse(spark, output_dir)
    version = source.version()
    with output.update() as update:
        candidates = source.read_since(LISTINGS, output.counter(_EXPORTED_VERSION_KEY))
        exported = semi_join(
            output.read_beside(EXPORTED_LISTINGS, candidates), candidates, ["url"]
        )
        changes = find_rows_to_upsert(candidates, exported).withColumn(
            "export", F.lit(f"{version:010d}")
        )
        update.append(EXPORTS, changes)
        changes = update.written(EXPORTS).select(*_CHANGE_COLUMNS)
        update.merge(EXPORTED_LISTINGS, changes, ["url"])
        update.counters[_EXPORTED_VERSION_KEY] = lambda: version
        if jdbc_url:
            export_listings(JdbcDatabase(spark, jdbc_url), changes, table)
    return changes


def find_rows_to_upsert(current: DataFrame, exported: DataFrame) -> DataFrame:
    """Return new and changed rows with their ``action``. Changed rows keep their exported id."""
    values = F.struct(*(name for name in TABLE_ROW if name != "id"))
    existing = exported.select(
        "url", F.col("id").alias("held_id"), values.alias("held")
    )
    changed = current.join(existing, "url", "left").where(
        ~values.eqNullSafe(F.col("held"))
    )
    action = F.when(F.isnull("held_id"), "insert").otherwise("refresh")
    upserts = changed.withColumns({"action": action, "id": F.coalesce("held_id", "id")})
    return upserts.select(*_CHANGE_COLUMNS)
