"""The listing table: one row per URL, with relational column constraints."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listingflow.functions.text import matching_labels
from listingflow.operators.keyed import prepend_key_hash
from listingflow.operators.ordered import row_index_in_partition
from listingflow.schemas import CLEAN_LISTING

# Maximum lengths of the text columns, and the price column's type and exclusive upper bound.
TEXT_LIMITS = {
    "phone_model": 50,
    "price": 50,
    "price_category": 50,
    "location_clean": 100,
    "keyword": 100,
    "search_location": 100,
}
PRICE_TYPE = "decimal(10,2)"
PRICE_LIMIT = 100_000_000
# The only columns updated when a listing is seen again.
REFRESHED_COLUMNS = ("price_numeric", "scraped_at")

TYPED_LISTING = CLEAN_LISTING | {"price_numeric": PRICE_TYPE}
TABLE_ROW = {"id": "bigint"} | TYPED_LISTING | {"created_at": "timestamp_ntz"}

_INSERT_ONLY_COLUMNS = [
    name for name in CLEAN_LISTING if name not in ("url", *REFRESHED_COLUMNS)
]
# Each task assigns IDs at this stride, so it does not need the row counts of other tasks.
_ID_STRIDE = 1 << 20


def check_limits(listings: DataFrame) -> DataFrame:
    """Add ``violations`` (sorted names of columns over their limit) and an ``accepted`` flag."""
    predicates = {
        name: f"length({name}) > {limit}" for name, limit in TEXT_LIMITS.items()
    }
    predicates["price_numeric"] = f"price_numeric >= {PRICE_LIMIT}"
    violations = matching_labels(
        {name: F.expr(predicates[name]) for name in sorted(predicates)}
    )
    accepted = F.expr(f"({' OR '.join(predicates.values())}) IS NOT TRUE")
    return listings.withColumns({"accepted": accepted, "violations": violations})


def require_unique_urls(listings: DataFrame) -> None:
    """Raise ``ValueError`` if ``url`` contains nulls or duplicates."""
    invalid_row = (
        listings.groupBy("url").count().where("url IS NULL OR `count` > 1").first()
    )
    if invalid_row is not None:
        raise ValueError(
            f"url must be unique and not null, but {invalid_row.url!r} breaks that."
        )


def to_upsert_candidates(
    listings: DataFrame, first_cols: Sequence[str], last_cols: Sequence[str]
) -> DataFrame:
    """Convert listings to upsert candidates: ``url``, ``id`` and structs ``first`` and ``last``.

    ``first`` holds the insert-only values set by the earliest batch, and ``last`` the values
    updated by the latest. Each includes that batch's ``position``, a struct of ``time`` and
    ``key`` read from ``first_cols`` and ``last_cols`` respectively.
    """

    def position_expr(time_col: str, key_col: str) -> str:
        return f"({time_col} AS time, {key_col} AS key) AS position"

    return listings.withColumn(
        "price_numeric", F.col("price_numeric").cast(PRICE_TYPE)
    ).selectExpr(
        "url",
        "id" if "id" in listings.columns else "bigint(NULL) AS id",
        f"({position_expr(*first_cols)}, {', '.join(_INSERT_ONLY_COLUMNS)}) AS first",
        f"({position_expr(*last_cols)}, {', '.join(REFRESHED_COLUMNS)}) AS last",
    )


def merge_upsert_candidates(candidates: DataFrame) -> DataFrame:
    """Merge candidates into one per URL as if loaded in batch order, regardless of arrival order.

    A candidate with an ID is an existing row; a reloaded batch at the same position overrides it.
    A candidate without ``first`` and ``last`` contributes only its ID. Both structs are partially
    aggregated before the shuffle.
    """
    is_stored = F.isnotnull("id")
    has_payload = F.isnotnull("first")
    merged = candidates.groupBy(*prepend_key_hash(["url"])).agg(
        F.max("id").alias("id"),
        F.min_by(
            "first", F.when(has_payload, F.struct("first.position", is_stored))
        ).alias("first"),
        F.max_by(
            "last", F.when(has_payload, F.struct("last.position", ~is_stored))
        ).alias("last"),
    )
    return merged.where(has_payload).select(*candidates.columns)


def to_table_rows(merged: DataFrame, last_id: int) -> DataFrame:
    """Flatten to table rows with batch positions. New rows get sparse IDs after ``last_id``."""
    new_id = (
        last_id + 1 + row_index_in_partition() * _ID_STRIDE + F.spark_partition_id()
    )
    # Sort deterministically so that a retried task assigns the same IDs.
    numbered = merged.sortWithinPartitions(*prepend_key_hash(["url"])).withColumn(
        "new_id", new_id
    )
    return numbered.selectExpr(
        "coalesce(id, new_id) AS id",
        "url",
        *(f"first.{name}" for name in _INSERT_ONLY_COLUMNS),
        *(f"last.{name}" for name in REFRESHED_COLUMNS),
        "first.position.time AS created_at",
        "first.position.key AS created_by",
        "last.position.time AS refreshed_at",
        "last.position.key AS refreshed_by",
    )
