"""Product snapshots."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listingflow.functions import times
from listingflow.functions.text import missing_to_null

# Snapshot filename prefix, and the multipliers for value-added tax and the standard discount.
SNAPSHOT_PREFIX = "sample_data"
TAX_FACTOR = 1.07
DISCOUNT_FACTOR = 0.9


def get_latest_snapshot_key(
    products: DataFrame, prefix: str = SNAPSHOT_PREFIX
) -> str | None:
    """Return the maximum ``file_key`` that starts with ``prefix``, or None if there is no match."""
    return (
        products.where(F.col("file_key").startswith(prefix))
        .agg(F.max("file_key"))
        .first()[0]
    )


def price_products(products: DataFrame, run_time: datetime) -> DataFrame:
    """Drop rows with missing values, then add taxed and discounted prices and ``processed_at``."""
    string_cols = [name for name, dtype in products.dtypes if dtype == "string"]
    complete = products.withColumns(
        {name: missing_to_null(F.col(name)) for name in string_cols}
    ).dropna()
    return complete.withColumns(
        {
            "price_with_tax": F.col("price") * TAX_FACTOR,
            "discount_price": F.col("price") * DISCOUNT_FACTOR,
            "processed_at": times.timestamp_literal(run_time),
        }
    )
