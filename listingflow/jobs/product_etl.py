"""Product job: compute prices for the latest product snapshot, and write the rows and a report."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listingflow.functions import times
from listingflow.operators.products import get_latest_snapshot_key, price_products
from listingflow.schemas import PRODUCT
from listingflow.sources.tables import read_table
from listingflow.storage.table import Table, by_second
from listingflow.storage.warehouse import Warehouse

_PROCESSED_AT_COLUMN = {"processed_at": "timestamp_ntz"}
PRICED_PRODUCTS = Table(
    "processed_products",
    PRODUCT
    | {"price_with_tax": "double", "discount_price": "double"}
    | _PROCESSED_AT_COLUMN,
    "csv",
    by_second("processed_at"),
    rebalance=False,
)
REPORTS = Table(
    "reports/products",
    _PROCESSED_AT_COLUMN
    | {
        "source_file": "string",
        "output": "string",
        "rows_processed": "bigint",
        "status": "string",
    },
    "json",
    by_second("processed_at"),
    rebalance=False,
)


def run(
    spark: SparkSession, input_dir: str, output_dir: str, as_of: datetime
) -> DataFrame:
    """Write the priced rows to the ``as_of`` partition, overwriting any earlier attempt.

    Returns the written rows. If there is no snapshot, nothing is written and the result is empty.
    """
    warehouse = Warehouse(spark, output_dir)
    products = read_table(spark, input_dir, "product_rows")
    snapshot_key = get_latest_snapshot_key(products)
    if snapshot_key is None:
        return warehouse.read(PRICED_PRODUCTS, partitions=())

    partition = f"{as_of:%Y%m%d_%H%M%S}"
    priced = price_products(products.where(F.col("file_key") == snapshot_key), as_of)
    with warehouse.update() as update:
        update.replace(PRICED_PRODUCTS, priced, partitions=[partition])
        metadata_cols = {
            "processed_at": times.timestamp_literal(as_of),
            "source_file": F.lit(snapshot_key),
            "output": F.lit(update.written_folders(PRICED_PRODUCTS).get(partition)),
            "status": F.lit("SUCCESS"),
        }
        report = priced.agg(F.count("*").alias("rows_processed")).withColumns(
            metadata_cols
        )
        update.replace(REPORTS, report, partitions=[partition])
    return warehouse.read(PRICED_PRODUCTS, [partition])
