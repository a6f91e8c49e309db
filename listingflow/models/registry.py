"""Store and load trained models alongside their evaluation reports."""

import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listingflow.storage.table import Table
from listingflow.storage.warehouse import Warehouse


def report_table(name: str, *metrics: str) -> Table:
    """Define a single-row report table holding a model's path, split sizes and test metrics."""
    base_schema = {
        "model_folder": "string",
        "train_rows": "bigint",
        "test_rows": "bigint",
    }
    return Table(
        f"reports/{name}", base_schema | dict.fromkeys(metrics, "double"), "json"
    )


def publish(
    warehouse: Warehouse, table: Table, model: PipelineModel, report: DataFrame
) -> None:
    """Publish ``model``. The previous model stays current until the new report is committed."""
    folder = f"models/{uuid.uuid4().hex}"
    with warehouse.update() as update:
        update.replace(table, report.withColumn("model_folder", F.lit(folder)))
        model.save(f"{warehouse.folder}/{folder}")


def load(warehouse: Warehouse, table: Table) -> PipelineModel | None:
    """Load the current model for a report table, or return None if none has been published."""
    report = warehouse.read(table).first()
    if report is None:
        return None
    return PipelineModel.load(f"{warehouse.folder}/{report.model_folder}")
