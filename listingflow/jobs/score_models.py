"""Score new listings with the models that the training jobs saved in the output folder."""

from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from listingflow.functions.urls import DEFAULT_SITE, Site
from listingflow.models import condition, fair_price, registry
from listingflow.operators.cleaning import clean
from listingflow.sources.tables import read_sightings
from listingflow.storage.table import Table
from listingflow.storage.warehouse import Warehouse

FAIR_PRICES = Table(
    "fair_prices", {"url": "string", "price_numeric": "double", "fair_price": "double"}
)
GRADES = Table(
    "grades", dict.fromkeys(["url", "stated_grade", "predicted_grade"], "string")
)


def score_prices(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    as_of: datetime,
    site: Site = DEFAULT_SITE,
) -> DataFrame:
    """Predict a fair price for every clean listing, then overwrite and return ``FAIR_PRICES``."""
    warehouse = Warehouse(spark, output_dir)
    model = _require_model(warehouse, fair_price.REPORT)
    with warehouse.update() as update:
        examples = fair_price.prepare(
            clean(read_sightings(spark, input_dir), as_of, site=site)
        )
        update.replace(FAIR_PRICES, fair_price.score(model, examples))
    return warehouse.read(FAIR_PRICES)


def score_conditions(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Predict a grade for each listing with a description, then overwrite and return ``GRADES``."""
    warehouse = Warehouse(spark, output_dir)
    model = _require_model(warehouse, condition.REPORT)
    with warehouse.update() as update:
        examples = condition.prepare_examples(read_sightings(spark, input_dir))
        update.replace(GRADES, condition.score(model, examples))
    return warehouse.read(GRADES)


def _require_model(warehouse: Warehouse, report_table: Table) -> PipelineModel:
    model = registry.load(warehouse, report_table)
    if model is None:
        raise FileNotFoundError(
            f"{warehouse.folder} has no model yet; run its training job first."
        )
    return model
