"""Train the models, and save each with its evaluation metrics so that later runs can be scored."""

from datetime import datetime
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from listingflow.functions.urls import DEFAULT_SITE, Site
from listingflow.models import condition, fair_price, registry
from listingflow.operators.cleaning import clean
from listingflow.sources.tables import read_sightings
from listingflow.storage.scratch import materialise
from listingflow.storage.warehouse import Warehouse


def train_fair_price(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    as_of: datetime,
    site: Site = DEFAULT_SITE,
) -> DataFrame:
    """Train the fair price model on the clean listings, and return a prediction for each."""
    examples = fair_price.prepare(
        clean(read_sightings(spark, input_dir), as_of, site=site)
    )
    return _train_and_score(fair_price, examples, Warehouse(spark, output_dir))


def train_condition(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Train the condition model on listings with a description, and return a grade for each."""
    examples = condition.prepare_examples(read_sightings(spark, input_dir))
    return _train_and_score(condition, examples, Warehouse(spark, output_dir))


def _train_and_score(
    model_module: ModuleType, examples: DataFrame, warehouse: Warehouse
) -> DataFrame:
    examples = materialise(examples)
    model = model_module.train(examples)
    predictions = model_module.score(model, examples)
    if model is not None:
        registry.publish(
            warehouse, model_module.REPORT, model, model_module.evaluate(predictions)
        )
    return predictions
