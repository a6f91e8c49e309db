"""Predictions from the trained models."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from listingflow.jobs import train_models
from listingflow.plans import AS_OF
from listingflow.storage.scratch import new_scratch_path


def fair_price_model(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Predict a fair price for each clean listing, to impute missing prices and find bargains."""
    output_dir = new_scratch_path(spark, "fair-price")
    return train_models.train_fair_price(spark, data_dir, output_dir, as_of)


def predict_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the condition of each listing with a description, to impute missing conditions."""
    return train_models.train_condition(
        spark, data_dir, new_scratch_path(spark, "condition")
    )
