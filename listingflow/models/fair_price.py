"""Predict a fair asking price from a listing's title and location.

Ridge regression on hashed terms predicts the log price, so each term has a multiplicative effect
and unrealistic prices have little influence. Feature hashing keeps the model size independent of
the vocabulary.
"""

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listingflow.models import registry
from listingflow.models.features import assign_data_split, with_bigrams, words

# The relative rank error of an approximate median is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000

REPORT = registry.report_table("fair_price", "test_error", "baseline_error")

_CATEGORICAL_COLUMNS = ("phone_model", "location_clean", "keyword", "search_location")
_NUM_FEATURES = 1 << 15
# Log predictions are clipped to these bounds, so prices are finite and positive for any title.
_LOG_BOUNDS = (0.0, math.log(1e15))


def prepare(listings: DataFrame) -> DataFrame:
    """Derive ``data_split`` and ``terms`` from clean listings. No price column is a feature."""
    is_unpriced = F.expr(
        "coalesce(price_numeric, 0) IN (0, double('inf')) OR is_price_outlier"
    )
    category_terms = F.array(
        *(F.expr(f"concat_ws('=', '{name}', {name})") for name in _CATEGORICAL_COLUMNS)
    )
    return listings.withColumn("words", words(F.col("title"))).select(
        "url",
        F.when(is_unpriced, "unpriced")
        .otherwise(assign_data_split(F.col("url")))
        .alias("data_split"),
        "price_numeric",
        F.concat(with_bigrams(F.col("words")), category_terms).alias("terms"),
    )


def train(examples: DataFrame) -> PipelineModel | None:
    """Fit the model on the ``train`` split of :func:`prepare`, or return None if empty."""
    label = F.ln("price_numeric").alias("label")
    train_df = examples.where("data_split = 'train'").select("terms", label)
    if train_df.isEmpty():
        return None
    stages = [
        HashingTF(
            inputCol="terms",
            outputCol="features",
            numFeatures=_NUM_FEATURES,
            binary=True,
        ),
        LinearRegression(
            solver="l-bfgs", regParam=0.003, standardization=False, maxIter=20
        ),
    ]
    return Pipeline(stages=stages).fit(train_df)


def score(model: PipelineModel | None, examples: DataFrame) -> DataFrame:
    """Replace the examples' ``terms`` with ``fair_price``, which is null without a model."""
    if model is None:
        return examples.drop("terms").withColumn(
            "fair_price", F.lit(None).cast("double")
        )
    low, high = map(F.lit, _LOG_BOUNDS)
    price = F.exp(F.least(F.greatest("prediction", low), high)).alias("fair_price")
    return model.transform(examples).select(*examples.drop("terms").columns, price)


def evaluate(predictions: DataFrame) -> DataFrame:
    """Compute median relative test error for the model and a median training price baseline."""

    def median_sql(expr: str, predicate: str) -> str:
        return f"percentile_approx({expr}, 0.5, {QUANTILE_ACCURACY}) FILTER (WHERE {predicate})"

    is_train = "data_split = 'train'"
    is_test = "data_split = 'test'"
    baseline_price = predictions.selectExpr(
        median_sql("price_numeric", is_train)
    ).scalar()
    return predictions.withColumn("usual", baseline_price).selectExpr(
        f"count_if({is_train}) AS train_rows",
        f"count_if({is_test}) AS test_rows",
        median_sql("abs(try_divide(fair_price, price_numeric) - 1)", is_test)
        + " AS test_error",
        median_sql("abs(try_divide(usual, price_numeric) - 1)", is_test)
        + " AS baseline_error",
    )
