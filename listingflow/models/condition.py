"""Predict a listing's condition grade from its title and description.

Complement naive Bayes trains in a single pass over the data and handles class imbalance.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listingflow.models import registry
from listingflow.models.features import assign_data_split, with_bigrams, words
from listingflow.operators.history import get_latest_sightings

# The English condition grades that sellers can select on the site.
GRADES = ["New", "Used - Like New", "Used - Good", "Used - Fair"]

REPORT = registry.report_table("condition", "test_accuracy", "baseline_accuracy")

_NUM_FEATURES = 1 << 16


def prepare_examples(sightings: DataFrame) -> DataFrame:
    """Build one example per listing from its latest row with a description.

    Each example has a ``url``, ``data_split``, ``stated_grade`` and ``terms``.
    """
    is_graded = F.col("condition").isin(GRADES)
    latest_df = get_latest_sightings(sightings.dropna(subset="description"))
    return latest_df.withColumn(
        "words", words(F.concat_ws(" ", "title", "description"))
    ).select(
        "url",
        F.when(is_graded, assign_data_split(F.col("url")))
        .otherwise("unlabelled")
        .alias("data_split"),
        F.when(is_graded, F.col("condition")).alias("stated_grade"),
        with_bigrams(F.col("words")).alias("terms"),
    )


def train(examples: DataFrame) -> PipelineModel | None:
    """Fit the model on the ``train`` split of :func:`prepare_examples`, or return None if empty."""
    train_df = examples.where("data_split = 'train'")
    if train_df.isEmpty():
        return None
    indexer = StringIndexer(inputCol="stated_grade", outputCol="label").fit(train_df)
    stages = [
        HashingTF(
            inputCol="terms",
            outputCol="features",
            numFeatures=_NUM_FEATURES,
            binary=True,
        ),
        NaiveBayes(modelType="complement"),
        IndexToString(
            inputCol="prediction", outputCol="predicted_grade", labels=indexer.labels
        ),
    ]
    return Pipeline(stages=stages).fit(indexer.transform(train_df))


def score(model: PipelineModel | None, examples: DataFrame) -> DataFrame:
    """Replace the examples' ``terms`` with ``predicted_grade``, which is null without a model."""
    if model is None:
        return examples.drop("terms").withColumn(
            "predicted_grade", F.lit(None).cast("string")
        )
    return model.transform(examples).select(
        *examples.drop("terms").columns, "predicted_grade"
    )


def evaluate(predictions: DataFrame) -> DataFrame:
    """Compute test accuracy for the model and a baseline of the most frequent training grade."""
    majority_grade = (
        predictions.where("data_split = 'train'")
        .agg(F.mode("stated_grade", True))
        .scalar()
    )
    test_filter = "FILTER (WHERE data_split = 'test')"
    return predictions.withColumn("commonest", majority_grade).selectExpr(
        "count_if(data_split = 'train') AS train_rows",
        "count_if(data_split = 'test') AS test_rows",
        f"avg(int(stated_grade = predicted_grade)) {test_filter} AS test_accuracy",
        f"avg(int(stated_grade = commonest)) {test_filter} AS baseline_accuracy",
    )
