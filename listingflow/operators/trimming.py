"""Compute the typical price range of each model by iterative IQR outlier removal.

Prices are first aggregated to a count per distinct value. A model with few enough distinct values
is then trimmed to convergence in a single task. An oversized model is trimmed by a loop of Spark
jobs over its ranked values.
"""

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listingflow.operators.keyed import null_safe_join
from listingflow.operators.quantiles import (
    count_values,
    quantile_from_ranks,
    rank_values,
)
from listingflow.operators.skew import split_oversized
from listingflow.schemas import to_ddl
from listingflow.session import register_pickle_by_value
from listingflow.storage.scratch import checkpoint, materialise

register_pickle_by_value(__name__)

# Prices more than this many interquartile ranges below Q1 or above Q3 are outliers.
IQR_MULTIPLIER = 1.5

_RANGE_SCHEMA = {
    "phone_model": "string",
    "kept": "bigint",
    "removed": "bigint",
    "rounds": "int",
    "low_price": "double",
    "median_price": "double",
    "high_price": "double",
}


def compute_trimmed_ranges(listings: DataFrame) -> DataFrame:
    """Trim outliers until none remain, and return each model's price range and iteration count."""
    counts = materialise(count_values(listings, ["phone_model"], "price_numeric"))
    ordinary, oversized = split_oversized(counts, ["phone_model"])
    ranges = ordinary.groupBy("phone_model").applyInPandas(
        _trim_in_task, to_ddl(_RANGE_SCHEMA)
    )
    return (
        ranges
        if oversized is None
        else ranges.unionByName(_trim_across_tasks(oversized))
    )


def _trim_in_task(counts: pd.DataFrame) -> pd.DataFrame:
    counts = counts.sort_values("value")
    values = counts["value"].to_numpy()
    frequencies = counts["copies"].to_numpy()
    rounds = 0
    while True:
        q1, median, q3 = _quartiles(values, frequencies)
        margin = (q3 - q1) * IQR_MULTIPLIER
        is_outlier = (values < q1 - margin) | (values > q3 + margin)
        if not is_outlier.any():
            break
        values = values[~is_outlier]
        frequencies = frequencies[~is_outlier]
        rounds = rounds + 1
    model = counts["phone_model"].iloc[0]
    n_kept = frequencies.sum()
    row = (
        model,
        n_kept,
        counts["copies"].sum() - n_kept,
        rounds,
        values[0],
        median,
        values[-1],
    )
    return pd.DataFrame([row], columns=list(_RANGE_SCHEMA))


def _quartiles(values: np.ndarray, frequencies: np.ndarray) -> np.ndarray:
    cumulative_counts = frequencies.cumsum()
    positions = (cumulative_counts[-1] - 1) * np.array([0.25, 0.5, 0.75])
    lower = values[cumulative_counts.searchsorted(np.floor(positions), side="right")]
    upper = values[cumulative_counts.searchsorted(np.ceil(positions), side="right")]
    return np.where(lower == upper, lower, lower + (upper - lower) * (positions % 1))


def _trim_across_tasks(counts: DataFrame) -> DataFrame:
    """Trim oversized models in a loop of Spark jobs until all of them converge.

    Trimming only removes values from the tails, so each model's state is a count per tail.
    """
    ranks = materialise(rank_values(counts, ["phone_model"]))
    active = ranks.where("below = 0").selectExpr(
        "phone_model", "0L AS cut_below", "0L AS cut_above", "0 AS rounds"
    )
    converged = []
    while not converged or not active.isEmpty():
        trimmed = checkpoint(_trim_once(ranks, active))
        converged.append(trimmed.where("outside = 0"))
        active = trimmed.where("outside > 0").selectExpr(
            "phone_model", "cut_below", "cut_above", "rounds + 1 AS rounds"
        )
    removed = F.expr("cut_below + cut_above")
    return (
        reduce(DataFrame.union, converged)
        .withColumn("removed", removed)
        .select(*_RANGE_SCHEMA)
    )


def _trim_once(ranks: DataFrame, active: DataFrame) -> DataFrame:
    """Summarise each active model's remaining prices and count its outliers as ``outside``."""
    adjusted_ranks = {
        "below": F.expr("below - cut_below"),
        "above": F.expr("above - cut_above"),
    }
    remaining = null_safe_join(ranks, active, ["phone_model"]).withColumns(
        adjusted_ranks
    )
    remaining = remaining.where("below >= 0 AND above >= 0")
    q1 = quantile_from_ranks(0.25)
    q3 = quantile_from_ranks(0.75)
    margin = (q3 - q1) * IQR_MULTIPLIER
    fences = remaining.groupBy("phone_model").agg(
        (q1 - margin).alias("low_fence"), (q3 + margin).alias("high_fence")
    )
    low_outliers = "sum(if(value < low_fence AND NOT isnan(low_fence), copies, 0))"
    high_outliers = "sum(if(value > high_fence, copies, 0))"
    with_fences = null_safe_join(remaining, fences, ["phone_model"])
    return with_fences.groupBy("phone_model", "rounds").agg(
        F.expr(f"max(cut_below) + {low_outliers} AS cut_below"),
        F.expr(f"max(cut_above) + {high_outliers} AS cut_above"),
        F.expr(f"{low_outliers} + {high_outliers} AS outside"),
        F.sum("copies").alias("kept"),
        F.min("value").alias("low_price"),
        quantile_from_ranks(0.5).alias("median_price"),
        F.max("value").alias("high_price"),
    )
