"""Exact quantiles for groups of any size.

Spark's ``percentile`` holds all distinct values of a group in one task's memory, so it is used
only for groups measured to be small. For large groups, value counts are converted to cumulative
ranks, and each quantile is interpolated from those ranks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listingflow.operators.ordered import OrderedGroups, total
from listingflow.operators.skew import split_oversized

_WHOLE_TABLE = "_whole_table"


def compute_quantiles(
    df: DataFrame, keys: Sequence[str], column: str, **probabilities: float
) -> DataFrame:
    """Compute the named quantiles of a column for each group that has a non-null value.

    ``df`` is read more than once, so it should be a table scan or a materialised table.
    """
    if not keys:
        df = df.withColumn(_WHOLE_TABLE, F.lit(True))
        keys = [_WHOLE_TABLE]
    normal_sized, oversized = split_oversized(df.dropna(subset=column), keys)
    quantiles = normal_sized.groupBy(*keys).agg(
        *(
            F.percentile(column, float(prob)).alias(name)
            for name, prob in probabilities.items()
        )
    )
    if oversized is not None:
        ranks = rank_values(count_values(oversized, keys, column), keys)
        aggregates = (
            quantile_from_ranks(prob).alias(name)
            for name, prob in probabilities.items()
        )
        quantiles = quantiles.unionByName(ranks.groupBy(*keys).agg(*aggregates))
    return quantiles.drop(_WHOLE_TABLE)


def count_values(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Return one row per group and distinct non-null ``value``, with its count in ``copies``."""
    values = df.select(*keys, F.col(column).alias("value")).dropna(subset="value")
    return values.groupBy(*keys, "value").agg(F.count("*").alias("copies"))


def rank_values(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Extend :func:`count_values` with the group's row counts ``below`` and ``above`` each value."""
    running_count = total(F.col("copies"))
    ordered = OrderedGroups.of_result(counts, keys, ["value"])
    return ordered.before(below=running_count).after(above=running_count).rows


def quantile_from_ranks(probability: float) -> Column:
    """Build an aggregate for a linearly interpolated quantile over :func:`rank_values` output."""
    position = f"((below + copies + above - 1) * {float(probability)!r}D)"
    lower = f"max(if(below <= floor({position}), value, NULL))"
    upper = f"max(if(below <= ceil({position}), value, NULL))"
    weight = f"max({position} - floor({position}))"
    return F.expr(
        f"if({lower} = {upper}, {lower}, {lower} + ({upper} - {lower}) * {weight})"
    )
