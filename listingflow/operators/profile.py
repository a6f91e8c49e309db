"""Per-run data profiling to detect unpopulated columns and unusual value distributions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listingflow.functions.prices import percent
from listingflow.functions.text import missing_to_null
from listingflow.operators.keyed import top_per_key
from listingflow.schemas import LISTING

# The cleaned columns to profile and the number of top values to report for each. Five covers
# every price category.
TOP_N_BY_SECTION = {"price_category": 5, "phone_model": 10, "location_clean": 5}


def profile_runs(raw: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Return the top items per run and ``section``, with rank (``place``), count and share.

    The ``missing`` section counts missing values per raw column. Every other section is named
    after a cleaned column and lists its most frequent values. ``cleaned`` is read twice.
    """
    null_counts = (
        F.count_if(missing_to_null(F.col(name).cast("string")).isNull())
        for name in LISTING
    )
    per_run = (
        raw.groupBy("run_id")
        .agg(F.count("*"), *null_counts)
        .toDF("run_id", "all_rows", *LISTING)
    )
    missing = per_run.unpivot(["run_id", "all_rows"], [*LISTING], "item", "row_count")
    missing = _rank(missing.withColumn("section", F.lit("missing")), len(LISTING))

    values = cleaned.unpivot("run_id", [*TOP_N_BY_SECTION], "section", "item")
    counts = values.groupBy("run_id", "section", "item").agg(
        F.count("*").alias("row_count")
    )
    limit = F.coalesce(
        *(
            F.when(F.col("section") == name, top_n)
            for name, top_n in TOP_N_BY_SECTION.items()
        )
    )
    top_values = _rank(counts, max(TOP_N_BY_SECTION.values())).where(
        F.col("place") <= limit
    )
    run_totals = cleaned.groupBy("run_id").agg(F.count("*").alias("all_rows"))

    share = percent(F.col("row_count"), F.col("all_rows")).alias("share_pct")
    profiles = missing.unionByName(top_values.join(run_totals, "run_id"))
    return profiles.select("run_id", "section", "item", "place", "row_count", share)


def _rank(counts: DataFrame, limit: int) -> DataFrame:
    return top_per_key(
        counts, ["run_id", "section"], [F.desc("row_count"), "item"], limit, "place"
    )
