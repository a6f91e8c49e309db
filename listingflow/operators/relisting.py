"""Detection of items relisted under new URLs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listingflow.functions.urls import strip_query_string
from listingflow.operators.components import connected_components
from listingflow.operators.keyed import null_safe_join, top_per_key

# A description must be longer than this to be used as a match key.
GENERIC_TEXT_LENGTH = 50
# An image or description shared by more URLs than this is treated as a placeholder and ignored.
PLACEHOLDER_URL_THRESHOLD = 20


def find_relisting_groups(sightings: DataFrame) -> DataFrame:
    """Return each URL with the minimum URL and the size of its relisting group.

    URLs are linked by a shared image or description, and each group is a connected component of
    the resulting graph.
    """
    with_url = sightings.dropna(subset="url")
    components = connected_components(_build_edges(with_url)).toDF("url", "group_url")
    group_sizes = components.groupBy("group_url").agg(
        F.expr("count(*) + 1 AS group_size")
    )
    members = with_url.select("url").distinct().join(components, "url", "left")
    members = members.withColumn("group_url", F.coalesce("group_url", "url"))
    return null_safe_join(members, group_sizes, ["group_url"], "left").fillna(
        {"group_size": 1}
    )


def _build_edges(sightings: DataFrame) -> DataFrame:
    """Link each URL to the minimum URL with the same match key: one edge per URL, not per pair.

    One URL over the threshold is enough to identify a placeholder, so no more are collected.
    """
    match_keys = sightings.select(
        "url",
        strip_query_string(F.col("image_url")).alias("picture"),
        F.when(
            F.length("description") > GENERIC_TEXT_LENGTH, F.col("description")
        ).alias("text"),
    ).unpivot("url", ["picture", "text"], "kind", "mark")
    capped_urls = top_per_key(
        match_keys.dropna().distinct(),
        ["kind", "mark"],
        ["url"],
        PLACEHOLDER_URL_THRESHOLD + 1,
        "place",
    )
    urls_per_key = capped_urls.groupBy("kind", "mark").agg(
        F.collect_list("url").alias("urls")
    )
    matches = urls_per_key.where(F.size("urls").between(2, PLACEHOLDER_URL_THRESHOLD))
    return matches.select(F.explode("urls"), F.array_min("urls"))
