"""Overlap between the listings returned by different search keywords."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listingflow.operators.keyed import null_safe_join
from listingflow.storage.scratch import materialise

# Number of keywords per chunk of the co-occurrence matrix.
STRIP_WIDTH = 128


def compute_keyword_overlap(
    sightings: DataFrame, strip_width: int = STRIP_WIDTH
) -> DataFrame:
    """Compute the shared URL count and Jaccard index for each keyword pair with a URL in common.

    To avoid a self-join on sightings, each URL is reduced to its keyword set, and identical sets
    are collapsed into one row with a count. Every pair generated from a set appears in the output,
    so a set of k keywords is small relative to the k(k-1)/2 rows it produces. Large sets, such as
    those of promoted listings, are split into chunks that are exploded in parallel.
    """
    keyword_urls = materialise(sightings.select("keyword", "url").dropna().distinct())
    per_url = keyword_urls.groupBy("url").agg(
        F.sort_array(F.collect_list("keyword")).alias("keywords")
    )
    keyword_sets = (
        per_url.where("size(keywords) > 1")
        .groupBy("keywords")
        .agg(F.count("*").alias("urls"))
    )
    chunk_starts = F.expr(
        f"explode(sequence(1, size(keywords) - 1, {strip_width})) AS start"
    )
    chunks = keyword_sets.select("*", chunk_starts).selectExpr(
        "urls", "slice(keywords, start, size(keywords)) AS keywords"
    )
    num_partitions = sightings.sparkSession.sparkContext.defaultParallelism
    pairs = (
        chunks.repartition(num_partitions, "keywords")
        .selectExpr(
            "*",
            f"posexplode(slice(keywords, 1, {strip_width})) AS (position, keyword_a)",
        )
        .selectExpr(
            "*", "explode(slice(keywords, position + 2, size(keywords))) AS keyword_b"
        )
        .groupBy("keyword_a", "keyword_b")
        .agg(F.sum("urls").alias("shared_urls"))
    )
    url_counts = keyword_urls.groupBy("keyword").count()
    for side in ("a", "b"):
        pairs = null_safe_join(
            pairs,
            url_counts.toDF(f"keyword_{side}", f"urls_{side}"),
            [f"keyword_{side}"],
        )
    return pairs.withColumn(
        "overlap", F.expr("shared_urls / (urls_a + urls_b - shared_urls)")
    )
