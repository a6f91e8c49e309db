"""Mix the sources of a corpus to target weights using Poisson sampling.

For a source with a sampling rate of 2.3, each document's copy count is Poisson distributed with
that mean. The count comes from inverse transform sampling on a hash of the document id, so no
source needs to be ranked or collected, and task retries produce the same copies.
"""

from collections.abc import Callable, Mapping
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listingflow.llm.tables import unpack_row_struct
from listingflow.operators.keyed import null_safe_join
from listingflow.storage.scratch import materialise

# A mapping from source name to weight, or a function that derives the weight from the source size.
Weights = Mapping[str | None, float] | Callable[[Column], Column]

# Poisson variables are additive, so higher rates are split into draws with at most this mean. At
# that mean, the tail probability beyond the CDF table is below double precision.
_MEAN_PER_DRAW = 16
_CDF_TABLE_LENGTH = 64
# Broadcast threshold: the CDF tables for this many sources take about 5 MB.
_BROADCAST_SOURCES = 10_000


def compute_sampling_rates(
    documents: DataFrame, weights: Weights, scale: float = 1.0
) -> DataFrame:
    """Return the ``size``, target ``share`` of the mix and sampling ``rate`` of each ``source``.

    A document's size is its character count plus one. The mix is ``scale`` times the corpus size.
    """
    if scale < 0 or (
        isinstance(weights, Mapping) and any(w < 0 for w in weights.values())
    ):
        raise ValueError("The scale and the weights must not be negative.")
    size = F.sum(F.coalesce(F.length("text"), F.lit(0)) + 1).alias("size")
    weighted = (
        documents.groupBy("source")
        .agg(size)
        .withColumn("weight", _source_weight(weights))
    )
    weighted = materialise(weighted)
    totals = weighted.selectExpr("sum(size) AS all_sizes", "sum(weight) AS all_weights")
    share = F.coalesce(F.try_divide("weight", "all_weights"), F.lit(0.0))
    rate = share * scale * F.col("all_sizes") / F.col("size")
    rates = null_safe_join(weighted, totals, [])
    return rates.select("source", "size", share.alias("share"), rate.alias("rate"))


def mix_sources(
    documents: DataFrame, weights: Weights, scale: float = 1.0, seed: int = 0
) -> DataFrame:
    """Upsample or downsample documents to the target shares and return them in random order.

    Adds or overwrites two columns: ``copy_no`` distinguishes the copies of a document, and
    ``shuffle_key``, in [0, 1), is sorted ascending within and across partitions.

    A null source is treated as a separate source, and sources missing from ``weights`` are dropped.
    Null, empty and long texts are sampled normally. Rows with the same ``doc_id`` get the same
    draws; rows with a null id are hashed by text instead. Empty input produces no rows.
    """
    spark = documents.sparkSession
    rates = compute_sampling_rates(documents, weights, scale).where("rate > 0")
    num_sources, max_rate = rates.agg(F.count("*"), F.max("rate")).first()
    cdfs = _build_poisson_cdfs(rates)
    cdfs = F.broadcast(cdfs) if num_sources <= _BROADCAST_SOURCES else cdfs

    doc_hash = F.xxhash64(
        F.lit(seed), "doc_id", F.when(F.isnull("doc_id"), F.col("text"))
    )
    rows = documents.select(
        "source", doc_hash.alias("identity"), F.struct("*").alias("row")
    )
    draw_index = F.explode(F.sequence(F.lit(0), F.col("draws") - 1))
    draws = null_safe_join(rows, cdfs, ["source"]).withColumn("draw", draw_index)
    if (max_rate or 0) > _MEAN_PER_DRAW:
        # Repartition to avoid skew: a few tasks would replicate a tiny, heavily weighted source.
        multi_draws = draws.where("draws > 1").repartition("identity", "draw")
        draws = draws.where("draws = 1").unionByName(multi_draws)

    samples = draws.withColumn(
        "chance", _hash_to_uniform(F.xxhash64("identity", "draw"))
    )
    cdf_prefix = F.filter(
        "cumulative", lambda probability: probability <= F.col("chance")
    )
    copies = samples.select("*", F.posexplode(cdf_prefix).alias("count", "passed"))
    copy_no = F.col("count") * F.col("draws") + F.col("draw")
    shuffle_key = _hash_to_uniform(F.xxhash64(F.lit("order"), "identity", copy_no))
    mixed = unpack_row_struct(copies, {"copy_no": copy_no, "shuffle_key": shuffle_key})

    # The keys are uniform, so the range partition bounds are known without sampling.
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    partitioned = mixed.repartitionById(
        partitions, (F.col("shuffle_key") * partitions).cast("int")
    )
    return partitioned.sortWithinPartitions("shuffle_key")


def _source_weight(weights: Weights) -> Column:
    if not isinstance(weights, Mapping):
        return weights(F.col("size")).cast("double")
    entries = (
        (name, float(weight)) for name, weight in weights.items() if name is not None
    )
    weight_map = F.create_map(*map(F.lit, chain.from_iterable(entries))).cast(
        "map<string,double>"
    )
    fallback = F.when(F.isnull("source"), float(weights.get(None, 0))).otherwise(0.0)
    return F.coalesce(F.try_element_at(weight_map, F.col("source")), fallback)


def _build_poisson_cdfs(rates: DataFrame) -> DataFrame:
    """Return each source's number of ``draws`` and its per-draw Poisson CDF, ``cumulative``."""
    with_draws = rates.withColumn("draws", F.ceil(F.col("rate") / _MEAN_PER_DRAW))
    mean = F.col("rate") / F.col("draws")

    def extend_cdf(acc: Column, count: Column) -> Column:
        mass = acc["mass"] * mean / count
        sums = F.array_append(acc["sums"], F.element_at(acc["sums"], -1) + mass)
        return F.struct(mass.alias("mass"), sums.alias("sums"))

    initial = F.struct(F.exp(-mean).alias("mass"), F.array(F.exp(-mean)).alias("sums"))
    cdf = F.aggregate(
        F.sequence(F.lit(1), F.lit(_CDF_TABLE_LENGTH - 1)), initial, extend_cdf
    )
    return with_draws.select("source", "draws", cdf["sums"].alias("cumulative"))


def _hash_to_uniform(hash_col: Column) -> Column:
    """Map a 64-bit hash to a uniform value in [0, 1)."""
    return F.shiftrightunsigned(hash_col, 11) / 2**53
