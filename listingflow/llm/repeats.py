"""Exact substring deduplication with suffix arrays (Lee et al., 2022).

1. *Sharding.* Anchors (see ``shards``) identify candidate regions; a window with a unique anchor
   cannot be a duplicate. The regions are partitioned into shards so similar ones are co-located.
2. *Within a shard*, a suffix array and its longest common prefix (LCP) array find the duplicate
   windows. A large group of duplicates simply spans many shards, each resolved independently.
3. *Across shards*, windows that are still unmatched are looked up by binary search. Only segments
   with the same anchor can match, so shards are merged by anchor rather than pairwise, and each
   shard contributes each of its distinct strings once.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from listingflow.llm.arrays import (
    lengths_to_offsets,
    is_in_duplicate_run,
    is_run_start,
    iter_rows,
)
from listingflow.llm.shards import Shard, build_shards
from listingflow.llm.suffix_array import MAX_BYTES, SuffixArray
from listingflow.llm.tables import deduplicate_by_key, staged, unpack_row_struct
from listingflow.operators.keyed import null_safe_join
from listingflow.session import register_pickle_by_value, limit_arrow_batch_size
from listingflow.storage.scratch import materialise

register_pickle_by_value(__name__)

# Target size of a merge task and the size above which an anchor is skewed, both in shards.
_SHARDS_PER_MERGE = 8
_SHARDS_PER_ANCHOR = 8

_SPANS_SCHEMA = "doc_id bigint, start bigint, stop bigint"
_REGIONS_SCHEMA = "doc_id bigint, start bigint, data binary, anchor bigint"
_SEGMENTS_SCHEMA = (
    f"{_SPANS_SCHEMA}, data binary, anchor bigint, shard bigint, unsettled boolean"
)
_SEGMENT_TYPES = {
    "data": "binary",
    "anchor": "int64",
    "shard": "int64",
    "unsettled": "bool",
}


def remove_repeats(documents: DataFrame, length: int = 200, **kwargs) -> DataFrame:
    """Remove every byte covered by a substring of ``length`` bytes that occurs more than once.

    All occurrences are removed, including overlapping ones and those within a single document.
    ``text`` is replaced by the remainder, minus any characters split by a span boundary. Three
    columns are added or overwritten: ``n_bytes`` (the size of the UTF-8 input), ``removed_spans``
    (maximal byte ranges) and ``kept_bytes`` (the exact remaining bytes). ``kwargs`` are passed to
    :func:`repeated_spans`.

    Null text stays null and counts as zero bytes. Long texts are never truncated. Rows with a null
    id pass through unchanged. Rows that share an id are treated as one document rather than as
    duplicates, and the spans found in their maximum ``text`` value are removed from all of them.
    Empty input produces empty output.
    """
    rows = documents.select(F.struct("*").alias("row"))
    spans = repeated_spans(documents, length, **kwargs)
    joined = rows.join(spans, F.col("row.doc_id") == F.col("doc_id"), "left")
    data = F.coalesce(F.col("row.text").cast("binary"), F.lit(b""))
    output_columns = {
        "text": F.coalesce(
            _remove_spans(data, _drop_partial_characters).cast("string"), "row.text"
        ),
        "n_bytes": F.length(data).cast("bigint"),
        "removed_spans": F.coalesce("spans", F.array()),
        "kept_bytes": F.coalesce(_remove_spans(data, bytes), data),
    }
    return unpack_row_struct(joined, output_columns)


@staged
def repeated_spans(
    documents: DataFrame, length: int = 200, shard_bytes: int = 1 << 18
) -> DataFrame:
    """Return the sorted, maximal ``spans`` of duplicate bytes for each ``doc_id`` that has any.

    ``shard_bytes`` sets the size of each suffix array and does not affect the result.
    """
    if not 4 <= 2 * length <= shard_bytes <= MAX_BYTES:
        raise ValueError(f"Choose 4 <= 2 * length <= shard_bytes <= {MAX_BYTES}.")
    sizes = {"length": length, "shard_bytes": shard_bytes}
    limit_arrow_batch_size(documents.sparkSession)
    texts = deduplicate_by_key(documents, "doc_id", "text").where(
        F.octet_length("text") >= length
    )
    pieces = texts.selectExpr("doc_id", "0L AS start", "CAST(text AS binary) AS data")

    regions = _find_candidate_regions(pieces, **sizes).hint("rebalance", "anchor")
    sorted_regions = regions.sortWithinPartitions("anchor", "doc_id", "start").drop(
        "anchor"
    )
    results = materialise(
        sorted_regions.mapInArrow(partial(_search_shards, **sizes), _SEGMENTS_SCHEMA)
    )
    local_spans = results.where("anchor IS NULL").select("doc_id", "start", "stop")
    cross_shard_spans = _find_cross_shard_repeats(
        results.where("anchor IS NOT NULL"), **sizes
    )

    spans = F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("spans")
    return (
        _merge_overlapping_spans(local_spans.unionByName(cross_shard_spans), overlap=0)
        .groupBy("doc_id")
        .agg(spans)
    )


def _anchor_lengths(length: int) -> tuple[int, int]:
    """Return the short and long anchor lengths.

    Short anchors produce fewer segments. Long ones distinguish the contexts of very common phrases.
    """
    return math.ceil(0.32 * length), length - length // 8


def _merge_overlapping_spans(
    spans: DataFrame, overlap: int, *aggregates: Column
) -> DataFrame:
    """Merge spans in the same document that overlap by at least ``overlap`` bytes."""
    doc_window = Window.partitionBy("doc_id").orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = spans.withColumn("opens", F.col("start") + overlap > prev_max_stop)
    runs = flagged.withColumn("run", F.count_if("opens").over(doc_window)).groupBy(
        "doc_id", "run"
    )
    merged = runs.agg(
        F.min("start").alias("start"), F.max("stop").alias("stop"), *aggregates
    )
    return merged.drop("run")


def _find_candidate_regions(
    pieces: DataFrame, length: int, shard_bytes: int
) -> DataFrame:
    """Return maximal runs of windows with non-unique anchors, each with its minimum ``anchor``."""
    find_anchors = partial(_find_anchors, length=length, shard_bytes=shard_bytes)
    schema = f"{_SPANS_SCHEMA}, anchor bigint, salt bigint, repeated boolean"
    # Sort so that salting is deterministic across task retries.
    segments = pieces.sortWithinPartitions("doc_id").mapInArrow(find_anchors, schema)
    counted = segments.withColumn(
        "count", F.count("*").over(Window.partitionBy("anchor", "salt"))
    )
    candidates = counted.where("repeated OR count > 1")

    regions = _merge_overlapping_spans(
        candidates, length - 1, F.min("anchor").alias("anchor")
    )
    region_list = F.collect_list(F.struct("start", "stop", "anchor")).alias("stretches")
    joined = pieces.drop("start").join(
        regions.groupBy("doc_id").agg(region_list), "doc_id"
    )
    return joined.mapInArrow(_extract_regions, _REGIONS_SCHEMA)


def _extract_regions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        starts, _, anchors = batch["stretches"].flatten().flatten()
        data = [
            text[region["start"] : region["stop"]]
            for text, regions in zip(
                batch["data"].to_pylist(), batch["stretches"].to_pylist()
            )
            for region in regions
        ]
        ids = batch["doc_id"].take(batch["stretches"].value_parent_indices())
        yield pa.record_batch(
            {"doc_id": ids, "start": starts, "data": data, "anchor": anchors}
        )


def _find_anchors(
    batches: Iterator[pa.RecordBatch], length: int, shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield all segments with their anchors.

    Only the first segment per anchor in each batch is counted; the rest are salted to avoid skew.
    """
    for batch in batches:
        shards = build_shards(iter_rows([batch]), length, shard_bytes)
        per_shard = [_get_anchored_spans(shard) for shard in shards]
        if not per_shard:
            continue
        columns = {
            name: np.concatenate([spans[name] for spans in per_shard])
            for name in per_shard[0]
        }
        recurs, order = columns.pop("recurs"), np.argsort(
            columns["anchor"], kind="stable"
        )
        columns = {name: values[order] for name, values in columns.items()}
        is_first = is_run_start(columns["anchor"])
        salts = np.where(is_first, 0, columns["doc_id"] | 1)
        is_repeated = recurs[order] | is_in_duplicate_run(is_first)
        yield pa.record_batch(columns | {"salt": salts, "repeated": is_repeated})


def _get_anchored_spans(shard: Shard) -> dict[str, np.ndarray]:
    anchors, starts, stops, recurs = shard.segments(_anchor_lengths(shard.length)[0])
    return shard.spans(starts, stops) | {"anchor": anchors, "recurs": recurs}


def _search_shards(
    batches: Iterator[pa.RecordBatch], length: int, shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield each shard's duplicate spans (null anchor) and its segments for cross-shard search."""
    shards = build_shards(iter_rows(batches), length, shard_bytes)
    for shard_id, shard in enumerate(
        shards, start=TaskContext.get().partitionId() << 32
    ):
        is_repeated, is_first = _classify_windows(shard)
        spans = shard.marked_spans(is_repeated)
        n_spans = len(spans["doc_id"])
        nulls = {
            name: pa.nulls(n_spans, dtype) for name, dtype in _SEGMENT_TYPES.items()
        }
        yield pa.record_batch(spans | nulls)

        anchors, starts, stops, _ = shard.segments(_anchor_lengths(length)[0])
        first_cumsum = lengths_to_offsets(is_first)
        unique_cumsum = lengths_to_offsets(is_first & ~is_repeated)
        has_first = first_cumsum[stops] > first_cumsum[starts]
        anchors = anchors[has_first]
        starts = starts[has_first]
        stops = stops[has_first]
        has_unmatched = unique_cumsum[stops] > unique_cumsum[starts]
        metadata = {"shard": np.full(len(starts), shard_id), "unsettled": has_unmatched}
        yield pa.record_batch(
            _extract_segments(shard, anchors, starts, stops) | metadata
        )


def _classify_windows(shard: Shard) -> tuple[np.ndarray, np.ndarray]:
    """Return position masks for duplicate windows and the first of each group of equal windows."""
    index = SuffixArray(shard.text, shard.length)
    group_ids = np.cumsum(index.common_prefixes() < shard.length)
    is_valid = shard.is_window[index.order]
    windows = index.order[is_valid]
    is_group_start = is_run_start(group_ids[is_valid])
    is_repeated, is_first = np.zeros((2, index.size), bool)
    is_repeated[windows], is_first[windows] = (
        is_in_duplicate_run(is_group_start),
        is_group_start,
    )
    return is_repeated, is_first


def _extract_segments(
    shard: Shard, anchors: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> dict:
    ends = stops + shard.length - 1
    data = [shard.text[start:end] for start, end in zip(starts.tolist(), ends.tolist())]
    return shard.spans(starts, stops) | {
        "data": pa.array(data, pa.binary()),
        "anchor": anchors,
    }


def _find_cross_shard_repeats(
    segments: DataFrame, length: int, shard_bytes: int
) -> DataFrame:
    """Return the spans of locally unmatched windows that have a duplicate in another shard.

    A skewed anchor, with too much text for one task, is split using longer anchors. Segments that
    remain skewed differ in only a few bytes, so their windows are grouped and counted directly.
    """
    sizes = {"length": length, "shard_bytes": shard_bytes}
    segments = materialise(_filter_cross_shard_segments(segments, shard_bytes))
    non_skewed = segments.where("NOT crowded")
    skewed = segments.where("crowded")
    if skewed.isEmpty():
        return _search_across_shards(non_skewed, **sizes)

    skewed = skewed.select("doc_id", "start", "data", "shard", "unsettled")
    reanchored = materialise(
        skewed.mapInArrow(partial(_reanchor_segments, **sizes), _SEGMENTS_SCHEMA)
    )
    reanchored = materialise(_filter_cross_shard_segments(reanchored, shard_bytes))
    spans = _search_across_shards(
        non_skewed.unionByName(reanchored.where("NOT crowded")), **sizes
    )
    return spans.unionByName(
        _find_repeats_by_count(reanchored.where("crowded"), length)
    )


def _filter_cross_shard_segments(segments: DataFrame, shard_bytes: int) -> DataFrame:
    """Keep segments whose anchor occurs in multiple shards and still has an unmatched window."""
    anchors = segments.groupBy("anchor").agg(
        F.expr("any(unsettled) AND min(shard) < max(shard) AS contested"),
        F.expr(f"sum(stop - start) > {_SHARDS_PER_ANCHOR * shard_bytes} AS crowded"),
    )
    return null_safe_join(
        segments, anchors.where("contested").drop("contested"), ["anchor"]
    )


def _reanchor_segments(
    batches: Iterator[pa.RecordBatch], length: int, shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    for shard in build_shards(iter_rows(batches), length, shard_bytes):
        anchors, starts, stops, _ = shard.segments(_anchor_lengths(length)[1])
        piece_ids = shard.piece_at(starts)
        shard_ids, has_unmatched = (
            np.array(values)[piece_ids] for values in zip(*shard.notes)
        )
        metadata = {"shard": shard_ids, "unsettled": has_unmatched}
        yield pa.record_batch(
            _extract_segments(shard, anchors, starts, stops) | metadata
        )


def _search_across_shards(
    segments: DataFrame, length: int, shard_bytes: int
) -> DataFrame:
    total_bytes = segments.selectExpr("sum(stop - start)").first()[0] or 1
    n_groups = math.ceil(total_bytes / (_SHARDS_PER_MERGE * shard_bytes))

    def merge_group(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("shard").select(
            ["doc_id", "start", "data", "anchor", "unsettled"]
        )
        return _merge(
            list(build_shards(iter_rows(rows.to_batches()), length, shard_bytes))
        )

    bucketed = segments.withColumn(
        "merge", F.pmod(F.xxhash64("anchor"), F.lit(n_groups))
    )
    return bucketed.groupBy("merge").applyInArrow(merge_group, _SPANS_SCHEMA)


def _merge(shards: list[Shard]) -> pa.Table:
    """Look up each shard's unmatched windows in the suffix arrays that contain their anchors."""
    indexes = [SuffixArray(shard.text, shard.length) for shard in shards]
    metadata = [tuple(map(np.array, zip(*shard.notes))) for shard in shards]
    spans = []
    for shard, shard_index, (anchors, has_unmatched) in zip(shards, indexes, metadata):
        # Query in suffix array order so that consecutive binary searches follow similar paths.
        windows = shard_index.order[shard.is_window[shard_index.order]]
        piece_ids = shard.piece_at(windows)
        matched = np.zeros(shard_index.size, bool)
        for other, other_index, (other_anchors, _) in zip(shards, indexes, metadata):
            queries = windows[
                (has_unmatched & np.isin(anchors, other_anchors))[piece_ids]
                & ~matched[windows]
            ]
            min_count = 2 if other is shard else 1
            matched[queries] = other_index.holds(
                shard_index.strings(), queries, other.is_window, min_count
            )
        spans.append(pa.table(shard.marked_spans(matched)))
    return pa.concat_tables(spans)


def _find_repeats_by_count(segments: DataFrame, length: int) -> DataFrame:
    offsets = F.explode(F.sequence(F.lit(0), F.length("data") - length))
    windows = segments.withColumn("offset", offsets).selectExpr(
        "doc_id",
        "start + offset AS start",
        f"substring(data, offset + 1, {length}) AS data",
    )
    duplicates = windows.groupBy("data").count().where("count > 1").drop("count")
    matched = null_safe_join(windows, duplicates, ["data"], "left_semi")
    return matched.selectExpr("doc_id", "start", f"start + {length} AS stop")


def _remove_spans(data: Column, trim: Callable[[bytes], bytes]) -> Column:
    """Concatenate the parts of ``data`` outside its ``spans``, applying ``trim`` to each.

    Text without spans is not sent to the Python worker, and its result is null.
    """

    def remove_from_text(text: bytes, spans: list[dict]) -> bytes:
        starts = [0, *(span["stop"] for span in spans)]
        stops = [*(span["start"] for span in spans), len(text)]
        return b"".join(trim(text[start:stop]) for start, stop in zip(starts, stops))

    def remove_from_batch(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), span_lists.to_pylist())
        return pa.array(
            [spans and remove_from_text(text, spans) for text, spans in pairs],
            pa.binary(),
        )

    return F.arrow_udf(remove_from_batch, "binary")(
        F.when(F.isnotnull("spans"), data), "spans"
    )


def _drop_partial_characters(part: bytes) -> bytes:
    return part.decode(errors="ignore").encode()
