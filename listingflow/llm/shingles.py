"""Find the word shingles that each document shares with any other document in a corpus.

Most shingles occur in only one document. They add to its set size but not to any intersection, so a
similarity join only needs their count.

Finding them requires a shuffle by shingle. One row per shingle would be far larger than the text,
so they are shuffled as packed *postings*: a 64-bit hash and the document's 16-bit index within its
*batch*. Each batch sends its distinct shingles to their hash *buckets*, and each bucket returns
those it received more than once. A shingle repeated within the batch needs no response, so even one
that occurs in every document adds only one posting per batch to its bucket.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listingflow.llm.arrays import (
    lengths_to_offsets,
    chain_hashes,
    distinct,
    is_in_duplicate_run,
    to_list_array,
    find_in_sorted,
    is_run_start,
    lengths_to_run_indices,
    concat_ranges,
    find_run_offsets,
)
from listingflow.llm.words import split_words, chunk_texts
from listingflow.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Bytes of input text per bucket, which yields about a million postings.
BUCKET_BYTES = 6 << 20

_PACKETS_SCHEMA = "bucket int, batch bigint, postings binary, roster binary"
_POSTING_DTYPE = np.dtype([("shingle", np.uint64), ("place", np.uint16)])
_ROSTER_DTYPE = np.dtype([("doc_id", np.int64), ("n_shingles", np.int64)])
# Sentinel document index for postings that need no response.
_NO_DOC_INDEX = 0xFFFF


def build_shingle_profiles(texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Return ``n_shingles``, the sorted ``shared`` hashes and a ``signature`` for each ``doc_id``.

    Documents with the same signature have the same shingle count and the same shared shingles. If a
    document shares less than ``percent`` of its shingles, its signature is null and ``shared`` is
    empty.
    """
    total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(1, math.ceil(total_bytes / BUCKET_BYTES))
    emit_packets = partial(_emit_packets, width=width, buckets=buckets)
    # Sort so that batching is deterministic across task retries.
    packets = texts.sortWithinPartitions("doc_id").mapInArrow(
        emit_packets, _PACKETS_SCHEMA
    )
    n_partitions = min(
        buckets, int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    partitioned = packets.repartitionById(n_partitions, "bucket")
    responses = partitioned.groupBy("bucket").applyInArrow(
        _filter_shared_shingles, _PACKETS_SCHEMA
    )

    def build_profiles(packets: pa.Table) -> pa.Table:
        return _build_batch_profiles(packets, percent)

    schema = "doc_id bigint, n_shingles bigint, shared array<bigint>, signature binary"
    return responses.groupBy("batch").applyInArrow(build_profiles, schema)


def build_shingle_postings(texts: pa.Array, width: int) -> np.ndarray:
    """Return postings for the distinct shingles of each text, sorted by hash.

    A text with at least one word but fewer than ``width`` produces a single shingle.
    """
    words = split_words(pc.ascii_lower(texts))
    tokens = words.vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, tokens), np.uint64, len(tokens)
    )

    # Zero-pad between texts so that short texts still fill a shingle.
    starts = lengths_to_offsets(words.per_text + width)
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[concat_ranges(starts[:-1], words.per_text)] = word_hashes[words.codes]
    hashes = padded
    for offset in range(1, width):
        hashes = chain_hashes(hashes[:-1], padded[offset:])
    shingle_counts = np.maximum(words.per_text - width + 1, words.per_text > 0)
    hashes = hashes[concat_ranges(starts[:-1], shingle_counts)]

    order = np.argsort(hashes)
    hashes = hashes[order]
    is_first = is_run_start(hashes)
    pairs = distinct(
        (np.cumsum(is_first) - 1) << 16 | lengths_to_run_indices(shingle_counts)[order]
    )
    return np.rec.fromarrays(
        [hashes[is_first][pairs >> 16], pairs & 0xFFFF], _POSTING_DTYPE
    )


def _emit_packets(
    batches: Iterator[pa.RecordBatch], width: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in chunk_texts(batch["text"]):
            ids = batch["doc_id"][chunk].to_numpy()
            yield _build_packets(
                ids, build_shingle_postings(batch["text"][chunk], width), buckets
            )


def _build_packets(
    ids: np.ndarray, postings: np.ndarray, buckets: int
) -> pa.RecordBatch:
    """Build one packet per bucket, plus one with document metadata and locally shared postings."""
    shingle_counts = np.bincount(postings["place"], minlength=len(ids))
    metadata = np.rec.fromarrays([ids, shingle_counts], _ROSTER_DTYPE)
    is_first = is_run_start(postings["shingle"])
    is_shared = is_in_duplicate_run(is_first)
    queries = np.compress(is_first, postings)
    queries["place"][is_shared[is_first]] = _NO_DOC_INDEX

    bucket_ids = (queries["shingle"] >> 32) * np.uint64(buckets) >> 32
    offsets = find_run_offsets(bucket_ids)
    metadata_bucket = xxhash.xxh3_64_intdigest(ids[:1].tobytes()) % buckets
    payload = np.concatenate([np.compress(is_shared, postings), queries])
    return pa.record_batch(
        {
            "bucket": np.append(metadata_bucket, bucket_ids[offsets[:-1]]).astype(
                np.int32
            ),
            "batch": np.full(len(offsets), ids[0]),
            "postings": _serialise_postings(
                payload, np.append(is_shared.sum(), np.diff(offsets))
            ),
            "roster": [metadata.tobytes(), *[None] * (len(offsets) - 1)],
        }
    )


def _filter_shared_shingles(packets: pa.Table) -> pa.Table:
    """Keep the shingles a bucket received more than once. Metadata packets pass through."""
    postings, packet_indices = _deserialise_postings(packets)
    is_metadata = packets["roster"].is_valid().to_numpy()
    is_passthrough = is_metadata[packet_indices]
    query_hashes = np.sort(postings["shingle"][~is_passthrough])
    is_shared, _ = find_in_sorted(
        postings["shingle"], query_hashes[~is_run_start(query_hashes)]
    )
    keep_mask = is_passthrough | (is_shared & (postings["place"] != _NO_DOC_INDEX))

    lengths = np.bincount(packet_indices[keep_mask], minlength=len(packets))
    packed = _serialise_postings(np.compress(keep_mask, postings), lengths)
    responses = packets.set_column(
        packets.schema.get_field_index("postings"), "postings", packed
    )
    return responses.filter(is_metadata | (lengths > 0))


def _build_batch_profiles(packets: pa.Table, percent: int) -> pa.Table:
    metadata = np.frombuffer(packets["roster"].drop_null()[0].as_py(), _ROSTER_DTYPE)
    postings, _ = _deserialise_postings(packets)
    n_shingles = metadata["n_shingles"]
    n_shared = np.bincount(postings["place"], minlength=len(metadata))
    eligible = (n_shingles > 0) & (100 * n_shared >= percent * n_shingles)
    postings = np.compress(eligible[postings["place"]], postings)
    n_shared = n_shared * eligible

    shared = postings["shingle"][np.argsort(postings["place"], kind="stable")].view(
        np.int64
    )
    offsets = lengths_to_offsets(n_shared)
    signatures = [None] * len(metadata)
    for doc_idx in np.flatnonzero(eligible):
        hashes = shared[offsets[doc_idx] : offsets[doc_idx + 1]]
        hashes.sort()
        signatures[doc_idx] = xxhash.xxh3_128_digest(
            n_shingles[doc_idx].tobytes() + hashes.tobytes()
        )
    return pa.table(
        {
            "doc_id": metadata["doc_id"],
            "n_shingles": n_shingles,
            "shared": to_list_array(shared, n_shared),
            "signature": pa.array(signatures, pa.binary()),
        }
    )


def _serialise_postings(postings: np.ndarray, lengths: np.ndarray) -> pa.BinaryArray:
    """Serialise postings into binary packets, with ``lengths[i]`` postings in packet ``i``."""
    posting_bytes = np.frombuffer(postings, np.uint8).reshape(
        -1, _POSTING_DTYPE.itemsize
    )
    data = np.empty(posting_bytes.size, np.uint8)
    for byte_idx, positions in enumerate(_iter_byte_positions(lengths)):
        data[positions] = posting_bytes[:, byte_idx]
    offsets = (lengths_to_offsets(lengths) * _POSTING_DTYPE.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)


def _deserialise_postings(packets: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return all postings in ``packets`` and the source row index of each."""
    lengths = (
        pc.binary_length(packets["postings"]).to_numpy() // _POSTING_DTYPE.itemsize
    )
    data = np.frombuffer(b"".join(packets["postings"].to_numpy()), np.uint8)
    posting_bytes = np.stack(
        [data[positions] for positions in _iter_byte_positions(lengths)], axis=1
    )
    return posting_bytes.view(_POSTING_DTYPE)[:, 0], lengths_to_run_indices(lengths)


def _iter_byte_positions(lengths: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the buffer positions of each posting byte for packets of the given lengths.

    Packets use a byte stream split layout: all first bytes, then all second bytes, and so on.
    Bytes that are similar after sorting end up adjacent and compress well in the shuffle.
    """
    positions = concat_ranges(
        lengths_to_offsets(lengths)[:-1] * _POSTING_DTYPE.itemsize, lengths
    )
    strides = np.repeat(lengths, lengths)
    for _ in range(_POSTING_DTYPE.itemsize):
        yield positions
        positions += strides
