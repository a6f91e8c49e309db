"""Pack documents into training sequences of equal length and similar attention cost.

With attention masked at document boundaries, n tokens cost n + n * n * ``attention_weight``.
Pieces are assigned longest first, each to the lowest-cost sequence with enough free capacity,
which balances the load across devices and avoids stragglers in a training step.

Each task packs its own partition, in pools of about a thousand sequences. No shuffle is needed,
and each pool has less than one sequence of padding.
"""

import heapq
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listingflow.llm.tokens import ID_TYPE, Encoder
from listingflow.llm.words import chunk_texts
from listingflow.session import register_pickle_by_value, limit_arrow_batch_size

register_pickle_by_value(__name__)

# A causal transformer layer with hidden size d takes 24 * d * d FLOPs per token and 2 * d per
# token pair. This is their ratio for d = 1024.
ATTENTION_WEIGHT = 1 / (12 * 1024)

# Encode in large chunks, since they have a higher share of duplicate words.
_ENCODE_CHUNK_BYTES = 32 << 20
_PIECES_SCHEMA = (
    "doc_id bigint, row_id bigint, start bigint, length bigint, doc_tokens bigint,"
    " sequence_id bigint, offset bigint, cost double, token_ids binary"
)


def pack_documents(
    documents: DataFrame,
    encoder: Encoder,
    capacity: int = 2048,
    attention_weight: float = ATTENTION_WEIGHT,
    pool_sequences: int = 1024,
) -> DataFrame:
    """Pack documents into sequences of at most ``capacity`` tokens, returning one row per piece.

    A piece covers ``length`` of its document's ``doc_tokens`` tokens, beginning at ``start`` and
    serialised in ``token_ids``. It is placed at ``offset`` in ``sequence_id`` with an estimated
    ``cost``. A document is split only if it exceeds ``capacity`` or no sequence has room for it.

    Every input row is packed and gets a unique ``row_id``, even if its ``doc_id`` is null or
    duplicated. Null or empty text encodes to just the end token. Ties in length and cost are broken
    deterministically. Other columns are ignored, and empty input produces no rows.
    """
    if capacity < 1 or pool_sequences < 1 or attention_weight < 0:
        raise ValueError(
            "Sizes must be positive, and attention_weight must not be negative."
        )
    limit_arrow_batch_size(documents.sparkSession)
    texts = documents.selectExpr(
        "bigint(doc_id) AS doc_id", "make_valid_utf8(text) AS text"
    )
    # Sort deterministically so that task retries build the same sequences.
    sorted_texts = texts.sortWithinPartitions(F.xxhash64("doc_id"), "doc_id", "text")
    pack = partial(
        _pack_partition, encoder, capacity, attention_weight, pool_sequences * capacity
    )
    return sorted_texts.mapInArrow(pack, _PIECES_SCHEMA)


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence, with unpadded ``token_ids`` and attention mask ``lengths``."""
    ordered = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "token_ids"))
    )
    cost = F.sum("cost").alias("cost")
    sequences = pieces.groupBy("sequence_id").agg(ordered.alias("pieces"), cost)
    token_ids = F.aggregate(
        "pieces.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return sequences.select(
        "sequence_id",
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.length").alias("lengths"),
        "cost",
        token_ids.alias("token_ids"),
    )


def assign_to_sequences(
    lengths: list[int], capacity: int, attention_weight: float
) -> Iterator[tuple[int, int, int, int, int]]:
    """Bin-pack into the fewest sequences, yielding (sequence, offset, document, start, length).

    A piece that fits nowhere is split to fill the least full sequence; its remainder is requeued.
    """
    piece_heap = [
        (-min(capacity, length - start), document, start)
        for document, length in enumerate(lengths)
        for start in range(0, length, capacity)
    ]
    heapq.heapify(piece_heap)
    # Piece lengths never increase, so a sequence that fits one piece also fits any later piece.
    usage_heap = [
        (0, 0.0, sequence) for sequence in range(-(-sum(lengths) // capacity))
    ]
    cost_heap = []
    while piece_heap:
        negative_length, document, start = heapq.heappop(piece_heap)
        length = -negative_length
        while usage_heap and usage_heap[0][0] + length <= capacity:
            used, cost, sequence = heapq.heappop(usage_heap)
            heapq.heappush(cost_heap, (cost, sequence, used))
        if cost_heap:
            cost, sequence, used = heapq.heappop(cost_heap)
        else:
            used, cost, sequence = heapq.heappop(usage_heap)
            available = capacity - used
            heapq.heappush(
                piece_heap, (available - length, document, start + available)
            )
            length = available
        yield sequence, used, document, start, length
        if used + length < capacity:
            cost += _compute_cost(length, attention_weight)
            heapq.heappush(usage_heap, (used + length, cost, sequence))


def _compute_cost(
    length: int | np.ndarray, attention_weight: float
) -> float | np.ndarray:
    return length + float(attention_weight) * length * length


def _pack_partition(
    encoder: Encoder,
    capacity: int,
    attention_weight: float,
    pool_tokens: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    width = ID_TYPE.itemsize
    next_row = next_sequence = TaskContext.get().partitionId() << 32
    for pool in _iter_encoded_pools(batches, encoder, pool_tokens * width):
        doc_ids, ids = zip(*pool)
        doc_tokens = [len(encoded) // width for encoded in ids]
        assignments = sorted(
            assign_to_sequences(doc_tokens, capacity, attention_weight)
        )
        pieces = [
            ids[row][start * width : (start + n) * width]
            for *_, row, start, n in assignments
        ]
        sequences, offsets, rows, starts, lengths = np.array(assignments).T
        yield pa.record_batch(
            {
                "doc_id": pa.array(doc_ids, pa.int64()).take(rows),
                "row_id": next_row + rows,
                "start": starts,
                "length": lengths,
                "doc_tokens": np.array(doc_tokens)[rows],
                "sequence_id": next_sequence + sequences,
                "offset": offsets,
                "cost": _compute_cost(lengths, attention_weight),
                "token_ids": pa.array(pieces, pa.binary()),
            }
        )
        next_row = next_row + len(pool)
        next_sequence = next_sequence + sequences[-1] + 1


def _iter_encoded_pools(
    batches: Iterator[pa.RecordBatch], encoder: Encoder, pool_bytes: int
) -> Iterator[list[tuple[int | None, bytes]]]:
    pool, num_bytes = [], 0
    for batch in batches:
        for chunk in chunk_texts(batch["text"], _ENCODE_CHUNK_BYTES):
            encoded = encoder.encode(batch["text"][chunk])
            for doc_id, token_ids in zip(batch["doc_id"][chunk].to_pylist(), encoded):
                pool.append((doc_id, token_ids))
                num_bytes += len(token_ids)
                if num_bytes >= pool_bytes:
                    yield pool
                    pool, num_bytes = [], 0
    if pool:
        yield pool
