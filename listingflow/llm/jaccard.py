"""An exact Jaccard self-join on word shingles, using a token-group matrix.

Similar documents are grouped, and each group stores the union of its members' tokens (shingles).
A document's overlap with that union is an upper bound on its overlap with any member, so groups
whose union covers too little of it are pruned. Based on Li, Yu and Koudas, "LES3:
Learning-based Exact Set Similarity Search" (2021).

The token-group matrix is a sparse table. Candidate group pairs come from a join on their rarest
tokens (prefix filtering), so boilerplate shared by much of the corpus generates no candidates.
"""

from collections.abc import Iterator
from functools import partial
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listingflow.llm.arrays import (
    distinct,
    to_list_array,
    find_in_sorted,
    lengths_to_run_indices,
    iter_rows,
)
from listingflow.llm.links import (
    LINK_SUMMARY_SCHEMA,
    Leaders,
    summaries_to_table,
    summarise_links,
    with_components,
)
from listingflow.llm.shingles import build_shingle_profiles
from listingflow.llm.tables import deduplicate_by_key, staged
from listingflow.operators.keyed import null_safe_join
from listingflow.session import register_pickle_by_value, limit_arrow_batch_size
from listingflow.storage.scratch import materialise

register_pickle_by_value(__name__)

# Maximum number of ids to broadcast (tens of megabytes) to avoid shuffling the texts.
BROADCAST_IDS = 500_000

# Start a new group before the incidence matrix (members x tokens) exceeds this size.
_MAX_GROUP_CELLS = 1 << 22
_GROUPS_PER_BATCH = 256
_GROUPS_SCHEMA = (
    "group_id bigint, ids array<bigint>, copies array<bigint>, sizes array<bigint>,"
    " tokens array<bigint>, bits binary"
)


class _Member(NamedTuple):
    least_token: int
    leader: int
    copies: int
    n_shingles: int
    shared: np.ndarray


class _Group(NamedTuple):
    """A group's members, their set sizes, sorted token union and bit-packed incidence matrix."""

    group_id: int
    ids: np.ndarray
    copies: np.ndarray
    sizes: np.ndarray
    tokens: np.ndarray
    bits: bytes

    def leaders(self) -> Leaders:
        return Leaders(self.ids, self.copies)

    def incidence(self) -> np.ndarray:
        packed = np.frombuffer(self.bits, np.uint8).reshape(len(self.ids), -1)
        return np.unpackbits(packed, axis=1, count=len(self.tokens))


@staged
def jaccard_join(
    documents: DataFrame, width: int = 5, percent: int = 80, group_size: int = 1024
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``percent``.

    Words are split on ASCII whitespace with A-Z lowercased, and shingles of ``width`` words are
    compared by 64-bit hash. Returns one row per ``doc_id`` with ``n_shingles``, ``n_links`` (the
    number of directly linked documents) and ``component_id`` (the minimum id in its connected
    component). ``group_size`` bounds the work per task and does not affect the result.

    A text with fewer than ``width`` words is one shingle. A null or blank text has no shingles and
    no links. Texts are never truncated. Rows with a null id are dropped, duplicate ids resolve to
    their maximum text, and other columns are ignored. Empty input returns no rows.
    """
    if width < 1 or group_size < 1 or not 0 < percent <= 100:
        raise ValueError(
            "width and group_size must be positive, and percent from 1 to 100."
        )
    limit_arrow_batch_size(documents.sparkSession)
    texts = deduplicate_by_key(documents, "doc_id", "text")
    profiles = materialise(build_shingle_profiles(texts, width, percent))
    eligible = profiles.where("signature IS NOT NULL")
    # Documents with the same signature differ only in shingles that no other document has.
    signature_classes = eligible.groupBy("signature", "n_shingles").agg(
        F.min("doc_id").alias("leader"),
        F.count("*").alias("copies"),
        F.min(F.size("shared").cast("bigint")).alias("n_shared"),
        F.first("shared").alias("shared"),
    )
    groups = materialise(_build_groups(signature_classes, group_size))
    link_summaries = _find_candidate_group_pairs(groups, percent).mapInArrow(
        partial(_open, percent=percent), LINK_SUMMARY_SCHEMA
    )

    meets_threshold = f"100 * n_shared >= {percent} * (2 * n_shingles - n_shared)"
    leaders = signature_classes.selectExpr(
        "signature", "leader", f"if({meets_threshold}, copies - 1, 0) inner_links"
    )
    members = null_safe_join(eligible.drop("shared"), leaders, ["signature"]).drop(
        "signature"
    )
    singletons = profiles.where("signature IS NULL").selectExpr(
        "doc_id", "n_shingles", "0L AS n_links", "doc_id AS component_id"
    )
    return with_components(members, link_summaries, "doc_id").unionByName(singletons)


def drop_near_duplicates(
    documents: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Keep the minimum ``doc_id`` of each :func:`jaccard_join` component, and rows with null ids."""
    components = jaccard_join(documents, width, percent)
    duplicate_ids = components.where("doc_id != component_id").select("doc_id")
    if duplicate_ids.count() <= BROADCAST_IDS:
        duplicate_ids = F.broadcast(duplicate_ids)
    return documents.join(
        duplicate_ids, documents["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )


def _build_groups(signature_classes: DataFrame, group_size: int) -> DataFrame:
    """Group signature classes by their minimum shared token.

    As in MinHash, two sets have the same minimum with probability equal to their similarity.
    A large cluster of near duplicates is split across many tasks and groups.
    """
    members = signature_classes.withColumn("least_token", F.col("shared")[0]).select(
        *_Member._fields
    )
    rebalanced = members.hint("rebalance", "least_token")
    sorted_members = rebalanced.sortWithinPartitions(
        "least_token", "n_shingles", "leader"
    )
    return sorted_members.mapInArrow(
        partial(_serialise_groups, group_size=group_size), _GROUPS_SCHEMA
    )


def _serialise_groups(
    batches: Iterator[pa.RecordBatch], group_size: int
) -> Iterator[pa.RecordBatch]:
    members = map(_Member._make, iter_rows(batches))
    for groups in batched(_split_into_groups(members, group_size), _GROUPS_PER_BATCH):
        group_ids, *list_columns, bits = zip(*groups)
        columns = [
            to_list_array(np.concatenate(arrays), list(map(len, arrays)))
            for arrays in list_columns
        ]
        yield pa.record_batch(
            [pa.array(group_ids), *columns, pa.array(bits)], _Group._fields
        )


def _split_into_groups(members: Iterator[_Member], group_size: int) -> Iterator[_Group]:
    buffer, union = [], None
    for member in members:
        if (
            buffer
            and buffer[0].least_token == member.least_token
            and len(buffer) < group_size
        ):
            new_union = distinct(np.concatenate([union, member.shared]))
            if (len(buffer) + 1) * len(new_union) <= _MAX_GROUP_CELLS:
                buffer.append(member)
                union = new_union
                continue
        if buffer:
            yield _make_group(buffer, union)
        buffer, union = [member], member.shared
    if buffer:
        yield _make_group(buffer, union)


def _make_group(members: list[_Member], union: np.ndarray) -> _Group:
    _, ids, copies, sizes, token_sets = zip(*members)
    incidence = np.zeros((len(members), len(union)), bool)
    incidence[
        lengths_to_run_indices(list(map(len, token_sets))),
        np.searchsorted(union, np.concatenate(token_sets)),
    ] = True
    bits = np.packbits(incidence, axis=1).tobytes()
    return _Group(ids[0], np.array(ids), np.array(copies), np.array(sizes), union, bits)


def _find_candidate_group_pairs(groups: DataFrame, percent: int) -> DataFrame:
    """Return one row per pair of groups that may contain a link, including self-pairs."""
    group_tokens = groups.select("group_id", F.explode("tokens").alias("token"))
    frequencies = group_tokens.groupBy("token").count().where("count > 1")
    tokens_by_frequency = F.sort_array(F.collect_list(F.struct("count", "token")))[
        "token"
    ].alias("outward")
    cross_group_tokens = (
        null_safe_join(group_tokens, frequencies, ["token"])
        .groupBy("group_id")
        .agg(tokens_by_frequency)
    )
    select_probes = partial(_select_probes, percent=percent)
    probe_schema = "group_id bigint, token bigint, least bigint, most bigint"
    probes = materialise(
        groups.join(cross_group_tokens, "group_id").mapInArrow(
            select_probes, probe_schema
        )
    )

    join_condition = F.expr(
        "a.token = b.token AND a.group_id < b.group_id"
        f" AND 100 * a.most >= {percent} * b.least AND 100 * b.most >= {percent} * a.least"
    )
    matches = probes.alias("a").join(probes.alias("b"), join_condition)
    pairs = matches.selectExpr("a.group_id", "b.group_id AS other_group_id").distinct()
    # Pairs are small but expensive to process, so stop AQE from coalescing them into one task.
    pairs = pairs.repartition(
        groups.sparkSession.sparkContext.defaultParallelism, *pairs.columns
    )
    other_columns = [f"{name} AS other_{name}" for name in _Group._fields]
    self_pairs = groups.where("size(ids) > 1").selectExpr("*", *other_columns)
    cross_pairs = pairs.join(groups, "group_id").join(
        groups.selectExpr(*other_columns), "other_group_id"
    )
    return self_pairs.unionByName(cross_pairs)


def _select_probes(
    batches: Iterator[pa.RecordBatch], percent: int
) -> Iterator[pa.RecordBatch]:
    for rows in batched(iter_rows(batches), _GROUPS_PER_BATCH):
        probes = [
            _get_probe_tokens(_Group(*group), cross_group_tokens, percent)
            for *group, cross_group_tokens in rows
        ]
        yield pa.record_batch(
            list(np.hstack(probes)), ["group_id", "token", "least", "most"]
        )


def _get_probe_tokens(
    group: _Group, cross_group_tokens: np.ndarray, percent: int
) -> np.ndarray:
    """Return the tokens that could be the rarest one a member shares with a match in another group.

    ``cross_group_tokens`` lists the tokens that also occur in other groups, rarest first. Starting
    from the rarest shared token, a member must have enough tokens left to reach the threshold
    (prefix filtering). Each probe includes the group's minimum and maximum set size.
    """
    incidence = group.incidence()[:, np.searchsorted(group.tokens, cross_group_tokens)]
    remaining = np.cumsum(incidence[:, ::-1], axis=1, dtype=np.int32)[:, ::-1]
    min_overlap = -(-percent * group.sizes // 100)
    tokens = cross_group_tokens[
        ((remaining >= min_overlap[:, None]) & incidence.view(bool)).any(axis=0)
    ]
    columns = group.group_id, tokens, group.sizes.min(), group.sizes.max()
    return np.stack(np.broadcast_arrays(*columns))


def _open(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    n_fields = len(_Group._fields)
    for rows in batched(iter_rows(batches), _GROUPS_PER_BATCH):
        summaries = (
            _match_against_group(
                _Group(*row[:n_fields]), _Group(*row[n_fields:]), percent
            )
            for row in rows
        )
        yield from summaries_to_table(
            [summary for summary in summaries if summary is not None]
        ).to_batches()


def _match_against_group(
    queries: _Group, group: _Group, percent: int
) -> np.ndarray | None:
    """Prune queries by overlap with the group's token union, then compare the rest to its members."""
    in_union, token_indices = find_in_sorted(queries.tokens, group.tokens)
    query_incidence = queries.incidence()[:, in_union]
    is_candidate = (
        100 * query_incidence.sum(axis=1, dtype=np.int64) >= percent * queries.sizes
    )
    if not is_candidate.any():
        return None

    exact_dtype = np.float32 if len(token_indices) < 1 << 24 else np.float64
    member_incidence = group.incidence()[:, token_indices].astype(exact_dtype)
    overlap = (
        query_incidence[is_candidate].astype(exact_dtype) @ member_incidence.T
    ).astype(np.int64)
    adjacency = 100 * overlap >= percent * (
        queries.sizes[is_candidate, None] + group.sizes - overlap
    )
    if queries.group_id == group.group_id:
        adjacency &= queries.ids[is_candidate, None] < group.ids
    return summarise_links(
        adjacency, queries.leaders().take(is_candidate), group.leaders()
    )
