"""Near-duplicate detection with SimHash and an inverted index over fingerprint bytes.

Two 64-bit fingerprints within Hamming distance d have the same byte in at least 8 - d positions. An
inverted index from (position, byte) to fingerprints counts the matching bytes of each pair. Pairs
that reach that threshold become candidates and are verified by their exact Hamming distance.

A single index over the corpus would have only 2,048 posting lists, each growing with the corpus, so
it is partitioned into buckets (also called cells) without losing any pair. One half of the
fingerprint must contain at least half of the matching bytes, and a bucket holds the fingerprints
that agree on one possible choice of those bytes, its anchor. Oversized buckets are split
recursively: if the remaining bits are divided into d + 1 blocks, a near-duplicate pair must match
on at least one block.
"""

import math
from collections.abc import Iterable, Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    isnull,
    lit,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from tillhouse.llm.batches import set_default_arrow_batch_size, slice_by_size
from tillhouse.llm.corpus import (
    DOCUMENT_KEY,
    select_keyed_texts,
    semi_join_documents,
    anti_join_documents,
)
from tillhouse.operators.components import connected_components, find_component_roots
from tillhouse.operators.joins import broadcast_if_small, prepare_for_skew_join
from tillhouse.operators.relational import union_all
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import create_report_df

_HASH_SEED = 42
_FINGERPRINT_BYTES = 8
_BUCKET_KEY = ("anchor", "mask", "bits")
_ENTRIES_PER_BATCH = 2048


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[offset:] for offset in range(width))))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_HASH_SEED)), np.uint64)
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).view(np.int64).item()


def fingerprint_documents(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return each row's document key and SimHash ``fingerprint`` (a signed 64-bit integer).

    Text is lowercased (A-Z only) and split on ASCII whitespace. A bit is set if it is set in more
    than half of the shingles' XXH64 hashes, including duplicate shingles. A text with fewer than
    ``shingle_words`` words is treated as one shingle, and a text with no words has fingerprint 0.
    """

    def fingerprint_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fingerprints = [
                _compute_simhash(text.as_py(), shingle_words) for text in batch["text"]
            ]
            column = pa.array(fingerprints, pa.int64())
            yield batch.drop_columns("text").append_column("fingerprint", column)

    set_default_arrow_batch_size(docs.sparkSession)
    encoded = select_keyed_texts(docs).withColumn("text", col("text").cast("binary"))
    return encoded.mapInArrow(
        fingerprint_batches, "doc_id bigint, text_hash bigint, fingerprint bigint"
    )


def _build_bitmask(bits: Iterable[int]) -> int:
    """Return a signed 64-bit integer with the given bits set."""
    return sum(-(2**63) if bit == 63 else 2**bit for bit in bits)


def _anchor_masks(max_distance: int) -> list[int]:
    anchor_bytes = math.ceil((_FINGERPRINT_BYTES - max_distance) / 2)
    return [
        _build_bitmask(bit for bit in range(64) if bit // 8 in positions)
        for half in (range(4), range(4, 8))
        for positions in combinations(half, anchor_bytes)
    ]


def _refine_mask(mask: int, max_distance: int) -> list[int]:
    free_bits = [bit for bit in range(64) if not mask >> bit & 1]
    num_blocks = max_distance + 1
    return [
        mask | _build_bitmask(free_bits[block::num_blocks])
        for block in range(num_blocks)
    ]


def _assign_buckets(
    fingerprints: DataFrame, max_distance: int, max_bucket_size: int
) -> DataFrame:
    """Assign each fingerprint to its buckets, where ``bits`` equals ``fingerprint & mask``."""
    anchors = array(
        *(lit(anchor).cast("bigint") for anchor in _anchor_masks(max_distance))
    )
    entries = fingerprints.select("fingerprint", explode(anchors).alias("anchor"))
    entries = entries.withColumn("mask", col("anchor"))
    finalized = []
    while True:
        entries = entries.withColumn("bits", expr("fingerprint & mask"))
        oversized = (
            entries.groupBy(*_BUCKET_KEY).count().filter(col("count") > max_bucket_size)
        )
        oversized = materialize(oversized.select(*_BUCKET_KEY), "crowded-cells")
        refinements = [
            {"mask": mask, "finer": refined_masks}
            for mask in oversized.agg(collect_set("mask")).first()[0]
            for refined_masks in _refine_mask(mask, max_distance)
        ]
        if not refinements:
            return union_all([*finalized, entries])
        oversized = broadcast_if_small(oversized)
        finalized.append(entries.join(oversized, list(_BUCKET_KEY), "left_anti"))
        refined_masks = create_report_df(
            entries.sparkSession, refinements, "mask bigint, finer bigint"
        )
        rebucketed = entries.join(oversized, list(_BUCKET_KEY), "left_semi").join(
            broadcast(refined_masks), "mask"
        )
        rebucketed = rebucketed.select(
            "fingerprint", "anchor", col("finer").alias("mask")
        ).distinct()
        entries = materialize(rebucketed, "split-cells")


def _rebatch_by_bucket(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rebatch entries sorted by bucket into small chunks of whole buckets, with bucket ids."""
    entries = np.empty((0, 1 + len(_BUCKET_KEY)), dtype=np.int64)
    for batch in batches:
        entries = np.vstack([entries, np.column_stack(batch.columns)])
        bucket_ids = np.cumsum(
            np.append(False, (entries[1:, 1:] != entries[:-1, 1:]).any(axis=1))
        )
        # Carry over the last bucket, which may continue in the next batch.
        for chunk in slice_by_size(np.bincount(bucket_ids)[:-1], _ENTRIES_PER_BATCH):
            rows = slice(*np.searchsorted(bucket_ids, [chunk.start, chunk.stop]))
            yield entries[rows], bucket_ids[rows]
        entries = entries[bucket_ids == bucket_ids[-1]]
    yield entries, np.zeros(len(entries), dtype=np.int64)


def _posting_list_pairs(
    members: np.ndarray, list_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return all pairs of ``members`` (given in ascending order) that share a posting list."""
    order = np.argsort(list_ids, kind="stable")
    members = members[order]
    list_ids = list_ids[order]
    positions = np.arange(len(order))
    pair_counts = np.searchsorted(list_ids, list_ids, side="right") - positions - 1
    left = np.repeat(positions, pair_counts)
    right = (
        left
        + 1
        + np.arange(len(left))
        - np.repeat(np.cumsum(pair_counts) - pair_counts, pair_counts)
    )
    return members[left], members[right]


def _find_edges_in_buckets(
    entries: np.ndarray, bucket_ids: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    fingerprints = entries[:, 0]
    anchors = entries[:, 1]
    candidate_pairs = []
    for shift in range(0, 64, 8):
        members = np.flatnonzero(anchors >> shift & 0xFF == 0)
        list_ids = bucket_ids[members] << 8 | fingerprints[members] >> shift & 0xFF
        left, right = _posting_list_pairs(members, list_ids)
        candidate_pairs.append(left << 32 | right)
    pairs, match_counts = np.unique(np.concatenate(candidate_pairs), return_counts=True)
    anchor_bytes = np.bitwise_count(anchors[pairs >> 32].view(np.uint64)) // 8
    pairs = pairs[anchor_bytes + match_counts >= _FINGERPRINT_BYTES - max_distance]

    left, right = pairs >> 32, pairs & 0xFFFFFFFF
    is_match = (
        np.bitwise_count((fingerprints[left] ^ fingerprints[right]).view(np.uint64))
        <= max_distance
    )
    nodes, node_idx = np.unique(fingerprints, return_inverse=True)
    roots = nodes[
        find_component_roots(
            node_idx[left[is_match]], node_idx[right[is_match]], len(nodes)
        )
    ]
    return pa.record_batch(
        {"left": nodes[roots != nodes], "right": roots[roots != nodes]}
    )


def find_fingerprint_components(
    fingerprints: DataFrame, max_distance: int = 3, cell_size: int = 512
) -> DataFrame:
    """Return the connected ``component`` of each distinct ``fingerprint`` with a near duplicate.

    ``cell_size`` is the maximum number of fingerprints per bucket. It bounds task memory and does
    not affect the result. Each bucket emits only a spanning forest, so it produces fewer edges
    than it has members.
    """
    if not 0 <= max_distance <= _FINGERPRINT_BYTES - 2:
        raise ValueError(
            "max_distance must be from 0 to 6, to leave shared bytes to count"
        )
    if cell_size < 2**max_distance:
        raise ValueError("cell_size must be at least 2 ** max_distance")

    def find_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entries, bucket_ids in _rebatch_by_bucket(batches):
            yield _find_edges_in_buckets(entries, bucket_ids, max_distance)

    edges = (
        _assign_buckets(fingerprints, max_distance, cell_size)
        .select("fingerprint", *_BUCKET_KEY)
        .repartition(*_BUCKET_KEY)
        .sortWithinPartitions(*reversed(_BUCKET_KEY))
        .mapInArrow(find_edges, "left bigint, right bigint")
    )
    return connected_components(edges).withColumnRenamed("node", "fingerprint")


def _with_group_representatives(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's fingerprint with its group's representative in ``leader``.

    Identical fingerprints are deduplicated before the search.
    """
    fingerprints = materialize(
        fingerprint_documents(docs, shingle_words), "fingerprints"
    )
    sort_key = struct(isnull("doc_id").alias("lacks_id"), *DOCUMENT_KEY)
    distinct = fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("leader"))
    distinct = materialize(distinct, "distinct-fingerprints")

    components = prepare_for_skew_join(
        find_fingerprint_components(distinct, max_distance)
    )
    members = distinct.join(components, "fingerprint", "left").withColumn(
        "component", coalesce("component", "fingerprint")
    )
    representatives = members.groupBy("component").agg(F.min("leader").alias("leader"))
    group_lookup = members.drop("leader").join(
        prepare_for_skew_join(representatives), "component"
    )
    return fingerprints.join(prepare_for_skew_join(group_lookup), "fingerprint")


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``.

    Fingerprints within Hamming distance ``max_distance`` are grouped transitively.
    ``component_id`` is the smallest id in the group, or null if the group has only null ids. Null
    and empty texts have fingerprint 0 and are matched like any other. Duplicate rows are preserved.
    """
    grouped = _with_group_representatives(docs, shingle_words, max_distance)
    return grouped.select(
        "doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row per group from ``find_near_duplicate_groups``, with all its columns.

    The row with the smallest id is kept, with nulls sorted last. Ties are broken by text hash.
    """
    is_representative = expr(
        "doc_id <=> leader.doc_id AND text_hash = leader.text_hash"
    )
    duplicate_keys = (
        _with_group_representatives(docs, shingle_words, max_distance)
        .groupBy(*DOCUMENT_KEY, is_representative.alias("is_leader"))
        .count()
        .filter("NOT is_leader OR count > 1")
    )
    duplicate_keys = materialize(duplicate_keys, "surplus-copies")
    repeated_representatives = semi_join_documents(
        docs, duplicate_keys.filter("is_leader")
    )
    unique_representatives = (
        repeated_representatives.select(struct("*").alias("row"))
        .groupBy("row.doc_id", xxhash64(coalesce("row.text", lit(""))))
        .agg(any_value("row").alias("kept"))
        .select("kept.*")
    )
    return anti_join_documents(docs, duplicate_keys).union(unique_representatives)
