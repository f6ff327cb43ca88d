import random
import zlib
from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    reference_encode,
    generate_text,
    read_table_rows,
)
from tests.support import to_multiset, get_data_dir
from tillhouse.llm import queries
from tillhouse.llm.packing import SumOfSquaresPacker, assemble_sequences, pack_documents
from tillhouse.llm.settings import get_training_vocabulary


def expected_pieces(rows, capacity):
    encoded = reference_encode(get_training_vocabulary(), (text for _, text in rows))
    return [
        (doc_id, start, ids[4 * start : 4 * (start + capacity)], len(ids) // 4)
        for (doc_id, _), ids in zip(rows, encoded)
        for start in range(0, len(ids) // 4, capacity)
    ]


def check_sequence_lengths(pieces, capacity):
    """Assert that pieces are contiguous and within capacity; return token counts per sequence."""
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= capacity
    return sequence_lengths


@pytest.mark.parametrize("capacity", [1, 2, 7, 20])
def test_each_placement_minimises_sum_of_squares(capacity):
    rng = random.Random(6)
    packer = SumOfSquaresPacker(capacity)
    fill_levels = []

    def compute_placement_cost(sequence_id, length):
        new_levels = [
            level + length * (i == sequence_id)
            for i, level in enumerate([*fill_levels, 0])
        ]
        return sum(
            n**2 for level, n in Counter(new_levels).items() if 0 < level < capacity
        )

    for length in (rng.randint(1, capacity) for _ in range(200)):
        candidates = [
            (i, level)
            for i, level in enumerate([*fill_levels, 0])
            if level + length <= capacity
        ]
        best = min(
            (compute_placement_cost(i, length), -level) for i, level in candidates
        )
        sequence_id, offset = packer.place(length)
        assert (sequence_id, offset) in candidates and (
            compute_placement_cost(sequence_id, length),
            -offset,
        ) == best
        fill_levels[sequence_id : sequence_id + 1] = [offset + length]


def test_packs_and_assembles_edge_case_rows_losslessly_across_streams(spark):
    rows = EDGE_CASE_ROWS + [
        (doc_id, generate_text(doc_id, doc_id % 90)) for doc_id in range(100, 300)
    ]
    docs = documents(spark, rows)
    vocabulary = get_training_vocabulary()
    packed_df = pack_documents(docs, vocabulary, capacity=256, stream_bytes=100_000)
    pieces = packed_df.collect()
    assert to_multiset(
        (p.doc_id, p.start, p.ids, p.doc_tokens) for p in pieces
    ) == to_multiset(expected_pieces(rows, 256))
    assert to_multiset(
        pack_documents(docs.coalesce(1), vocabulary, 256, 100_000)
    ) == to_multiset(pieces)

    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df, 256, 9).collect()
    }
    assert {
        sequence_id: row.n_tokens for sequence_id, row in sequences.items()
    } == check_sequence_lengths(pieces, 256)
    for piece in pieces:
        sequence = sequences[piece.sequence_id]
        assert sequence.ids[4 * piece.offset :].startswith(piece.ids)
        assert sequence.ids[4 * sequence.n_tokens :] == b"\x09\0\0\0" * (
            256 - sequence.n_tokens
        )
        assert (piece.offset, piece.length, piece.doc_id) in sequence.pieces


def test_duplicate_rows_are_distributed_across_streams(spark):
    rows = (
        [(None, generate_text(1, 30))] * 700
        + [(5, generate_text(2, 20))] * 301
        + [(5, None), (None, "")] * 2
    )
    rows += [(doc_id, generate_text(doc_id, 30)) for doc_id in range(100)]
    docs = documents(spark, rows)
    vocabulary = get_training_vocabulary()
    packed_df = pack_documents(docs, vocabulary, capacity=256, stream_bytes=25_000)
    pieces = packed_df.withColumn("task", spark_partition_id()).collect()
    assert to_multiset(
        (p.doc_id, p.start, p.ids, p.doc_tokens) for p in pieces
    ) == to_multiset(expected_pieces(rows, 256))
    assert check_sequence_lengths(pieces, 256).total() == sum(
        piece.length for piece in pieces
    )
    assert max(Counter(piece.task for piece in pieces).values()) < len(rows) / 4
    single_partition_result = pack_documents(docs.coalesce(1), vocabulary, 256, 25_000)
    assert to_multiset(single_partition_result) == to_multiset(
        piece[:-1] for piece in pieces
    )


def test_empty_input_returns_no_pieces(spark):
    assert pack_documents(documents(spark, []), get_training_vocabulary()).isEmpty()


def test_query_packs_corpus_with_low_padding_overhead(spark):
    data_dir = get_data_dir("sf0.01")
    pieces = queries.packed_pieces(spark, data_dir).collect()
    expected = expected_pieces(
        read_table_rows(data_dir, "documents", "doc_id", "text"), 4096
    )
    assert to_multiset(piece[:5] for piece in pieces) == to_multiset(
        (doc_id, start, len(ids) // 4, zlib.crc32(ids), doc_tokens)
        for doc_id, start, ids, doc_tokens in expected
    )
    sequence_lengths = check_sequence_lengths(pieces, 4096)
    assert sequence_lengths.total() / (4096 * len(sequence_lengths)) > 0.98
