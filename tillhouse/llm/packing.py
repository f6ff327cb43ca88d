"""Packs documents into fixed-length training sequences using sum-of-squares bin packing.

The packer counts partially filled sequences by fill level and places each incoming piece so as to
minimize the sum of the squared counts. This keeps gaps of every size available, so most sequences
end up exactly full. See Csirik et al., "On the sum-of-squares algorithm for bin packing" (2006).
The corpus is hash-partitioned into streams, each of which is packed independently.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    col,
    collect_list,
    concat,
    count,
    expr,
    lit,
    octet_length,
    pmod,
    rpad,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tillhouse.llm.batches import slice_by_size
from tillhouse.llm.corpus import (
    DOCUMENT_KEY,
    select_keyed_texts,
    semi_join_documents,
    select_texts,
    anti_join_documents,
)
from tillhouse.llm.tokenizer import ID_TYPE, Vocabulary, make_batch_encoder
from tillhouse.operators.relational import get_shuffle_partitions
from tillhouse.sources.scratch import materialize

_BATCH_BYTES = 8 * 2**20
_PIECE_INT_COLUMNS = (
    "doc_id",
    "start",
    "length",
    "doc_tokens",
    "sequence_id",
    "offset",
)
_PIECES_SCHEMA = pa.schema(
    dict.fromkeys(_PIECE_INT_COLUMNS, pa.int64()) | {"ids": pa.binary()}
)


class SumOfSquaresPacker:
    """Online bin packer that never moves a placed piece. Numbers sequences in creation order."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.opened = 0
        # Empty and full sequences are not counted, so the first and last entries stay at 0.
        self._counts = np.zeros(capacity + 1, dtype=np.int32)
        self._waiting: list[list[int]] = [[] for _ in range(capacity)]

    def _best_level(self, length: int) -> int:
        source_counts = self._counts[: self.capacity - length + 1]
        target_counts = self._counts[length:]
        cost_delta = (2 * target_counts + 1) - (2 * source_counts - 1)
        cost_delta[0] -= 1
        cost_delta[-1] -= 1
        cost_delta[1:][source_counts[1:] == 0] = np.iinfo(cost_delta.dtype).max
        return len(cost_delta) - 1 - int(cost_delta[::-1].argmin())

    def place(self, length: int) -> tuple[int, int]:
        """Place a piece and return its sequence and offset. Ties go to the fullest sequence."""
        level = self._best_level(length)
        if level:
            sequence = self._waiting[level].pop()
            self._counts[level] -= 1
        else:
            sequence, self.opened = self.opened, self.opened + 1
        if level + length < self.capacity:
            self._waiting[level + length].append(sequence)
            self._counts[level + length] += 1
        return sequence, level


def _measure_document_skew(docs: DataFrame, stream_bytes: int) -> DataFrame:
    """Return the total ``bytes`` of each skewed document, plus one total for all other documents.

    A document is skewed (``heavy``) if it has duplicates and they total more than ``stream_bytes``.
    """
    doc_sizes = (
        select_keyed_texts(docs)
        .groupBy(*DOCUMENT_KEY)
        .agg(count("*").alias("copies"), F.sum(octet_length("text") + 1).alias("bytes"))
    )
    is_skewed = (col("copies") > 1) & (col("bytes") > stream_bytes)
    skewed_key = when(is_skewed, struct(*DOCUMENT_KEY)).alias("heavy")
    return materialize(
        doc_sizes.groupBy(skewed_key).agg(F.sum("bytes").alias("bytes")), "weights"
    )


def _number_duplicates(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Return ``select_texts(docs)`` with a zero-based ``copy`` index among duplicate rows.

    Duplicates are counted map-side and regenerated in blocks, so no single task receives them all.
    """
    duplicate_counts = (
        select_texts(docs).groupBy("doc_id", "text").agg(count("*").alias("copies"))
    )
    return (
        duplicate_counts.withColumn(
            "block", ceil(block_bytes / (octet_length("text") + 1))
        )
        .withColumn("first", expr("explode(sequence(0L, copies - 1, block))"))
        .repartition(get_shuffle_partitions(docs), "doc_id", "text", "first")
        .withColumn(
            "copy", expr("explode(sequence(first, least(first + block, copies) - 1))")
        )
        .select("doc_id", "text", "copy")
    )


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = 4096,
    stream_bytes: int = 48 * 2**20,
) -> DataFrame:
    """Tokenize each document and pack its pieces into sequences of ``capacity`` tokens.

    A document that fits in one sequence is never split. A longer one fills whole sequences, and
    its remainder is packed. Returns ``doc_id``, the piece's ``start`` in the document, its
    ``length`` and ``ids``, the document's ``doc_tokens``, and ``sequence_id`` and ``offset``.
    Pieces are contiguous from offset 0 within each sequence.

    Each stream holds about ``stream_bytes`` of text; larger streams need less padding. The result
    does not depend on how ``docs`` is partitioned. Null or empty text encodes to just the end
    token, and rows with null or duplicate ids are packed like any other. Duplicates of a row go to
    the same stream if they fit, and are otherwise salted across all streams.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    skew_stats = _measure_document_skew(docs, stream_bytes)
    text_bytes, num_skewed = skew_stats.agg(F.sum("bytes"), count("heavy")).first()
    num_streams = math.ceil((text_bytes or 1) / stream_bytes)
    token_bytes = ID_TYPE.itemsize

    texts = select_texts(docs).withColumn("copy", lit(0).cast("bigint"))
    if num_skewed:
        skewed_keys = skew_stats.where("heavy IS NOT NULL").select("heavy.*")
        salted = _number_duplicates(
            semi_join_documents(docs, skewed_keys), min(stream_bytes, _BATCH_BYTES)
        )
        texts = anti_join_documents(texts, skewed_keys).union(salted)

    def pack_batch(
        packer: SumOfSquaresPacker, batch: pa.RecordBatch
    ) -> Iterator[tuple]:
        for doc_id, ids, stream in zip(*batch.to_pydict().values()):
            doc_tokens = len(ids) // token_bytes
            for start in range(0, doc_tokens, capacity):
                length = min(capacity, doc_tokens - start)
                sequence, offset = packer.place(length)
                piece = ids[start * token_bytes : (start + length) * token_bytes]
                yield doc_id, start, length, doc_tokens, sequence * num_streams + stream, offset, piece

    def pack_stream(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = SumOfSquaresPacker(capacity)
        for batch in batches:
            for row_slice in slice_by_size(
                pc.binary_length(batch["ids"]).to_numpy(), _BATCH_BYTES
            ):
                yield pa.record_batch(
                    list(zip(*pack_batch(packer, batch[row_slice]))),
                    schema=_PIECES_SCHEMA,
                )

    encode = make_batch_encoder(docs.sparkSession, vocabulary)
    return (
        texts.mapInArrow(encode, "doc_id bigint, copy bigint, ids binary")
        .withColumn("draw", xxhash64("doc_id", "copy", "ids"))
        .withColumn("stream", pmod("draw", num_streams).cast("int"))
        .repartitionById(num_streams, "stream")
        .sortWithinPartitions("draw", "doc_id")
        .select("doc_id", "ids", "stream")
        .mapInArrow(pack_stream, from_arrow_schema(_PIECES_SCHEMA))
    )


def assemble_sequences(
    pieces: DataFrame, capacity: int = 4096, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence, with ``n_tokens``, ``pieces`` and ``ids`` padded to capacity.

    ``pieces`` lists each piece's ``offset``, ``length`` and ``doc_id`` for the attention mask.
    """
    piece = struct("offset", "length", "doc_id", "ids")
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(piece)).alias("pieces"),
    )
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padding = lit(np.array(pad_id, ID_TYPE).tobytes())
    return sequences.select(
        "sequence_id",
        "n_tokens",
        rpad(concatenated_ids, capacity * ID_TYPE.itemsize, padding).alias("ids"),
        transform("pieces", lambda x: x.dropFields("ids")).alias("pieces"),
    )
