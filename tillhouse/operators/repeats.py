"""Find duplicate keys in a large table without shuffling its rows.

Duplicates are rare, so only four bytes of each key's hash are shuffled, and the table is rescanned
for rows with a duplicate hash. These candidates are compared in full, so hash collisions are never
mistaken for duplicate keys.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    col,
    expr,
    lit,
    pmod,
    shiftright,
    xxhash64,
    zeroifnull,
)

from tillhouse.operators.joins import lookup_join

# Approximate number of rows per hash range to compare, and per buffer of hashes to pack.
_RANGE_ROWS = 1_000_000
# Number of 64-bit words in the bitmap of duplicate hashes, kept small enough to broadcast.
_MARK_CELLS = 2**21


def should_prefilter_duplicates(table: DataFrame) -> bool:
    """Return whether a table is too large for a plain group-by. It should be cheap to scan."""
    return table.count() > _RANGE_ROWS


def _find_duplicate_hashes(table: DataFrame, key_hash: Column) -> DataFrame:
    """Return the ``low`` 32 bits of every duplicate hash, with a few false positives."""
    max_buffer_rows = _RANGE_ROWS
    num_ranges = table.count() // _RANGE_ROWS + 1

    def pack_hashes(buffer: list[np.ndarray]) -> pa.RecordBatch:
        hashes, counts = np.unique(np.concatenate(buffer), return_counts=True)
        # Two occurrences prove a duplicate, so cap the count to stop hot keys skewing a range.
        hashes = np.repeat(hashes, np.minimum(counts, 2))
        high_bits, offsets = np.unique(hashes >> 32, return_index=True)
        low_bits = pa.ListArray.from_arrays(
            np.append(offsets, len(hashes)), hashes.astype(np.int32)
        )
        return pa.record_batch({"high": high_bits, "lows": low_bits})

    def pack_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, num_rows = [], 0
        for batch in batches:
            buffer.append(batch["hash"].to_numpy())
            num_rows += len(batch)
            if num_rows >= max_buffer_rows:
                yield pack_hashes(buffer)
                buffer, num_rows = [], 0
        if num_rows:
            yield pack_hashes(buffer)

    def find_duplicates_in_range(packed_hashes: pa.Table) -> pa.Table:
        low_bits, counts = np.unique(
            packed_hashes["lows"].combine_chunks().flatten(), return_counts=True
        )
        return pa.table({"low": low_bits[counts > 1]})

    hashes_df = table.select(pmod(key_hash, num_ranges << 32).alias("hash"))
    packed_df = hashes_df.mapInArrow(pack_batches, "high bigint, lows array<int>")
    return packed_df.groupBy("high").applyInArrow(find_duplicates_in_range, "low int")


def find_duplicate_candidates(table: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the key of every row with a duplicate key, with a few false positives.

    Null keys compare equal. The table is counted and then scanned twice, so it should be cheap to
    scan.
    """

    def bitmap_word_index(hash_col: Column) -> Column:
        return (
            pmod(shiftright(hash_col, 6), _MARK_CELLS).cast("bigint").alias("mark_cell")
        )

    key_hash = xxhash64(*key)
    hashes_by_word = _find_duplicate_hashes(table, key_hash).groupBy(
        bitmap_word_index(col("low"))
    )
    bitmap_df = hashes_by_word.agg(expr("bit_or(shiftleft(1L, low & 63)) AS marks"))
    joined_df = lookup_join(
        table.select(*key, bitmap_word_index(key_hash)), bitmap_df, ["mark_cell"]
    )
    return joined_df.filter(
        bit_get("marks", pmod(key_hash, 64).cast("int")) == 1
    ).select(*key)


def count_distinct_rows(table: DataFrame) -> DataFrame:
    """Return one row with a materialized table's ``row_count`` and exact ``distinct_rows``."""
    row_count = lit(table.count()).cast("bigint")
    candidates_df = (
        find_duplicate_candidates(table, table.columns)
        if should_prefilter_duplicates(table)
        else table
    )
    return (
        candidates_df.groupBy(*table.columns)
        .agg(expr("count(*) - 1 AS surplus"))
        .agg(zeroifnull(F.sum("surplus")).alias("surplus"))
        .select(
            row_count.alias("row_count"),
            (row_count - col("surplus")).alias("distinct_rows"),
        )
    )
