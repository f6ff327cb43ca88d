"""Stable shard assignment using jump consistent hashing.

A row's shard depends only on its key and the number of shards, so no lookup table is needed. Going
from n to n + 1 shards moves about 1 / (n + 1) of the rows, all of them to the new shard. See
Lamping and Veach, "A fast, minimal memory, consistent hash algorithm" (2014).
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    shiftright,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from tillhouse.operators.joins import broadcast_if_small
from tillhouse.operators.relational import get_shuffle_partitions
from tillhouse.sources.scratch import materialize

# The multiplier of the algorithm's linear congruential generator.
_LCG_MULTIPLIER = 2862933555777941757


def jump_hash(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Return the shard of each 64-bit key, using a vectorized jump consistent hash."""
    shard_ids = np.zeros(len(keys), dtype=np.int32)
    active_idx = np.arange(len(keys))
    state = keys.astype(np.uint64)
    while len(active_idx):
        state = state * _LCG_MULTIPLIER + 1
        next_shard = np.floor(
            (shard_ids[active_idx] + 1) * (2.0**31 / ((state >> 33) + 1))
        )
        in_range = next_shard < num_shards
        active_idx = active_idx[in_range]
        state = state[in_range]
        shard_ids[active_idx] = next_shard[in_range]
    return shard_ids


def shard_for_key(key: Column, num_shards: int) -> Column:
    """Return the 0-based shard for a key.

    The key is cast to a string so that its type does not affect the result. Null is a valid key.
    """
    if not 0 < num_shards < 2**31:
        raise ValueError("the number of shards must be a positive 32-bit integer")

    @arrow_udf("int")
    def jump_hash_udf(keys: pa.Array) -> pa.Array:
        return pa.array(jump_hash(keys.to_numpy(), num_shards))

    return jump_hash_udf(xxhash64(key.cast("string")))


def _count_preceding_rows(window: WindowSpec) -> Column:
    return F.sum("count").over(window) - col("count")


def _compute_band_offsets(
    row_hashes: DataFrame, band_shift: int, max_copies: int
) -> DataFrame:
    """Compute the ``first_slot`` of each band (hash range) within its shard.

    A ``heavy`` hash, one shared by more than ``max_copies`` rows, gets its own offset.
    """
    band = shiftright("draw", band_shift).alias("band")
    heavy_hash = when(col("count") > max_copies, col("draw")).alias("heavy")
    hash_counts = row_hashes.groupBy("shard", "draw").count()
    band_sizes = hash_counts.groupBy("shard", band, heavy_hash).agg(
        F.sum("count").alias("count")
    )
    first_slot = _count_preceding_rows(
        Window.partitionBy("shard").orderBy("band", "heavy")
    )
    return materialize(
        band_sizes.withColumn("first_slot", first_slot).drop("count"), "bands"
    )


def _assign_duplicate_slots(duplicates: DataFrame) -> DataFrame:
    """Expand each ``row`` struct and assign consecutive slots in its shard from ``first_slot``.

    The rows have no distinguishing key, so they are materialized with their source partition id
    and each partition is numbered independently.
    """
    duplicates = materialize(
        duplicates.withColumn("part", spark_partition_id()), "heavy-copies"
    )
    partition_cols = ["shard", "first_slot", "part"]
    preceding_rows = _count_preceding_rows(
        Window.partitionBy("shard", "first_slot").orderBy("part")
    )
    offsets = (
        duplicates.groupBy(*partition_cols)
        .count()
        .select(*partition_cols, preceding_rows.alias("earlier"))
    )
    row_number = F.row_number().over(
        Window.partitionBy(*partition_cols).orderBy("row.doc_id")
    )
    slot = col("first_slot") + col("earlier") + row_number - 1
    return duplicates.join(broadcast_if_small(offsets), partition_cols).select(
        "row.*", slot.alias("slot")
    )


def assign_shards(
    docs: DataFrame, num_shards: int, key: str = "doc_id", max_copies: int = 10_000
) -> DataFrame:
    """Add or replace each row's ``shard`` and ``slot``, its gapless 0-based position in the shard.

    Slots are ordered by a hash of id and text, which interleaves the sources within a shard. Ties
    are broken by id and text, and duplicate rows get distinct slots. Rows with null keys, ids or
    texts are kept.

    To avoid skew, no task processes a whole shard or all rows with the same id or the same text:
    the hash space is split into bands, and each band is numbered independently and offset by the
    sizes of the preceding bands. If more than ``max_copies`` rows share both id and text, their
    numbering is also distributed across tasks.
    """
    sharded = docs.withColumn("shard", shard_for_key(col(key), num_shards)).drop("slot")
    shard = sharded["shard"]
    row_hash = xxhash64(sharded["doc_id"].cast("bigint"), sharded["text"])
    band_shift = 64 - get_shuffle_partitions(docs).bit_length()
    offsets = _compute_band_offsets(
        sharded.select(shard, row_hash.alias("draw")), band_shift, max_copies
    )

    def assign_slots_by_band(df: DataFrame) -> DataFrame:
        band = shiftright(row_hash, band_shift)
        bands = (
            offsets.filter("heavy IS NULL")
            .drop("heavy")
            .toDF("shard", "band", "first_slot")
        )
        band_window = Window.partitionBy(shard, band).orderBy(
            row_hash, "doc_id", "text"
        )
        slot = bands["first_slot"] + F.row_number().over(band_window) - 1
        join_condition = (shard == bands["shard"]) & (band == bands["band"])
        joined = df.join(broadcast_if_small(bands), join_condition)
        return joined.select(sharded["*"], slot.alias("slot"))

    hot_keys = (
        offsets.filter("heavy IS NOT NULL")
        .drop("band")
        .toDF("shard", "draw", "first_slot")
    )
    if hot_keys.isEmpty():
        return assign_slots_by_band(sharded)
    hot_keys = broadcast_if_small(hot_keys)
    is_hot_key = (shard == hot_keys["shard"]) & (row_hash == hot_keys["draw"])
    row = struct(sharded["*"]).alias("row")
    duplicates = sharded.join(hot_keys, is_hot_key).select(
        row, hot_keys["shard"], hot_keys["first_slot"]
    )
    return assign_slots_by_band(sharded.join(hot_keys, is_hot_key, "left_anti")).union(
        _assign_duplicate_slots(duplicates)
    )


def write_shards(
    docs: DataFrame, path: str, num_shards: int, key: str = "doc_id"
) -> None:
    """Write the output of ``assign_shards`` to a new folder as Parquet, partitioned by shard."""
    sharded = assign_shards(docs, num_shards, key).hint("rebalance", "shard")
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def find_moved_rows(
    docs: DataFrame, num_shards: int, new_num_shards: int, key: str = "doc_id"
) -> DataFrame:
    """Return the rows that move from ``shard`` to ``new_shard`` when the shard count changes."""
    shard_cols = {
        "shard": shard_for_key(docs[key], num_shards),
        "new_shard": shard_for_key(docs[key], new_num_shards),
    }
    return docs.withColumns(shard_cols).filter("shard != new_shard")
