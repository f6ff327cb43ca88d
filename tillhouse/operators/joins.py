"""Join helpers for cases where Spark's size estimates lead to a poor plan."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, col, count, expr, lit, pmod, xxhash64

from tillhouse.operators.relational import get_shuffle_partitions
from tillhouse.sources.scratch import materialize

MAX_BROADCAST_BYTES = 64 * 2**20


def prepare_for_skew_join(df: DataFrame) -> DataFrame:
    """Prepare one side of a join so that AQE can split skewed partitions on the other side.

    Spark optimizes a skewed join only if both sides come directly from a shuffle, and a side that
    was just grouped by the join key needs none. Coalescing moves no data, but discards the known
    output partitioning and so forces a new shuffle. The result can still be broadcast instead.
    """
    return df.coalesce(get_shuffle_partitions(df))


def _is_broadcast_enabled(df: DataFrame) -> bool:
    return not df.sparkSession.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")


def _estimate_size_bytes(df: DataFrame) -> Column:
    """Return a ``bytes`` aggregate estimating the in-memory size of numeric and string data."""
    row_size_exprs = [f"8L * {len(df.columns) + 1}"] + [
        f"coalesce(octet_length(`{column}`), 0)"
        for column, data_type in df.dtypes
        if data_type == "string"
    ]
    return expr(f"coalesce(sum({' + '.join(row_size_exprs)}), 0) AS bytes")


def broadcast_if_small(
    df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Add a broadcast hint if ``df`` fits in ``max_bytes``. It should be cheap to scan.

    Spark overestimates derived lookup tables and underestimates compressed fact tables, so it may
    shuffle or even broadcast the fact table. If ``df`` is too large or broadcast joins are
    disabled, fall back to ``prepare_for_skew_join`` for a shuffle join.
    """
    is_small = (
        _is_broadcast_enabled(df)
        and df.agg(_estimate_size_bytes(df)).first().bytes <= max_bytes
    )
    return broadcast(df) if is_small else prepare_for_skew_join(df)


def _materialize_and_measure(lookup_df: DataFrame) -> tuple[DataFrame, bool]:
    """Materialize and measure a lookup table in one pass; return it and whether to broadcast it."""
    if not _is_broadcast_enabled(lookup_df):
        return lookup_df, False
    observation = Observation()
    materialized_df = materialize(
        lookup_df.observe(observation, _estimate_size_bytes(lookup_df)), "lookup"
    )
    return materialized_df, observation.get["bytes"] <= MAX_BROADCAST_BYTES


def prepare_lookup(lookup_df: DataFrame) -> DataFrame:
    """Like ``broadcast_if_small``, but compute a derived lookup table only once."""
    materialized_df, is_small = _materialize_and_measure(lookup_df)
    return (
        broadcast(materialized_df)
        if is_small
        else prepare_for_skew_join(materialized_df)
    )


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a fact table or stream to a lookup table, broadcasting the lookup if it is small.

    Batch joins use ``prepare_lookup``. Stateful streams run without AQE, so skew is handled by
    salting instead. More salts spread a hot key over more tasks but replicate the lookup more
    often; the best trade-off grows with the square root of the partition count.
    """
    if not df.isStreaming:
        return df.join(prepare_lookup(lookup_df), list(join_keys), how)
    lookup_df, is_small = _materialize_and_measure(lookup_df)
    if is_small:
        return df.join(broadcast(lookup_df), list(join_keys), how)
    num_salts = 8 * math.isqrt(get_shuffle_partitions(df))
    salted_df = df.withColumn("salt", pmod(F.hash(*df.columns), num_salts))
    replicated_df = lookup_df.withColumn(
        "salt", expr(f"explode(sequence(0, {num_salts - 1}))")
    )
    return salted_df.join(replicated_df, [*join_keys, "salt"], how).drop("salt")


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Drop rows with no match in ``keys_df`` early, for jobs that would discard them later anyway.

    This is not worth a shuffle, so ``df`` is returned unfiltered if the keys cannot be broadcast.
    """
    distinct_keys_df, is_small = _materialize_and_measure(keys_df.distinct())
    return (
        df.join(broadcast(distinct_keys_df), keys_df.columns, "left_semi")
        if is_small
        else df
    )


def _filter_by_keys(
    df: DataFrame, other_df: DataFrame, join_keys: Sequence[str], how: str
) -> DataFrame:
    keys_df = other_df.select(
        *(col(column).alias(f"taken_{column}") for column in join_keys)
    )
    join_condition = [
        col(column).eqNullSafe(col(f"taken_{column}")) for column in join_keys
    ]
    return df.join(keys_df, join_condition, how)


def null_safe_semi_join(
    df: DataFrame, other_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Return rows whose join key exists in ``other_df``, using null-safe equality."""
    return _filter_by_keys(df, other_df, join_keys, "left_semi")


def null_safe_anti_join(
    df: DataFrame, other_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Return rows whose join key does not exist in ``other_df``, using null-safe equality."""
    return _filter_by_keys(df, other_df, join_keys, "left_anti")


def tiled_left_join(
    left_df: DataFrame,
    right_df: DataFrame,
    join_keys: Sequence[str],
    tile_rows: int = 500,
) -> DataFrame:
    """Run a many-to-many left join, distributing its output evenly across tasks.

    AQE detects skew from a join's input size, so it misses keys with moderate row counts on both
    sides but a huge cross product. Each side of such a key is hashed into buckets (the ``*_strip``
    columns) of about ``tile_rows`` rows, and each pair of buckets, or tile, gets its own join key.
    """
    join_keys = list(join_keys)

    def count_buckets(df: DataFrame, side: str) -> DataFrame:
        return df.groupBy(*join_keys).agg(
            ceil(count("*") / tile_rows).alias(f"{side}_strips")
        )

    hot_keys_df = count_buckets(left_df, "left").join(
        count_buckets(right_df, "right"), join_keys
    )
    hot_keys_df = prepare_for_skew_join(
        hot_keys_df.filter("left_strips > 1 OR right_strips > 1")
    )
    tile_keys = [*join_keys, "left_strip", "right_strip"]

    def assign_tiles(df: DataFrame, side: str, other_side: str) -> DataFrame:
        bucket_id = pmod(xxhash64(*df.columns), col(f"{side}_strips"))
        return (
            df.join(hot_keys_df, join_keys, "left")
            .fillna({"left_strips": 1, "right_strips": 1})
            .withColumn(f"{side}_strip", bucket_id)
            .withColumn(
                f"{other_side}_strip",
                expr(f"explode(sequence(0L, {other_side}_strips - 1))"),
            )
            .repartition(get_shuffle_partitions(df), *tile_keys)
        )

    left_tiled_df = assign_tiles(left_df, "left", "right").drop("left_strips")
    right_tiled_df = assign_tiles(right_df, "right", "left").drop(
        "left_strips", "right_strips"
    )
    # Hashing can leave one of a key's right buckets empty, which must not produce unmatched rows.
    return (
        left_tiled_df.join(
            right_tiled_df.withColumn("matched", lit(True)), tile_keys, "left"
        )
        .filter("matched OR right_strips = 1")
        .drop("left_strip", "right_strip", "right_strips", "matched")
    )
