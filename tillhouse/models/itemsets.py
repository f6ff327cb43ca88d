"""Frequent itemset mining over product categories.

Baskets are split into blocks, with one bitmap per block and category marking the baskets that
contain it. An itemset's baskets are the bitwise AND of its categories' bitmaps. Itemsets grow one
category at a time, as in Apriori (Agrawal and Srikant, 1994). Bitmaps and candidates both stay in
DataFrames, and each task counts a bounded chunk of candidates against a bounded shard of bitmaps.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitmap_construct_agg,
    bitmap_count,
    col,
    collect_set,
    explode,
    lit,
    monotonically_increasing_id,
    shiftright,
    size,
    try_divide,
)

from tillhouse.functions.shipping import register_pickle_by_value
from tillhouse.operators.catalogue import get_known_categories
from tillhouse.operators.relational import union_all
from tillhouse.sources.scratch import materialize

register_pickle_by_value(__name__)

# Spark's bitmap aggregate holds 2 ** 15 bits.
_BLOCK_BITS = 15
_CANDIDATES_PER_STEP = 128


def _count_in_tile(bitmaps: pa.Table, candidates: pa.Table) -> pa.Table:
    if not (bitmaps.num_rows and candidates.num_rows):
        return pa.schema(
            {"categories": pa.list_(pa.string()), "baskets": pa.int64()}
        ).empty_table()
    encoded = (
        pc.list_flatten(candidates["categories"]).combine_chunks().dictionary_encode()
    )
    item_ids = encoded.indices.to_numpy().reshape(candidates.num_rows, -1)
    counts = np.zeros(len(item_ids), dtype=np.int64)
    for block in bitmaps["block"].unique():
        block_rows = bitmaps.filter(pc.equal(bitmaps["block"], block))
        bits = np.frombuffer(
            b"".join(block_rows["bitmap"].to_pylist()), np.uint64
        ).reshape(len(block_rows), -1)
        bits = np.ascontiguousarray(bits[:, bits.any(axis=0)])
        row_indices = (
            pc.index_in(encoded.dictionary, block_rows["category"])
            .fill_null(-1)
            .to_numpy()[item_ids]
        )
        present = np.flatnonzero((row_indices >= 0).all(axis=1))
        for batch in np.array_split(present, len(present) // _CANDIDATES_PER_STEP + 1):
            intersection = np.bitwise_and.reduce(bits[row_indices[batch]], axis=1)
            counts[batch] += np.bitwise_count(intersection).sum(axis=1, dtype=np.int64)
    return pa.table({"categories": candidates["categories"], "baskets": counts}).filter(
        counts > 0
    )


def _filter_by_support(
    candidates: DataFrame,
    num_chunks: int,
    bitmaps: DataFrame,
    num_shards: int,
    min_count: int,
) -> DataFrame:
    """Return the candidates that occur in at least ``min_count`` baskets.

    Every chunk of candidates is counted against every shard of bitmaps.
    """
    tiled_bitmaps = bitmaps.selectExpr(
        "*",
        f"pmod(hash(block), {num_shards}) AS strip",
        f"explode(sequence(0, {num_chunks - 1})) AS chunk",
    )
    tiled_candidates = candidates.selectExpr(
        "*",
        f"explode(sequence(0, {num_shards - 1})) AS strip",
        f"pmod(hash(categories), {num_chunks}) AS chunk",
    )
    return (
        tiled_bitmaps.groupBy("strip", "chunk")
        .cogroup(tiled_candidates.groupBy("strip", "chunk"))
        .applyInArrow(_count_in_tile, "categories array<string>, baskets bigint")
        .groupBy("categories")
        .agg(F.sum("baskets").alias("basket_count"))
        .filter(col("basket_count") >= min_count)
    )


def _generate_candidates(frequent_itemsets: DataFrame) -> DataFrame:
    """Return the union of each pair of frequent itemsets differing only in the last category."""
    parts = frequent_itemsets.selectExpr(
        "slice(categories, 1, size(categories) - 1) AS prefix",
        "element_at(categories, -1) AS last",
    )
    return (
        parts.join(parts.withColumnRenamed("last", "later"), "prefix")
        .filter("last < later")
        .selectExpr("prefix || array(last, later) AS categories")
    )


def frequent_category_sets(
    sales: DataFrame,
    products: DataFrame,
    one_in: int = 100,
    min_baskets: int = 5,
    bitmaps_per_task: int = 10_000,
    candidates_per_task: int = 100_000,
) -> DataFrame:
    """Return all itemsets of two or more categories with support of at least ``1 / one_in``.

    An itemset must also occur in at least ``min_baskets`` baskets. Unknown and catch-all categories
    are excluded, but every basket counts in the denominator of ``support``. ``bitmaps_per_task``
    and ``candidates_per_task`` limit task size and do not affect the result.
    """
    baskets = materialize(
        sales.join(get_known_categories(products), "product_id", "left")
        .groupBy("household_key", "basket_id")
        .agg(collect_set("category").alias("categories"))
        .select("categories", monotonically_increasing_id().alias("basket")),
        "baskets",
    )
    bitmaps = materialize(
        baskets.select("basket", explode("categories").alias("category"))
        .groupBy(shiftright("basket", _BLOCK_BITS).alias("block"), "category")
        .agg(bitmap_construct_agg(col("basket") % 2**_BLOCK_BITS).alias("bitmap")),
        "basket-bitmaps",
    )
    num_baskets = baskets.count()
    num_shards = math.ceil(bitmaps.count() / bitmaps_per_task)
    min_count = max(min_baskets, math.ceil(num_baskets / one_in))

    levels = [
        bitmaps.groupBy(array("category").alias("categories"))
        .agg(F.sum(bitmap_count("bitmap")).alias("basket_count"))
        .filter(col("basket_count") >= min_count)
    ]
    while num_candidates := (
        candidates := materialize(_generate_candidates(levels[-1]), "candidate-sets")
    ).count():
        num_chunks = math.ceil(num_candidates / candidates_per_task)
        levels.append(
            materialize(
                _filter_by_support(
                    candidates, num_chunks, bitmaps, num_shards, min_count
                ),
                "sets",
            )
        )
    itemsets = union_all(levels).select(
        "categories",
        size("categories").alias("set_size"),
        "basket_count",
        try_divide("basket_count", lit(num_baskets)).alias("support"),
    )
    return itemsets.filter("set_size > 1")
