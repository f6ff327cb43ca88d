"""Approximate nearest-neighbour search by inner product, using a sharded graph index.

Rows are hash-partitioned by id into shards of bounded size, so duplicates and dense regions are
evenly distributed. Each shard's graph is built by one task. Each block of queries then searches
every shard, and the per-shard top results are merged.

Vectors are skipped if they are null or zero, contain a null or non-finite component, or have a null
id. Duplicate ids keep the lexicographically smallest vector. Only vectors of the same dimension are
compared.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from tillhouse.llm.graph import (
    NO_NODE,
    transform_vectors,
    transform_queries,
    search_batch_size,
    beam_search,
    build_graph,
    select_entry_points,
)
from tillhouse.operators.relational import get_shuffle_partitions
from tillhouse.sources.scratch import materialize

_INDEX_SCHEMA = (
    "dimension int, shard int, node int, vec_ids array<bigint>, vector array<double>,"
    " edges array<int>"
)
_MATCHES_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)

# Takes a shard's vectors and edges, and returns a function that maps queries to candidate nodes.
_CandidateGenerator = Callable[
    [np.ndarray, np.ndarray], Callable[[np.ndarray], np.ndarray]
]


def _select_valid_vectors(df: DataFrame) -> DataFrame:
    is_finite = "forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    return (
        df.select(
            col("vec_id").cast("bigint"),
            col("embedding").cast("array<double>").alias("vector"),
        )
        .filter(f"vec_id IS NOT NULL AND {is_finite} AND exists(vector, x -> x != 0)")
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
        .withColumn("dimension", size("vector"))
    )


def _assign_hash_partitions(
    df: DataFrame, partition_col: str, rows_per_partition: int
) -> tuple[DataFrame, int]:
    num_partitions = max(1, math.ceil(df.count() / rows_per_partition))
    return (
        _select_valid_vectors(df).withColumn(
            partition_col, pmod(xxhash64("vec_id"), num_partitions).cast("int")
        ),
        num_partitions,
    )


def _to_matrix(lists: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def build_index(
    vectors: DataFrame,
    shard_rows: int = 8_000,
    degree: int = 32,
    beam_width: int = 48,
    alpha: float = 1.2,
) -> DataFrame:
    """Index each valid ``embedding`` by ``vec_id``, returning a DataFrame that can be persisted.

    Each row is a ``node`` in a ``shard``, with its ``vector``, ``vec_ids`` and ``edges``. Identical
    vectors share one node so that duplicates cannot fill up its neighbour list. A larger ``alpha``
    prunes less; larger shards are slower to build but cheaper to search.
    """

    def build_shard(table: pa.Table) -> pa.Table:
        unique_vectors, node_ids = np.unique(
            _to_matrix(table["vector"]), axis=0, return_inverse=True
        )
        vec_ids = table["vec_id"].to_numpy()
        offsets = np.cumsum([0, *np.bincount(node_ids)])
        return pa.table(
            {
                "dimension": table["dimension"][: len(unique_vectors)],
                "shard": table["shard"][: len(unique_vectors)],
                "node": np.arange(len(unique_vectors), dtype=np.int32),
                "vec_ids": pa.ListArray.from_arrays(
                    offsets, vec_ids[np.lexsort((vec_ids, node_ids))]
                ),
                "vector": _to_list_array(unique_vectors),
                "edges": _to_list_array(
                    build_graph(
                        transform_vectors(unique_vectors), degree, beam_width, alpha
                    )
                ),
            }
        )

    sharded, num_shards = _assign_hash_partitions(vectors, "shard", shard_rows)
    # Shards are small but CPU-heavy, so give each its own partition that Spark will not coalesce.
    by_shard = sharded.repartitionById(num_shards, "shard").groupBy(
        "shard", "dimension"
    )
    return materialize(by_shard.applyInArrow(build_shard, _INDEX_SCHEMA), "graph")


def _search_shard(
    nodes: pa.Table, queries: pa.Table, k: int, candidate_generator: _CandidateGenerator
) -> pa.Table:
    """Return each query's top ``k`` rows among the candidate nodes, scored in double precision."""
    if not (nodes.num_rows and queries.num_rows):
        return _MATCHES_SCHEMA.empty_table()
    nodes = nodes.sort_by("node")
    vectors = _to_matrix(nodes["vector"])
    find_candidates = candidate_generator(vectors, _to_matrix(nodes["edges"]))
    # Ties go to the smaller id, so only a node's first k ids can be in the top k. Keep one extra
    # in case the query's own id is among them.
    vec_ids_by_node = pc.list_slice(nodes["vec_ids"], 0, k + 1).combine_chunks()

    results = []
    for batch in queries.to_batches(search_batch_size(vectors.shape[1])):
        query_vectors = _to_matrix(batch["vector"])
        candidates = find_candidates(query_vectors)
        query_idx, slot = np.nonzero(candidates != NO_NODE)
        node_ids = candidates[query_idx, slot]
        scores = (query_vectors[query_idx] * vectors[node_ids]).sum(axis=1)

        id_lists = vec_ids_by_node.take(node_ids)
        pair_idx = pc.list_parent_indices(id_lists).to_numpy()
        vec_id = id_lists.flatten().to_numpy()
        query_id = batch["vec_id"].to_numpy()[query_idx[pair_idx]]
        score = scores[pair_idx]
        order = np.lexsort((vec_id, -score, query_id))
        order = order[vec_id[order] != query_id[order]]
        rank = np.arange(len(order)) - np.searchsorted(query_id[order], query_id[order])
        top_k = order[rank < k]
        results.append(
            pa.table(
                [query_id[top_k], vec_id[top_k], score[top_k]], schema=_MATCHES_SCHEMA
            )
        )
    return pa.concat_tables(results)


def _search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    block_rows: int,
    candidate_generator: _CandidateGenerator,
) -> DataFrame:
    num_shards = 1 + (index.agg(F.max("shard")).first()[0] or 0)
    query_blocks, num_blocks = _assign_hash_partitions(queries, "block", block_rows)
    num_tasks = min(
        num_shards * num_blocks, max(num_shards, get_shuffle_partitions(index))
    )

    def replicate_and_group(df: DataFrame, replica_col: str, num_replicas: int):
        replicated = df.withColumn(
            replica_col, explode(sequence(lit(0), lit(num_replicas - 1)))
        )
        task = pmod(col("block").cast("bigint") * num_shards + col("shard"), num_tasks)
        partitioned = replicated.withColumn("task", task.cast("int")).repartitionById(
            num_tasks, "task"
        )
        return partitioned.groupBy("task", "shard", "block", "dimension")

    matches = (
        replicate_and_group(index, "block", num_blocks)
        .cogroup(replicate_and_group(query_blocks, "shard", num_shards))
        .applyInArrow(
            lambda nodes, block: _search_shard(nodes, block, k, candidate_generator),
            "query_id bigint, vec_id bigint, score double",
        )
    )
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    ranked = matches.withColumn("rank", row_number().over(rank_window))
    return ranked.filter(col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    beam_width: int = 192,
    block_rows: int = 20_000,
) -> DataFrame:
    """Return each query's approximate ``k`` nearest neighbours, or all rows if there are fewer.

    ``queries`` must have ``vec_id`` and ``embedding`` columns. A query never matches its own id.
    Returns ``query_id``, a one-based ``rank``, ``vec_id`` and the exact inner product as ``score``.
    Ties go to the smaller id. A larger ``beam_width`` improves recall.
    """

    def make_graph_searcher(vectors: np.ndarray, edges: np.ndarray) -> Callable:
        points = transform_vectors(vectors)
        entry_points = select_entry_points(points)
        width = max(beam_width, k + 1)
        return lambda query_vectors: beam_search(
            points, edges, entry_points, transform_queries(query_vectors), width
        )

    return _search_index(index, queries, k, block_rows, make_graph_searcher)


def exact_search(
    index: DataFrame, queries: DataFrame, k: int, block_rows: int = 20_000
) -> DataFrame:
    """Return the exact results that ``search`` approximates, scoring every query-vector pair."""

    def make_brute_force_searcher(vectors: np.ndarray, edges: np.ndarray) -> Callable:
        def find_candidates(query_vectors: np.ndarray) -> np.ndarray:
            products = query_vectors @ vectors.T
            cutoff = np.sort(products, axis=1)[:, -min(k + 1, len(vectors)), None]
            tolerance = 1e-9 * np.abs(products).max(axis=1, keepdims=True)
            return np.where(
                products >= cutoff - tolerance, np.arange(len(vectors)), NO_NODE
            )

        return find_candidates

    return _search_index(index, queries, k, block_rows, make_brute_force_searcher)


def recall(results: DataFrame, ground_truth: DataFrame) -> float:
    """Return the fraction of true neighbours present in ``results``, or 1 if there are none."""
    join_keys = ["query_id", "vec_id"]
    joined = ground_truth.select(*join_keys).join(
        results.select(*join_keys, "rank"), join_keys, "left"
    )
    hit_rate = joined.agg(avg(col("rank").isNotNull().cast("double"))).first()[0]
    return 1.0 if hit_rate is None else hit_rate
