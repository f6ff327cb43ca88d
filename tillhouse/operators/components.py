"""Connected components of an arbitrarily large graph, by iterative contraction.

In each pass, a task finds the local components of one bounded chunk of edges at a time and picks
a leader for every node in it. Nodes with the same leader are merged, and the edges between leaders
form the next, smaller graph. Each pass picks leaders with a new hash seed, so even a long chain
shrinks by a constant factor and the number of passes is logarithmic in the graph size. See
Bögeholz, Brand and Todor, "In-database connected component analysis" (2020).
"""

import math
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, greatest, least, lit, min_by, xxhash64

from tillhouse.functions.shipping import register_pickle_by_value
from tillhouse.sources.scratch import materialize

register_pickle_by_value(__name__)


def find_component_roots(
    left: np.ndarray, right: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Return the smallest node id in the component of each node from 0 to ``num_nodes - 1``."""
    root = np.arange(num_nodes)
    while (root[left] != root[right]).any():
        endpoint_roots = root[left], root[right]
        np.minimum.at(root, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while (root != root[root]).any():
            root = root[root]
    return root


def _find_chunk_leaders(chunk: pa.Table) -> pa.RecordBatch:
    endpoints = pa.concat_arrays(
        chunk["left"].chunks + chunk["right"].chunks
    ).dictionary_encode()
    hashes = np.empty(len(endpoints.dictionary), dtype=np.int64)
    hashes[endpoints.indices] = np.concatenate(
        [chunk["left_hash"], chunk["right_hash"]]
    )
    hash_order = np.argsort(hashes)
    left, right = np.split(np.argsort(hash_order)[endpoints.indices], 2)
    leaders = hash_order[find_component_roots(left, right, len(hashes))]
    return pa.record_batch(
        {
            "node": endpoints.dictionary.take(hash_order),
            "leader": endpoints.dictionary.take(leaders),
            "leader_hash": hashes[leaders],
        }
    )


def _choose_leaders(edges: DataFrame, seed: int, batches_per_chunk: int) -> DataFrame:
    def find_local_leaders(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, batches_per_chunk)):
            yield _find_chunk_leaders(pa.Table.from_batches(chunk))

    node_type = edges.schema["left"].dataType.simpleString()
    return (
        edges.withColumns(
            {f"{side}_hash": xxhash64(lit(seed), side) for side in edges.columns}
        )
        .mapInArrow(
            find_local_leaders,
            f"node {node_type}, leader {node_type}, leader_hash bigint",
        )
        .groupBy("node")
        .agg(min_by("leader", "leader_hash").alias("leader"))
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    for side in ("left", "right"):
        joined = edges.join(leaders.withColumnRenamed("node", side), side)
        edges = joined.drop(side).withColumnRenamed("leader", side)
    ordered = (
        least("left", "right").alias("left"),
        greatest("left", "right").alias("right"),
    )
    return edges.filter(col("left") != col("right")).select(*ordered).distinct()


def connected_components(edges: DataFrame, batches_per_chunk: int = 50) -> DataFrame:
    """Assign each ``node`` of a two-column edge list a ``component``, the id of any one member.

    Nodes must not be null. ``batches_per_chunk`` limits the Arrow batches that a task holds in
    memory. Every pass is materialized, so lineage stays short and losing an executor only reruns
    its own tasks.
    """
    batch_rows = int(
        edges.sparkSession.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    )
    chunk_rows = batches_per_chunk * max(batch_rows, 1)
    leaders_by_pass = []
    edges = materialize(edges.toDF("left", "right"), "edges")
    while (num_edges := edges.count()) or not leaders_by_pass:
        # Full chunks merge far more nodes than many nearly empty ones, so fewer passes are needed.
        coalesced = edges.coalesce(max(1, math.ceil(num_edges / chunk_rows)))
        leaders = materialize(
            _choose_leaders(coalesced, len(leaders_by_pass), batches_per_chunk),
            "leaders",
        )
        leaders_by_pass.append(leaders)
        edges = materialize(_contract_edges(edges, leaders), "edges")

    components = leaders_by_pass.pop().toDF("node", "component")
    for leaders in reversed(leaders_by_pass):
        joined = leaders.join(
            components.withColumnRenamed("node", "leader"), "leader", "left"
        )
        components = joined.select(
            "node", coalesce("component", "leader").alias("component")
        )
    return components
