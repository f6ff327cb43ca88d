"""Builds and searches the nearest-neighbour graph for a single shard of vectors.

Greedy search generates candidate neighbours for each node, and robust pruning selects a
directionally diverse subset. See Subramanya et al., "DiskANN" (2019). All steps are vectorized
over batches of nodes, using rectangular arrays padded with ``NO_NODE``.
"""

import numpy as np

NO_NODE = -1

_NUM_ENTRY_POINTS = 32
_EXPANDED_PER_STEP = 8
_BATCH_COMPONENTS = 8192


def search_batch_size(dimension: int) -> int:
    """Return a search batch size that keeps the working arrays to a few megabytes."""
    return int(np.clip(_BATCH_COMPONENTS // dimension, 8, 128))


def _scale_by_max_abs(vectors: np.ndarray, axis: int | None = None) -> np.ndarray:
    return vectors / np.abs(vectors).max(axis=axis, keepdims=True)


def transform_vectors(vectors: np.ndarray) -> np.ndarray:
    """Map vectors onto a unit sphere, where a larger inner product means a smaller distance."""
    vectors = _scale_by_max_abs(vectors)
    squared_norms = np.square(vectors).sum(axis=1)
    augmented = np.column_stack([vectors, np.sqrt(squared_norms.max() - squared_norms)])
    return (augmented / np.sqrt(squared_norms.max())).astype(np.float32)


def transform_queries(queries: np.ndarray) -> np.ndarray:
    """Map queries into the space of ``transform_vectors``, preserving inner product rankings."""
    return np.pad(_scale_by_max_abs(queries, axis=1), [(0, 0), (0, 1)]).astype(
        np.float32
    )


def select_entry_points(points: np.ndarray) -> np.ndarray:
    """Select the most central point, the largest-norm vectors and an evenly spaced sample."""
    central = np.argmax(points @ points.mean(axis=0))
    largest_norm = np.argsort(points[:, -1], kind="stable")[:_NUM_ENTRY_POINTS]
    evenly_spaced = np.linspace(0, len(points) - 1, _NUM_ENTRY_POINTS).astype(int)
    return np.unique([central, *largest_norm, *evenly_spaced]).astype(np.int32)


def _deduplicate_nodes(nodes: np.ndarray) -> np.ndarray:
    nodes = np.sort(nodes, axis=1)
    nodes[:, 1:][nodes[:, 1:] == nodes[:, :-1]] = NO_NODE
    return nodes


def _similarity(
    points: np.ndarray, nodes: np.ndarray, queries: np.ndarray
) -> np.ndarray:
    products = (points.take(nodes, axis=0) @ queries[:, :, None])[:, :, 0]
    return np.where(nodes == NO_NODE, -np.inf, products)


def beam_search(
    points: np.ndarray,
    edges: np.ndarray,
    entry_points: np.ndarray,
    queries: np.ndarray,
    beam_width: int,
) -> np.ndarray:
    """Return the top ``beam_width`` nodes per query, searching until the beam stops improving."""
    row = np.arange(len(queries))[:, None]
    visited = np.zeros((len(queries), len(points) + 1), dtype=bool)
    beam = np.full((len(queries), beam_width), NO_NODE, dtype=np.int32)
    scores = np.full(beam.shape, -np.inf, dtype=np.float32)
    unexpanded = np.zeros(beam.shape, dtype=bool)
    candidates = np.tile(entry_points, (len(queries), 1))
    while True:
        visited[row, candidates] = True
        scores = np.hstack([scores, _similarity(points, candidates, queries)])
        best = np.argsort(-scores, axis=1)[:, :beam_width]
        beam = np.hstack([beam, candidates])[row, best]
        scores = scores[row, best]
        unexpanded = np.hstack([unexpanded, candidates != NO_NODE])[row, best]
        if not unexpanded.any():
            return beam
        to_expand = np.argsort(~unexpanded, axis=1, kind="stable")[
            :, :_EXPANDED_PER_STEP
        ]
        candidates = np.where(
            unexpanded[row, to_expand, None], edges[beam[row, to_expand]], NO_NODE
        )
        candidates = _deduplicate_nodes(candidates.reshape(len(queries), -1))
        candidates[visited[row, candidates]] = NO_NODE
        unexpanded[row, to_expand] = False


def robust_prune(
    points: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    degree: int,
    alpha: float,
) -> np.ndarray:
    """Select up to ``degree`` neighbours for each node from its candidates, nearest first.

    A candidate is pruned once it is at least ``alpha`` times closer to a selected neighbour than
    to the node. If it is closer by a smaller factor, it is deferred until after all the others.
    """
    row = np.arange(len(nodes))
    candidates = _deduplicate_nodes(
        np.where(candidates == nodes[:, None], NO_NODE, candidates)
    )
    vectors = points.take(candidates, axis=0)
    products = vectors @ vectors.transpose(0, 2, 1)
    # Distances are squared, so they are at most 4 on the unit sphere.
    distance = 2 - 2 * _similarity(points, candidates, points[nodes])
    is_deferred = np.zeros(candidates.shape, dtype=bool)
    neighbours = np.full((len(nodes), degree), NO_NODE, dtype=np.int32)
    for slot in range(degree):
        selected = np.argmin(np.where(is_deferred, distance + 4, distance), axis=1)
        has_candidate = np.isfinite(distance[row, selected])
        neighbours[has_candidate, slot] = candidates[row, selected][has_candidate]
        distance_to_selected = 2 - 2 * products[row, selected]
        is_deferred |= distance_to_selected <= distance
        distance[alpha**2 * distance_to_selected <= distance] = np.inf
        distance[row, selected] = np.inf
    return neighbours


def _reverse_edges(
    nodes: np.ndarray, neighbours: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct edge targets and their source nodes, highest-ranked edge first."""
    source_idx, slot = np.nonzero(neighbours != NO_NODE)
    order = np.lexsort((slot, neighbours[source_idx, slot]))
    source_idx, slot = source_idx[order], slot[order]
    targets, first_idx, target_idx = np.unique(neighbours[source_idx, slot], True, True)
    rank = np.arange(len(target_idx)) - first_idx[target_idx]
    sources = np.full((len(targets), neighbours.shape[1]), NO_NODE, dtype=np.int32)
    within_degree = rank < sources.shape[1]
    sources[target_idx[within_degree], rank[within_degree]] = nodes[
        source_idx[within_degree]
    ]
    return targets, sources


def build_graph(
    points: np.ndarray, degree: int, beam_width: int, alpha: float
) -> np.ndarray:
    """Build each point's adjacency list: ``degree`` pruned edges plus one to the next point.

    Starting from random edges, two passes search for every point and prune the results. After each
    half of a pass, the new edges are reversed and considered as candidates too. The edges to the
    next point form a ring, which keeps every point reachable regardless of pruning.
    """
    num_points = len(points)
    rng = np.random.default_rng(0)
    edges = rng.integers(num_points, size=(num_points, degree + 1), dtype=np.int32)
    edges[:, degree] = np.roll(np.arange(num_points), -1)
    entry_points = select_entry_points(points)
    batch_size = search_batch_size(points.shape[1])

    def update_edges(nodes: np.ndarray, new_candidates: np.ndarray) -> None:
        candidates = np.hstack([edges[nodes, :degree], new_candidates])
        edges[nodes, :degree] = robust_prune(points, nodes, candidates, degree, alpha)

    for half in 2 * np.array_split(rng.permutation(num_points), 2):
        for start in range(0, len(half), batch_size):
            nodes = half[start : start + batch_size]
            update_edges(
                nodes,
                beam_search(points, edges, entry_points, points[nodes], beam_width),
            )
        targets, sources = _reverse_edges(half, edges[half, :degree])
        for start in range(0, len(targets), batch_size):
            update_edges(
                targets[start : start + batch_size], sources[start : start + batch_size]
            )
    return edges
