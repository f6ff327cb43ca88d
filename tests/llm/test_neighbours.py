import numpy as np
import pytest
from pyspark.sql.functions import explode, lit

from tests.llm.support import read_table_rows
from tests.support import to_multiset, get_data_dir, create_df
from tillhouse.llm import queries
from tillhouse.llm.graph import NO_NODE, robust_prune
from tillhouse.llm.neighbours import build_index, exact_search, recall, search


def embeddings(spark, rows):
    extra_columns = {
        name: lit(name) for name in ("shard", "block", "vector", "score", "dimension")
    }
    return create_df(spark, "vec_id bigint, embedding array<double>", rows).withColumns(
        extra_columns
    )


def compute_exact_neighbours(vectors, k=20):
    """Map (query ID, neighbour ID) to inner product for the top k neighbours of every 20th row."""
    scores = vectors[::20] @ vectors.T
    scores[np.arange(len(scores)), np.arange(0, len(vectors), 20)] = -np.inf
    return {
        (20 * query_idx, int(neighbour_id)): query_scores[neighbour_id]
        for query_idx, query_scores in enumerate(scores)
        for neighbour_id in np.argsort(-query_scores.round(9), kind="stable")[:k]
    }


def compute_recall(rows, ground_truth):
    return len(
        {(row.query_id, row.vec_id) for row in rows} & ground_truth.keys()
    ) / len(ground_truth)


@pytest.mark.parametrize(
    ("alpha", "kept"), [(1.0, [1, 3]), (1.2, [1, 3, 4]), (9.0, [1, 3, 2, 4])]
)
def test_robust_prune_prefers_diverse_neighbours_and_keeps_more_as_alpha_grows(
    alpha, kept
):
    angles = np.radians([0, 10, 20, -30, 70])
    points = np.column_stack([np.cos(angles), np.sin(angles)])
    candidates = np.array([[4, 2, 0, 1, NO_NODE, 3, 1]])
    neighbours = robust_prune(points, np.array([0]), candidates, 4, alpha)
    assert neighbours[neighbours != NO_NODE].tolist() == kept


def test_high_recall_with_varying_norms_duplicates_and_multiple_shards(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(3_000, 32)) * rng.lognormal(0, 0.5, size=(3_000, 1))
    vectors[::3] = vectors[0]
    vectors[1::6] = vectors[1] + rng.normal(0, 0.02, size=(500, 32))
    embeddings_df = embeddings(spark, enumerate(vectors.tolist()))
    index_df = build_index(embeddings_df, shard_rows=1_500)
    query_df = embeddings_df.filter("vec_id % 20 = 0")
    assert to_multiset(index_df.select(explode("vec_ids"))) == to_multiset(
        (i,) for i in range(3_000)
    )

    approx_df = search(index_df, query_df, 20, block_rows=60)
    exact_df = exact_search(index_df, query_df, 20)
    assert compute_recall(exact_df.collect(), compute_exact_neighbours(vectors)) == 1
    assert recall(approx_df, exact_df) >= 0.97


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    valid_rows = [
        (0, [1.0, 0.0]),
        (5, [2.0, 1.0]),
        (4, [2.0, 1.0]),
        (4, [2.0, 1.0]),
        (3, [2.0, -7.0]),
    ]
    edge_case_rows = [
        (6, [-1.0, 0.0]),
        (6, [9.0, 9.0]),
        (7, [1.0, 2.0, 3.0]),
        (None, [5.0, 5.0]),
    ]
    embeddings_df = embeddings(
        spark, [*valid_rows, *edge_case_rows, *enumerate(invalid_vectors, 10)]
    )
    assert to_multiset(
        search(
            build_index(embeddings_df),
            embeddings_df.filter("vec_id NOT BETWEEN 1 AND 6"),
            20,
        )
    ) == to_multiset([(0, 1, 3, 2.0), (0, 2, 4, 2.0), (0, 3, 5, 2.0), (0, 4, 6, -1.0)])


def test_empty_index_returns_no_neighbours(spark):
    assert search(
        build_index(embeddings(spark, [])), embeddings(spark, [(1, [1.0])]), 5
    ).isEmpty()


def test_query_has_high_recall_and_exact_scores(spark):
    data_dir = get_data_dir("sf0.1")
    embedding_rows = sorted(
        read_table_rows(data_dir, "embeddings", "vec_id", "embedding")
    )
    vectors = np.array([vector for _, vector in embedding_rows])
    rows = queries.nearest_neighbours(spark, data_dir).collect()
    ground_truth = compute_exact_neighbours(vectors)
    assert len(rows) == len(ground_truth) and compute_recall(rows, ground_truth) >= 0.97
    expected_scores = [vectors[row.query_id] @ vectors[row.vec_id] for row in rows]
    assert [row.score for row in rows] == pytest.approx(expected_scores, abs=1e-12)
