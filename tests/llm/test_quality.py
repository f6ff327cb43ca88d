import zlib
from itertools import pairwise, product

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    get_physical_plan,
    generate_text,
    read_table_rows,
)
from tests.support import to_multiset, get_data_dir, create_df
from tillhouse.llm import queries
from tillhouse.llm.crf import LinearChainCRF, fit_crf
from tillhouse.llm.quality import drop_low_quality, fit_quality_model, score_quality

LABEL_SCHEMA = "doc_id bigint, quality int"


def generate_low_quality_text(seed, num_words):
    """Generate deliberately corrupted synthetic text."""
    return generate_text(seed, num_words).upper().replace(" ", "!! ")


ROWS = [
    (i, generate_text(i, 80) if i % 3 else generate_low_quality_text(i, 80))
    for i in range(100, 220)
]
LABEL_ROWS = [(doc_id, int(doc_id % 3 > 0)) for doc_id, _ in ROWS]


@pytest.fixture(scope="module")
def model(spark):
    return fit_quality_model(
        documents(spark, ROWS), create_df(spark, LABEL_SCHEMA, LABEL_ROWS)
    )


def path_probabilities(model, features):
    paths = np.array(list(product((0, 1), repeat=len(features))))
    transition_scores = [
        sum(model.transitions[pair] for pair in pairwise(path)) for path in paths
    ]
    weights = np.exp(
        paths @ (features @ model.weights + model.bias) + transition_scores
    )
    return paths, weights / weights.sum()


def test_marginals_match_brute_force_enumeration():
    rng = np.random.default_rng(1)
    lengths = np.array([1, 7, 0, 2, 5])
    model = LinearChainCRF(rng.normal(size=3), 0.3, rng.normal(size=(2, 2)))
    features = rng.normal(size=(lengths.sum(), 3))
    chains = [chain for chain in np.split(features, np.cumsum(lengths)) if len(chain)]
    expected = [
        probs @ paths for paths, probs in (path_probabilities(model, c) for c in chains)
    ]
    assert model.marginals(features, lengths) == pytest.approx(np.concatenate(expected))


def test_fit_crf_recovers_true_marginals():
    rng = np.random.default_rng(2)
    true_model = LinearChainCRF(
        np.array([1.5, -1.0]), 0.2, np.array([[1.0, -0.5], [-0.5, 1.0]])
    )
    chains = rng.normal(size=(1_500, 4, 2))
    distributions = (path_probabilities(true_model, chain) for chain in chains)
    labels = np.concatenate(
        [rng.choice(paths, p=probs) for paths, probs in distributions]
    )
    features = chains.reshape(-1, 2)
    lengths = np.full(len(chains), 4)
    fitted_model = fit_crf(features, labels, lengths, penalty=0.1, prior_bias=0.0)
    error = fitted_model.marginals(features, lengths) - true_model.marginals(
        features, lengths
    )
    assert np.abs(error).mean() < 0.02


def test_lines_are_labelled_individually_and_weighted_by_length(spark, model):
    good_lines = [generate_text(seed, 30).replace("\n", " ") for seed in range(3)]
    bad_lines = [
        generate_low_quality_text(seed, 12).replace("\n", " ") for seed in range(3)
    ]
    (row,) = score_quality(
        documents(spark, [(1, "\n".join([*good_lines, " ", *bad_lines]))]), model
    ).collect()
    assert row.line_is_good == [True] * 3 + [None] + [False] * 3
    scores = [score for score in row.line_scores if score is not None]
    assert row.score == pytest.approx(
        np.average(scores, weights=list(map(len, good_lines + bad_lines)))
    )


def test_clean_lines_in_low_quality_documents_do_not_penalise_short_texts(spark):
    rows_with_headings = [
        (i, text if i % 3 else f"{generate_text(i, 2)}\n{generate_text(-i, 3)}\n{text}")
        for i, text in ROWS
    ]
    short_rows = [(i, generate_text(i, 1 + i % 4)) for i in range(300, 500)]
    labels_df = create_df(
        spark, LABEL_SCHEMA, LABEL_ROWS + [(doc_id, 1) for doc_id, _ in short_rows]
    )
    model = fit_quality_model(
        documents(spark, rows_with_headings + short_rows), labels_df
    )
    assert drop_low_quality(documents(spark, short_rows), model).count() == len(
        short_rows
    )
    line_predictions = (
        score_quality(documents(spark, rows_with_headings[2:3]), model)
        .first()
        .line_is_good
    )
    assert line_predictions[:3] == [True, True, False]


def test_scores_and_filters_edge_case_rows_without_shuffle(spark, model):
    docs = documents(spark, [*EDGE_CASE_ROWS, (20, generate_low_quality_text(20, 50))])
    scored_df = score_quality(docs, model)
    assert "Exchange" not in get_physical_plan(scored_df)
    scores = [row.score for row in scored_df.collect()]
    assert (
        scores[:3] == [0, 0, 0]
        and scores[-2] == 0
        and scores[-1] < 0.1
        and scores[6] > 0.9
    )
    assert all(0 <= score <= 1 for score in scores)
    expected = [
        row for row, score in zip(docs.collect(), scores, strict=True) if score >= 0.7
    ]
    assert to_multiset(drop_low_quality(docs, model)) == to_multiset(expected)
    assert score_quality(documents(spark, []), model).isEmpty()


def test_duplicate_null_and_conflicting_labels_do_not_affect_model(spark, model):
    invalid_labels = [
        (None, 1),
        (7, None),
        (8, 0),
        (8, 1),
        (5, 3),
        (1, 1),
        (2, 0),
        (999, 0),
    ]
    labels_df = create_df(spark, LABEL_SCHEMA, 2 * LABEL_ROWS + invalid_labels)
    retrained_model = fit_quality_model(
        documents(spark, EDGE_CASE_ROWS + 2 * ROWS), labels_df
    )
    assert retrained_model.weights == pytest.approx(model.weights)


def test_keeps_all_documents_when_trained_without_labels(spark):
    docs = documents(spark, ROWS)
    assert (
        drop_low_quality(
            docs, fit_quality_model(docs, create_df(spark, LABEL_SCHEMA, []))
        ).count()
        == 120
    )


def test_query_predicts_held_out_labels(spark):
    data_dir = get_data_dir("sf0.01")
    labels = dict(read_table_rows(data_dir, "labels", "doc_id", "quality"))
    rows = queries.quality_scores(spark, data_dir).collect()
    assert to_multiset((row.doc_id,) for row in rows) == to_multiset(
        read_table_rows(data_dir, "documents", "doc_id")
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    held_out_rows = [row for row in rows if row.held_out and row.doc_id in labels]
    assert (
        np.mean([row.predicted == labels[row.doc_id] for row in held_out_rows]) >= 0.97
    )
