"""Document quality scoring with a conditional random field (CRF) over the document's lines.

Each line is represented by language-agnostic character and word shape features, plus the same
features for the previous and next lines. The CRF gives the marginal probability that each line is
good, and a document's score is the mean of those probabilities, weighted by line length.
"""

import math
import operator
import unicodedata
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, size, transform, xxhash64

from tillhouse.llm.batches import set_default_arrow_batch_size, slice_texts_by_bytes
from tillhouse.llm.corpus import text_or_empty, select_texts
from tillhouse.llm.crf import LinearChainCRF, fit_crf
from tillhouse.operators.relational import take_ordered

MIN_QUALITY_SCORE = 0.7

_NUM_LINE_FEATURES = 16
_BATCH_BYTES = 2**19
_DOCUMENTS_PER_CHAIN = 2
# Prior log-odds that a line is good, so that a model with no training data rejects no lines.
_PRIOR_BIAS = 2.0
_SCORES_SCHEMA = "score double, line_scores array<double>"


class _CharClassTable(dict):
    """A lazily populated ``str.translate`` table that maps each character to its class symbol."""

    def __missing__(self, code_point: int) -> str:
        character = chr(code_point)
        category = unicodedata.category(chr(code_point))
        if character.isspace():
            char_class = " "
        elif category[0] in "LM":
            char_class = "A" if character.isupper() else "a"
        elif category[0] == "N":
            char_class = "0"
        elif character in ".,;:。、，":
            char_class = "."
        else:
            char_class = "!" if character in "!?" else "#"
        return self.setdefault(code_point, char_class)


def _featurise_line(line: str, char_classes: _CharClassTable) -> tuple[float, ...]:
    shape = line.translate(char_classes)
    words = line.split()
    word_shapes = shape.split()
    num_bigrams = max(len(words) - 1, 1)
    return (
        *(math.sqrt(shape.count(char_class) / len(shape)) for char_class in "aA0.!#"),
        math.log(len(line)),
        math.log(len(line) / len(words)),
        1 / len(words),
        len(set(words)) / len(words),
        sum(map(operator.eq, words, words[1:])) / (num_bigrams + 2),
        (len(words) - 1 - len(set(pairwise(words)))) / num_bigrams,
        sum(map(word_shapes.count, ("a", "aa", "aaa"))) / len(words),
        word_shapes.count("#") / len(words),
        shape[0] == "A",
        shape[-1] == ".",
    )


def _lines(text: str) -> list[str]:
    return [line.strip() for line in text.split("\n")]


def _build_feature_matrix(
    lines: Iterable[str], char_classes: _CharClassTable
) -> np.ndarray:
    return np.fromiter(
        (_featurise_line(line, char_classes) for line in lines),
        (float, _NUM_LINE_FEATURES),
    )


def _add_neighbour_features(features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Append the previous and next lines' features, reusing a line's own at sequence boundaries."""
    line_idx = np.arange(len(features))
    ends = np.cumsum(lengths)
    prev_idx = np.maximum(line_idx - 1, np.repeat(ends - lengths, lengths))
    next_idx = np.minimum(line_idx + 1, np.repeat(ends - 1, lengths))
    return np.hstack([features, features[prev_idx], features[next_idx]])


def _sample_training_texts(
    docs: DataFrame, labels: DataFrame, sample_size: int
) -> DataFrame:
    """Sample up to ``sample_size`` labelled texts, deterministically by a hash of the id."""
    consistent_labels = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy(col("doc_id").cast("bigint").alias("doc_id"))
        .agg(
            F.min("quality").cast("int").alias("label"),
            F.max("quality").alias("greatest"),
        )
        .filter("label = greatest")
        .join(select_texts(docs).select("doc_id"), "doc_id", "left_semi")
        .select("doc_id", "label", xxhash64("doc_id").alias("draw"))
    )
    sampled_labels = broadcast(
        take_ordered(consistent_labels, [col("draw")], sample_size)
    )
    labelled = select_texts(docs).join(sampled_labels, "doc_id")
    return labelled.groupBy("draw", "label").agg(F.max("text").alias("text"))


def _infer_line_labels(
    features: np.ndarray, doc_labels: np.ndarray, penalty: float
) -> np.ndarray:
    """Relabel lines in bad documents as good if similar lines occur mostly in good documents."""
    unit_lengths = np.ones(len(doc_labels), dtype=int)
    per_line_model = fit_crf(features, doc_labels, unit_lengths, penalty, _PRIOR_BIAS)
    return doc_labels | (per_line_model.marginals(features, unit_lengths) >= 0.5)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 5_000,
    max_lines: int = 32,
    penalty: float = 1.0,
) -> LinearChainCRF:
    """Fit a CRF on the documents whose ``quality`` in ``labels`` is 1 (good) or 0 (bad).

    Training samples up to ``max_documents`` documents and takes up to ``max_lines`` consecutive
    lines from a pseudorandom offset in each. Lines inherit their document's label, except that
    lines in a bad document are labelled good if they resemble good lines. Documents are
    concatenated in pairs, so that the CRF sees more label transitions and learns their weights.

    Null ids, ids with null or conflicting labels, and blank texts are ignored. If an id has several
    texts, the lexicographically greatest is used. With no usable labels, every line scores 0.88.
    """

    def extract_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        char_classes = _CharClassTable()
        for batch in batches:
            features = []
            for id_hash, text in zip(batch["draw"].to_pylist(), batch["text"]):
                lines = list(filter(None, _lines(text.as_py())))
                start = id_hash % max(len(lines) - max_lines + 1, 1)
                features.append(
                    _build_feature_matrix(
                        lines[start : start + max_lines], char_classes
                    ).ravel()
                )
            column = pa.array(features, pa.list_(pa.float64()))
            yield batch.drop_columns("text").append_column("features", column)

    sample = (
        _sample_training_texts(docs, labels, max_documents)
        .mapInArrow(extract_features, "draw bigint, label int, features array<double>")
        .filter(size("features") > 0)
        .toArrow()
        .sort_by("draw")
    )
    features = (
        pc.list_flatten(sample["features"]).to_numpy().reshape(-1, _NUM_LINE_FEATURES)
    )
    doc_idx = pc.list_parent_indices(sample["features"]).to_numpy()[
        ::_NUM_LINE_FEATURES
    ]
    lengths = np.bincount(doc_idx // _DOCUMENTS_PER_CHAIN)
    line_labels = _infer_line_labels(
        features, sample["label"].to_numpy()[doc_idx], penalty
    )
    features = _add_neighbour_features(features, lengths)
    return fit_crf(features, line_labels, lengths, penalty, _PRIOR_BIAS)


def _score_batch(
    model: LinearChainCRF, texts: Sequence[str], char_classes: _CharClassTable
) -> pa.StructArray:
    lines_by_doc = [_lines(text) for text in texts]
    lines = list(chain.from_iterable(lines_by_doc))
    line_counts = list(map(len, lines_by_doc))
    doc_idx = np.repeat(np.arange(len(texts)), line_counts)
    weights = np.fromiter(map(len, lines), int)
    lengths = np.bincount(doc_idx[weights > 0], minlength=len(texts))

    features = _add_neighbour_features(
        _build_feature_matrix(filter(None, lines), char_classes), lengths
    )
    probs = np.zeros(len(lines))
    probs[weights > 0] = model.marginals(features, lengths)
    scores = np.bincount(doc_idx, probs * weights) / np.maximum(
        np.bincount(doc_idx, weights), 1
    )
    offsets = np.cumsum([0, *line_counts])
    line_scores = pa.ListArray.from_arrays(offsets, pa.array(probs, mask=weights == 0))
    return pa.StructArray.from_arrays([scores, line_scores], ["score", "line_scores"])


def _quality_scores_column(docs: DataFrame, model: LinearChainCRF) -> Column:
    @arrow_udf(_SCORES_SCHEMA)
    def score_texts(texts: pa.Array) -> pa.Array:
        char_classes = _CharClassTable()
        chunks = slice_texts_by_bytes(texts, _BATCH_BYTES)
        return pa.concat_arrays(
            [
                _score_batch(model, texts[chunk].to_pylist(), char_classes)
                for chunk in chunks
            ]
        )

    set_default_arrow_batch_size(docs.sparkSession)
    return score_texts(text_or_empty(docs))


def score_quality(docs: DataFrame, model: LinearChainCRF) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` (0 to 1), ``line_scores`` and ``line_is_good``.

    Texts are scored in full, without a shuffle. Blank lines are null in both arrays, and the lines
    on either side of them are treated as adjacent. A null, empty or blank text scores 0. Rows with
    null or duplicate ids are scored like any other.
    """
    scored = docs.select(
        "doc_id", _quality_scores_column(docs, model).alias("assessment")
    )
    is_good = transform("assessment.line_scores", lambda score: score >= 0.5)
    return scored.select("doc_id", "assessment.*", is_good.alias("line_is_good"))


def drop_low_quality(
    docs: DataFrame, model: LinearChainCRF, min_score: float = MIN_QUALITY_SCORE
) -> DataFrame:
    """Keep the rows whose ``score_quality`` score is at least ``min_score``, with all columns."""
    return docs.filter(_quality_scores_column(docs, model)["score"] >= min_score)
