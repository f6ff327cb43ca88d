import math
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest

from tests.llm.support import EDGE_CASE_ROWS, documents, read_table_rows
from tests.support import to_multiset, configured, get_data_dir, count_parquet_rows
from tillhouse.llm import queries, suffix_tree
from tillhouse.llm.suffix_tree import fit_suffix_tree, score_documents

END, UNSEEN = "<END>", "<UNSEEN>"


def tokenize(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lowered), END]


def generate_patterned_text(seed):
    """Generate random tokens in which "p a" is always followed by "x" and "q a" by "y"."""
    rng = random.Random(seed)
    return " ".join(
        rng.choices(["p a x", "q a y", *"bcdefg", f"rare{seed % 50}"], k=25)
    )


class ReferenceSuffixTree:
    """Reference implementation that stores explicit distributions over the full vocabulary."""

    def __init__(self, texts, depth=3, min_count=5):
        self.depth = depth
        counts_by_context = defaultdict(Counter)
        for tokens in ([END, *tokenize(text)] for text in texts):
            for i in range(1, len(tokens)):
                for length in range(min(depth, i) + 1):
                    counts_by_context[tuple(tokens[i - length : i])][tokens[i]] += 1
        self.counts = counts_by_context.pop(())
        smoothed_total = self.counts.total() + len(self.counts) + 1
        self.next = {
            (): {
                word: (self.counts[word] + 1) / smoothed_total
                for word in [*self.counts, UNSEEN]
            }
        }
        self.retained = {()}
        for context in sorted(counts_by_context, key=len):
            counts, backoff = counts_by_context[context], self.next[context[1:]]
            discounted = {
                word: (n - 0.75) / counts.total()
                for word, n in counts.items()
                if n >= min_count
            }
            backoff_weight = (1 - sum(discounted.values())) / sum(
                backoff[w] for w in backoff if w not in discounted
            )
            probs = self.next[context] = {
                w: discounted.get(w, backoff_weight * backoff[w]) for w in backoff
            }
            kl_divergence = sum(
                probs[word] * math.log(probs[word] / backoff[word]) for word in probs
            )
            if kl_divergence >= 0.01 and counts.total() * kl_divergence > len(
                discounted
            ):
                self.retained |= {context[start:] for start in range(len(context))}

    def figures(self, text):
        tokens = [END] + [
            word if word in self.counts else UNSEEN for word in tokenize(text)
        ]
        base_score = score = 0
        for i in range(1, len(tokens)):
            suffixes = (
                tuple(tokens[start:i]) for start in range(max(i - self.depth, 0), i + 1)
            )
            context = next(suffix for suffix in suffixes if suffix in self.retained)
            base_score += math.log10(self.next[()][tokens[i]])
            score += math.log10(self.next[context][tokens[i]])
        return (
            len(tokens) - 1,
            len(tokens) - 1 - tokens.count(UNSEEN),
            base_score,
            score,
        )


def test_scores_match_reference_model(spark):
    train_rows = [
        (i % 90 or None, generate_patterned_text(i)) for i in range(120)
    ] + 6 * EDGE_CASE_ROWS[:6]
    tree = fit_suffix_tree(documents(spark, train_rows))
    reference = ReferenceSuffixTree(t for _, t in train_rows)
    assert {("p", "a"), ("q", "a")} <= reference.retained and (
        "b",
        "p",
        "a",
        "x",
    ) not in reference.retained
    length_counts = Counter(map(len, reference.retained))
    assert tree.retained_contexts() == [
        length_counts[1],
        length_counts[2],
        length_counts[3],
    ]
    assert length_counts.total() < len(reference.next) / 2

    rows = (
        EDGE_CASE_ROWS
        + [(200 + i, generate_patterned_text(200 + i)) for i in range(20)]
        + [(300, "p a y q a x")]
    )
    scored = score_documents(documents(spark, rows), tree).collect()
    actual = sorted((str(row.doc_id), row[1:]) for row in scored)
    expected = sorted((str(doc_id), reference.figures(text)) for doc_id, text in rows)
    assert actual == [
        (doc_id, pytest.approx(metrics, rel=1e-9)) for doc_id, metrics in expected
    ]


def test_rare_phrase_is_learned_in_large_corpus(spark):
    filler_df = spark.range(600).selectExpr(
        "id AS doc_id", "repeat('a ', 10000) AS text"
    )
    phrase_df = documents(spark, 5 * [(1, "p q r")]).select("doc_id", "text")
    scored = score_documents(
        phrase_df, fit_suffix_tree(filler_df.union(phrase_df))
    ).first()
    assert scored.score == pytest.approx(
        math.log10(4.25 / 605) + 3 * math.log10(4.25 / 5)
    )


def test_scores_are_unaffected_by_ngram_joins_long_words_and_saturated_filter(
    spark, monkeypatch
):
    bucket_limits = {"_BUCKET_TOKENS": 500, "_BUCKET_GRAMS": 50, "_PART_BYTES": 2_000}
    for name, value in {"_HEAD_GRAMS": 10, "_FILTER_CELLS": 1, **bucket_limits}.items():
        monkeypatch.setattr(suffix_tree, name, value)
    rows = [(i, f"{generate_patterned_text(i)} {'w' * 100} né") for i in range(140)]
    tree = fit_suffix_tree(documents(spark, rows[:120]))
    reference = ReferenceSuffixTree(text for _, text in rows[:120])
    rows += [(140, "p a unseen q a y"), (141, None)]
    actual = [
        row[1:]
        for row in sorted(score_documents(documents(spark, rows), tree).collect())
    ]
    assert actual == [
        pytest.approx(reference.figures(text), rel=1e-9) for _, text in rows
    ]


def test_words_with_colliding_hashes_stay_distinct(spark):
    short_word, long_word = "a" * 9, "a" * 10
    rows = list(enumerate(6 * [f"p {short_word} x"] + 9 * [f"p {long_word} y"]))
    tree = fit_suffix_tree(documents(spark, rows), max_depth=1)
    reference = ReferenceSuffixTree((text for _, text in rows), depth=1)
    actual = [
        row[1:]
        for row in sorted(score_documents(documents(spark, rows), tree).collect())
    ]
    assert actual == [
        pytest.approx(reference.figures(text), rel=1e-9) for _, text in rows
    ]


def test_checkpoint_dir_retains_only_fitted_tree(spark, tmp_path):
    docs = documents(spark, [(i, generate_patterned_text(i)) for i in range(60)])
    with configured(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with configured(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            tree = fit_suffix_tree(docs, max_depth=1)
            assert len(score_documents(docs, tree).collect()) == 60
    assert count_parquet_rows(tmp_path) == tree.nodes.count() + tree.grams.count()


def test_fit_and_score_handle_empty_input(spark):
    tree = fit_suffix_tree(documents(spark, []))
    assert to_multiset(
        score_documents(documents(spark, [(1, "a b")]), tree)
    ) == to_multiset([(1, 3, 0, 0.0, 0.0)])
    assert score_documents(documents(spark, []), tree).isEmpty()


def test_language_model_beats_unigram_baseline_on_held_out_documents(spark):
    data_dir = get_data_dir("sf0.01")
    tokens = {
        i: tokenize(text)
        for i, text in read_table_rows(data_dir, "documents", "doc_id", "text")
    }
    held_out = {doc_id for doc_id in tokens if zlib.crc32(b"%d" % doc_id) % 7 == 2}
    counts = Counter(
        word for doc_id in tokens.keys() - held_out for word in tokens[doc_id]
    )
    total = counts.total()
    rows = queries.language_model_scores(spark, data_dir).collect()
    assert len(rows) == len(tokens)
    for row in rows:
        train_counts = [counts[word] for word in tokens[row.doc_id]]
        base_score = sum(
            math.log10((n + 1) / (total + len(counts) + 1)) for n in train_counts
        )
        assert row[1:5] == (
            row.doc_id in held_out,
            len(train_counts),
            sum(map(bool, train_counts)),
            total,
        )
        assert row.base_score == pytest.approx(base_score, rel=1e-9)
    gains = [row.score - row.base_score for row in rows if row.held_out]
    assert sum(gains) > 0 and sum(gain > 0 for gain in gains) > 0.8 * len(gains)
