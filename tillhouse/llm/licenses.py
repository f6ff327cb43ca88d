"""Finds license names and notices by diagonal voting, in SQL functions only.

The hash of every run of k words in a document is joined to the places of that run in the templates.
Each hit votes for its diagonal: its place in the document less its place in the template. A
verbatim copy puts all its votes on one diagonal, and inserted or deleted words shift the rest to a
neighbouring one. Diagonals are therefore merged as far as a template's similarity allows, and the
best chains of their hits are verified on the words themselves. Texts are never shuffled unless the
templates are too large to broadcast.
"""

from collections.abc import Callable, Sequence
from functools import partial
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count_if,
    desc,
    explode,
    expr,
    flatten,
    inline,
    lag,
    least,
    lit,
    posexplode,
    regexp_count,
    regexp_extract_all,
    row_number,
    size,
    sort_array,
    struct,
    translate,
    when,
    xxhash64,
)

from tillhouse.llm.corpus import DOCUMENT_KEY, select_keyed_texts, text_or_empty
from tillhouse.llm.shingles import ngram_words, word_ngrams
from tillhouse.operators.joins import broadcast_if_small, prepare_for_skew_join

# ASCII letters, digits, and everything beyond ASCII.
_WORD_PATTERN = r"[a-zA-Z0-9\x80-\x{10FFFF}]+"
_TEMPLATE_COLUMNS = (
    "template",
    "kind",
    "label",
    "template_words",
    "width",
    "min_similarity",
)
_JOIN_WORDS = partial(concat_ws, " ")

# Joins hits that follow each other on a diagonal into stretches, in the order of the document.
_SEGMENTS_SQL = """
    sort_array(zip_with(
        filter(hits, (hit, i) -> NOT (
            get(hits, i - 1).diagonal <=> hit.diagonal AND get(hits, i - 1).at <=> hit.at - 1
        )),
        filter(hits, (hit, i) -> NOT (
            get(hits, i + 1).diagonal <=> hit.diagonal AND get(hits, i + 1).at <=> hit.at + 1
        )),
        (head, tail) -> named_struct(
            'at', head.at,
            'matched', tail.at + width - head.at,
            'doc_end', tail.at + width,
            'template_end', tail.at + width - tail.diagonal
        )
    ))
"""

# For each stretch within reach of the opening one, the most words that a chain from the one to the
# other matches in both the document and the template: the length of a common subsequence. A stray
# hit ends a poor chain of its own, and spoils no other.
_CHAINS_SQL = """
    aggregate(
        filter(stretches, stretch ->
            stretch.doc_end > opening.doc_end AND stretch.template_end > opening.template_end
            AND template_words / greatest(template_words, stretch.at - opening.at) >= min_similarity
        ),
        array(opening),
        (chains, stretch) -> array_append(chains, named_struct(
            'at', opening.at,
            'matched', array_max(transform(chains, chain -> IF(
                stretch.doc_end > chain.doc_end AND stretch.template_end > chain.template_end,
                chain.matched + least(
                    stretch.matched,
                    stretch.doc_end - chain.doc_end,
                    stretch.template_end - chain.template_end
                ),
                NULL
            ))),
            'doc_end', stretch.doc_end,
            'template_end', stretch.template_end
        ))
    )
"""

_BEST_CHAIN_SQL = f"""
    array_max(transform({_CHAINS_SQL}, chain -> named_struct(
        'similarity', chain.matched / greatest(template_words, chain.doc_end - chain.at),
        'matched_words', chain.matched,
        'first_word', bigint(chain.at),
        'brevity', chain.at - chain.doc_end,
        'last_word', bigint(chain.doc_end - 1)
    )))
"""


def _with_words(rows: DataFrame) -> DataFrame:
    lowered = translate(text_or_empty(rows), ascii_uppercase, ascii_lowercase)
    return rows.withColumn("words", regexp_extract_all(lowered, lit(_WORD_PATTERN), 0))


def _explode_ngrams(width: int) -> Column:
    """One row for each of the ``words``: its place, and the run of words that it opens."""
    return posexplode(word_ngrams("words", width, size("words")))


def _combine_ngram(
    combine: Callable[..., Column], widths: Sequence[int], width: str
) -> Column:
    """Combine as many words of the ``run`` as the column ``width`` says."""
    return coalesce(
        *(when(col(width) == n, combine(*ngram_words("run", n))) for n in widths)
    )


def _build_template_ngrams(templates: DataFrame, gram_words: int) -> DataFrame:
    """Every k-gram of every template. A template shorter than k is one gram of its own width."""
    widths = range(1, gram_words + 1)
    given = templates.select(
        "kind",
        "label",
        "text",
        coalesce("min_similarity", lit(1.0)).alias("min_similarity"),
    )
    return (
        _with_words(given)
        .withColumns({"template": xxhash64("words"), "template_words": size("words")})
        .withColumn("width", least("template_words", lit(gram_words)))
        .select(
            *_TEMPLATE_COLUMNS, _explode_ngrams(gram_words).alias("template_at", "run")
        )
        .filter("template_at + width <= template_words")
        .withColumn("template_gram", _combine_ngram(_JOIN_WORDS, widths, "width"))
        .withColumn("hash", _combine_ngram(xxhash64, widths, "width"))
        .drop("run")
    )


def _collect_diagonal_hits(
    docs: DataFrame, templates: DataFrame, gram_words: int
) -> DataFrame:
    """The ``hits`` on each diagonal of a document and a template."""
    grams = _build_template_ngrams(templates, gram_words)
    widths = grams.agg(collect_set("width")).first()[0] or [gram_words]
    is_verbatim = _combine_ngram(_JOIN_WORDS, widths, "width") == col("template_gram")
    hit = struct("diagonal", "at", is_verbatim.alias("is_verbatim"))
    return (
        _with_words(select_keyed_texts(docs))
        .select(*DOCUMENT_KEY, _explode_ngrams(max(widths)).alias("at", "run"))
        .withColumn("gram_width", explode(lit(sorted(widths))))
        .withColumn("hash", _combine_ngram(xxhash64, widths, "gram_width"))
        .join(broadcast_if_small(grams), "hash")
        .withColumn("diagonal", expr("at - template_at"))
        .groupBy(*DOCUMENT_KEY, *_TEMPLATE_COLUMNS, "diagonal")
        .agg(collect_set(hit).alias("hits"))
    )


def _merge_diagonals(votes: DataFrame) -> DataFrame:
    """Pool neighbouring diagonals, and keep the pools with enough votes to be a match.

    Diagonals are apart if inserting their distance into a whole copy would leave it too dissimilar.
    A template that must match exactly allows no drift, so its repeats stay apart.
    """
    along = Window.partitionBy(*DOCUMENT_KEY, *_TEMPLATE_COLUMNS).orderBy("diagonal")
    drift = col("diagonal") - lag("diagonal").over(along)
    is_apart = col("template_words") / (col("template_words") + drift) < col(
        "min_similarity"
    )
    return (
        votes.repartition(*DOCUMENT_KEY)
        .withColumn("is_apart", is_apart)
        .withColumn("pool", count_if("is_apart").over(along))
        .groupBy(*DOCUMENT_KEY, *_TEMPLATE_COLUMNS, "pool")
        .agg(sort_array(flatten(collect_list("hits"))).alias("hits"))
        .filter("size(hits) * width / template_words >= min_similarity")
    )


def _verify_candidates(pools: DataFrame) -> DataFrame:
    """The best span that each stretch of verbatim hits opens, if it is similar enough."""
    return (
        pools.withColumn("hits", F.filter("hits", lambda hit: hit["is_verbatim"]))
        .withColumn("stretches", expr(_SEGMENTS_SQL))
        .withColumn("opening", explode("stretches"))
        .select(*DOCUMENT_KEY, *_TEMPLATE_COLUMNS, inline(array(expr(_BEST_CHAIN_SQL))))
        .filter("similarity >= min_similarity")
    )


def _resolve_overlapping_spans(spans: DataFrame) -> DataFrame:
    """Related notices differ by a word or two. Of inexact spans that overlap, keep the best."""
    same_sort = Window.partitionBy(*DOCUMENT_KEY, "is_exact")
    in_order = same_sort.orderBy("first_word", "last_word", "template", "label")
    reached = F.max("last_word").over(
        in_order.rowsBetween(Window.unboundedPreceding, -1)
    )
    best_first = Window.partitionBy(*DOCUMENT_KEY, "is_exact", "passage").orderBy(
        desc(col("matched_words") * col("similarity")),
        "label",
        "first_word",
        "template",
    )
    return (
        spans.withColumn("is_exact", col("min_similarity") >= 1)
        .withColumn("is_apart", col("first_word") > reached)
        .withColumn("passage", count_if("is_apart").over(in_order))
        .withColumn("is_best", row_number().over(best_first) == 1)
        .filter("is_exact OR is_best")
    )


def scan_licenses(
    docs: DataFrame, templates: DataFrame, gram_words: int = 3
) -> DataFrame:
    """Each row's ``doc_id``, ``n_words``, ``spans``, sorted ``labels`` and best ``score``.

    ``templates`` has ``kind``, ``label``, ``text`` and ``min_similarity``, where null means 1. A
    span has ``first_word`` and ``last_word``, counted from 0, its template's ``kind`` and
    ``label``, and a ``similarity``: the words matched in order, over the length of the longer of
    span and template. An edit may be as long as ``min_similarity`` allows. Case in A-Z,
    ASCII punctuation and spacing are ignored. Equally good readings go to the first label.

    A text without a span, as is any null or empty one, has empty lists and scores 0. Templates
    without words match nothing. Rows with null or repeated ids each get their own result.
    """
    votes = _collect_diagonal_hits(docs, templates, gram_words)
    spans = _resolve_overlapping_spans(_verify_candidates(_merge_diagonals(votes)))
    span = struct("first_word", "last_word", "kind", "label", "similarity")
    document = struct(*DOCUMENT_KEY).alias("document")
    found = spans.groupBy(*DOCUMENT_KEY).agg(
        sort_array(collect_list(span)).alias("spans")
    )
    n_words = regexp_count("text", lit(_WORD_PATTERN)).cast("bigint")
    return (
        select_keyed_texts(docs)
        .select(document, n_words.alias("n_words"))
        .join(
            prepare_for_skew_join(found.select(document, "spans")), "document", "left"
        )
        .select("document.doc_id", "n_words", coalesce("spans", array()).alias("spans"))
        .withColumn("labels", sort_array(array_distinct("spans.label")))
        .withColumn("score", coalesce(array_max("spans.similarity"), lit(0.0)))
    )
