"""Finds benchmark items inside documents by MinHash containment search, in SQL functions only.

An item is contained in a document if the document has a given share of the item's shingles. The
two differ so much in size that their Jaccard similarity is near zero, so signatures are one-sided:
an item's signature is its k smallest shingle hashes, and the share of those that a document has
estimates the containment. See Zhu et al., "LSH Ensemble" (2016), and Koslicki and Zabeti,
"Improving MinHash via the containment index" (2019).

Items are partitioned by size, in powers of two. A partition's upper bound sets a k that is larger
than the number of shingles that any of its items may lack, so no contained item can be missed. A
document probes only with hashes small enough for a partition whose items it is large enough to
hold. Candidates are then verified on the shingles' own words.

An item with fewer words than a shingle is one shingle of its own width. Each such width is a
partition too, which documents probe with their runs of that many words.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_sort,
    ceil,
    col,
    collect_set,
    concat_ws,
    count,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    log2,
    lower,
    monotonically_increasing_id,
    regexp_extract_all,
    struct,
    transform,
    when,
    xxhash64,
)

from tillhouse.llm.corpus import (
    DOCUMENT_KEY,
    select_keyed_texts,
    semi_join_documents,
    text_or_empty,
    anti_join_documents,
)
from tillhouse.llm.shingles import ngram_words, word_ngrams
from tillhouse.operators.joins import broadcast_if_small, prepare_lookup
from tillhouse.sources.scratch import materialize

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
# A candidate shares at least this many minima, so that one stock phrase does not make one.
_MIN_SIGNATURE_MATCHES = 2


def _with_words(rows: DataFrame) -> DataFrame:
    return rows.withColumn(
        "words", regexp_extract_all(lower("text"), lit(_WORD_PATTERN), 0)
    )


def _shingle_count(width: int) -> Column:
    return greatest(F.size("words") - width + 1, lit(1))


def _shingles(width: int) -> Column:
    """Each run of ``width`` of the ``words``, or one of all of them if there are fewer."""
    return word_ngrams("words", width, _shingle_count(width))


def _explode_ngrams(
    rows: DataFrame, name: str, by_width: Mapping[int, Column]
) -> DataFrame:
    """A row for each whole ``run`` of each width, with that width's value unless it is null."""
    runs = word_ngrams("words", max(by_width), _shingle_count(min(by_width)))
    values = [
        when(ngram_words("run", n)[-1].isNotNull(), value)
        for n, value in by_width.items()
    ]
    return (
        rows.withColumn("run", explode(runs))
        .withColumn(name, explode(array(*values)) if len(values) > 1 else values[0])
        .filter(col(name).isNotNull())
        .drop("words", "run")
    )


def _ngram_text(width: int) -> Column:
    return concat_ws(" ", *ngram_words("run", width))


def _min_required_shingles(size: Column, threshold: float) -> Column:
    """The fewest shingles that are ``threshold`` of ``size``, free of binary rounding."""
    return ceil(size.cast("bigint") * lit(threshold).cast("decimal(10, 9)")).cast("int")


def _build_item_signatures(
    benchmark: DataFrame, width: int, threshold: float
) -> DataFrame:
    """One row per distinct sequence of words, with its size, partition and signature."""
    ids = collect_set(struct("item_id")).alias("ids")
    items = _with_words(
        benchmark.select("item_id", text_or_empty(benchmark).alias("text"))
    )
    size = col("item_shingles")
    bound = col("size_bound")
    length = least(
        size, bound - _min_required_shingles(bound, threshold) + _MIN_SIGNATURE_MATCHES
    )
    hashes = array_distinct(
        transform(_shingles(width), lambda shingle: xxhash64(shingle))
    )
    return (
        items.filter(F.size("words") > 0)
        .groupBy("words")
        .agg(ids)
        .withColumn("width", least(F.size("words"), lit(width)))
        .withColumn("hashes", array_sort(hashes))
        .withColumn("item_shingles", F.size("hashes"))
        .withColumn("size_bound", F.pow(2, ceil(log2(size))).cast("int"))
        .withColumn("needed", _min_required_shingles(size, threshold))
        .withColumn("signature", F.slice("hashes", 1, length))
        .withColumn("needed_minima", expr("size(signature) - (item_shingles - needed)"))
        .withColumn("item", monotonically_increasing_id())
        .drop("hashes")
    )


def _max_probe_hash(items: DataFrame, doc_size: Column) -> Column:
    """The largest minimum in any size partition that a document can hold an item of."""
    partitions = items.groupBy("size_bound").agg(
        F.min("needed"), F.max(array_max("signature"))
    )
    limits = [
        when(doc_size >= needed, largest) for _, needed, largest in partitions.collect()
    ]
    no_limit = lit(None).cast("bigint")
    return greatest(no_limit, *limits) if limits else no_limit


def _probe_hash(items: DataFrame, width: int) -> Column:
    """The hash of ``width`` words of a ``run``, if it could be a minimum of an item that wide."""
    hashed = xxhash64(*ngram_words("run", width))
    limit = _max_probe_hash(items.filter(col("width") == width), col("doc_size"))
    return when(hashed <= limit, hashed)


def _find_candidate_pairs(
    docs: DataFrame, items: DataFrame, widths: Sequence[int]
) -> DataFrame:
    minima = items.select(
        "item", "needed", "needed_minima", explode("signature").alias("hash")
    )
    sized = _with_words(select_keyed_texts(docs)).withColumn(
        "doc_size", _shingle_count(max(widths))
    )
    return (
        _explode_ngrams(
            sized, "hash", {width: _probe_hash(items, width) for width in widths}
        )
        .join(broadcast_if_small(minima), "hash")
        .filter("doc_size >= needed")
        .groupBy(*DOCUMENT_KEY, "item", "needed_minima")
        .agg(F.size(collect_set("hash")).alias("shared_minima"))
        .filter("shared_minima >= needed_minima")
        .select(*DOCUMENT_KEY, "item")
    )


def _find_contained_items(
    docs: DataFrame, benchmark: DataFrame, width: int, threshold: float
) -> DataFrame:
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    items = materialize(
        _build_item_signatures(benchmark, width, threshold), "benchmark-sketches"
    )
    widths = sorted(items.agg(collect_set("width")).first()[0]) or [width]
    candidates = materialize(
        _find_candidate_pairs(docs, items, widths), "containment-candidates"
    )

    document = struct(*DOCUMENT_KEY).alias("document")
    item_runs = items.select("item", explode(_shingles(width)).alias("run"))
    item_shingles = item_runs.select("item", _ngram_text(width).alias("shingle"))
    item_shingles = prepare_lookup(item_shingles.distinct())
    suspects = _with_words(
        select_keyed_texts(semi_join_documents(docs, candidates))
    ).select(document, "words")
    held = _explode_ngrams(suspects, "shingle", {n: _ngram_text(n) for n in widths})
    held = held.join(item_shingles, "shingle", "left_semi")
    named = items.select("item", "item_shingles", "needed", inline("ids"))
    return (
        candidates.select(document, "item")
        .join(item_shingles, "item")
        .join(held.distinct(), ["document", "shingle"], "left_semi")
        .groupBy("document", "item")
        .agg(count("*").alias("shared_shingles"))
        .join(broadcast_if_small(named), "item")
        .filter("shared_shingles >= needed")
        .select(
            "document.*",
            "item_id",
            "shared_shingles",
            col("item_shingles").cast("bigint"),
        )
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
) -> DataFrame:
    """Every document and benchmark item such that the document has ``threshold`` of its shingles.

    ``benchmark`` has ``item_id`` and ``text``. Gives ``doc_id``, ``item_id``, the distinct
    ``shared_shingles`` and ``item_shingles``, and their ratio, ``containment``. Words are runs of
    letters and digits in lower case, so punctuation and spacing hide nothing.

    An item with fewer words than a shingle is one shingle, and matches every document that has
    those words in a row. Items without words match nothing. Null ids are reported as they are, and
    rows that repeat both id and text are reported once.
    """
    found = _find_contained_items(docs, benchmark, shingle_words, threshold).drop(
        "text_hash"
    )
    return found.withColumn("containment", expr("shared_shingles / item_shingles"))


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
) -> DataFrame:
    """The rows in which ``find_contamination`` finds no item, with all their columns."""
    found = _find_contained_items(docs, benchmark, shingle_words, threshold)
    return anti_join_documents(
        docs, materialize(found.select(*DOCUMENT_KEY), "contaminated")
    )
