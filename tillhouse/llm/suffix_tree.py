"""A variable-order, word-level language model based on a probabilistic suffix tree.

A context is added to the tree if it meets a minimum count, and is pruned unless its next-token
distribution diverges from that of its suffix. Each token is scored using its longest retained
context. See Ron, Singer and Tishby, "The power of amnesia" (1996).

The root is the unigram distribution with add-one smoothing. Every other node stores discounted
probabilities for its frequent next symbols and backs off to its suffix for the remaining mass. A
node therefore only adjusts its suffix, and a document's score is its root score plus a gain for
each n-gram it contains.

The tree is a table that grows with the corpus, so the most frequent n-grams are broadcast and the
rest are joined. A bounded-size Bloom filter drops most n-grams that are not in the tree before the
shuffle; a saturated filter has more false positives, which costs time but does not affect results.
Document n-grams are shuffled as one compressed block per batch and hash bucket, which is far
smaller than one row per n-gram. Blocks are streamed against their bucket's tree entries, so a task
holds only a few in memory at a time.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, expr, log10, octet_length
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.llm.batches import set_default_arrow_batch_size, rebatch_by_text_bytes
from tillhouse.llm.corpus import select_texts
from tillhouse.sources.scratch import Materializer, materialize, working_tables

# End-of-document token, also the first word's context. Cannot collide with a lowercased word.
END = "END"

_BATCH_BYTES = 2 * 2**20
_BUCKET_GRAMS = 200_000
_BUCKET_TOKENS = 500_000
_PART_BYTES = 4 * 2**20
_FILTER_CELLS = 2**21
_HEAD_GRAMS = 2**18
_HEAD_GRAM_BYTES = 64
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Block kinds, in the order each bucket must process them: tree entries, n-gram lookups for a batch
# of documents, and precomputed partial sums.
_ENTRIES, _ASKED, _SUMS = range(3)
_BLOCK_SCHEMA = (
    "bucket bigint, kind int, batch bigint, size bigint, lines binary, width bigint,"
    " numbers binary, doc_ids array<bigint>, lengths array<bigint>"
)


@dataclass(frozen=True)
class SuffixTree:
    """A fitted suffix tree model. N-grams are space-joined words, and logarithms are base 10.

    ``nodes`` holds each retained ``context`` and its ``depth``. ``grams`` holds every unigram and
    each longer ``gram`` that affects scoring, with its ``count`` and its ``gain`` over the root.
    """

    nodes: DataFrame
    grams: DataFrame
    max_depth: int
    train_tokens: int
    distinct_tokens: int

    def retained_contexts(self) -> list[int]:
        """Count, per depth, the contexts that passed the divergence test and their suffixes."""
        counts = dict(self.nodes.groupBy("depth").count().collect())
        return [counts.get(depth, 0) for depth in range(1, self.max_depth + 1)]


def _is_unigram() -> Column:
    return ~col("gram").contains(" ")


def _tokenize_batch(batch: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the ``END``-padded tokens, their document indices and a mask of tokens to predict."""
    lowered = pc.ascii_lower(batch.cast(pa.string()))
    token_lists = pc.ascii_split_whitespace(
        pc.binary_join_element_wise(END, lowered, END, " ")
    )
    doc_idx = pc.list_parent_indices(token_lists).to_numpy()
    return token_lists.flatten(), doc_idx, np.diff(doc_idx, prepend=-1) == 0


def _hash_words(words: pa.Array) -> np.ndarray:
    """Hash each word. Words of up to 16 bytes are read as two integers, which is much faster."""
    if not len(words):
        return np.empty(0, np.uint64)
    _, offsets, data = words.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(words) + 1, 4 * words.offset)
    uint64_view = np.ndarray(
        data.size + 1, "<u8", data.to_pybytes() + bytes(8), strides=1
    )
    lengths = np.diff(offsets)
    hashes = uint64_view[offsets[:-1]] << (64 - 8 * np.minimum(lengths, 8)).astype(
        np.uint8
    )
    over_8_idx = np.flatnonzero(lengths > 8)
    over_16_idx = np.flatnonzero(lengths > 16)
    hashes[over_8_idx] += pd.util.hash_array(uint64_view[offsets[over_8_idx + 1] - 8])
    long_words = (
        words.take(over_16_idx).cast(pa.binary()).to_numpy(zero_copy_only=False)
    )
    hashes[over_16_idx] = pd.util.hash_array(long_words, categorize=False)
    return pd.util.hash_array(hashes)


def _hash_ngrams(tokens: pa.Array, max_order: int) -> list[np.ndarray]:
    """Hash the n-gram ending at each token, for each order from 1 to ``max_order``."""
    hashes = [_hash_words(tokens)]
    while len(hashes) < max_order:
        hashes.append(np.roll(hashes[-1], 1) * _HASH_MULTIPLIER + hashes[0])
    return hashes


def _ngram_end_positions(
    doc_idx: np.ndarray, order: int, mask: np.ndarray
) -> np.ndarray:
    """Return positions in ``mask`` that end an n-gram within one document (``order`` >= 2)."""
    depth = order - 1
    return depth + np.flatnonzero((doc_idx[depth:] == doc_idx[:-depth]) & mask[depth:])


def _build_ngram_strings(tokens: pa.Array, ends: np.ndarray, order: int) -> pa.Array:
    words = (tokens.take(ends - offset) for offset in reversed(range(order)))
    return pc.binary_join_element_wise(*words, " ")


def _hash_ngram_strings(ngrams: pa.Array) -> np.ndarray:
    """Hash n-gram strings of mixed orders, consistently with ``_hash_ngrams``."""
    words = pc.split_pattern(ngrams, " ")
    orders = pc.list_value_length(words).to_numpy()
    hashes = np.stack(_hash_ngrams(words.flatten(), orders.max(initial=1)))
    return hashes[orders - 1, np.cumsum(orders) - 1]


def _hash_to_bucket(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    return (hashes >> 24).view(np.int64) % num_buckets


def _argsort_by_bucket(
    hashes: np.ndarray, num_buckets: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices sorted by bucket, the non-empty buckets and their start offsets."""
    bucket = _hash_to_bucket(hashes, num_buckets).astype(
        np.min_scalar_type(num_buckets)
    )
    sort_idx = np.argsort(bucket, kind="stable")
    return sort_idx, *np.unique(bucket[sort_idx], return_index=True)


def _group_by_bucket(
    hashes: np.ndarray, num_buckets: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Return each non-empty bucket with the indices of its hashes in ascending order."""
    sort_idx, bucket_ids, starts = _argsort_by_bucket(hashes, num_buckets)
    return zip(bucket_ids.tolist(), np.split(sort_idx, starts[1:]))


def _compress_ngrams(ngrams: pa.Array) -> dict:
    lines = pc.binary_join(pa.ListArray.from_arrays([0, len(ngrams)], ngrams), "\n")[
        0
    ].as_buffer()
    return {"size": lines.size, "lines": pa.compress(lines, "zstd", asbytes=True)}


def _decompress_ngrams(blocks: list[dict]) -> pa.ListArray:
    lines = [
        pa.decompress(block["lines"], block["size"], "zstd", asbytes=True)
        for block in blocks
    ]
    return pc.split_pattern(pa.array(lines, pa.binary()).view(pa.string()), "\n")


def _compress_numbers(numbers: np.ndarray) -> dict:
    compressed = pa.compress(numbers.tobytes(), "zstd", asbytes=True)
    return {"width": numbers.nbytes, "numbers": compressed}


def _decompress_numbers(block: dict, dtype: type) -> np.ndarray:
    return np.frombuffer(pa.decompress(block["numbers"], block["width"], "zstd"), dtype)


def _batch_by_size(
    items: Iterable, size_fn: Callable, target_size: int
) -> Iterator[list]:
    """Yield chunks of consecutive items. Only a chunk's last item can exceed ``target_size``."""
    chunk, size = [], 0
    for item in items:
        chunk.append(item)
        size += size_fn(item)
        if size >= target_size:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def _release_arrow_memory() -> None:
    """Release unused Arrow memory, which a reused Python worker would hold between tasks."""
    pa.default_memory_pool().release_unused()


def _clean_up_shuffle_files(df: DataFrame) -> None:
    """Trigger a driver GC, since Spark keeps the shuffle files of finished jobs until one runs."""
    df.sparkSession.sparkContext._jvm.System.gc()


def _bloom_positions(
    hashes: np.ndarray, num_cells: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the Bloom filter cell index and bit mask for each hash."""
    bit_idx = (hashes >> 32).view(np.int64) * num_cells >> 26
    return bit_idx >> 6, 1 << (bit_idx & 63)


def _bloom_might_contain(bloom: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    cell, bit = _bloom_positions(hashes, len(bloom))
    return (bloom[cell] & bit) != 0


def _build_bloom_filter(ngrams_df: DataFrame) -> np.ndarray:
    num_cells = min(ngrams_df.count() + 1, _FILTER_CELLS)

    def compute_positions(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cell, bit = _bloom_positions(_hash_ngram_strings(batch["gram"]), num_cells)
            yield pa.record_batch({"cell": cell, "bit": bit})

    bits_df = ngrams_df.select("gram").mapInArrow(
        compute_positions, "cell bigint, bit bigint"
    )
    nonzero_cells = bits_df.groupBy("cell").agg(bit_or("bit").alias("bits")).toArrow()
    bloom = np.zeros(num_cells, np.int64)
    bloom[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
    return bloom


def _count_words(train_df: DataFrame) -> DataFrame:
    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_bytes(batches, _BATCH_BYTES):
            tokens, _, is_predicted = _tokenize_batch(batch["text"])
            counts = pc.value_counts(tokens.filter(is_predicted))
            yield pa.record_batch(counts.flatten(), names=["gram", "count"])

    counts_df = train_df.mapInArrow(count_partition, "gram string, count bigint")
    return counts_df.groupBy("gram").agg(F.sum("count").alias("count"))


def _count_distinct_ngrams(
    ngrams: pa.Array, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return an index and count per distinct n-gram, grouping by hash unless hashes collide."""

    def get_unique_indices(codes: np.ndarray) -> np.ndarray:
        indices = np.empty(codes.max() + 1, np.int64)
        indices[codes] = np.arange(len(codes))
        return indices

    codes = pd.factorize(hashes)[0]
    if not ngrams.take(get_unique_indices(codes)[codes]).equals(ngrams):
        codes = ngrams.dictionary_encode().indices.to_numpy()
    return get_unique_indices(codes), np.bincount(codes).astype(np.int32)


def _build_count_blocks(
    ngrams: pa.Array, hashes: np.ndarray, num_buckets: int
) -> pa.RecordBatch:
    """Build one block per bucket containing its distinct n-grams and their counts."""
    unique_idx, counts = _count_distinct_ngrams(ngrams, hashes)
    sort_idx, bucket_ids, starts = _argsort_by_bucket(hashes[unique_idx], num_buckets)
    offsets = np.append(starts, len(unique_idx))
    lines = pc.binary_join(
        pa.ListArray.from_arrays(offsets, ngrams.take(unique_idx[sort_idx])), "\n"
    )
    return pa.record_batch(
        {
            "bucket": bucket_ids.astype(np.int64),
            "size": pc.binary_length(lines).cast(pa.int64()),
            "lines": [
                pa.compress(payload.as_buffer(), "zstd", asbytes=True)
                for payload in lines
            ],
            "counts": pa.ListArray.from_arrays(offsets, counts[sort_idx]),
        }
    )


def _count_frequent_ngrams(
    train_df: DataFrame,
    lower_order_df: DataFrame,
    order: int,
    min_count: int,
    num_buckets: int,
    store: Materializer,
) -> DataFrame:
    """Count frequent n-grams across the corpus.

    Only candidates whose prefix and suffix may both be in ``lower_order_df`` are counted.
    """
    bloom_broadcast = train_df.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(lower_order_df)
    )

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_bytes(batches, _BATCH_BYTES):
            tokens, doc_idx, _ = _tokenize_batch(batch["text"])
            hashes = _hash_ngrams(tokens, order)
            is_frequent = _bloom_might_contain(bloom_broadcast.value, hashes[-2])
            ends = _ngram_end_positions(
                doc_idx, order, is_frequent & np.roll(is_frequent, 1)
            )
            if len(ends):
                yield _build_count_blocks(
                    _build_ngram_strings(tokens, ends, order),
                    hashes[-1][ends],
                    num_buckets,
                )
        _release_arrow_memory()

    def merge_counts(blocks: pa.Table) -> pa.Table:
        ngram_lists = _decompress_ngrams(blocks.select(["lines", "size"]).to_pylist())
        ngrams = ngram_lists.flatten().dictionary_encode()
        totals = np.bincount(
            ngrams.indices.to_numpy(), pc.list_flatten(blocks["counts"]).to_numpy()
        )
        counts = pa.table({"gram": ngrams.dictionary, "count": totals.astype(np.int64)})
        return counts.filter(totals >= min_count)

    block_schema = "bucket bigint, size bigint, lines binary, counts array<int>"
    by_bucket = train_df.mapInArrow(count_partition, block_schema).groupBy("bucket")
    frequent_df = store(
        by_bucket.applyInArrow(merge_counts, "gram string, count bigint"), "n-grams"
    )
    bloom_broadcast.destroy()
    return frequent_df


def _compute_next_symbol_probs(
    frequent_df: DataFrame, root_mass: int, discount: float, store: Materializer
) -> DataFrame:
    """Compute next-symbol probabilities given the context (``own``) and suffix (``inherited``)."""
    depth = "size(split(gram, ' ')) - 1"
    context = expr(f"substring_index(gram, ' ', {depth})")
    suffix = expr(f"substring_index(gram, ' ', -({depth}))")
    discounted_prob = (col("count") - discount) / col("seen")

    contexts_df = frequent_df.selectExpr("gram AS context", "count AS seen")
    ngrams_df = (
        frequent_df.where(~_is_unigram())
        .withColumn("context", context)
        .join(contexts_df, "context")
    )
    ngrams_df = store(ngrams_df.drop("context"), "n-grams-in-context")
    root_probs_df = frequent_df.where(_is_unigram()).select(
        "gram", (col("count") + 1) / root_mass
    )
    suffixes_df = root_probs_df.union(ngrams_df.select("gram", discounted_prob)).toDF(
        "suffix", "inherited"
    )
    ngrams_df = ngrams_df.withColumn("suffix", suffix).join(suffixes_df, "suffix")
    ngrams_df = store(ngrams_df.drop("suffix"), "next-symbols")
    return ngrams_df.withColumns(
        {"context": context, "depth": expr(depth), "own": discounted_prob}
    )


def _prune_contexts(
    probs_df: DataFrame, min_divergence: float, store: Materializer
) -> DataFrame:
    """Keep contexts that diverge from their suffixes, plus those suffixes, with ``log_backoff``."""
    contexts_df = probs_df.groupBy("context", "depth", "seen").agg(
        expr("count(*) AS symbols"),
        expr("1 - sum(own) AS unlisted"),
        expr("(1 - sum(own)) / (1 - sum(inherited)) AS backoff"),
        expr("sum(own * ln(own / inherited)) AS listed_part"),
    )
    contexts_df = store(contexts_df, "contexts")
    divergence = expr("listed_part + unlisted * ln(backoff)")
    # Akaike information criterion: the log-likelihood gain must also exceed the parameter count.
    is_significant = col("seen") * divergence > col("symbols")
    retained_df = (
        contexts_df.where(is_significant & (divergence >= min_divergence))
        .selectExpr("context", "explode(sequence(1, depth)) AS length")
        .selectExpr("substring_index(context, ' ', -length) AS context")
        .distinct()
    )
    nodes_df = contexts_df.join(retained_df, "context", "left_semi")
    return nodes_df.select(
        "context", "depth", "seen", log10("backoff").alias("log_backoff")
    )


def _compute_ngram_gains(
    word_counts_df: DataFrame, probs_df: DataFrame, nodes_df: DataFrame
) -> DataFrame:
    """Compute each n-gram's contribution to the score relative to the root.

    A retained context contributes its log backoff weight. Each of its frequent next symbols cancels
    that weight and contributes its own log probability ratio instead.
    """
    next_symbols_df = probs_df.join(
        nodes_df.select("context", "log_backoff"), "context"
    )
    return (
        word_counts_df.selectExpr("gram", "count", "0D AS gain")
        .union(nodes_df.select("context", "seen", "log_backoff"))
        .union(
            next_symbols_df.selectExpr(
                "gram", "count", "log10(own / inherited) - log_backoff"
            )
        )
        .groupBy("gram", "count")
        .agg(F.sum("gain").alias("gain"))
    )


def fit_suffix_tree(
    docs: DataFrame,
    max_depth: int = 3,
    min_count: int = 5,
    min_divergence: float = 0.01,
    discount: float = 0.75,
) -> SuffixTree:
    """Fit a suffix tree on every token of every row, including duplicate rows.

    Text is ASCII-lowercased, split on ASCII whitespace and terminated with one ``END``. A context
    of up to ``max_depth`` words, with or without a next symbol, is frequent if it occurs at least
    ``min_count`` times, regardless of corpus size. Retaining it requires a Kullback-Leibler
    divergence of at least ``min_divergence`` nats. For empty input, every token has probability 1.
    """
    if not 0 < discount < 1:
        raise ValueError("discount must lie between 0 and 1")
    set_default_arrow_batch_size(docs.sparkSession)
    train_df = select_texts(docs).select("text")
    with working_tables(docs.sparkSession) as materialize_temp:

        def store(df: DataFrame, label: str) -> DataFrame:
            stored_df = materialize_temp(df, label)
            _clean_up_shuffle_files(docs)
            return stored_df

        word_counts_df = store(_count_words(train_df), "word-counts")
        num_tokens, vocab_size = word_counts_df.selectExpr(
            "coalesce(sum(count), 0)", "count(*)"
        ).first()

        num_buckets = num_tokens // _BUCKET_TOKENS + 1
        frequent_df = highest_order_df = word_counts_df.where(col("count") >= min_count)
        for order in range(2, max_depth + 2):
            highest_order_df = _count_frequent_ngrams(
                train_df, highest_order_df, order, min_count, num_buckets, store
            )
            frequent_df = frequent_df.union(highest_order_df)

        probs_df = _compute_next_symbol_probs(
            frequent_df, num_tokens + vocab_size + 1, discount, store
        )
        nodes_df = materialize(
            _prune_contexts(probs_df, min_divergence, store), "tree-nodes"
        )
        _clean_up_shuffle_files(docs)
        gains_df = materialize(
            _compute_ngram_gains(word_counts_df, probs_df, nodes_df), "tree-gains"
        )
    _clean_up_shuffle_files(docs)
    return SuffixTree(nodes_df, gains_df, max_depth, num_tokens, vocab_size)


def _collect_top_ngrams(ngrams_df: DataFrame) -> pa.Table:
    """Collect the most frequent short n-grams, up to a limit that is safe to broadcast."""
    short_df = ngrams_df.where(octet_length("gram") <= _HEAD_GRAM_BYTES)
    remaining = _HEAD_GRAMS
    for count, num_ngrams in sorted(
        short_df.groupBy("count").agg(F.count("*")).collect(), reverse=True
    ):
        remaining -= num_ngrams
        if remaining < 0:
            return short_df.where(col("count") > count).toArrow()
    return short_df.toArrow()


def _find_top_ngram_indices(
    top_ngrams: pa.Array, top_hashes: pd.Index, ngrams: pa.Array, hashes: np.ndarray
) -> np.ndarray:
    """Return each n-gram's index in ``top_ngrams``, or -1. Hash matches are verified by value."""
    indices = top_hashes.get_indexer(hashes)
    is_match = pc.equal(
        top_ngrams.take(pa.array(indices, mask=indices < 0)), ngrams
    ).fill_null(False)
    return np.where(is_match.to_numpy(zero_copy_only=False), indices, -1)


def _build_entry_blocks(
    tree: SuffixTree, num_buckets: int, block_schema: StructType
) -> DataFrame:
    """Pack the tree's n-grams, counts and gains into blocks by bucket."""
    arrow_schema = to_arrow_schema(block_schema)

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _batch_by_size(batches, lambda batch: batch.nbytes, _PART_BYTES):
            entries = pa.Table.from_batches(chunk)
            ngrams = entries["gram"].combine_chunks()
            stats = np.stack([entries["count"].to_numpy(), entries["gain"].to_numpy()])
            blocks = [
                {"bucket": bucket, "kind": _ENTRIES}
                | _compress_ngrams(ngrams.take(indices))
                | _compress_numbers(stats[:, indices])
                for bucket, indices in _group_by_bucket(
                    _hash_ngram_strings(ngrams), num_buckets
                )
            ]
            yield pa.RecordBatch.from_pylist(blocks, arrow_schema)
        _release_arrow_memory()

    return tree.grams.mapInArrow(pack_partition, block_schema)


def _build_lookup_blocks(
    ngrams: pa.Array, hashes: np.ndarray, doc_idx: np.ndarray, num_buckets: int
) -> Iterator[dict]:
    """Yield one lookup block per bucket with its n-grams and delta-encoded document indices."""
    for bucket, indices in _group_by_bucket(hashes, num_buckets):
        deltas = _compress_numbers(
            np.diff(doc_idx[indices], prepend=0).astype(np.int32)
        )
        yield {
            "bucket": bucket,
            "kind": _ASKED,
            **_compress_ngrams(ngrams.take(indices)),
            **deltas,
        }


def _build_sums_block(doc_idx: np.ndarray, sums: Iterable[np.ndarray]) -> dict:
    """Build a block of per-document partial sums: tokens, known tokens, root score and gain."""
    numbers = np.stack([np.diff(doc_idx, prepend=0), *sums], dtype=np.float64)
    return {"kind": _SUMS, **_compress_numbers(numbers)}


def _extract_candidate_ngrams(
    batch: pa.Array, bloom: np.ndarray, max_order: int
) -> tuple[pa.Array, np.ndarray, np.ndarray, slice]:
    """Extract all unigrams, plus the longer n-grams that pass the Bloom filter.

    Returns the n-grams, their hashes, their document indices and a slice selecting the unigrams.
    """
    tokens, doc_idx, is_predicted = _tokenize_batch(batch)
    hashes, ends = _hash_ngrams(tokens, max_order), [np.flatnonzero(is_predicted)]
    ngrams = [tokens.filter(is_predicted)]
    for order in range(2, max_order + 1):
        ends.append(
            _ngram_end_positions(
                doc_idx, order, _bloom_might_contain(bloom, hashes[order - 1])
            )
        )
        ngrams.append(_build_ngram_strings(tokens, ends[-1], order))
    hashes = np.concatenate(
        [order_hashes[indices] for order_hashes, indices in zip(hashes, ends)]
    )
    return (
        pa.concat_arrays(ngrams),
        hashes,
        doc_idx[np.concatenate(ends)],
        slice(len(ends[0])),
    )


def _score_top_ngrams(
    docs: DataFrame,
    tree: SuffixTree,
    root_mass: int,
    num_buckets: int,
    block_schema: StructType,
) -> DataFrame:
    """Emit, per batch, a sums block for the broadcast n-grams and lookup blocks for the rest."""
    top_entries = _collect_top_ngrams(tree.grams)
    unique_hashes, unique_idx = np.unique(
        _hash_ngram_strings(top_entries["gram"].combine_chunks()), return_index=True
    )
    lookups = (
        top_entries.take(unique_idx),
        pd.Index(unique_hashes),
        _build_bloom_filter(tree.grams.where(~_is_unigram())),
    )
    lookups_broadcast = docs.sparkSession.sparkContext.broadcast(lookups)
    max_order = tree.max_depth + 1
    arrow_schema = to_arrow_schema(block_schema)

    def score_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top_table, top_hashes, bloom = lookups_broadcast.value
        top_ngrams = top_table["gram"].combine_chunks()
        root_log_probs = np.append(
            np.log10((top_table["count"].to_numpy() + 1) / root_mass), 0.0
        )
        gain = np.append(top_table["gain"].to_numpy(), 0.0)

        def build_blocks(batch: pa.RecordBatch) -> Iterator[dict]:
            ngrams, hashes, doc_idx, unigram_slice = _extract_candidate_ngrams(
                batch["text"], bloom, max_order
            )
            top_idx = _find_top_ngram_indices(top_ngrams, top_hashes, ngrams, hashes)
            is_rare = top_idx < 0
            match_counts = np.bincount(doc_idx[unigram_slice], ~is_rare[unigram_slice])
            root_scores = np.bincount(
                doc_idx[unigram_slice], root_log_probs[top_idx[unigram_slice]]
            )
            sums = [
                match_counts,
                match_counts,
                root_scores,
                np.bincount(doc_idx, gain[top_idx]),
            ]
            yield _build_sums_block(np.arange(len(batch)), sums) | {
                "bucket": len(ngrams) % num_buckets,
                "doc_ids": batch["doc_id"].to_pylist(),
                "lengths": np.bincount(doc_idx[unigram_slice]),
            }
            rare_idx = np.flatnonzero(is_rare)
            rare_idx = rare_idx[np.argsort(doc_idx[rare_idx], kind="stable")]
            yield from _build_lookup_blocks(
                ngrams.take(rare_idx), hashes[rare_idx], doc_idx[rare_idx], num_buckets
            )

        first_batch_id = TaskContext.get().partitionId() << 32
        for batch_id, batch in enumerate(
            rebatch_by_text_bytes(batches, _BATCH_BYTES), first_batch_id
        ):
            blocks = [block | {"batch": batch_id} for block in build_blocks(batch)]
            yield pa.RecordBatch.from_pylist(blocks, arrow_schema)
        _release_arrow_memory()

    set_default_arrow_batch_size(docs.sparkSession)
    return select_texts(docs).mapInArrow(score_partition, block_schema)


def _unpack_entry_blocks(blocks: list[dict]) -> tuple[pa.Array, np.ndarray]:
    """Return a bucket's n-grams and their counts and gains, with zeros appended for unknowns."""
    stats = [_decompress_numbers(block, np.float64).reshape(2, -1) for block in blocks]
    return _decompress_ngrams(blocks).flatten(), np.hstack([*stats, np.zeros((2, 1))])


def _resolve_lookup_blocks(
    lookup_blocks: list[dict], known_ngrams: pa.Array, stats: np.ndarray, root_mass: int
) -> list[dict]:
    """Resolve each lookup block against the bucket's tree entries into a block of partial sums."""
    ngrams = _decompress_ngrams(lookup_blocks).flatten()
    doc_idx_by_block = [
        np.cumsum(_decompress_numbers(block, np.int32), dtype=np.int32)
        for block in lookup_blocks
    ]
    block_idx = np.repeat(
        np.arange(len(lookup_blocks), dtype=np.int32), list(map(len, doc_idx_by_block))
    )
    doc_idx = np.concatenate(doc_idx_by_block)
    starts = np.flatnonzero(
        np.diff(block_idx, prepend=-1) | np.diff(doc_idx, prepend=-1)
    )

    entry_idx = (
        pc.index_in(ngrams, known_ngrams).fill_null(len(known_ngrams)).to_numpy()
    )
    count, gain = stats.take(entry_idx, axis=1)
    is_unigram = ~pc.match_substring(ngrams, " ").to_numpy(zero_copy_only=False)
    root_scores = np.zeros(len(ngrams))
    root_scores[is_unigram] = np.log10((count[is_unigram] + 1) / root_mass)
    metrics = (is_unigram, is_unigram & (count > 0), root_scores, gain)
    sums = np.stack(
        [np.add.reduceat(metric, starts, dtype=np.float64) for metric in metrics]
    )

    split_idx = np.flatnonzero(np.diff(block_idx[starts])) + 1
    per_block = zip(
        lookup_blocks,
        np.split(doc_idx[starts], split_idx),
        np.split(sums, split_idx, axis=1),
    )
    return [
        _build_sums_block(*doc_sums) | {"batch": block["batch"]}
        for block, *doc_sums in per_block
    ]


def _join_rare_ngrams(blocks: DataFrame, root_mass: int, num_buckets: int) -> DataFrame:
    """Resolve lookup blocks into partial sums, in chunks to bound memory on skewed buckets."""
    arrow_schema = to_arrow_schema(blocks.schema)
    chunk_bytes = _PART_BYTES

    def get_block_size(block: dict) -> int:
        return (block["size"] or 0) + block["width"]

    def join_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for _, bucket_rows in groupby(rows, itemgetter("bucket")):
            entries = _unpack_entry_blocks([])
            for kind, kind_rows in groupby(bucket_rows, itemgetter("kind")):
                if kind == _ENTRIES:
                    entries = _unpack_entry_blocks(list(kind_rows))
                    continue
                for chunk in _batch_by_size(kind_rows, get_block_size, chunk_bytes):
                    sums = (
                        _resolve_lookup_blocks(chunk, *entries, root_mass)
                        if kind == _ASKED
                        else chunk
                    )
                    yield pa.RecordBatch.from_pylist(sums, arrow_schema)
        _release_arrow_memory()

    sorted_df = blocks.repartition(num_buckets, "bucket").sortWithinPartitions(
        "bucket", "kind"
    )
    return sorted_df.mapInArrow(join_partition, blocks.schema)


def _aggregate_scores(blocks: pa.Table) -> pa.Table:
    """Aggregate one batch's partial sums into scores. One of its blocks holds the document ids."""
    metadata_block = blocks.filter(blocks["doc_ids"].is_valid())
    lengths = pc.list_flatten(metadata_block["lengths"]).to_numpy()
    totals = np.zeros((4, len(lengths)))
    for block in blocks.select(["numbers", "width"]).to_pylist():
        numbers = _decompress_numbers(block, np.float64).reshape(5, -1)
        totals[:, np.cumsum(numbers[0]).astype(np.int64)] += numbers[1:]
    token_counts, known_counts, root_scores, gain = totals
    if not np.array_equal(token_counts, lengths):
        raise RuntimeError(
            "a retried task read its texts in another order; store them first"
        )
    return pa.table(
        {
            "doc_id": pc.list_flatten(metadata_block["doc_ids"]),
            "n_tokens": lengths,
            "n_known": known_counts.astype(np.int64),
            "root_score": root_scores,
            "score": root_scores + gain,
        }
    )


def score_documents(docs: DataFrame, tree: SuffixTree) -> DataFrame:
    """Compute each row's log10 probability under the tree (``score``) and root (``root_score``).

    Also returns ``n_tokens``, which includes ``END``, and ``n_known``, the number of tokens seen in
    training. All out-of-vocabulary words map to one symbol. Null or empty text is scored as just
    ``END``, and rows with null or duplicate ids are scored independently. The most frequent n-grams
    are broadcast rather than joined, which avoids hot keys.
    """
    root_mass = tree.train_tokens + tree.distinct_tokens + 1
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    num_buckets = max(tree.grams.count() // _BUCKET_GRAMS + 1, 2 * parallelism)
    block_schema = StructType.fromDDL(_BLOCK_SCHEMA)
    doc_blocks_df = _score_top_ngrams(docs, tree, root_mass, num_buckets, block_schema)
    sums_df = _join_rare_ngrams(
        doc_blocks_df.union(_build_entry_blocks(tree, num_buckets, block_schema)),
        root_mass,
        num_buckets,
    )
    output_schema = "doc_id bigint, n_tokens bigint, n_known bigint, root_score double, score double"
    by_batch = sums_df.drop("bucket", "kind", "size", "lines").groupBy("batch")
    return by_batch.applyInArrow(_aggregate_scores, output_schema)
