"""Queries that run the corpus operators with production settings on a folder of corpus tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    crc32,
    lit,
    lower,
    lpad,
    octet_length,
    size,
    sort_array,
)

from tillhouse.llm.attribution import attribute_tokens
from tillhouse.llm.corpus import is_in_fold, read_table, text_or_empty
from tillhouse.llm.decontamination import find_contamination
from tillhouse.llm.license_templates import CORE_NAME, build_standard_templates
from tillhouse.llm.licenses import scan_licenses
from tillhouse.llm.neighbours import build_index, search
from tillhouse.llm.packing import pack_documents
from tillhouse.llm.quality import MIN_QUALITY_SCORE, score_quality
from tillhouse.llm.records import read_records, write_records
from tillhouse.llm.settings import (
    COUNTING_RANK_FILE,
    HELD_OUT_FOLD,
    LANGUAGE_MODEL_FOLDS,
    NEIGHBOURS,
    QUALITY_FOLDS,
    QUERY_EVERY,
    NUM_SHARDS,
    train_quality_model,
    get_training_vocabulary,
)
from tillhouse.llm.sharding import assign_shards, shard_for_key
from tillhouse.llm.simhash import find_near_duplicate_groups
from tillhouse.llm.suffix_tree import fit_suffix_tree, score_documents
from tillhouse.llm.tokenizer import resolve_tokenizer_path
from tillhouse.sources.scratch import create_scratch_folder

_ROW_OVERHEAD_BYTES = 16


def token_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token records, then read back each record's position and checksum."""
    path = create_scratch_folder(spark, "records")
    write_records(
        read_table(spark, data_dir, "documents"), path, get_training_vocabulary()
    )
    return read_records(spark, path).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the held-out fold (1 of 4)."""
    docs = read_table(spark, data_dir, "documents")
    return score_quality(docs, train_quality_model(docs, data_dir)).select(
        "doc_id",
        is_in_fold(HELD_OUT_FOLD, QUALITY_FOLDS).alias("held_out"),
        "score",
        (col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted"),
        size(F.filter("line_is_good", lambda is_good: is_good)).alias("good_lines"),
        size(F.filter("line_is_good", lambda is_good: ~is_good)).alias("bad_lines"),
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every 20th embedding, excluding itself."""
    embeddings = read_table(spark, data_dir, "embeddings")
    queries = embeddings.filter(col("vec_id") % QUERY_EVERY == 0)
    return search(build_index(embeddings), queries, NEIGHBOURS)


def section_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in each document's title and in each of its paragraphs."""
    docs = read_table(spark, data_dir, "documents")
    return attribute_tokens(docs, resolve_tokenizer_path(COUNTING_RANK_FILE))


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot with 40 shards, and its shard if one were added."""
    sharded = assign_shards(read_table(spark, data_dir, "documents"), NUM_SHARDS)
    text = text_or_empty(sharded)
    assignments = sharded.select(
        "doc_id",
        (octet_length(text).cast("bigint") + _ROW_OVERHEAD_BYTES).alias("size"),
        crc32(text).alias("text_crc32"),
        lit("key").alias("law"),
        "shard",
        "slot",
    )
    return assignments.withColumn(
        "grown_shard", shard_for_key(col("doc_id"), NUM_SHARDS + 1)
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4,096-token training sequences and return each piece's position."""
    pieces = pack_documents(
        read_table(spark, data_dir, "documents"), get_training_vocabulary()
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under a suffix tree fitted on 6 of the 7 folds."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = is_in_fold(HELD_OUT_FOLD, LANGUAGE_MODEL_FOLDS)
    tree = fit_suffix_tree(docs.filter(~is_held_out))
    return score_documents(docs, tree).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(tree.train_tokens).cast("bigint").alias("train_tokens"),
        col("root_score").alias("base_score"),
        "score",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each benchmark item, find documents containing at least 80% of its 5-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    return find_contamination(docs, read_table(spark, data_dir, "benchmark"))


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licenses each document names or quotes, with positions for the four core names."""
    scanned = scan_licenses(
        read_table(spark, data_dir, "documents"), build_standard_templates(spark)
    )
    core_spans = F.filter("spans", lambda span: span["kind"] == CORE_NAME)
    return scanned.withColumn("core", core_spans).select(
        "doc_id",
        "n_words",
        size("core").cast("bigint").alias("n_base"),
        array_min("core.first_word").alias("first_word"),
        array_max("core.first_word").alias("last_word"),
        array_join(sort_array(array_distinct("core.label")), ",").alias("base_labels"),
        array_join("labels", ",").alias("labels"),
        "score",
    )
