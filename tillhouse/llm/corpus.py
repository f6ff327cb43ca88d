"""Helpers for reading corpus tables and filtering documents by key."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, xxhash64

from tillhouse.operators.joins import broadcast_if_small

# Ids may be null or duplicated, so results are joined back on both the id and the text hash.
DOCUMENT_KEY = ("doc_id", "text_hash")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_or_empty(docs: DataFrame) -> Column:
    return coalesce(docs["text"], lit(""))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return docs.select(col("doc_id").cast("bigint"), text_or_empty(docs).alias("text"))


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Return ``select_texts`` plus the ``text_hash`` column that completes the document key."""
    return select_texts(docs).withColumn("text_hash", xxhash64("text"))


def _filter_by_keys(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    keys = broadcast_if_small(keys.select(*DOCUMENT_KEY))
    same_id = docs["doc_id"].cast("bigint").eqNullSafe(keys["doc_id"])
    return docs.join(
        keys, same_id & (xxhash64(text_or_empty(docs)) == keys["text_hash"]), how
    )


def semi_join_documents(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Keep the documents whose key is in the materialized ``keys`` table.

    Texts are shuffled only if ``keys`` is too large to broadcast.
    """
    return _filter_by_keys(docs, keys, "left_semi")


def anti_join_documents(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Keep the documents whose key is not in the materialized ``keys`` table."""
    return _filter_by_keys(docs, keys, "left_anti")


def is_in_fold(fold: int, n_folds: int) -> Column:
    """Check whether ``doc_id`` hashes to ``fold``.

    The assignment is reproducible across engines. Null ids belong to no fold.
    """
    checksum = crc32(col("doc_id").cast("string"))
    return coalesce(checksum % n_folds == fold, lit(False))
