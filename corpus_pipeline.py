"""Pipeline that turns raw documents into packed training sequences.

Quality filtering runs first so that deduplication retains a high-quality copy. Decontamination
runs next, and only the remaining documents are tokenized. Each stage's output is materialized to
shared storage, so losing an executor never triggers recomputation of completed stages.
"""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm.corpus import read_table
from tillhouse.llm.decontamination import drop_contaminated
from tillhouse.llm.packing import pack_documents
from tillhouse.llm.quality import drop_low_quality
from tillhouse.llm.settings import train_quality_model, get_training_vocabulary
from tillhouse.llm.simhash import drop_near_duplicates
from tillhouse.sources.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a quality score below 0.7, including all null, empty and blank texts."""
    return drop_low_quality(docs, train_quality_model(docs, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest ID in each group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts never match."""
    benchmark_df = read_table(spark, sf_dir, "benchmark")
    return drop_contaminated(docs, benchmark_df, shingle_words=5, threshold=0.8)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents into 4,096-token sequences. Null text yields one EOS token."""
    return pack_documents(docs, get_training_vocabulary(), capacity=4096)


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages using the ``documents``, ``labels`` and ``benchmark`` tables in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
