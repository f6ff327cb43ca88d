"""Partition tuning so that task count, rather than task size, grows with data volume.

Spark partitions scans and shuffles by compressed size. A sales or placement row takes a few bytes
compressed but 100 or more in a hash table or sort buffer, so a default-sized task can use gigabytes
of memory.
"""

from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources import files

_PARTITION_SIZE_LIMITS = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
}
_INITIAL_PARTITIONS_CONF = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_LARGE_TABLE_BYTES = 16 * 2**20
_TABLE_BYTES_PER_PARTITION = 2 * 2**20
_settings_lock = Lock()


def get_initial_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before adaptive query execution coalesces them."""
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    return int(spark.conf.get(_INITIAL_PARTITIONS_CONF, None) or shuffle_partitions)


def _tune_partitioning(spark: SparkSession, table_bytes: int) -> None:
    with _settings_lock:
        for conf_key, limit in _PARTITION_SIZE_LIMITS.items():
            if spark.conf.get(conf_key, None) is None:
                spark.conf.set(conf_key, limit)
        num_partitions = table_bytes // _TABLE_BYTES_PER_PARTITION
        if num_partitions > get_initial_partitions(spark):
            spark.conf.set(_INITIAL_PARTITIONS_CONF, num_partitions)


def read_parquet_and_tune(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet table and, if it is large, tune the session's partitioning for it.

    Partition size limits already set on the session are preserved. Adaptive query execution can
    coalesce aggregation partitions but not split them, so the initial shuffle partition count is
    sized for the largest table.
    """
    df = spark.read.schema(schema).parquet(path)
    if (table_bytes := files.size(spark, path)) > _LARGE_TABLE_BYTES:
        _tune_partitioning(spark, table_bytes)
    return df
