"""Scratch storage for intermediate results that must survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.files import ManagedFolder

# Takes a DataFrame and a label, writes the data once and returns a DataFrame that reads it back.
Materializer = Callable[[DataFrame, str], DataFrame]


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every machine of a cluster can reach.

    Only a local session may leave it unset. It then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a folder under the checkpoint directory that is deleted when the application exits."""
    folder = ManagedFolder(spark, get_checkpoint_dir(spark), label)
    folder.remove_at_exit()
    return folder.path


def _write_and_reload(df: DataFrame, folder: str) -> DataFrame:
    df.write.parquet(f"{folder}/rows")
    return df.sparkSession.read.schema(df.schema).parquet(f"{folder}/rows")


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a scratch table and read it back.

    This truncates the lineage and lets Spark plan downstream joins using the actual table size.
    """
    return _write_and_reload(df, create_scratch_folder(df.sparkSession, label))


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a ``materialize`` function whose tables are deleted when the block exits."""
    folder = ManagedFolder(spark, get_checkpoint_dir(spark), "working-tables")
    try:
        yield lambda df, label: _write_and_reload(
            df, ManagedFolder(spark, folder.path, label).path
        )
    finally:
        folder.remove()


@contextmanager
def cached(*frames: DataFrame) -> Iterator[None]:
    """Cache DataFrames for the duration of a block. Any that were already cached stay cached."""
    newly_cached = [
        df.persist() for df in frames if df.storageLevel == StorageLevel.NONE
    ]
    try:
        yield
    finally:
        for df in reversed(newly_cached):
            df.unpersist()
