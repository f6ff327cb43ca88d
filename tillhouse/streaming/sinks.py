"""Streaming sinks that append to or merge into stored tables."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillhouse.sources.versioned import VersionedTable

# RocksDB keeps state off-heap, and changelog checkpointing uploads only each batch's changes.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Apply RocksDB defaults to queries started in this context, unless set in the session."""
    unset_keys = [key for key in _STATE_SETTINGS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, _STATE_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


@dataclass(frozen=True)
class TableStream:
    """A configured stream writer and a reader for its target table.

    The table and the checkpoint share one location. A stream recreated with that location resumes
    from the checkpoint, with no input lost or duplicated.
    """

    spark: SparkSession
    writer: DataStreamWriter
    read: Callable[[], DataFrame]

    def start(self, every: str = "1 minute") -> StreamingQuery:
        """Start a query that runs until stopped, using ``every`` as the trigger interval."""
        with _use_rocksdb_state_store(self.spark):
            return self.writer.trigger(processingTime=every).start()

    def catch_up(self) -> DataFrame:
        """Process all available input, stop, and return the table."""
        with _use_rocksdb_state_store(self.spark):
            query = self.writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return self.read()


def _create_checkpointed_writer(df: DataFrame, location: str) -> DataStreamWriter:
    return df.writeStream.option("checkpointLocation", f"{location}/checkpoint")


def create_append_sink(df: DataFrame, location: str) -> TableStream:
    """Create a sink that appends each row exactly once to a Parquet table."""
    spark, path = df.sparkSession, f"{location}/table"
    writer = (
        _create_checkpointed_writer(df, location).format("parquet").option("path", path)
    )
    return TableStream(
        spark, writer, lambda: spark.read.schema(df.schema).parquet(path)
    )


def create_merge_sink(
    table: VersionedTable,
    df: DataFrame,
    location: str,
    merge_batch: Callable[[DataFrame, int], None],
) -> TableStream:
    """Create a sink that calls ``merge_batch(batch_df, version)`` for each micro-batch.

    The callback must commit to ``table`` as its last step. Batch versions start at 1, reserving
    version 0 for the table's initial rows.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.version <= batch_id:
            merge_batch(batch_df, batch_id + 1)
        else:
            # This batch is already committed, but Spark only saves its state once it is consumed.
            batch_df.write.save(format="noop", mode="append")

    writer = (
        _create_checkpointed_writer(df, location)
        .outputMode("update")
        .foreachBatch(process_batch)
    )
    return TableStream(df.sparkSession, writer, table.read)
