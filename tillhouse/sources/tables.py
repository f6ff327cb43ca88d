"""Batch and streaming readers for raw tables stored as CSV or Parquet."""

from collections.abc import Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.schemas import (
    FEED_LINES,
    FEED_LINES_SCHEMA,
    FEEDS,
    HOLDOUT,
    HOLDOUT_SCHEMA,
    Feed,
)
from tillhouse.sources.sizing import read_parquet_and_tune

# Spark's CSV reader always uses a quote character, so disable quoting with a Unicode noncharacter.
NO_QUOTE = "\uffff"


def _get_raw_schema(name: str) -> str:
    non_feed_schemas = {FEED_LINES: FEED_LINES_SCHEMA, HOLDOUT: HOLDOUT_SCHEMA}
    return (
        non_feed_schemas[name] if name in non_feed_schemas else FEEDS[name].raw_schema
    )


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""
    return read_parquet_and_tune(
        spark, f"{data_dir}/{name}.parquet", _get_raw_schema(name)
    )


def stream_raw(
    spark: SparkSession,
    data_dir: str,
    name: str,
    max_bytes_per_trigger: int = 16 * 2**30,
) -> DataFrame:
    """Stream the same path as ``read_raw``, with a soft limit on the bytes per micro-batch."""
    # The file stream source rejects a single-file path, but accepts a glob that matches it.
    glob_pattern = f"{data_dir}/{{{name}}}.parquet"
    reader = spark.readStream.schema(_get_raw_schema(name))
    return reader.option("maxBytesPerTrigger", max_bytes_per_trigger).parquet(
        glob_pattern
    )


def read_csv_feed(
    spark: SparkSession, path: str, feed: Feed, header: bool = True
) -> DataFrame:
    """Read unquoted CSV files, mapping fields to the feed's columns by position.

    Quotes and whitespace are preserved, and empty fields become null. If ``header`` is true, the
    first line of each file is skipped without validating its column names. Blank lines are ignored,
    and any other line with the wrong field count fails the read.
    """
    return spark.read.csv(
        path, schema=feed.raw_schema, header=header, quote=NO_QUOTE, mode="FAILFAST"
    )


def create_report_df(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Build a small DataFrame of job logs or check results, using Arrow to avoid Python workers."""
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(struct_type)), struct_type
    )
