"""Warehouse storage: layers of Parquet tables, registered in the session catalog."""

import re
from collections.abc import Callable
from datetime import datetime
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import current_timestamp, lit

from tillhouse.schemas import FEEDS, LOAD_TIME_COLUMN, SILVER_TYPES, TRANSACTION_DATA
from tillhouse.sources import files
from tillhouse.sources.commits import CommitLog
from tillhouse.sources.layouts import TableSchema
from tillhouse.sources.scratch import cached, create_scratch_folder
from tillhouse.sources.sizing import read_parquet_and_tune

BRONZE = "bronze"
SILVER = "silver"
GOLD = "gold"
AUDIT = "audit"

_LAYER_SCHEMAS = {
    BRONZE: {name: feed.raw_types for name, feed in FEEDS.items()},
    SILVER: SILVER_TYPES,
}
# Most sales columns have high cardinality, so Parquet dictionary encoding takes much of the write
# time. Compressing plain-encoded values is faster and produces smaller files.
_WRITE_OPTIONS = {
    TRANSACTION_DATA.name: {
        "parquet.enable.dictionary": "false",
        "compression": "zstd",
        "parquet.compression.codec.zstd.level": "1",
    }
}


def add_load_time(df: DataFrame, load_time: datetime | None = None) -> DataFrame:
    """Add the load time column required on stored silver rows, defaulting to the current time."""
    return df.withColumn(
        LOAD_TIME_COLUMN, current_timestamp() if load_time is None else lit(load_time)
    )


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _write(df: DataFrame, table: str, path: str) -> None:
    df.write.options(**_WRITE_OPTIONS.get(table, {})).parquet(path, mode="append")


class Warehouse:
    """Tables stored under ``<location>/<layer>/<table>`` and queried as ``<name>_<layer>.<table>``.

    The folders are the source of truth; the catalog only exposes them to SQL. Writes to the feeds'
    bronze and silver tables are validated against their declared ``TableSchema``.
    """

    def __init__(self, spark: SparkSession, location: str, name: str = "retail"):
        if not re.fullmatch(r"[A-Za-z]\w*", name, re.ASCII):
            raise ValueError(
                f"a warehouse name must be a plain SQL identifier: {name!r}"
            )
        self.spark = spark
        self.location = files.qualify_path(spark, location)
        self.name = name

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty, temporary warehouse whose files last until the application ends."""
        return cls(
            spark,
            create_scratch_folder(spark, "warehouse"),
            f"trial_{uuid4().hex[:12]}",
        )

    def database(self, layer: str) -> str:
        return f"{self.name}_{layer}"

    def qualified(self, layer: str, table: str) -> str:
        return f"{self.database(layer)}.{table}"

    def has_layer(self, layer: str) -> bool:
        return files.exists(self.spark, f"{self.location}/{layer}")

    def has_table(self, layer: str, table: str) -> bool:
        return self._commits(layer, table).latest() is not None

    def path(self, layer: str, table: str) -> str:
        """Return the folder of plain Parquet files that holds the table's current rows."""
        (folder,) = self._manifest(layer, table)["folders"]
        return f"{self.location}/{layer}/{table}/{folder}"

    def row_count(self, layer: str, table: str) -> int:
        """Return the row count recorded in the manifest at write time."""
        return sum(self._manifest(layer, table)["folders"].values())

    def table(self, layer: str, table: str) -> DataFrame:
        schema = self._manifest(layer, table)["schema"]
        return read_parquet_and_tune(self.spark, self.path(layer, table), schema)

    def create_layer(self, layer: str) -> None:
        quoted_path = _quote_sql_string(f"{self.location}/{layer}")
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.database(layer)} LOCATION {quoted_path}"
        )

    def register_tables(self) -> None:
        """Register each table's current data in the catalog of a session that did not write it."""
        for layer in filter(self.has_layer, (BRONZE, SILVER, GOLD, AUDIT)):
            self.create_layer(layer)
            for table in files.list_names(self.spark, f"{self.location}/{layer}"):
                if self.has_table(layer, table):
                    self._register(layer, table, self._manifest(layer, table))

    def refresh_table(
        self,
        layer: str,
        table: str,
        df: DataFrame,
        *metrics: Column,
        before_commit: Callable[[], object] = lambda: None,
    ) -> dict[str, int]:
        """Overwrite the table with ``df``, creating the layer and table if they do not exist.

        The old data is retained until the new data is written and validated and ``before_commit``
        has returned, so ``df`` may read from the table itself and a failure leaves it unchanged.
        Returns ``row_count`` and any named aggregates in ``metrics``, observed during the write.
        """
        self.create_layer(layer)
        commit_log = self._commits(layer, table)
        table_schema = self._layout(layer, table, df)
        observation = Observation()
        output_df = table_schema.observed(df, observation, *metrics)
        with commit_log.new_folder() as folder:
            _write(output_df, table, folder.path)
            observed_metrics = table_schema.accept(observation.get)
            before_commit()
        schema_ddl = ", ".join(
            f"`{column}` {data_type}" for column, data_type in output_df.dtypes
        )
        manifest = {
            "schema": schema_ddl,
            "folders": {folder.name: observed_metrics["row_count"]},
        }
        commit_log.commit(manifest)
        self._register(layer, table, manifest)
        return observed_metrics

    def append(self, layer: str, table: str, df: DataFrame) -> int:
        """Append ``df`` to an existing table if all rows are valid, and return the number added."""
        table_schema = self._layout(layer, table, df)
        manifest = self._manifest(layer, table)
        conformed_df = table_schema.conform(df)
        with cached(conformed_df):
            added_count = table_schema.accept(
                conformed_df.agg(*table_schema.figures()).first().asDict()
            )["row_count"]
            output_df = conformed_df.select(*table_schema.types).hint("rebalance")
            _write(output_df, table, self.path(layer, table))
        manifest["folders"] = {
            name: count + added_count for name, count in manifest["folders"].items()
        }
        self._commits(layer, table).commit(manifest)
        self.create_layer(layer)
        self._register(layer, table, manifest)
        return added_count

    def _commits(self, layer: str, table: str) -> CommitLog:
        return CommitLog(
            self.spark, f"{self.location}/{layer}/{table}", kept_versions=2
        )

    def _manifest(self, layer: str, table: str) -> dict[str, Any]:
        manifest = self._commits(layer, table).latest()
        if manifest is None:
            raise FileNotFoundError(f"{self.location} has no {layer} table {table}")
        return manifest

    def _layout(self, layer: str, table: str, df: DataFrame) -> TableSchema:
        input_types = {column.lower(): data_type for column, data_type in df.dtypes}
        return TableSchema(
            f"{layer}.{table}", _LAYER_SCHEMAS.get(layer, {}).get(table, input_types)
        )

    def _register(self, layer: str, table: str, manifest: dict[str, Any]) -> None:
        name, (folder,) = self.qualified(layer, table), manifest["folders"]
        path = _quote_sql_string(f"{self.location}/{layer}/{table}/{folder}")
        if self.spark.catalog.tableExists(name):
            # Dropping an external table only removes metadata. A managed one would lose its files.
            if self.spark.catalog.getTable(name).tableType != "EXTERNAL":
                raise ValueError(
                    f"{name} is taken by a table that is not part of a warehouse"
                )
            self.spark.sql(f"DROP TABLE {name}")
        self.spark.sql(
            f"CREATE TABLE {name} ({manifest['schema']}) USING parquet LOCATION {path}"
        )
