"""A versioned Parquet table that deliveries and micro-batches write to incrementally.

Writes are idempotent: each has a version number, and versions at or below the current one are
ignored, so a replayed batch is applied once. Each version is written to its own folder. Rows with
the same key are merged on read, and small folders are compacted periodically.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql.functions import col, count, desc, lit, rank
from pyspark.sql.types import StructType

from tillhouse.operators.joins import null_safe_semi_join, null_safe_anti_join
from tillhouse.sources import files
from tillhouse.sources.commits import CommitLog

# Minimum folders per compaction, which runs once the newer ones have as many rows as the oldest.
MAX_FOLDERS = 16

_PARTITION, _VERSION = "part", "table_version"

_Folders = Mapping[str, Mapping[str, Any]]


class VersionedTable:
    """A merge-on-read table stored at ``path``.

    Without a ``key``, all appended rows are retained. With one, ``combine`` merges them into one
    row per key; if it is omitted, each key's latest version replaces the earlier ones (an upsert).
    Key comparison is null-safe.

    ``partition`` is a low-cardinality integer expression derived from the key, such as its week,
    used for partition pruning. With a ``schema``, the table can be read before its first commit.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = None,
        partition: Column | None = None,
        key: Sequence[str] = (),
        combine: Callable[[DataFrame], DataFrame] | None = None,
    ):
        self._spark = spark
        self._commits = CommitLog(spark, path)
        self._empty = {
            "version": -1,
            "schema": schema and schema.toDDL(),
            "folders": {},
        }
        self._partition = lit(0) if partition is None else partition
        self._key = list(key)
        self._combine = combine

    @property
    def version(self) -> int:
        """The latest committed version, or -1 before the first commit."""
        return self._manifest()["version"]

    @property
    def exists(self) -> bool:
        return self.version >= 0

    def read(self) -> DataFrame:
        """Return the current snapshot of the table."""
        return self._merged(self._manifest()["folders"]).drop(_VERSION)

    def changes(
        self, first: int, last: int, near: DataFrame | None = None
    ) -> DataFrame:
        """Return the rows added to an unkeyed table in versions ``first`` to ``last``, inclusive.

        If ``near`` is given, the scan is pruned to the partitions that its rows belong to.
        """
        all_folders = self._manifest()["folders"]
        folders = {
            name: meta for name, meta in all_folders.items() if meta["version"] >= first
        }
        partitions = None
        if folders and near is not None:
            partition_values = near.select(self._partition).distinct().collect()
            partitions = {f"{_PARTITION}={value}" for (value,) in partition_values}
        df = self._scan(folders, partitions)
        return df.filter(col(_VERSION).between(first, last)).drop(_VERSION)

    def append(self, df: DataFrame, version: int) -> None:
        """Append ``df``, which must have one row per key if the table uses ``combine``."""
        manifest = self._manifest()
        if version > manifest["version"]:
            self._commit(self._compacted(manifest["folders"]), df, version)

    def replace(self, df: DataFrame, version: int) -> None:
        """Overwrite the table with ``df``."""
        if version > self.version:
            self._commit({}, df, version)

    def _manifest(self) -> dict[str, Any]:
        return self._commits.latest() or self._empty

    def _scan(self, folders: _Folders, partitions: set[str] | None = None) -> DataFrame:
        schema = self._manifest()["schema"]
        if schema is None:
            raise FileNotFoundError(f"no table has been stored at {self._commits.path}")
        paths = [
            f"{self._commits.path}/{name}/{partition}"
            for name, meta in folders.items()
            for partition in meta["partitions"]
            if partitions is None or partition in partitions
        ]
        return self._spark.read.schema(f"{schema}, {_VERSION} bigint").parquet(*paths)

    def _merged(self, folders: _Folders) -> DataFrame:
        """Read ``folders``, merging only keys in the newer ones, as the oldest holds most rows."""
        if not self._key or len(folders) < 2:
            return self._scan(folders)
        oldest, *newer = folders.items()
        base_df = self._scan(dict([oldest]))
        delta_df = self._scan(dict(newer))
        if self._combine:
            merged_df = self._combine(
                null_safe_semi_join(base_df, delta_df, self._key)
                .union(delta_df)
                .drop(_VERSION)
            )
            merged_df = merged_df.withColumn(_VERSION, lit(newer[-1][1]["version"]))
        else:
            version_rank = rank().over(
                Window.partitionBy(*self._key).orderBy(desc(_VERSION))
            )
            merged_df = (
                delta_df.withColumn("recency", version_rank)
                .filter("recency = 1")
                .drop("recency")
            )
        return null_safe_anti_join(base_df, delta_df, self._key).unionByName(merged_df)

    def _compacted(self, folders: _Folders) -> _Folders:
        """Compact a folder only with at least as many newer rows, to limit write amplification."""
        entries = list(folders.items())
        row_counts = [meta["rows"] for _, meta in entries]
        for start in range(len(entries) - MAX_FOLDERS + 1):
            if row_counts[start] <= sum(row_counts[start + 1 :]):
                merged_df = self._merged(dict(entries[start:])).hint("rebalance")
                return dict(entries[:start]) | self._write(
                    merged_df, entries[-1][1]["version"]
                )
        return folders

    def _write(self, df: DataFrame, version: int) -> _Folders:
        observation = Observation()
        df = df.observe(observation, count("*").alias("rows"))
        with self._commits.new_folder() as folder:
            partitioned_df = df.withColumn(_PARTITION, self._partition)
            partitioned_df.write.parquet(folder.path, "append", _PARTITION)
        names = files.list_names(self._spark, folder.path)
        partitions = [name for name in names if name.startswith(f"{_PARTITION}=")]
        if not partitions:
            return {}
        return {
            folder.name: {
                "version": version,
                "partitions": partitions,
                **observation.get,
            }
        }

    def _commit(self, retained_folders: _Folders, df: DataFrame, version: int) -> None:
        new_folders = self._write(
            df.withColumn(_VERSION, lit(version).cast("bigint")), version
        )
        schema = df.schema.toDDL()
        self._commits.commit(
            {
                "version": version,
                "schema": schema,
                "folders": {**retained_folders, **new_folders},
            }
        )
