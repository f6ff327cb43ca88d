"""Atomic table commits using versioned manifests.

Overwriting Parquet in place loses the existing data if the job fails midway. Instead, new data is
always written to a new folder and becomes visible once a numbered manifest references it. Each
table supports a single writer at a time.

Superseded folders written by the current application are deleted after a retention period measured
in commits. Folders from earlier runs are never deleted here; ``stale_folders`` lists them for
external cleanup.
"""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession

from tillhouse.sources import files

# Number of commits to retain a superseded folder for, so that in-flight reads can finish.
RETAINED_VERSIONS = 10

_MANIFEST_DIR = "_manifests"
_DATA_FOLDER_PATTERN = re.compile(r"v(\d+)-[0-9a-f]{32}")
# Per table, the folders written by this application and the last version that referenced each.
_written: dict[str, dict[files.ManagedFolder, int]] = {}


class CommitLog:
    """Manifest log for the table at ``path``. Each manifest maps its ``folders`` to metadata."""

    def __init__(
        self, spark: SparkSession, path: str, kept_versions: int = RETAINED_VERSIONS
    ):
        self.path = path
        self._spark = spark
        self._kept_versions = kept_versions
        file_names = files.list_names(spark, f"{path}/{_MANIFEST_DIR}")
        self._count = sum(name.endswith(".json") for name in file_names)

    def latest(self) -> dict[str, Any] | None:
        while files.exists(self._spark, self._manifest_path(self._count + 1)):
            self._count += 1
        if not self._count:
            return None
        return files.read_json(self._spark, self._manifest_path(self._count))

    @contextmanager
    def new_folder(self) -> Iterator[files.ManagedFolder]:
        """Yield a new data folder for the next commit, deleting it if the block raises."""
        folder = files.ManagedFolder(self._spark, self.path, f"v{self._count}")
        try:
            yield folder
        except Exception:
            folder.remove()
            raise
        _written.setdefault(self.path, {})[folder] = self._count

    def commit(self, manifest: dict[str, Any]) -> None:
        """Commit ``manifest`` as the next version. Fails if another writer committed first."""
        files.write_json(self._spark, self._manifest_path(self._count + 1), manifest)
        self._count += 1
        owned_folders = _written.get(self.path, {})
        for folder, last_used_version in list(owned_folders.items()):
            if folder.name in manifest["folders"]:
                owned_folders[folder] = self._count
            elif self._count - last_used_version > self._kept_versions:
                folder.remove()
                del owned_folders[folder]

    def stale_folders(self) -> list[str]:
        """List folders not referenced by the latest manifest, excluding in-progress writes."""
        active_folders = (self.latest() or {}).get("folders", {})
        matches = filter(
            None,
            map(
                _DATA_FOLDER_PATTERN.fullmatch, files.list_names(self._spark, self.path)
            ),
        )
        candidates = (match[0] for match in matches if int(match[1]) < self._count)
        return [
            f"{self.path}/{name}" for name in candidates if name not in active_folders
        ]

    def _manifest_path(self, version: int) -> str:
        return f"{self.path}/{_MANIFEST_DIR}/{version}.json"


def stale_folders(spark: SparkSession, location: str, depth: int = 2) -> list[str]:
    """Recursively list the stale folders of all tables in a warehouse, stream or merge location."""
    if files.exists(spark, f"{location}/{_MANIFEST_DIR}"):
        return CommitLog(spark, location).stale_folders()
    subfolders = [
        f"{location}/{name}" for name in files.list_names(spark, location) if depth
    ]
    return [
        path
        for folder in subfolders
        for path in stale_folders(spark, folder, depth - 1)
    ]
