"""Test scratch storage and versioned tables."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import StorageLevel
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.support import to_multiset, create_df
from tillhouse.sources import commits, files, versioned
from tillhouse.sources.scratch import cached, materialize, get_checkpoint_dir
from tillhouse.sources.versioned import VersionedTable

SCHEMA = "week int, name string, total int"


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3), "numbers")
    assert to_multiset(materialized_df) == to_multiset([(0,), (1,), (2,)])
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_cached_context_unpersists_only_dataframes_it_persisted(spark):
    already_cached_df = spark.range(11).persist()
    df = spark.range(12)
    with cached(already_cached_df, df):
        assert df.storageLevel != StorageLevel.NONE
    assert df.storageLevel == StorageLevel.NONE != already_cached_df.storageLevel
    already_cached_df.unpersist()


INITIAL_ROWS = [(-1, "a", 1), (2, None, 1), (2, "b", 1)]


@pytest.fixture
def table(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), partition=col("week"))
    table.append(create_df(spark, SCHEMA, INITIAL_ROWS), version=0)
    return table


def add_totals(rows):
    return rows.groupBy("week", "name").agg(F.sum("total").cast("int").alias("total"))


@pytest.mark.parametrize(
    ("combine", "totals"), [(None, [6, 6]), (add_totals, [22, 21])]
)
def test_upserts_do_not_rewrite_base_files(
    spark, tmp_path, monkeypatch, combine, totals
):
    monkeypatch.setattr(versioned, "MAX_FOLDERS", 3)
    table = VersionedTable(spark, str(tmp_path), key=["week", "name"], combine=combine)
    unchanged_rows = [(week, "other", 1) for week in range(50)]
    table.append(create_df(spark, SCHEMA, [(2, None, 1), *unchanged_rows]), version=0)
    base_files = set(table.read().inputFiles())
    for version in range(1, 7):
        table.append(
            create_df(spark, SCHEMA, [(2, None, version), (3, "c", version)]), version
        )
    assert to_multiset(table.read()) == to_multiset(
        [(2, None, totals[0]), (3, "c", totals[1]), *unchanged_rows]
    )
    active_files = set(table.read().inputFiles())
    assert (
        base_files < active_files
        and len({Path(file).parent for file in active_files}) <= 4
    )


def test_changes_are_filtered_by_version_and_partition(spark, table):
    table.append(create_df(spark, SCHEMA, [(2, "new", 5), (3, "c", 5)]), version=1)
    assert to_multiset(table.changes(1, 1), "name") == to_multiset([("new",), ("c",)])
    pruned_df = table.changes(0, 0, near=create_df(spark, SCHEMA, [(-1, "x", 0)]))
    assert to_multiset(pruned_df) == to_multiset(
        spark.read.schema(SCHEMA).parquet(*pruned_df.inputFiles())
    )
    assert to_multiset(pruned_df) == to_multiset([(-1, "a", 1)])


def test_append_is_idempotent_per_version(spark, table):
    for _ in range(2):
        table.append(create_df(spark, SCHEMA, [(2, "new", 1)]), version=1)
    assert (table.version, table.read().count()) == (1, 4)


def test_failure_before_manifest_commit_leaves_table_unchanged(
    spark, table, monkeypatch
):
    def fail_write(*_):
        raise OSError("made-up crash")

    replacement_df = create_df(spark, SCHEMA, [(2, "only", 9)])
    original_rows = to_multiset(table.read())
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(files, "write_json", fail_write)
        table.replace(replacement_df, version=1)
    assert to_multiset(table.read()) == original_rows
    table.replace(replacement_df, version=1)
    assert to_multiset(table.read()) == to_multiset([(2, "only", 9)])


def test_compaction_preserves_appended_rows(spark, table, monkeypatch):
    monkeypatch.setattr(versioned, "MAX_FOLDERS", 3)
    original_rows = to_multiset(table.read())
    for version in range(1, 5):
        table.append(create_df(spark, SCHEMA, [(2, "again", 1)]), version)
    assert to_multiset(table.read()) == original_rows + to_multiset(
        [(2, "again", 1)] * 4
    )
    assert len({Path(file).parents[1] for file in table.read().inputFiles()}) == 2


def test_cleanup_deletes_only_current_run_directories_and_lists_remaining_as_stale(
    spark, tmp_path, monkeypatch
):
    with monkeypatch.context() as earlier_run:
        earlier_run.setattr(commits, "_written", {})
        VersionedTable(spark, str(tmp_path)).append(spark.range(1), version=0)
    for version in range(1, 14):
        reopened_table = VersionedTable(spark, str(tmp_path))
        reopened_table.replace(spark.range(version, numPartitions=1), version)
    retained_dirs = {
        int(path.name[1:].split("-")[0]): path for path in Path(tmp_path).glob("v*")
    }
    assert set(retained_dirs) == {0, *range(3, 14)}
    assert reopened_table.read().count() == 13
    del retained_dirs[13]
    assert set(commits.stale_folders(spark, str(tmp_path))) == set(
        map(str, retained_dirs.values())
    )
