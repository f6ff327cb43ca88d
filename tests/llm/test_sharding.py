import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id
from xxhash import xxh64_intdigest

from tests.llm.support import EDGE_CASE_ROWS, documents, read_table_rows
from tests.support import to_multiset, configured, get_data_dir
from tillhouse.llm import queries
from tillhouse.llm.sharding import (
    assign_shards,
    jump_hash,
    find_moved_rows,
    write_shards,
)


def reference_jump_hash(key, num_shards):
    next_shard = 0
    while next_shard < num_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def expected_shard(doc_id, num_shards):
    return reference_jump_hash(
        42 if doc_id is None else xxh64_intdigest(b"%d" % doc_id, 42), num_shards
    )


def assert_contiguous_slots(rows):
    shard_sizes = Counter(row.shard for row in rows)
    expected_slots = [
        (shard, slot) for shard, size in shard_sizes.items() for slot in range(size)
    ]
    assert to_multiset((row.shard, row.slot) for row in rows) == to_multiset(
        expected_slots
    )


def test_jump_hash_is_uniform_and_moves_keys_only_to_new_shard():
    keys = np.random.default_rng(4).integers(-(2**63), 2**63, size=200_000)
    before = jump_hash(keys, 40)
    after = jump_hash(keys, 41)
    assert before[:500].tolist() == [
        reference_jump_hash(int(key) % 2**64, 40) for key in keys[:500]
    ]
    assert set(after[before != after]) == {40}
    assert np.abs(np.bincount(after) / len(keys) * 41 - 1).max() < 0.06
    assert not jump_hash(keys, 1).any()


def test_edge_case_rows_keep_columns_and_get_contiguous_slots(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    sharded_df = assign_shards(docs, 3)
    rows = sharded_df.collect()
    assert to_multiset(sharded_df.drop("shard", "slot")) == to_multiset(
        docs.drop("shard", "slot")
    )
    assert all(row.shard == expected_shard(row.doc_id, 3) for row in rows)
    assert_contiguous_slots(rows)
    assert assign_shards(documents(spark, []), 3).isEmpty()


def test_hot_key_slots_are_independent_of_partitioning(spark, tmp_path):
    docs = documents(
        spark, ((doc_id, str(min(doc_id % 3, 1) * doc_id)) for doc_id in range(600))
    )
    rows = (
        assign_shards(docs, 5, key="text").select("doc_id", "shard", "slot").collect()
    )
    assert_contiguous_slots(rows)
    settings = {
        "spark.sql.shuffle.partitions": "37",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with configured(spark, settings):
        write_shards(docs, str(tmp_path / "shards"), 5, key="text")
    assert to_multiset(
        spark.read.parquet(str(tmp_path / "shards")), "doc_id", "shard", "slot"
    ) == to_multiset(rows)


@pytest.mark.parametrize(
    "rows",
    [[(None, str(n)) for n in range(600)], [(n, "a copy") for n in range(600)]],
    ids=["one id", "one text"],
)
def test_slot_assignment_spreads_large_group_across_tasks(spark, rows):
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        sharded = assign_shards(documents(spark, rows), 1)
        sharded = sharded.select(
            "shard", "slot", spark_partition_id().alias("task")
        ).collect()
    assert len(sharded) == len(rows)
    assert_contiguous_slots(sharded)
    assert max(Counter(row.task for row in sharded).values()) < len(rows) / 2


@pytest.mark.parametrize("threshold", ["10m", "-1"], ids=["broadcast", "shuffled"])
def test_slot_assignment_spreads_duplicate_rows_across_tasks(spark, threshold):
    rows = EDGE_CASE_ROWS + [(None, None), (None, None), (77, "a copy")] * 600
    docs = documents(spark, rows).repartition(12)
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": threshold,
    }
    with configured(spark, settings):
        sharded_df = assign_shards(docs, 2, max_copies=50)
        actual = sharded_df.withColumn("task", spark_partition_id()).collect()
    assert_contiguous_slots(actual)
    assert max(Counter(row.task for row in actual).values()) < 1_200
    assert to_multiset(sharded_df.drop("shard", "slot")) == to_multiset(
        docs.drop("shard", "slot")
    )
    assert to_multiset(
        assign_shards(docs.coalesce(1), 2, max_copies=50)
    ) == to_multiset(row[:-1] for row in actual)


def test_adding_shards_moves_rows_only_to_new_shards(spark):
    moved_df = find_moved_rows(
        documents(spark, ((doc_id, "") for doc_id in range(300))), 8, 10
    )
    new_assignments = [(doc_id, expected_shard(doc_id, 10)) for doc_id in range(300)]
    assert to_multiset(moved_df, "doc_id", "new_shard") == to_multiset(
        row for row in new_assignments if row[1] >= 8
    )


def test_shard_assignments_query_covers_all_documents(spark):
    data_dir = get_data_dir("sf0.01")
    rows = queries.shard_assignments(spark, data_dir).collect()
    assert_contiguous_slots(rows)
    assert to_multiset(row[:5] + row[6:] for row in rows) == to_multiset(
        (doc_id, len(text.encode()) + 16, zlib.crc32(text.encode()), "key")
        + (expected_shard(doc_id, 40), expected_shard(doc_id, 41))
        for doc_id, text in read_table_rows(data_dir, "documents", "doc_id", "text")
    )
