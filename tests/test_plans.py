"""Test the physical plan properties that the jobs rely on to scale."""

import re

import pytest
from pyspark.sql import DataFrame

from tests.support import (
    assert_tables_equal,
    configured,
    get_data_dir,
    run_sql,
    make_transaction,
    write_tables,
)
from tillhouse.cli import discover_queries
from tillhouse.definitions import definition
from tillhouse.layers import derive_gold, open_silver

QUERIES = discover_queries()

# Simulate large tables with the odd_shop dataset: disable broadcast joins and treat its hot keys as skewed.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
    "spark.sql.files.maxPartitionBytes": "16k",
}


def get_physical_plan(df: DataFrame) -> str:
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_query_plan(spark, name: str) -> str:
    with configured(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        return get_physical_plan(QUERIES[name](spark, get_data_dir("sf0.01")))


def get_shuffle_keys(plan: str) -> list[str]:
    """Return the hash partitioning keys of each shuffle, in reverse execution order."""
    keys = re.findall(r"Exchange hashpartitioning\((.*), \d+\)", plan)
    return [re.sub(r"#\d+L?", "", key) for key in keys]


def test_clean_transactions_has_no_shuffle(spark):
    assert "Exchange" not in get_query_plan(spark, "clean_transactions")


def test_placements_are_shuffled_once(spark):
    plan = get_query_plan(spark, "fact_store_promotion")
    assert get_shuffle_keys(plan) == ["product_id, store_id, week_no"]
    assert "Expand" not in plan


def test_campaign_lift_shuffles_daily_totals_once(spark):
    with configured(spark, LARGE_TABLE_CONF):
        keys = get_shuffle_keys(get_query_plan(spark, "fact_campaign_lift"))
    assert keys[:3] == ["household_key", "household_key, category, day", "product_id"]


@pytest.mark.parametrize("name", ["raw_lift", "household_day_lift"])
def test_lift_scans_sales_once_with_column_pruning(spark, name):
    (columns,) = re.findall(
        r"ReadSchema: struct<(.*basket_id.*)>", get_query_plan(spark, name)
    )
    required_columns = "household_key,basket_id,day,product_id,sales_value,store_id"
    assert columns.replace(":string", "") == required_columns


def test_read_feed_splits_each_line_once(spark):
    assert get_query_plan(spark, "read_feed").count("split(") == 1


@pytest.mark.parametrize("name", ["fact_transactions", "flag_exposure"])
def test_small_lookups_are_broadcast_to_avoid_shuffling_sales(spark, name):
    assert set(re.findall(r"\w+Join|Build\w+", get_query_plan(spark, name))) == {
        "BroadcastHashJoin",
        "BuildRight",
    }


def test_placements_are_never_broadcast(spark):
    assert re.search(
        r"SortMergeJoin \[product_id",
        get_query_plan(spark, "promotion_channel_overlap"),
    )


@pytest.mark.parametrize(
    "name",
    [
        "fact_campaign_lift",
        "household_day_lift",
        "flag_exposure",
        "fact_transactions",
        "sample_targeted",
        "promotion_channel_overlap",
        "department_sales_rollup",
        "trial_repeat_curves",
    ],
)
def test_skewed_partitions_are_split_when_broadcast_is_disabled(spark, odd_shop, name):
    with configured(spark, LARGE_TABLE_CONF):
        result_df = QUERIES[name](spark, odd_shop)
        assert_tables_equal(result_df.toArrow(), run_sql(odd_shop, definition(name)))
    plan = get_physical_plan(result_df)
    assert "skew=true" in plan
    assert not re.search("Broadcast|Cartesian|NestedLoop|EvalPython", plan)


def test_basket_summary_uses_skew_join_for_hot_household_key(spark, tmp_path):
    transactions = [
        make_transaction(min(n % 3, 1) * n, 1 + n % 50, basket_id=n)
        for n in range(6_000)
    ]
    targets = [("Themed", household, 1) for household in range(0, 300, 2)]
    tables = {"campaign_desc": [("Themed", 1, 10, 20)], "campaign_table": targets}
    data_dir = write_tables(tmp_path, transaction_data=transactions, **tables)
    with configured(spark, LARGE_TABLE_CONF):
        result_df = QUERIES["basket_summary"](spark, data_dir)
        assert_tables_equal(
            result_df.toArrow(), run_sql(data_dir, definition("basket_summary"))
        )
    assert "skew=true" in get_physical_plan(result_df)


def test_parsing_avoids_filters_and_uses_separate_codegen_methods(spark):
    plan = get_query_plan(spark, "clean_transactions")
    assert "Filter " not in plan
    assert plan.count("greatest(CASE WHEN") == 4


def test_exposure_lookup_is_materialized(spark):
    assert "campaign_table" not in get_query_plan(spark, "flag_exposure")


def test_gold_audit_does_not_rescan_large_raw_tables_after_staging(spark, odd_shop):
    gold = derive_gold(open_silver(spark, odd_shop, staged=True))
    input_paths = " ".join(path for df in gold.values() for path in df.inputFiles())
    assert not re.search(
        r"/(transaction_data|causal_data|product)\.parquet", input_paths
    )


def test_stream_salts_lookups_when_broadcast_is_disabled(spark, odd_shop):
    with configured(spark, LARGE_TABLE_CONF):
        lift_df = QUERIES["stream_campaign_lift"](spark, odd_shop)
    assert_tables_equal(
        lift_df.toArrow(), run_sql(odd_shop, definition("fact_campaign_lift"))
    )
