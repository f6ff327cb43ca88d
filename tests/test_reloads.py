"""Test table and layer reloads in a persisted warehouse, and schema enforcement on write."""

from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import col, when

from tests.support import (
    to_multiset,
    build_feed_lines,
    create_df,
    product,
    make_transaction,
    write_tables,
)
from tests.test_loads import write_feeds
from tillhouse import cli
from tillhouse.layers import attach_warehouse, open_stored_silver
from tillhouse.plans import loads, queries, refresh
from tillhouse.schemas import FEEDS, LOAD_TIME_COLUMN, PRODUCT, SILVER_TYPES
from tillhouse.sources.layouts import SchemaMismatchError
from tillhouse.sources.warehouse import BRONZE, SILVER, Warehouse

SMALL_FEEDS = {
    "product": [product(100, " CAKES "), product(100, " CAKES "), product("x", None)],
    "transaction_data": [
        make_transaction(value="2.50"),
        make_transaction(value="2.50"),
    ],
}
SALES_TOTAL_SQL = "SELECT count(*), sum(sales_value) FROM {}_gold_fact_transactions"


@pytest.fixture
def warehouse(spark, tmp_path):
    warehouse = Warehouse.scratch(spark)
    refresh.load_feeds(warehouse, write_feeds(tmp_path, SMALL_FEEDS))
    return warehouse


def get_current_table_paths(warehouse, layer):
    return [warehouse.path(layer, table) for table in FEEDS]


def test_load_reports_table_statistics(spark, tmp_path):
    warehouse = Warehouse.scratch(spark)
    product_filter = "table_name = 'product'"
    load_log = refresh.load_feeds(warehouse, write_feeds(tmp_path, SMALL_FEEDS))
    label_chars = len("1GROCERYOwn labelPLAIN1 KG")
    total_chars = 2 * len("100 CAKES ") + len("x") + 3 * label_chars
    assert to_multiset(load_log.filter(product_filter)) == to_multiset(
        [(7, "product", 3, 1, total_chars, "OK")]
    )
    assert to_multiset(
        refresh.report_row_counts(warehouse).filter("row_count > 0")
    ) == to_multiset(
        [(layer, "transaction_data", 2, 1) for layer in (BRONZE, SILVER)]
        + [
            (BRONZE, "product", 3, 2),
            (SILVER, "product", 1, 1),
            (SILVER, "hh_demographic", 1, 1),
        ]
    )
    assert to_multiset(
        refresh.report_null_counts(warehouse).filter(product_filter)
    ) == to_multiset([(BRONZE, "product", 3, 1), (SILVER, "product", 1, 0)])


def test_refresh_table_picks_up_bronze_changes(spark, warehouse):
    reopened_warehouse = Warehouse(
        spark.newSession(), warehouse.location, f"{warehouse.name}_later"
    )
    for expected_count, target in enumerate([warehouse, reopened_warehouse], start=2):
        lines = build_feed_lines(
            {("product", "new.csv"): ["", f"{expected_count},1,,,TARTS,,"]}
        )
        assert (
            loads.append_delivery(target, target.spark.createDataFrame(lines), PRODUCT)
            == 1
        )
        assert (
            queries.refresh_table(
                target.spark, target.location, "product", target
            ).count()
            == expected_count
        )

    stored_df = warehouse.table(SILVER, "product")
    failing_df = stored_df.filter(
        "assert_true(product_id != 2, 'made-up fault') IS NULL"
    )
    with pytest.raises(Exception, match="made-up fault"):
        warehouse.refresh_table(SILVER, "product", failing_df)
    assert to_multiset(warehouse.table(SILVER, "product")) == to_multiset(stored_df)
    warehouse.refresh_table(SILVER, "product", stored_df.filter("product_id != 2"))
    assert spark.table(warehouse.qualified(SILVER, "product")).count() == 2


def test_layers_reload_independently_and_gold_views_reflect_silver(
    spark, warehouse, tmp_path, capsys
):
    loads.publish_gold_views(warehouse, open_stored_silver(warehouse))
    warehouse_args = ["--warehouse", warehouse.location, "--name", warehouse.name]
    write_feeds(
        tmp_path, SMALL_FEEDS | {"transaction_data": [make_transaction(value="4.00")]}
    )

    silver_before = get_current_table_paths(warehouse, SILVER)
    assert (
        cli.main(["reload", BRONZE, *warehouse_args, "--feeds", str(tmp_path)])
        == cli.EXIT_OK
    )
    assert get_current_table_paths(warehouse, SILVER) == silver_before
    assert to_multiset(
        spark.sql(SALES_TOTAL_SQL.format(warehouse.name))
    ) == to_multiset([(2, "5.00")])

    bronze_before = get_current_table_paths(warehouse, BRONZE)
    assert cli.main(["reload", SILVER, *warehouse_args]) == cli.EXIT_OK
    assert get_current_table_paths(warehouse, BRONZE) == bronze_before
    assert to_multiset(
        spark.sql(SALES_TOTAL_SQL.format(warehouse.name))
    ) == to_multiset([(1, "4.00")])

    analyst_warehouse = Warehouse(spark.newSession(), warehouse.location, "analyst")
    attach_warehouse(analyst_warehouse)
    assert to_multiset(
        analyst_warehouse.spark.sql(SALES_TOTAL_SQL.format("analyst"))
    ) == to_multiset([(1, "4.00")])
    assert analyst_warehouse.spark.table("analyst_silver.transaction_data").count() == 1

    capsys.readouterr()
    assert cli.main(["stale", warehouse.location]) == cli.EXIT_OK
    stale_paths = set(capsys.readouterr().out.splitlines())
    assert stale_paths > set(silver_before) and not stale_paths & set(bronze_before)


def test_cli_stream_resumes_from_checkpoint(spark, tmp_path, caplog):
    data_dir = write_tables(tmp_path / "data", transaction_data=[make_transaction()])
    store_dir = tmp_path / "kept"
    command = [
        "query",
        "stream_sales_quality",
        "--data",
        data_dir,
        "--store",
        str(store_dir),
    ]
    for output in ("first", "second"):
        assert cli.main([*command, "--output", str(tmp_path / output)]) == cli.EXIT_OK
        assert to_multiset(spark.read.parquet(str(tmp_path / output)), "rows_seen") == {
            (1,): 1
        }
    assert len(list((store_dir / "table").glob("v*"))) == 1
    assert "trial run" not in caplog.text


def test_refresh_does_not_overwrite_user_table_with_same_name(spark):
    warehouse = Warehouse.scratch(spark)
    warehouse.create_layer(BRONZE)
    spark.range(3).write.saveAsTable(warehouse.qualified(BRONZE, "numbers"))
    with pytest.raises(ValueError, match="is taken"):
        warehouse.refresh_table(BRONZE, "numbers", spark.range(5))
    assert spark.table(warehouse.qualified(BRONZE, "numbers")).count() == 3


def test_write_resolves_columns_by_name_casts_and_fills_defaults(spark):
    warehouse = Warehouse.scratch(spark)
    start_time = datetime.now(UTC)
    df = create_df(
        spark,
        "display string, WEEK_NO bigint, product_id string",
        [(" E ", 7, " +007")],
    )
    warehouse.refresh_table(SILVER, "causal_data", df)
    stored_df = warehouse.table(SILVER, "causal_data")
    assert spark.read.parquet(*stored_df.inputFiles()).dtypes == [
        *SILVER_TYPES["causal_data"].items()
    ]
    assert to_multiset(stored_df.drop(LOAD_TIME_COLUMN)) == to_multiset(
        [(7, None, 7, " E ", None, 0, 0, 0)]
    )
    assert stored_df.toArrow()[LOAD_TIME_COLUMN][0].as_py() >= start_time


@pytest.mark.parametrize(
    ("column", "value", "misfit_rows"),
    [
        ("store_id", " ", 1),
        ("store_id", 7.5, 1),
        ("week_no", 40_000, 1),
        ("is_ambiguous_promotion", None, 2),
        ("colour", "red", 0),
    ],
)
def test_schema_mismatch_rejects_entire_write(spark, column, value, misfit_rows):
    warehouse = Warehouse.scratch(spark)
    valid_df = create_df(spark, "product_id bigint", [(1,), (2,)])
    warehouse.refresh_table(SILVER, "causal_data", valid_df.limit(1))
    invalid_df = valid_df.withColumn(column, when(col("product_id") == 2, value))
    for write in (warehouse.refresh_table, warehouse.append):
        with pytest.raises(
            SchemaMismatchError, match=f"silver.causal_data .* {column}"
        ) as exc_info:
            write(SILVER, "causal_data", invalid_df)
        assert (exc_info.value.rows_offered, exc_info.value.misfit_rows) == (
            2,
            misfit_rows,
        )
    assert to_multiset(warehouse.table(SILVER, "causal_data"), "product_id") == {
        (1,): 1
    }
