"""Tests for parsing late-arriving files and merging them exactly once. Bad lines are synthetic."""

import pytest
from pyspark.sql.functions import col

from tests.odd_shop import csv_line
from tests.support import (
    assert_tables_equal,
    to_multiset,
    build_feed_lines,
    product,
    run_sql,
    count_parquet_rows,
)
from tillhouse.definitions import definition
from tillhouse.layers import open_silver
from tillhouse.plans.incremental import ProductCatalogueTable, IncrementalLiftTable
from tillhouse.schemas import COUPON, FEED_LINES
from tillhouse.sources import queries
from tillhouse.sources.deliveries import parse_delivery
from tillhouse.sources.tables import read_raw


def test_parser_skips_header_and_separates_malformed_lines(spark):
    lines = ["1,2,3", '"a, b ,\\\r', ",,", "", "x,y", "w,x,y,z", "a,b,c\r\r"]
    lines_df = spark.createDataFrame(build_feed_lines({("coupon", "a.csv"): lines}))
    delivery = parse_delivery(lines_df, COUPON)
    assert to_multiset(delivery.records.drop("file_name")) == to_multiset(
        [(2, '"a', " b ", "\\"), (3, None, None, None), (7, "a", "b", "c\r")]
    )
    assert to_multiset(delivery.malformed) == to_multiset(
        [("a.csv", 4, 1, ""), ("a.csv", 5, 2, "x,y"), ("a.csv", 6, 4, "w,x,y,z")]
    )


def test_malformed_sales_lines_are_quarantined(spark, odd_shop, tmp_path):
    queries.read_feed(spark, odd_shop, rejects_dir=str(tmp_path))
    rejects_df = spark.read.parquet(f"{tmp_path}/*")
    assert to_multiset(
        rejects_df, "file_name", "line_no", "field_count"
    ) == to_multiset(
        [("sales_2.csv", 402, 1), ("sales_2.csv", 403, 2), ("sales_2.csv", 405, 23)]
    )


def test_product_upsert_keeps_latest_record_and_is_idempotent(
    spark, odd_shop, tmp_path
):
    lines_df = read_raw(spark, odd_shop, FEED_LINES)
    catalogue = ProductCatalogueTable(spark, str(tmp_path))
    catalogue.initialise(open_silver(spark, odd_shop).products)

    changed_df = catalogue.merge(lines_df).filter("action != 'kept'")
    assert to_multiset(
        changed_df, "product_id", "commodity_desc", "action"
    ) == to_multiset(
        [
            (101, 'THE "BEST', "replaced"),
            (104, "TARTS", "replaced"),
            (200, None, "inserted"),
        ]
    )
    after_first_merge = to_multiset(catalogue.read())
    catalogue.merge(lines_df)
    assert to_multiset(catalogue.read()) == after_first_merge


@pytest.mark.parametrize("order", [["p1", "p2", "p1"], ["p2", "p1"]])
def test_older_file_does_not_overwrite_newer_records(spark, odd_shop, tmp_path, order):
    catalogue = ProductCatalogueTable(spark, str(tmp_path))
    catalogue.initialise(open_silver(spark, odd_shop).products)
    for name in order:
        lines = build_feed_lines(
            {("product", f"{name}.csv"): ["", csv_line(product(104, name))]}
        )
        merged_df = catalogue.merge(spark.createDataFrame(lines))
    assert to_multiset(
        merged_df.filter("product_id = 104"), "commodity_desc", "action"
    ) == {("p2", "kept"): 1}


@pytest.fixture
def stored_lift(spark, odd_shop, tmp_path):
    silver = open_silver(spark, odd_shop)
    lift_table = IncrementalLiftTable(str(tmp_path), silver.products, silver.windows)
    lift_table.initialise(silver.sales)
    return lift_table


def assert_fully_refreshed(lift_table, data_dir):
    expected = run_sql(data_dir, definition("incremental_lift_refresh"))
    assert {"new", "changed"} <= set(expected["change"].to_pylist())
    assert_tables_equal(lift_table.read().toArrow(), expected.drop_columns("change"))


def test_overlapping_and_replayed_deliveries_are_merged_exactly_once(
    spark, odd_shop, stored_lift
):
    lines_df = read_raw(spark, odd_shop, FEED_LINES)
    stored_lift.merge(lines_df.filter("line_no < 150"))
    stored_lift.merge(lines_df)
    assert set(to_multiset(stored_lift.merge(lines_df), "change")) == {("same",)}
    assert_fully_refreshed(stored_lift, odd_shop)


def test_small_delivery_writes_only_affected_pairs(
    spark, odd_shop, stored_lift, tmp_path
):
    initial_count = count_parquet_rows(tmp_path / "lift")
    lines_df = read_raw(spark, odd_shop, FEED_LINES).filter(
        "file_name = 'sales_1.csv' AND line_no < 8"
    )
    changed_count = stored_lift.merge(lines_df).filter("change != 'same'").count()
    # A zero-value sales line causes two more pairs to be rewritten without changing them.
    assert (
        initial_count,
        changed_count,
        count_parquet_rows(tmp_path / "lift") - initial_count,
    ) == (43, 2, 4)


def test_merge_recovers_from_interrupted_merges(
    spark, odd_shop, stored_lift, monkeypatch
):
    def simulate_crash(*_):
        raise OSError("made-up crash")

    lines_df = read_raw(spark, odd_shop, FEED_LINES)
    batches = [lines_df.filter(col("line_no") % 3 == i) for i in range(3)]
    for batch, failing_step in zip(
        batches,
        [(IncrementalLiftTable, "_add_totals"), (IncrementalLiftTable, "_update_lift")],
    ):
        with monkeypatch.context() as patch, pytest.raises(OSError):
            patch.setattr(*failing_step, simulate_crash)
            stored_lift.merge(batch)
    stored_lift.merge(batches[2])
    assert_fully_refreshed(stored_lift, odd_shop)
