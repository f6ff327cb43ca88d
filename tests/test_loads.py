"""End-to-end tests that load synthetic, dirty CSV feeds into a warehouse and audit it."""

import logging
from datetime import UTC, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext

from tests.odd_shop import csv_line, generate_dirty_feeds
from tests.support import (
    assert_tables_equal,
    to_multiset,
    run_sql_with_definitions,
    run_sql,
    write_tables,
)
from tillhouse import cli
from tillhouse.definitions import definition
from tillhouse.layers import (
    GOLD_RELATIONS,
    Layer,
    open_bronze,
    open_stored_bronze,
    open_stored_silver,
)
from tillhouse.plans import loads, queries, refresh
from tillhouse.plans.steps import StepFailed
from tillhouse.schemas import COUPON, FEEDS, LOAD_TIME_COLUMN
from tillhouse.sources.tables import read_csv_feed
from tillhouse.sources.warehouse import BRONZE, GOLD, SILVER, Warehouse

SILVER_DEFINITIONS = {name: f"clean_{name}" for name in FEEDS} | {
    "hh_demographic": "add_unknown_households",
    "transaction_data": "clean_transactions",
}


def write_feeds(output_dir: Path, feeds: dict) -> str:
    for name, feed in FEEDS.items():
        lines = map(csv_line, [feed.columns, *feeds.get(name, [])])
        (output_dir / f"{name}.csv").write_text(
            "".join(f"{line}\n" for line in lines), "utf-8"
        )
    return str(output_dir)


@pytest.fixture(scope="module")
def feed_dir(tmp_path_factory):
    return write_feeds(tmp_path_factory.mktemp("feeds"), generate_dirty_feeds())


@pytest.fixture(scope="module")
def landed(tmp_path_factory):
    """Write the same feeds as Parquet, converting empty strings to null as the CSV reader does."""
    feeds = {
        name: [[None if value == "" else value for value in row] for row in rows]
        for name, rows in generate_dirty_feeds().items()
    }
    return write_tables(tmp_path_factory.mktemp("landed"), **feeds)


@pytest.fixture(scope="module")
def refreshed(spark, feed_dir, tmp_path_factory):
    warehouse = Warehouse(
        spark, str(tmp_path_factory.mktemp("stored") / "the shop's data"), "shop"
    )
    return warehouse, refresh.refresh_warehouse(warehouse, feed_dir)


def assert_fully_loaded(warehouse, data_dir):
    bronze = open_stored_bronze(warehouse)
    silver = open_stored_silver(warehouse)
    for name, definition_name in SILVER_DEFINITIONS.items():
        assert_tables_equal(bronze[name].toArrow(), run_sql(data_dir, f"FROM {name}"))
        assert_tables_equal(
            silver[name].toArrow(), run_sql(data_dir, definition(definition_name))
        )


def test_read_csv_feed_preserves_raw_text(spark, tmp_path):
    path = tmp_path / "coupon.csv"
    path.write_bytes('\N{BOM}1, 2 ,3\r\n"a,b",\\\r\n,,\r\n#4,\x00x,""\r\n'.encode())
    records = [
        ("1", " 2 ", "3"),
        ('"a', 'b"', "\\"),
        (None, None, None),
        ("#4", "\x00x", '""'),
    ]
    assert to_multiset(
        read_csv_feed(spark, str(path), COUPON, header=False)
    ) == to_multiset(records)
    assert to_multiset(read_csv_feed(spark, str(path), COUPON)) == to_multiset(
        records[1:]
    )


def test_refresh_writes_bronze_and_silver(refreshed, landed):
    warehouse, _ = refreshed
    assert_fully_loaded(warehouse, landed)
    for name in FEEDS:
        assert (
            warehouse.table(SILVER, name)
            .filter(f"{LOAD_TIME_COLUMN} IS NULL")
            .isEmpty()
        )


@pytest.mark.parametrize("relation", GOLD_RELATIONS)
def test_gold_can_be_queried_by_name(spark, refreshed, landed, relation):
    gold_df = spark.sql(f"SELECT * FROM shop_gold.{relation}")
    assert_tables_equal(gold_df.toArrow(), run_sql(landed, definition(relation)))


def test_refresh_reports_all_tables_and_checks(spark, refreshed, landed):
    warehouse, summary_df = refreshed
    expected = run_sql_with_definitions(
        landed,
        "SELECT 'silver' AS layer, table_name, rule, status FROM silver_quality_report "
        "UNION ALL SELECT 'gold', table_name, rule, status FROM gold_quality_report",
    )
    report_df = spark.table("shop_audit.quality_report")
    assert to_multiset(report_df, *expected.columns) == to_multiset(
        expected.itertuples(index=False)
    )
    assert summary_df.count() == 27
    for layer, name, row_count, checks_run, checks_failed in summary_df.collect():
        table_checks = expected[
            (expected.layer == layer) & (expected.table_name == name)
        ]
        assert (checks_run, checks_failed) == (
            len(table_checks),
            sum(table_checks.status == "FAIL"),
        )
        assert row_count == warehouse.table(layer, name).count()


@pytest.mark.parametrize("name", ["product_promotion_lift", "reconcile_weekly_sales"])
def test_queries_can_read_stored_warehouse(spark, refreshed, landed, name):
    result_df = cli.discover_queries()[name](spark, refreshed[0].location)
    assert_tables_equal(result_df.toArrow(), run_sql(landed, definition(name)))


def test_refresh_table_overwrites_existing_rows(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), "twice")
    for count in (5, 3, 3, 0):
        metrics = warehouse.refresh_table(BRONZE, "numbers", spark.range(count))
        assert metrics == {"row_count": count}
        assert spark.table("twice_bronze.numbers").count() == count


def test_load_timestamp_can_be_overridden(spark, odd_shop):
    load_time = datetime(2021, 3, 4, 5, 6, tzinfo=UTC)
    timestamps = queries.stamped_table(spark, odd_shop, at=load_time).toArrow()[
        LOAD_TIME_COLUMN
    ]
    assert set(timestamps.to_pylist()) == {load_time}


@pytest.mark.parametrize("bad_row", [("too", "few"), ("one", "field", "too", "many")])
def test_bronze_load_stops_at_first_malformed_feed(spark, tmp_path, bad_row):
    feed_dir = write_feeds(tmp_path, {"campaign_table": [bad_row]})
    warehouse = Warehouse.scratch(spark)
    with pytest.raises(StepFailed, match=r"bronze step 2 \(campaign_table\)"):
        loads.load_bronze(warehouse, feed_dir)
    tables = spark.catalog.listTables(warehouse.database(BRONZE))
    assert [table.name for table in tables if not table.isTemporary] == [
        "campaign_desc"
    ]


class FailingWarehouse(Warehouse):
    """A warehouse whose tasks fail, by a made-up fault, while writing silver's products."""

    def refresh_table(self, layer, table, df, *metrics, **options):
        if (layer, table) == (SILVER, "product"):
            df = df.filter("assert_true(product_id != 105, 'disk lost') IS NULL")
        return super().refresh_table(layer, table, df, *metrics, **options)


def test_failed_load_resumes_and_new_run_id_reruns_all_steps(
    spark, feed_dir, landed, tmp_path, caplog
):
    def load_and_count_skipped_steps(run_id):
        caplog.clear()
        warehouse = Warehouse(spark, str(tmp_path), "resumed")
        refresh.load_feeds(warehouse, feed_dir, run_id)
        assert_fully_loaded(warehouse, landed)
        return caplog.text.count("was finished earlier")

    caplog.set_level(logging.INFO, "tillhouse")
    with pytest.raises(StepFailed, match="disk lost") as exc_info:
        refresh.load_feeds(
            FailingWarehouse(spark, str(tmp_path), "broken"), feed_dir, "monday"
        )
    assert (exc_info.value.layer, exc_info.value.step, exc_info.value.table) == (
        SILVER,
        7,
        "product",
    )
    assert load_and_count_skipped_steps("monday") == 8 + 6
    assert load_and_count_skipped_steps("tuesday") == 0


def test_task_retries_do_not_lose_or_duplicate_rows(spark, landed):
    def fail_on_first_attempt(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("made-up loss of an executor")

    def read_flaky_table(name):
        df = open_bronze(spark, landed)[name]
        is_large = name in ("causal_data", "transaction_data")
        return df.mapInArrow(fail_on_first_attempt, df.schema) if is_large else df

    warehouse = Warehouse.scratch(spark)
    log_df = loads.load_silver(warehouse, Layer(spark, FEEDS, read_flaky_table))

    assert_tables_equal(log_df.toArrow(), run_sql(landed, definition("load_silver")))
    sales_df = open_stored_silver(warehouse).sales
    assert_tables_equal(
        sales_df.toArrow(), run_sql(landed, definition("clean_transactions"))
    )


def test_cli_audits_and_queries_warehouse(spark, refreshed, tmp_path, capsys):
    warehouse_args = ["--warehouse", refreshed[0].location, "--name", "attached"]
    assert (
        cli.main(
            [
                "sql",
                *warehouse_args,
                "SELECT max(day_number) FROM attached_gold.dim_date",
            ]
        )
        == 0
    )
    assert "719" in capsys.readouterr().out
    assert cli.main(["audit", *warehouse_args]) == cli.EXIT_CHECKS_FAILED

    output_path = str(tmp_path / "counts")
    assert (
        cli.main(
            [
                "query",
                "exposure_counts",
                "--data",
                warehouse_args[1],
                "--output",
                output_path,
            ]
        )
        == 0
    )
    assert spark.read.parquet(output_path).count() == 2


def test_cli_reports_missing_feed(spark, tmp_path, caplog):
    options = [
        "--feeds",
        str(tmp_path),
        "--warehouse",
        str(tmp_path / "new"),
        "--name",
        "missing",
    ]
    assert cli.main(["refresh", *options]) == cli.EXIT_LOAD_FAILED
    assert "bronze step 1 (campaign_desc) failed" in caplog.text


@pytest.mark.parametrize(
    ("fact", "time"),
    [("fact_transactions", "day_number"), ("fact_store_promotion", "week_no")],
)
def test_large_fact_tables_are_sorted_by_time_within_files(refreshed, fact, time):
    warehouse, _ = refreshed
    files = Path(warehouse.path(GOLD, fact).removeprefix("file:")).glob("*.parquet")
    times_per_file = [
        pq.read_table(file)[time].drop_null().to_pylist() for file in files
    ]
    assert any(len(set(times)) > 1 for times in times_per_file)
    assert all(times == sorted(times) for times in times_per_file)
