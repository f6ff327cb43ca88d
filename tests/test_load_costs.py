"""Test that loads and the lift view avoid unnecessary per-row work. All data is synthetic."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import Observation

from tests.support import (
    to_multiset,
    configured,
    product,
    raw,
    make_transaction,
    write_tables,
)
from tillhouse.layers import open_bronze, open_silver
from tillhouse.operators import lift
from tillhouse.plans import loads
from tillhouse.schemas import TRANSACTION_DATA
from tillhouse.sources.layouts import TableSchema, SchemaMismatchError
from tillhouse.sources.warehouse import BRONZE, SILVER, Warehouse

SALES_TABLE = TRANSACTION_DATA.name


class PlanCapturingWarehouse(Warehouse):
    """Warehouse that captures the optimized plan of the latest sales table refresh."""

    def refresh_table(self, layer, table, df, *metrics, **options):
        if table == SALES_TABLE:
            self.plan = df._jdf.queryExecution().optimizedPlan().toString()
        return super().refresh_table(layer, table, df, *metrics, **options)


def test_sales_refresh_and_append_use_zstd_without_dictionary_encoding(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), "plain_sales")
    sales_df = raw(spark, TRANSACTION_DATA, [make_transaction(1)] * 100)
    warehouse.refresh_table(BRONZE, SALES_TABLE, sales_df)
    warehouse.append(BRONZE, SALES_TABLE, sales_df)

    assert to_multiset(warehouse.table(BRONZE, SALES_TABLE)) == to_multiset(
        sales_df.union(sales_df)
    )
    column_chunks = [
        pq.read_metadata(file).row_group(0).column(0)
        for file in tmp_path.rglob("*.parquet")
    ]
    assert {
        (chunk.compression, chunk.has_dictionary_page) for chunk in column_chunks
    } == {("ZSTD", False)}


def test_silver_load_counts_sales_rows_only_on_write(spark, tmp_path):
    warehouse = PlanCapturingWarehouse(spark, str(tmp_path / "stored"), "counted_once")
    data_dir = write_tables(
        tmp_path / "raw",
        transaction_data=[
            make_transaction(1),
            make_transaction(1),
            make_transaction("n/a"),
        ],
    )
    log_df = loads.load_silver(warehouse, open_bronze(spark, data_dir))

    assert to_multiset(log_df.filter(log_df.table_name == SALES_TABLE)) == to_multiset(
        [(8, SALES_TABLE, 3, 1, 2, "OK")]
    )
    assert "CollectMetrics" not in warehouse.plan


def test_matching_schema_adds_no_projection_after_metrics(spark):
    observed_df = TableSchema("numbers", {"id": "bigint"}).observed(
        spark.range(3), Observation()
    )
    assert (
        observed_df._jdf.queryExecution().optimizedPlan().nodeName() == "CollectMetrics"
    )


def test_null_flag_is_rejected_even_when_no_cast_is_needed(spark, tmp_path):
    df = spark.range(3).selectExpr("int(nullif(id, 2)) AS is_ambiguous_promotion")
    with pytest.raises(SchemaMismatchError) as exc_info:
        Warehouse(spark, str(tmp_path), "null_flag").refresh_table(
            SILVER, "causal_data", df
        )
    assert exc_info.value.columns == ["is_ambiguous_promotion"]
    assert (exc_info.value.rows_offered, exc_info.value.misfit_rows) == (3, 1)


@pytest.mark.parametrize(
    ("min_days", "broadcast_limit", "totalled", "reported"),
    [(5, "10m", {1}, [1]), (5, "-1", {1, 2}, [1]), (0, "10m", {1, 2}, [1, 2])],
)
def test_lift_prefilters_untargeted_households_when_possible(
    spark, tmp_path, monkeypatch, min_days, broadcast_limit, totalled, reported
):
    data_dir = write_tables(
        tmp_path,
        transaction_data=[
            make_transaction(household, day)
            for household in (1, 2)
            for day in range(1, 11)
        ],
        product=[product(100, "TEA")],
        campaign_desc=[("Themed", 1, 6, 10)],
        campaign_table=[("Themed", 1, 1)] * 2,
    )
    silver = open_silver(spark, data_dir)
    original_pair_totals = lift.pair_totals
    aggregated_households = set()
    inputs = silver.sales, silver.products, silver.windows

    def spy_pair_totals(sales_df, *lookups):
        aggregated_households.update(row.household_key for row in sales_df.collect())
        return original_pair_totals(sales_df, *lookups)

    monkeypatch.setattr(lift, "pair_totals", spy_pair_totals)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        rows = lift.fact_campaign_lift(*inputs, min_days).collect()
    assert aggregated_households == totalled
    assert sorted(row.household_key for row in rows) == reported
    assert sorted(rows) == sorted(
        lift.compute_category_day_lift(
            original_pair_totals(*inputs), min_days
        ).collect()
    )
