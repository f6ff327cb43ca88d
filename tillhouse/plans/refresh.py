"""End-to-end warehouse refresh, from CSV feeds to an audited star schema."""

import operator
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from tillhouse.layers import Layer, open_stored_bronze, open_stored_silver
from tillhouse.operators.relational import union_with_label
from tillhouse.operators.repeats import count_distinct_rows
from tillhouse.plans.loads import load_bronze, load_silver, publish_gold
from tillhouse.quality.audits import gold_quality_report, silver_quality_report
from tillhouse.quality.checks import FAIL
from tillhouse.runtime import run_concurrently, timed
from tillhouse.sources.warehouse import AUDIT, BRONZE, GOLD, SILVER, Warehouse


def load_feeds(
    warehouse: Warehouse, feed_dir: str, run_id: str | None = None
) -> DataFrame:
    """Load bronze and then silver, and return the bronze load log.

    Safe to retry after a failure, with no cleanup. A retry with the same ``run_id`` resumes from
    the failed step; without a ``run_id`` it restarts from the beginning.
    """
    bronze_log = load_bronze(warehouse, feed_dir, run_id=run_id)
    load_silver(warehouse, run_id=run_id)
    return bronze_log


def refresh_warehouse(
    warehouse: Warehouse,
    feed_dir: str,
    run_id: str | None = None,
    expected_unknown_mailers: int | None = None,
) -> DataFrame:
    """Load all three layers, each from its stored upstream layer, and audit silver and gold.

    A load error aborts the run with ``StepFailed``, and ``run_id`` works as in ``load_feeds``.
    Failed checks neither abort the run nor remove data. Every check is logged and written to
    ``<name>_audit.quality_report``. Returns each table's row count, checks run and checks failed.
    """
    with timed("warehouse refresh"):
        bronze_log = load_feeds(warehouse, feed_dir, run_id)
        silver = open_stored_silver(warehouse)
        audits = {
            SILVER: lambda: silver_quality_report(silver, expected_unknown_mailers),
            GOLD: lambda: gold_quality_report(
                publish_gold(warehouse, silver, run_id), silver
            ),
        }
        reports = run_concurrently(warehouse.spark, operator.call, audits.values())
        report = union_with_label(dict(zip(audits, reports)), "layer")
        warehouse.refresh_table(AUDIT, "quality_report", report.hint("rebalance"))

    bronze_counts = bronze_log.select(
        lit(BRONZE).alias("layer"), "table_name", "row_count"
    )
    return (
        report.unionByName(bronze_counts, allowMissingColumns=True)
        .groupBy("layer", "table_name")
        .agg(
            F.max("row_count").alias("row_count"),
            count("rule").alias("checks_run"),
            count_if(col("status") == FAIL).alias("checks_failed"),
        )
    )


def _measure_layer_tables(
    warehouse: Warehouse, metric_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    def measure_layer(layer: Layer) -> DataFrame:
        table_metrics = run_concurrently(warehouse.spark, metric_fn, layer.values())
        return union_with_label(dict(zip(layer, table_metrics)), "table_name")

    bronze = open_stored_bronze(warehouse)
    silver = open_stored_silver(warehouse)
    return union_with_label(
        {BRONZE: measure_layer(bronze), SILVER: measure_layer(silver)}, "layer"
    )


def report_row_counts(warehouse: Warehouse) -> DataFrame:
    """Return total and distinct row counts per bronze and silver table, to verify a recovery."""
    return _measure_layer_tables(warehouse, count_distinct_rows)


def count_nulls(table: DataFrame) -> DataFrame:
    """Return one row with the table's ``row_count`` and total null count, ``null_fields``."""
    null_count_expr = " + ".join(
        f"count(*) - count(`{column}`)" for column in table.columns
    )
    return table.selectExpr(
        "count(*) AS row_count", f"{null_count_expr} AS null_fields"
    )


def report_null_counts(warehouse: Warehouse) -> DataFrame:
    """Return row and null counts per bronze and silver table, to show what a reload changed."""
    return _measure_layer_tables(warehouse, count_nulls)
