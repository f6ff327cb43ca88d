"""Streaming jobs that maintain campaign and data quality metrics, with no limit on late data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, isnull
from pyspark.sql.types import StructType

from tillhouse.functions.days import is_in_calendar
from tillhouse.functions.money import TOTAL_TYPE, from_cents
from tillhouse.functions.parsing import parse_column
from tillhouse.operators import cleanse, lift
from tillhouse.operators.exposure import attach_campaigns, shopping_days
from tillhouse.operators.joins import prepare_for_skew_join, null_safe_semi_join
from tillhouse.schemas import TRANSACTION_DATA
from tillhouse.sources.versioned import VersionedTable
from tillhouse.streaming.sinks import TableStream, create_merge_sink

_CAMPAIGN_DAY_KEY = ("campaign", "day")
_DAILY_METRICS_SCHEMA = f"campaign smallint, day smallint, line_count bigint, household_count bigint, spend {TOTAL_TYPE}"


def _compute_metric_deltas(
    new_totals: DataFrame, prior_totals: DataFrame, windows: DataFrame
) -> DataFrame:
    """Return increments per campaign and day, not recounting households in ``prior_totals``."""
    counted_keys = prior_totals.selectExpr(
        "household_key", "day", "true AS was_counted"
    ).distinct()
    return (
        attach_campaigns(
            new_totals.join(counted_keys, ["household_key", "day"], "left"), windows
        )
        .groupBy(*_CAMPAIGN_DAY_KEY)
        .agg(
            F.sum("line_count").alias("line_count"),
            count_if(isnull("was_counted")).alias("household_count"),
            from_cents(F.sum("spend_cents")).alias("spend"),
        )
    )


def _sum_metrics(parts: DataFrame) -> DataFrame:
    metric_types = [
        (name, dtype) for name, dtype in parts.dtypes if name not in _CAMPAIGN_DAY_KEY
    ]
    sums = (F.sum(name).cast(dtype).alias(name) for name, dtype in metric_types)
    return parts.groupBy(*_CAMPAIGN_DAY_KEY).agg(*sums)


def campaign_daily_sales(
    raw_sales: DataFrame,
    windows: DataFrame,
    location: str,
    days_per_partition: int = 28,
) -> TableStream:
    """Maintain daily line count, household count and spend for each campaign's target households.

    A household must be counted once per day even if its lines span several batches, so the stream
    also stores the household-day pairs seen in each batch. Each batch writes only its deltas.
    """
    spark = raw_sales.sparkSession
    sales = cleanse.clean_transactions(raw_sales).filter("day IS NOT NULL")
    partition_expr = expr(f"day DIV {days_per_partition}")
    household_days = VersionedTable(
        spark, f"{location}/household_days", partition=partition_expr
    )
    schema = StructType.fromDDL(_DAILY_METRICS_SCHEMA)
    table = VersionedTable(
        spark, f"{location}/table", schema, key=_CAMPAIGN_DAY_KEY, combine=_sum_metrics
    )

    def merge_batch(batch_df: DataFrame, version: int) -> None:
        household_days.append(shopping_days(batch_df), version)
        new_totals = household_days.changes(version, version)
        prior_totals = null_safe_semi_join(
            household_days.changes(0, version - 1, near=new_totals),
            new_totals,
            ["household_key", "day"],
        )
        table.append(_compute_metric_deltas(new_totals, prior_totals, windows), version)

    return create_merge_sink(
        table,
        sales.select("household_key", "day", "sales_value"),
        location,
        merge_batch,
    )


def campaign_lift(
    raw_sales: DataFrame, products: DataFrame, windows: DataFrame, location: str
) -> TableStream:
    """Incrementally maintain ``fact_campaign_lift``.

    Running totals are held in Spark's state store, and each batch upserts only the pairs that it
    changed. Day counts never decrease, so no deletes are needed.
    """
    sales = cleanse.clean_transactions(raw_sales)
    updates = lift.compute_running_lift(lift.running_totals(sales, products, windows))
    table = VersionedTable(
        sales.sparkSession, f"{location}/table", updates.schema, key=lift.PAIR_KEY
    )
    return create_merge_sink(table, updates, location, table.append)


def _count_violations_per_store(lines: DataFrame, products: DataFrame) -> DataFrame:
    is_usable = col("kept")
    is_negative = expr("sales_value < 0 OR quantity < 0")
    known_products = products.selectExpr("product_id", "true AS catalogued").distinct()
    return (
        lines.join(prepare_for_skew_join(known_products), "product_id", "left")
        .groupBy("store_id")
        .agg(
            count("*").alias("rows_seen"),
            count_if(~is_usable).alias("rows_rejected"),
            count_if(is_usable & isnull("day")).alias("null_days"),
            count_if(is_usable & ~is_in_calendar("day")).alias("off_calendar_days"),
            count_if(is_usable & is_negative).alias("negative_lines"),
            count_if(is_usable & isnull("catalogued")).alias("unknown_products"),
        )
    )


def sales_quality(
    raw_sales: DataFrame, products: DataFrame, location: str
) -> TableStream:
    """Maintain counts of rejected and suspect lines per store. Violations never fail the stream.

    Lines with a missing or unparseable store are grouped under a null ``store_id``.
    """
    checked_columns = ("store_id", "product_id", "day", "quantity", "sales_value")
    lines = raw_sales.select(
        *(
            parse_column(column, TRANSACTION_DATA.types[column]).alias(column)
            for column in checked_columns
        ),
        cleanse.is_usable(TRANSACTION_DATA).eqNullSafe(True).alias("kept"),
    )
    schema = _count_violations_per_store(lines, products).schema
    table = VersionedTable(raw_sales.sparkSession, f"{location}/table", schema)

    def merge_batch(batch_df: DataFrame, version: int) -> None:
        partial_counts = table.read().union(
            _count_violations_per_store(batch_df, products)
        )
        sums = (F.sum(column).alias(column) for column in partial_counts.columns[1:])
        table.replace(partial_counts.groupBy("store_id").agg(*sums), version)

    return create_merge_sink(table, lines, location, merge_batch)
