"""Entry points that run each stream over a folder of raw tables until all input is processed.

Rerunning with the same ``location`` resumes from the checkpoint and processes only new files.
Without a ``location``, the stream writes to a temporary one in the shared scratch folder.
"""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.layers import open_silver
from tillhouse.schemas import FEED_LINES, LOAD_TIME_COLUMN
from tillhouse.sources.scratch import create_scratch_folder
from tillhouse.sources.tables import stream_raw
from tillhouse.streaming import figures, silver


def _resolve_location(spark: SparkSession, location: str | None) -> str:
    return location or create_scratch_folder(spark, "stream")


def stream_load_transactions(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Parse and cleanse delivered sales files, loading each usable line exactly once."""
    lines = stream_raw(spark, data_dir, FEED_LINES)
    return (
        silver.load_transactions(lines, _resolve_location(spark, location))
        .catch_up()
        .drop(LOAD_TIME_COLUMN)
    )


def stream_placement_merge(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Merge new, late and re-sent placements into the placement table."""
    placements = stream_raw(spark, data_dir, "causal_data")
    return silver.placement_merge(
        placements, _resolve_location(spark, location)
    ).catch_up()


def stream_unknown_households(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Return the demographics plus a placeholder for each unknown household seen in sales."""
    sales = stream_raw(spark, data_dir, "transaction_data")
    demographics = open_silver(spark, data_dir).demographics
    return silver.unknown_households(
        sales, demographics, _resolve_location(spark, location)
    ).catch_up()


def stream_redemption_events(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Deduplicate redemptions and check them against coupons, target lists and campaign dates."""
    silver_tables = open_silver(spark, data_dir)
    return silver.redemption_events(
        stream_raw(spark, data_dir, "coupon_redempt"),
        silver_tables.usable_rows("coupon"),
        silver_tables.usable_rows("campaign_table"),
        silver_tables.usable_rows("campaign_desc"),
        _resolve_location(spark, location),
    ).catch_up()


def stream_campaign_daily_sales(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Aggregate daily sales for the households that each campaign targets."""
    sales = stream_raw(spark, data_dir, "transaction_data")
    windows = open_silver(spark, data_dir).windows
    return figures.campaign_daily_sales(
        sales, windows, _resolve_location(spark, location)
    ).catch_up()


def stream_campaign_lift(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Update the campaign lift table with new sales."""
    sales = stream_raw(spark, data_dir, "transaction_data")
    silver_tables = open_silver(spark, data_dir)
    location = _resolve_location(spark, location)
    return figures.campaign_lift(
        sales, silver_tables.products, silver_tables.windows, location
    ).catch_up()


def stream_sales_quality(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Update the running counts of rejected and suspect sales lines per store."""
    sales = stream_raw(spark, data_dir, "transaction_data")
    products = open_silver(spark, data_dir).usable_rows("product")
    return figures.sales_quality(
        sales, products, _resolve_location(spark, location)
    ).catch_up()
