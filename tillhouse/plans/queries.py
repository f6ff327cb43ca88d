"""Load, merge and analysis jobs over a directory of raw tables.

Jobs that write tables accept a ``warehouse`` or a ``location``. If it is omitted, they do a trial
run in the shared scratch directory.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.layers import open_bronze, open_silver, open_stored_silver
from tillhouse.operators.relational import count_table_rows
from tillhouse.plans import loads, study
from tillhouse.plans.incremental import ProductCatalogueTable, IncrementalLiftTable
from tillhouse.schemas import FEED_LINES
from tillhouse.sources.scratch import create_scratch_folder
from tillhouse.sources.tables import read_raw
from tillhouse.sources.warehouse import Warehouse, add_load_time


def load_silver(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the eight silver tables and return the counts of rows read, rejected and written."""
    return loads.load_silver(
        warehouse or Warehouse.scratch(spark), open_bronze(spark, data_dir)
    )


def refresh_table(
    spark: SparkSession,
    data_dir: str,
    table: str = "product",
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Rebuild one silver table from bronze and return the stored result."""
    warehouse = warehouse or Warehouse.scratch(spark)
    loads.refresh_silver_table(warehouse, table, open_bronze(spark, data_dir))
    return open_stored_silver(warehouse)[table]


def stamped_table(
    spark: SparkSession,
    data_dir: str,
    table: str = "product",
    at: datetime | None = None,
) -> DataFrame:
    """Return a silver table as a load would write it, with load timestamp ``at`` (default: now)."""
    return add_load_time(open_silver(spark, data_dir)[table], at)


def publish_gold(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish the star schema as views and return the row count of each."""
    silver = open_silver(spark, data_dir)
    return count_table_rows(
        loads.publish_gold_views(warehouse or Warehouse.scratch(spark), silver)
    )


def lift_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten and bottom ten reliable pairs by campaign lift."""
    silver = open_silver(spark, data_dir)
    return study.lift_study(silver.sales, silver.products, silver.windows).extremes


def upsert_product_delivery(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Initialise the product catalogue and upsert the delivered product changes."""
    catalogue = ProductCatalogueTable(
        spark, location or create_scratch_folder(spark, "catalogue")
    )
    catalogue.initialise(open_silver(spark, data_dir).products)
    return catalogue.merge(read_raw(spark, data_dir, FEED_LINES))


def incremental_lift_refresh(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Initialise the lift table and incrementally merge the delivered sales."""
    silver = open_silver(spark, data_dir)
    lift_table = IncrementalLiftTable(
        location or create_scratch_folder(spark, "lift"),
        silver.products,
        silver.windows,
    )
    lift_table.initialise(silver.sales)
    return lift_table.merge(read_raw(spark, data_dir, FEED_LINES))
