"""Incrementally maintained tables that merge late-arriving data without a full refresh."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, max_by, struct, when

from tillhouse.operators import cleanse, lift
from tillhouse.operators.joins import null_safe_semi_join
from tillhouse.schemas import PRODUCT, TRANSACTION_DATA
from tillhouse.sources.deliveries import LINE_KEY, parse_delivery
from tillhouse.sources.scratch import materialize
from tillhouse.sources.versioned import VersionedTable


class ProductCatalogueTable:
    """The cleansed product catalogue at ``location``, updated by upserting delivered changes.

    Each delivered row is stored with an ``origin`` struct of its source file name and line number.
    """

    def __init__(self, spark: SparkSession, location: str):
        self._table = VersionedTable(spark, location, key=["product_id"])

    def initialise(self, products: DataFrame) -> None:
        """Write the initial catalogue, unless one already exists at the location."""
        null_origin = lit(None).cast("struct<file_name: string, line_no: bigint>")
        self._table.append(products.withColumn("origin", null_origin), version=0)

    def read(self) -> DataFrame:
        return self._table.read().drop("origin")

    def merge(self, feed_lines: DataFrame) -> DataFrame:
        """Upsert the product records in ``feed_lines`` and return the updated catalogue.

        For each product, the last valid line of its latest file replaces all its stored rows,
        unless those have a later origin. Merges are therefore idempotent and order-independent.
        The ``action`` column marks each row as ``kept``, ``replaced`` or ``inserted``.
        """
        existing = self._table.read()
        records = parse_delivery(feed_lines, PRODUCT).records
        existing_origins = existing.groupBy("product_id").agg(
            F.max("origin").alias("stored_origin"), lit("replaced").alias("action")
        )
        changes = materialize(
            cleanse.cast_products(records, keep=LINE_KEY)
            .withColumn("origin", struct(*LINE_KEY))
            .groupBy("product_id")
            .agg(max_by(struct(*existing.columns), "origin").alias("row"))
            .join(existing_origins, "product_id", "left")
            .filter("stored_origin IS NULL OR row.origin >= stored_origin")
            .selectExpr("row.*", "coalesce(action, 'inserted') AS action"),
            "product-changes",
        )
        self._table.append(changes.drop("action"), self._table.version + 1)
        merged = self.read().join(
            changes.select("product_id", "action"), "product_id", "left"
        )
        return merged.fillna({"action": "kept"})


class IncrementalLiftTable:
    """Incrementally maintain ``fact_campaign_lift`` at ``location`` as late sales arrive.

    The result matches a full refresh. Running totals are stored for every pair, including those
    below the minimum day count, so a merge never needs the historical transactions and writes only
    the affected pairs. The products and windows must match those used at initialisation; use a new
    location if either changes.
    """

    def __init__(self, location: str, products: DataFrame, windows: DataFrame):
        spark = products.sparkSession
        self._products = products
        self._windows = windows
        self._late_sales = VersionedTable(spark, f"{location}/late_sales")
        self._totals = VersionedTable(spark, f"{location}/running_totals")
        self._lift = VersionedTable(spark, f"{location}/lift", key=lift.PAIR_KEY)

    def initialise(self, sales: DataFrame) -> None:
        """Write the initial lift table from ``sales``, unless the location already has one."""
        self._add_totals(sales, version=0)
        self._lift.append(lift.compute_running_lift(self._totals.read()), version=0)

    def read(self) -> DataFrame:
        return self._lift.read()

    def merge(self, feed_lines: DataFrame) -> DataFrame:
        """Merge the sales records in ``feed_lines`` and return the full lift table.

        The ``change`` column marks each pair as ``new``, ``changed`` or ``same``. Lines are
        deduplicated by file name and line number, so a redelivered line counts once. Lines are
        persisted first and each downstream table catches up from its upstream table, so an
        interrupted merge is completed by the next one.
        """
        previous_lift = self.read()
        version = max(self._late_sales.version, 0) + 1

        records = parse_delivery(feed_lines, TRANSACTION_DATA).records
        new_sales = cleanse.clean_transactions(records, keep=LINE_KEY)
        if self._late_sales.exists:
            # File names sort chronologically, so this range filter prunes most old deliveries.
            file_name_range = records.agg(
                F.min("file_name"), F.max("file_name")
            ).first()
            existing_sales = self._late_sales.read().filter(
                col("file_name").between(*file_name_range)
            )
            new_sales = new_sales.join(existing_sales, list(LINE_KEY), "left_anti")
        self._late_sales.append(new_sales, version)
        self._add_totals(
            self._late_sales.changes(self._totals.version + 1, version), version
        )
        self._update_lift(version)
        return _diff_product_labels(previous_lift, self.read())

    def _add_totals(self, sales: DataFrame, version: int) -> None:
        self._totals.append(
            lift.running_totals(sales, self._products, self._windows), version
        )

    def _update_lift(self, version: int) -> None:
        changed_totals = self._totals.changes(self._lift.version + 1, version)
        merged_totals = lift.merge_running_totals(
            null_safe_semi_join(self._totals.read(), changed_totals, lift.PAIR_KEY)
        )
        self._lift.append(lift.compute_running_lift(merged_totals), version)


def _diff_product_labels(before: DataFrame, after: DataFrame) -> DataFrame:
    pair_key = struct(*lift.PAIR_KEY)
    metrics = struct(
        "baseline_spend", "baseline_days", "campaign_spend", "campaign_days"
    )
    previous_metrics = before.select(pair_key.alias("pair"), metrics.alias("earlier"))
    change_type = (
        when(isnull("earlier"), "new")
        .when(col("earlier") == metrics, "same")
        .otherwise("changed")
    )
    joined = after.withColumn("pair", pair_key).join(previous_metrics, "pair", "left")
    return joined.select(*after.columns, change_type.alias("change"))
