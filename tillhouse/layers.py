"""The bronze, silver and gold layers as mappings from table name to DataFrame.

A layer is either stored in a warehouse or derived on the fly from the upstream layer. Jobs and
audits work with both, and only the tables that they access are planned.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import cache, cached_property, partial
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators import cleanse, lift, star
from tillhouse.operators.exposure import exposure_windows
from tillhouse.runtime import run_concurrently
from tillhouse.schemas import FEEDS, LOAD_TIME_COLUMN
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import read_raw
from tillhouse.sources.warehouse import BRONZE, GOLD, SILVER, Warehouse


class Layer(Mapping[str, DataFrame]):
    """A thread-safe mapping of tables, each opened once on first access."""

    def __init__(
        self,
        spark: SparkSession,
        names: Iterable[str],
        open_table: Callable[[str], DataFrame],
    ):
        self.spark = spark
        self._locks = {name: Lock() for name in names}
        self._open = cache(open_table)

    def __getitem__(self, name: str) -> DataFrame:
        with self._locks[name]:
            return self._open(name)

    def __iter__(self) -> Iterator[str]:
        return iter(self._locks)

    def __len__(self) -> int:
        return len(self._locks)


class Silver(Layer):
    """The eight cleansed tables, without the load timestamp column."""

    # Tables that are read from storage instead of being cleansed again on every read.
    stored: tuple[str, ...] = tuple(FEEDS)

    @property
    def sales(self) -> DataFrame:
        return self["transaction_data"]

    @property
    def products(self) -> DataFrame:
        return self["product"]

    @property
    def demographics(self) -> DataFrame:
        """Household demographics, which may or may not include placeholder rows."""
        return self["hh_demographic"]

    def usable_rows(self, name: str) -> DataFrame:
        """Return a table's typed rows. The caller must handle duplicate rows and keys."""
        return self[name]

    @cached_property
    def windows(self) -> DataFrame:
        """Campaign exposure windows, which may contain duplicates."""
        targets = self.usable_rows("campaign_table")
        campaigns = self.usable_rows("campaign_desc")
        return exposure_windows(targets, campaigns)


class DerivedSilver(Silver):
    """A silver layer that is cleansed on read, skipping shuffles that a job does not need."""

    stored = ()

    def __init__(self, bronze: Layer):
        super().__init__(bronze.spark, FEEDS, self._cleanse)
        self._bronze = bronze

    def _cleanse(self, name: str) -> DataFrame:
        if name == "hh_demographic":
            return cleanse.add_unknown_households(self.demographics, self.sales)
        return cleanse.clean_feed(self._bronze[name], FEEDS[name])

    @property
    def demographics(self) -> DataFrame:
        return cleanse.clean_hh_demographic(self._bronze["hh_demographic"])

    def usable_rows(self, name: str) -> DataFrame:
        return cleanse.cast_usable_rows(self._bronze[name], FEEDS[name])


class StagedSilver(DerivedSilver):
    """A derived silver layer that materializes expensive tables to scratch on first access."""

    stored = ("transaction_data", "causal_data", "product", "hh_demographic")

    def _cleanse(self, name: str) -> DataFrame:
        cleansed_df = super()._cleanse(name)
        return materialize(cleansed_df, name) if name in self.stored else cleansed_df

    def usable_rows(self, name: str) -> DataFrame:
        return self[name] if name in self.stored else super().usable_rows(name)


# Builders that derive each gold relation from silver and from other gold relations.
GOLD_RELATIONS: dict[str, Callable[[Silver, Layer], DataFrame]] = {
    "calendar_seed": lambda silver, gold: star.calendar_seed(silver.spark),
    "dim_date": lambda silver, gold: star.dim_date(gold["calendar_seed"]),
    "dim_household": lambda silver, gold: star.dim_household(silver["hh_demographic"]),
    "dim_product": lambda silver, gold: star.dim_product(silver.products),
    "dim_campaign": lambda silver, gold: star.dim_campaign(
        silver["campaign_desc"], gold["dim_date"]
    ),
    "dim_store": lambda silver, gold: star.dim_store(
        silver.sales, silver.usable_rows("causal_data")
    ),
    "dim_coupon": lambda silver, gold: star.dim_coupon(
        silver["coupon"], gold["dim_campaign"]
    ),
    "fact_transactions": lambda silver, gold: star.fact_transactions(
        silver.sales, silver.demographics, silver.products
    ),
    "fact_campaign_lift": lambda silver, gold: lift.fact_campaign_lift(
        silver.sales, silver.products, silver.windows
    ),
    "fact_coupon_redemption": lambda silver, gold: star.fact_coupon_redemption(
        silver["coupon_redempt"], gold["dim_coupon"]
    ),
    "fact_store_promotion": lambda silver, gold: star.fact_store_promotion(
        silver["causal_data"], star.build_week_lookup(gold["dim_date"])
    ),
}


def derive_gold(silver: Silver) -> Layer:
    gold = Layer(
        silver.spark, GOLD_RELATIONS, lambda name: GOLD_RELATIONS[name](silver, gold)
    )
    return gold


def open_stored_bronze(warehouse: Warehouse) -> Layer:
    return Layer(warehouse.spark, FEEDS, partial(warehouse.table, BRONZE))


def open_stored_silver(warehouse: Warehouse) -> Silver:
    def open_table(name: str) -> DataFrame:
        return warehouse.table(SILVER, name).drop(LOAD_TIME_COLUMN)

    return Silver(warehouse.spark, FEEDS, open_table)


def open_stored_gold(warehouse: Warehouse) -> Layer:
    return Layer(warehouse.spark, GOLD_RELATIONS, partial(warehouse.table, GOLD))


def gold_view_name(warehouse: Warehouse, relation: str) -> str:
    """Return the name of a gold relation's temp view, such as ``retail_gold_dim_date``."""
    return f"{warehouse.database(GOLD)}_{relation}"


def register_gold_views(warehouse: Warehouse, silver: Silver) -> Layer:
    """Register a temp view for each gold relation, based on ``silver`` and the stored calendar."""

    def build_relation(name: str) -> DataFrame:
        is_stored = name == "calendar_seed"
        return (
            warehouse.table(GOLD, name)
            if is_stored
            else GOLD_RELATIONS[name](silver, gold)
        )

    def register_view(name: str) -> None:
        gold[name].createOrReplaceTempView(gold_view_name(warehouse, name))

    spark = warehouse.spark
    gold = Layer(spark, GOLD_RELATIONS, build_relation)
    run_concurrently(spark, register_view, gold)
    return Layer(spark, gold, lambda name: spark.table(gold_view_name(warehouse, name)))


def attach_warehouse(warehouse: Warehouse) -> None:
    """Make a stored warehouse queryable in SQL from any session.

    If gold has been published, also register its views over the currently stored silver layer.
    """
    warehouse.register_tables()
    if warehouse.has_table(GOLD, "calendar_seed") and warehouse.has_layer(SILVER):
        register_gold_views(warehouse, open_stored_silver(warehouse))


def open_bronze(spark: SparkSession, data_dir: str) -> Layer:
    """Open the raw tables from a warehouse location or a folder of ``<feed>.parquet`` tables."""
    warehouse = Warehouse(spark, data_dir)
    if warehouse.has_layer(BRONZE):
        return open_stored_bronze(warehouse)
    return Layer(spark, FEEDS, partial(read_raw, spark, data_dir))


def open_silver(spark: SparkSession, data_dir: str, staged: bool = False) -> Silver:
    """Open the silver layer stored at ``data_dir``, or derive it from the raw tables there.

    With ``staged``, expensive tables are materialized so that repeated reads cleanse them once.
    """
    warehouse = Warehouse(spark, data_dir)
    if warehouse.has_layer(SILVER):
        return open_stored_silver(warehouse)
    return (StagedSilver if staged else DerivedSilver)(open_bronze(spark, data_dir))
