"""Full loads of bronze, silver and gold. Each overwrites its tables, so reruns are idempotent."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit

from tillhouse.layers import (
    DerivedSilver,
    Layer,
    Silver,
    derive_gold,
    gold_view_name,
    register_gold_views,
    open_stored_bronze,
    open_stored_gold,
    open_stored_silver,
)
from tillhouse.operators import cleanse, star
from tillhouse.plans.steps import WaitForTurn, StepRunner
from tillhouse.runtime import timed
from tillhouse.schemas import CAUSAL_DATA, FEEDS, TEXT, TRANSACTION_DATA, Feed
from tillhouse.sources.deliveries import LINE_KEY, parse_delivery
from tillhouse.sources.scratch import cached
from tillhouse.sources.tables import read_csv_feed, create_report_df
from tillhouse.sources.warehouse import BRONZE, GOLD, SILVER, Warehouse

# Sort the large fact tables within each file to enable Parquet data skipping on day or week
# filters. Partitioning by week would require a shuffle, or produce one file per task and week.
_SORT_COLUMNS = {"fact_transactions": "day_number", "fact_store_promotion": "week_no"}


def _content_metrics(feed: Feed) -> list[Column]:
    """Build total null and character counts, used to detect values altered by a load."""
    text_columns = [
        column for column, data_type in feed.raw_types.items() if data_type == TEXT
    ]
    exprs_by_metric = {
        "null_fields": [expr(f"int({column} IS NULL)") for column in feed.columns],
        "text_chars": [
            expr(f"coalesce(length({column}), 0)") for column in text_columns
        ],
    }
    return [
        coalesce(F.sum(reduce(operator.add, exprs)), lit(0)).alias(name)
        for name, exprs in exprs_by_metric.items()
    ]


def load_bronze(
    warehouse: Warehouse, feed_dir: str, header: bool = True, run_id: str | None = None
) -> DataFrame:
    """Ingest each ``<feed_dir>/<feed>.csv`` file or directory into bronze unchanged.

    Returns one log row per table, or raises ``StepFailed`` at the first feed that cannot be read.
    """

    def ingest_feed(table: str, wait_for_turn: WaitForTurn) -> dict[str, int]:
        df = read_csv_feed(
            warehouse.spark, f"{feed_dir}/{table}.csv", FEEDS[table], header
        )
        metrics = _content_metrics(FEEDS[table])
        return warehouse.refresh_table(
            BRONZE, table, df, *metrics, before_commit=wait_for_turn
        )

    with timed("bronze load"):
        log_entries = StepRunner(warehouse, BRONZE, run_id).run(FEEDS, ingest_feed)
    return create_report_df(
        warehouse.spark,
        log_entries,
        "step int, table_name string, row_count bigint, null_fields bigint, text_chars bigint, "
        "status string",
    )


def append_delivery(warehouse: Warehouse, feed_lines: DataFrame, feed: Feed) -> int:
    """Append a feed's well-formed records to its bronze table and return the appended count."""
    records = parse_delivery(feed_lines, feed).records
    return warehouse.append(BRONZE, feed.name, records.drop(*LINE_KEY))


def _refresh_gold_views(warehouse: Warehouse) -> None:
    """Recreate the gold views over the latest silver, if they are registered in this session."""
    views_registered = warehouse.spark.catalog.tableExists(
        gold_view_name(warehouse, "calendar_seed")
    )
    if views_registered and all(warehouse.has_table(SILVER, table) for table in FEEDS):
        register_gold_views(warehouse, open_stored_silver(warehouse))


def refresh_silver_table(
    warehouse: Warehouse, table: str, bronze: Layer | None = None
) -> None:
    """Rebuild one silver table from ``bronze``, which defaults to the warehouse's bronze layer."""
    silver = DerivedSilver(open_stored_bronze(warehouse) if bronze is None else bronze)
    warehouse.refresh_table(SILVER, table, silver[table])
    _refresh_gold_views(warehouse)


def load_silver(
    warehouse: Warehouse, bronze: Layer | None = None, run_id: str | None = None
) -> DataFrame:
    """Cleanse each bronze table into silver, then add the placeholder households.

    ``bronze`` defaults to the warehouse's bronze layer. Returns one log row per step, or raises
    ``StepFailed`` at the first step that fails.
    """
    source = open_stored_bronze(warehouse) if bronze is None else bronze

    def load_table(table: str, wait_for_turn: WaitForTurn) -> dict[str, int]:
        rows_read = (
            warehouse.row_count(BRONZE, table)
            if bronze is None
            else source[table].count()
        )
        codes = (
            cleanse.collect_placement_codes(source[table])
            if table == CAUSAL_DATA.name
            else None
        )
        df = cleanse.silver_rows(source[table], FEEDS[table], codes)
        # Transactions are never deduplicated, so their written row count is the valid row count.
        is_deduplicated = table != TRANSACTION_DATA.name
        observation = Observation()
        if is_deduplicated:
            # Observe in the write stage, where a recomputed shuffle cannot double-count rows.
            df = df.observe(observation, F.sum("source_rows").alias("rows"))
        df = df.drop("source_rows")
        metrics = warehouse.refresh_table(
            SILVER, table, df, before_commit=wait_for_turn
        )
        rows_rejected = rows_read - (
            (observation.get["rows"] or 0) if is_deduplicated else metrics["row_count"]
        )
        return {
            "rows_read": rows_read,
            "rows_rejected": rows_rejected,
            "rows_written": metrics["row_count"],
        }

    def add_placeholders(table: str, _: WaitForTurn) -> dict[str, int]:
        household_keys = (
            warehouse.table(SILVER, "transaction_data")
            .select("household_key")
            .distinct()
        )
        with cached(household_keys):
            placeholders = cleanse.build_placeholder_households(
                warehouse.table(SILVER, table), household_keys
            )
            rows_read = household_keys.count()
            rows_written = warehouse.append(SILVER, table, placeholders)
        return {
            "rows_read": rows_read,
            "rows_rejected": 0,
            "rows_written": rows_written,
        }

    runner = StepRunner(warehouse, SILVER, run_id)
    with timed("silver load"):
        log_entries = runner.run(FEEDS, load_table)
        log_entries += runner.run(
            ["hh_demographic"], add_placeholders, first_step=len(FEEDS) + 1
        )
    _refresh_gold_views(warehouse)
    return create_report_df(
        warehouse.spark,
        log_entries,
        "step int, table_name string, rows_read bigint, rows_rejected bigint, "
        "rows_written bigint, status string",
    )


def publish_gold(
    warehouse: Warehouse, silver: Silver, run_id: str | None = None
) -> Layer:
    """Materialize the eleven gold relations as ``<name>_gold.<relation>`` and return them.

    The tables are fast to query, but remain a snapshot of silver until they are republished.
    """
    gold = derive_gold(silver)

    def load_table(table: str, wait_for_turn: WaitForTurn) -> dict[str, int]:
        df = gold[table]
        if table in _SORT_COLUMNS:
            df = df.sortWithinPartitions(_SORT_COLUMNS[table])
        return warehouse.refresh_table(GOLD, table, df, before_commit=wait_for_turn)

    with timed("gold load"):
        StepRunner(warehouse, GOLD, run_id).run(gold, load_table)
    return open_stored_gold(warehouse)


def publish_gold_views(warehouse: Warehouse, silver: Silver) -> Layer:
    """Publish gold as views named ``<name>_gold_<relation>``, materializing only the calendar.

    The views copy no data and are evaluated on every read. They reflect each silver reload, and
    later sessions register them with ``attach_warehouse``. Returns the layer as exposed to SQL.
    """
    warehouse.refresh_table(GOLD, "calendar_seed", star.calendar_seed(warehouse.spark))
    return register_gold_views(warehouse, silver)
