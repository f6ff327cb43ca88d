"""Streaming jobs that incrementally maintain silver tables.

These jobs accept arbitrarily late data, so they have no watermark. They do not use Spark's state
store, and each batch writes only new or changed rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, expr, greatest, lit, zeroifnull

from tillhouse.functions.labels import flag
from tillhouse.operators import cleanse
from tillhouse.operators.joins import prepare_for_skew_join, null_safe_anti_join
from tillhouse.schemas import CAUSAL_DATA, COUPON_REDEMPT, TRANSACTION_DATA
from tillhouse.sources.deliveries import LINE_KEY, parse_delivery
from tillhouse.sources.scratch import cached
from tillhouse.sources.versioned import VersionedTable
from tillhouse.sources.warehouse import add_load_time
from tillhouse.streaming.sinks import TableStream, create_append_sink, create_merge_sink


def load_transactions(feed_lines: DataFrame, location: str) -> TableStream:
    """Parse and cleanse incoming sales files, storing each usable line with its lineage columns."""
    records = parse_delivery(feed_lines, TRANSACTION_DATA).records
    sales = cleanse.clean_transactions(records, keep=LINE_KEY)
    return create_append_sink(add_load_time(sales), location)


def _remerge_placements(placements: DataFrame) -> DataFrame:
    """Merge partially merged placements, preserving source row counts and ambiguity flags."""
    merged = cleanse.merge_placements(
        placements,
        source_rows=F.sum("source_rows"),
        was_ambiguous=F.max("is_ambiguous_promotion"),
    )
    is_ambiguous = greatest("is_ambiguous_promotion", "was_ambiguous")
    return merged.withColumn("is_ambiguous_promotion", is_ambiguous).drop(
        "was_ambiguous"
    )


def placement_merge(raw_placements: DataFrame, location: str) -> TableStream:
    """Maintain the output of ``clean_causal_data``, with a ``source_rows`` count per merged row.

    The merge is associative, so a batch can be appended without reading the table.
    """
    placements = cleanse.cast_usable_rows(raw_placements, CAUSAL_DATA).withColumns(
        {"is_ambiguous_promotion": lit(0), "source_rows": lit(1)}
    )
    table = VersionedTable(
        raw_placements.sparkSession,
        f"{location}/table",
        _remerge_placements(placements).schema,
        key=cleanse.PLACEMENT_KEY,
        combine=_remerge_placements,
    )

    def merge_batch(batch_df: DataFrame, version: int) -> None:
        table.append(_remerge_placements(batch_df), version)

    return create_merge_sink(table, placements, location, merge_batch)


def unknown_households(
    raw_sales: DataFrame, demographics: DataFrame, location: str
) -> TableStream:
    """Seed the table with ``demographics``, then add a placeholder for each unknown household."""
    table = VersionedTable(raw_sales.sparkSession, f"{location}/table")
    table.append(demographics, version=0)

    def merge_batch(batch_df: DataFrame, version: int) -> None:
        table.append(
            cleanse.build_placeholder_households(table.read(), batch_df), version
        )

    household_keys = cleanse.clean_transactions(raw_sales).select("household_key")
    return create_merge_sink(table, household_keys, location, merge_batch)


def check_redemptions(
    redemptions: DataFrame, coupons: DataFrame, targets: DataFrame, campaigns: DataFrame
) -> DataFrame:
    """Add ``eligible_products``, ``was_targeted`` and ``in_window`` to each redemption."""
    product_counts = coupons.groupBy("coupon_upc", "campaign").agg(
        count_distinct("product_id").alias("breadth")
    )
    targeted_households = targets.selectExpr(
        "household_key", "campaign", "true AS targeted"
    ).distinct()
    active_days = (
        campaigns.filter("start_day <= end_day")
        .selectExpr(
            "campaign",
            "explode(sequence(start_day, end_day)) AS day",
            "true AS running",
        )
        .distinct()
    )
    return (
        redemptions.join(
            prepare_for_skew_join(product_counts), ["coupon_upc", "campaign"], "left"
        )
        .join(
            prepare_for_skew_join(targeted_households),
            ["household_key", "campaign"],
            "left",
        )
        .join(prepare_for_skew_join(active_days), ["campaign", "day"], "left")
        .select(
            *redemptions.columns,
            zeroifnull("breadth").alias("eligible_products"),
            flag(col("targeted")).alias("was_targeted"),
            flag(col("running")).alias("in_window"),
        )
    )


def redemption_events(
    raw_redemptions: DataFrame,
    coupons: DataFrame,
    targets: DataFrame,
    campaigns: DataFrame,
    location: str,
    days_per_partition: int = 91,
) -> TableStream:
    """Deduplicate redemptions across all batches and store them with their validation columns."""
    redemptions = cleanse.cast_usable_rows(raw_redemptions, COUPON_REDEMPT)
    table = VersionedTable(
        raw_redemptions.sparkSession,
        f"{location}/table",
        check_redemptions(redemptions, coupons, targets, campaigns).schema,
        partition=expr(f"day DIV {days_per_partition}"),
    )

    def merge_batch(batch_df: DataFrame, version: int) -> None:
        events = batch_df.distinct()
        with cached(events):
            new_events = null_safe_anti_join(
                events, table.changes(0, version, near=events), events.columns
            )
            table.append(
                check_redemptions(new_events, coupons, targets, campaigns), version
            )

    return create_merge_sink(table, redemptions, location, merge_batch)
