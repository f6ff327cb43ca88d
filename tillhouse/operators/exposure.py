"""Campaign exposure: when each household was targeted, and which purchases fall in that time.

A window covers ``start_day`` to ``end_day`` inclusive, and is empty if its bounds are null or
reversed. Windows can overlap, so a range join would duplicate sales lines. They are aggregated
into day bitmasks instead, so that each line matches at most one row.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    count,
    count_distinct,
    explode,
    expr,
    sequence,
    try_element_at,
)

from tillhouse.functions.days import day_to_block, interval_mask, mask_contains_day
from tillhouse.functions.labels import flag
from tillhouse.functions.money import cents
from tillhouse.operators.joins import lookup_join, prepare_lookup


def exposure_windows(
    targets: DataFrame, campaigns: DataFrame, how: str = "inner"
) -> DataFrame:
    """Return one window per target and matching campaign definition.

    With ``how="left"``, targets of undefined campaigns are kept, with null start and end days.
    """
    windows = targets.select("household_key", "campaign").join(
        campaigns, "campaign", how
    )
    return windows.select("household_key", "campaign", "start_day", "end_day")


def window_lengths(windows: DataFrame) -> DataFrame:
    """Add ``span_days``, the difference between a window's end day and start day."""
    return windows.withColumn(
        "span_days", col("end_day").cast("int") - col("start_day")
    )


def build_exposure_masks(windows: DataFrame, *by: str) -> DataFrame:
    """Encode exposed days as one ``mask`` per household, ``block`` and value of ``by``."""
    return (
        windows.filter("start_day <= end_day")
        .withColumn(
            "block",
            explode(sequence(day_to_block("start_day"), day_to_block("end_day"))),
        )
        .groupBy("household_key", "block", *by)
        .agg(bit_or(interval_mask("start_day", "end_day", "block")).alias("mask"))
    )


def _in_campaign_flag() -> Column:
    return flag(mask_contains_day("mask", "day")).alias("in_campaign")


def flag_exposure(lines: DataFrame, windows: DataFrame) -> DataFrame:
    """Add ``in_campaign``: 1 if the line's day is in any window of its household, else 0.

    Lines are neither dropped nor duplicated, and are shuffled only if the mask table is too large
    to broadcast.
    """
    with_block = lines.withColumn("block", day_to_block("day"))
    joined = lookup_join(
        with_block, build_exposure_masks(windows), ["household_key", "block"], "left"
    )
    return joined.select(*lines.columns, _in_campaign_flag())


def flag_daily_totals(totals: DataFrame, windows: DataFrame) -> DataFrame:
    """Add ``in_campaign`` as in ``flag_exposure``, to rows already aggregated by household and day.

    Aggregation removes household skew, so the join key is the household alone. If the join needs a
    shuffle, later aggregations within a household reuse its partitioning.
    """
    masks = (
        build_exposure_masks(windows)
        .groupBy("household_key")
        .agg(
            expr("map_from_entries(collect_list((block, mask)))").alias("mask_by_block")
        )
    )
    return (
        totals.join(masks, "household_key", "left")
        .withColumn("mask", try_element_at("mask_by_block", day_to_block("day")))
        .select(*totals.columns, _in_campaign_flag())
    )


def attach_campaigns(
    df: DataFrame, windows: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join each row to every distinct ``campaign`` active for its household on its day.

    With ``how="left"``, a row outside all campaigns is kept once, with a null campaign.
    """
    masks = build_exposure_masks(windows, "campaign").withColumnRenamed(
        "household_key", "target"
    )
    join_condition = [
        col("household_key") == col("target"),
        day_to_block("day") == col("block"),
        mask_contains_day("mask", "day"),
    ]
    return df.join(prepare_lookup(masks), join_condition, how).select(
        *df.columns, "campaign"
    )


def shopping_days(sales: DataFrame) -> DataFrame:
    """Aggregate sales into ``line_count`` and ``spend_cents`` per household and day.

    A household's undated lines are grouped under a null day. Even the most active household has
    only one row per day, which removes household skew from downstream steps.
    """
    return sales.groupBy("household_key", "day").agg(
        count("*").alias("line_count"), F.sum(cents("sales_value")).alias("spend_cents")
    )


def exposure_counts(sales: DataFrame, windows: DataFrame) -> DataFrame:
    """Count the sales lines inside and outside campaigns."""
    daily_totals = flag_daily_totals(shopping_days(sales), windows)
    return daily_totals.groupBy("in_campaign").agg(
        F.sum("line_count").alias("line_count")
    )


def household_active_days(sales: DataFrame, windows: DataFrame) -> DataFrame:
    """Count each household's days with a purchase, inside and outside campaigns."""
    daily_totals = flag_daily_totals(shopping_days(sales), windows)
    return daily_totals.groupBy("household_key", "in_campaign").agg(
        count("day").alias("num_days")
    )


def merged_exposure_periods(windows: DataFrame) -> DataFrame:
    """Merge each household's overlapping or adjacent windows into continuous exposure periods.

    Windows are deduplicated first, so a household has at most one per campaign definition.
    """
    deduplicated = windows.filter("start_day <= end_day").dropDuplicates(
        ["household_key", "campaign", "start_day", "end_day"]
    )
    window_spec = Window.partitionBy("household_key").orderBy(
        "start_day", "end_day", "campaign"
    )
    prev_max_end = F.max("end_day").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        deduplicated.withColumn(
            "follows_gap", flag(col("start_day") > prev_max_end + 1)
        )
        .withColumn("run", F.sum("follows_gap").over(window_spec))
        .groupBy("household_key", "run")
        .agg(
            F.min("start_day").alias("start_day"),
            F.max("end_day").alias("end_day"),
            (F.max("end_day").cast("int") - F.min("start_day") + 1).alias(
                "period_days"
            ),
            count_distinct("campaign").alias("campaign_count"),
        )
        .drop("run")
    )
