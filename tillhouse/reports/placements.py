"""Reports on the sales impact of in-store displays and the weekly mailer.

Sales and placements are both far too large to broadcast. They are joined on product, store and
week, and each side is pre-aggregated to that grain before the shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, least, zeroifnull

from tillhouse.functions.labels import NO_PLACEMENT, flag
from tillhouse.functions.money import cents, from_cents, from_micros, micros_per_period
from tillhouse.operators.catalogue import join_product_labels
from tillhouse.operators.cleanse import PLACEMENT_KEY
from tillhouse.operators.exposure import flag_exposure
from tillhouse.operators.joins import prepare_for_skew_join

# Maps each channel's flag column to its source column in placements.
CHANNELS = {"on_display": "display", "in_mailer": "mailer"}
MIN_STORE_WEEKS = 5


def get_promotion_flags(placements: DataFrame) -> DataFrame:
    """Return channel flags for placements, deduplicated or not, that use at least one channel."""
    channel_conditions = {
        channel: col(code_column) != NO_PLACEMENT
        for channel, code_column in CHANNELS.items()
    }
    return placements.filter(
        channel_conditions["on_display"] | channel_conditions["in_mailer"]
    ).select(
        *PLACEMENT_KEY,
        *(
            flag(is_active).alias(channel)
            for channel, is_active in channel_conditions.items()
        ),
    )


def with_promotion_flags(
    sales_lines: DataFrame, campaign_windows: DataFrame, placements: DataFrame
) -> DataFrame:
    """Add ``in_campaign`` and the channel flags for each line's product, store and ``week_no``."""
    channel_flags = (
        get_promotion_flags(placements)
        .groupBy(*PLACEMENT_KEY)
        .agg(*(F.max(channel).alias(channel) for channel in CHANNELS))
    )
    # Force a sort-merge join: placements compress so well that Spark would try to broadcast them.
    channel_flags = prepare_for_skew_join(channel_flags).hint("merge")
    flagged_lines = flag_exposure(sales_lines, campaign_windows).join(
        channel_flags, list(PLACEMENT_KEY), "left"
    )
    return flagged_lines.fillna(0, list(CHANNELS))


def aggregate_store_week_sales(sales: DataFrame, placements: DataFrame) -> DataFrame:
    """Return ``units``, ``spend_cents`` and channel flags per product, store and week with sales.

    Unioning the two tables replaces a sort-merge join with a single hash aggregation.
    """
    sales_lines = sales.filter("week_no IS NOT NULL").select(
        *PLACEMENT_KEY, "quantity", cents("sales_value").alias("spend_cents")
    )
    return (
        sales_lines.unionByName(
            get_promotion_flags(placements), allowMissingColumns=True
        )
        .groupBy(*PLACEMENT_KEY)
        .agg(
            zeroifnull(F.sum("quantity")).alias("units"),
            F.sum("spend_cents").alias("spend_cents"),
            *(zeroifnull(F.max(channel)).alias(channel) for channel in CHANNELS),
        )
        .filter("spend_cents IS NOT NULL")
    )


def sales_by_placement(sales: DataFrame, placements: DataFrame) -> DataFrame:
    """Aggregate placements and their sales by display and mailer code.

    Sales lines with no matching placement are grouped into an additional row with null codes.
    """
    weekly_sales = sales.groupBy(*PLACEMENT_KEY).agg(
        count("*").alias("lines"),
        F.sum("quantity").alias("units"),
        F.sum(cents("sales_value")).alias("spend_cents"),
    )
    return (
        placements.join(weekly_sales, list(PLACEMENT_KEY), "full")
        .groupBy("display", "mailer")
        .agg(
            count("display").alias("placement_count"),
            expr("count_if(display IS NOT NULL AND lines > 0)").alias(
                "selling_placements"
            ),
            zeroifnull(F.sum("lines")).alias("line_count"),
            zeroifnull(F.sum("units")).alias("units"),
            from_cents(F.sum("spend_cents")).alias("spend"),
        )
    )


def product_promotion_lift(
    sales: DataFrame, placements: DataFrame, min_store_weeks: int = MIN_STORE_WEEKS
) -> DataFrame:
    """Compare each product's promoted and baseline spend per store-week with sales."""
    period_conditions = {
        "baseline": "on_display + in_mailer = 0",
        "promoted": "on_display + in_mailer > 0",
    }
    agg_exprs, spend_rates = [], {}
    for period, condition in period_conditions.items():
        agg_exprs += [
            expr(f"count_if({condition}) AS {period}_store_weeks"),
            expr(f"sum(IF({condition}, spend_cents, 0)) AS {period}_spend"),
        ]
        spend_rates[period] = micros_per_period(
            f"{period}_spend", f"{period}_store_weeks"
        )
    return (
        aggregate_store_week_sales(sales, placements)
        .groupBy("product_id")
        .agg(*agg_exprs)
        .filter(
            least("baseline_store_weeks", "promoted_store_weeks") >= min_store_weeks
        )
        .withColumn(
            "lift_per_store_week",
            from_micros(spend_rates["promoted"] - spend_rates["baseline"]),
        )
        .withColumns(
            {
                f"{period}_spend": from_cents(f"{period}_spend")
                for period in period_conditions
            }
        )
    )


def promotion_channel_overlap(
    sales: DataFrame,
    products: DataFrame,
    campaign_windows: DataFrame,
    placements: DataFrame,
) -> DataFrame:
    """Aggregate each category's sales and discounts by campaign, display and mailer exposure."""
    discount_columns = ("retail_disc", "coupon_disc", "coupon_match_disc")
    amount_columns = {"spend": "sales_value"} | {
        column: column for column in discount_columns
    }
    sales_lines = sales.select(
        "household_key",
        "day",
        *PLACEMENT_KEY,
        *(
            cents(source_column).alias(name)
            for name, source_column in amount_columns.items()
        ),
    )
    return (
        join_product_labels(
            with_promotion_flags(sales_lines, campaign_windows, placements),
            products,
            "category",
        )
        .groupBy("category", "in_campaign", *CHANNELS)
        .agg(
            F.sum("copies").alias("line_count"),
            *(
                from_cents(expr(f"sum({name} * copies)")).alias(name)
                for name in amount_columns
            ),
        )
    )
