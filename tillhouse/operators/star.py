"""Silver-to-gold transforms: the calendar, six dimensions and three of the four fact tables.

The fourth, ``fact_campaign_lift``, is in ``lift``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    date_format,
    datediff,
    dayofweek,
    expr,
    lit,
    month,
    quarter,
    year,
)

from tillhouse.functions.days import CALENDAR_DAYS, FIRST_DATE, day_to_date, day_to_week
from tillhouse.functions.labels import UNKNOWN, flag, is_in_ignore_case
from tillhouse.operators.joins import lookup_join, tiled_left_join

HOUSEHOLD_ATTRIBUTES = (
    "age_group",
    "marital_status",
    "income_level",
    "homeownership_status",
    "household_composition",
    "household_size",
    "kid_category",
)
_SUNDAY, _SATURDAY = 1, 7


def calendar_seed(
    spark: SparkSession, days: int = CALENDAR_DAYS, first_date: str = FIRST_DATE
) -> DataFrame:
    """Generate 1-based day numbers and their calendar dates.

    Day numbers are smallints, so the calendar and tables derived from it are safe to broadcast.
    """
    day_number = col("id")
    return spark.range(1, days + 1, numPartitions=1).select(
        day_number.cast("smallint").alias("day_number"),
        day_to_date(day_number, first_date).alias("calendar_date"),
    )


def dim_date(calendar_df: DataFrame, week_offset: int = 0) -> DataFrame:
    """Build the date dimension. Sunday is weekday 1, and month and day names are in English.

    Week 1 starts on day 1. A ``week_offset`` of 2 matches the point-of-sale week numbering instead.
    """
    date = col("calendar_date")
    return calendar_df.withColumns(
        {
            "year": year(date),
            "quarter": quarter(date),
            "month_number": month(date),
            "month_name": date_format(date, "MMMM"),
            "day_of_week_number": dayofweek(date),
            "day_name": date_format(date, "EEEE"),
            "is_weekend": flag(dayofweek(date).isin(_SUNDAY, _SATURDAY)),
            "week_no": day_to_week(col("day_number"), week_offset),
        }
    )


def build_week_lookup(dates_df: DataFrame) -> DataFrame:
    """Return the start and end date of each week. The calendar's last week may be partial."""
    return dates_df.groupBy("week_no").agg(
        F.min("calendar_date").alias("week_start_date"),
        F.max("calendar_date").alias("week_end_date"),
    )


def dim_household(demographics_df: DataFrame) -> DataFrame:
    """Build the household dimension, flagging households whose age group is unknown."""
    is_unknown = flag(is_in_ignore_case("age_group", [UNKNOWN]))
    return demographics_df.withColumnRenamed(
        "marital_status_group", "marital_status"
    ).select(
        "household_key", *HOUSEHOLD_ATTRIBUTES, is_unknown.alias("is_unknown_household")
    )


def dim_product(products_df: DataFrame) -> DataFrame:
    """Build the product dimension with hierarchy, manufacturer, brand and size."""
    return products_df.select(
        "product_id",
        "department",
        "commodity_desc",
        "sub_commodity_desc",
        "manufacturer",
        "brand",
        "curr_size_of_product",
        "is_unknown_product",
    )


def dim_campaign(campaigns_df: DataFrame, dates_df: DataFrame) -> DataFrame:
    """Build the campaign dimension, dropping campaigns that start or end outside the calendar."""
    for boundary in ("start", "end"):
        boundary_dates_df = dates_df.selectExpr(
            f"day_number AS {boundary}_day", f"calendar_date AS {boundary}_date"
        )
        campaigns_df = campaigns_df.join(
            broadcast(boundary_dates_df), f"{boundary}_day"
        )
    return campaigns_df.select(
        col("campaign").alias("campaign_id"),
        col("description").alias("campaign_type"),
        "start_day",
        "end_day",
        "start_date",
        "end_date",
        (datediff("end_date", "start_date") + 1).alias("duration_days"),
    )


def dim_store(sales_df: DataFrame, placements_df: DataFrame) -> DataFrame:
    """Build the store dimension from the distinct stores in sales and placements."""
    sales_stores_df, placement_stores_df = (
        df.select("store_id").distinct() for df in (sales_df, placements_df)
    )
    return sales_stores_df.union(placement_stores_df).distinct()


def dim_coupon(coupons_df: DataFrame, dim_campaign_df: DataFrame) -> DataFrame:
    """Build the coupon-product dimension. ``campaign_type`` is null for unmatched campaigns."""
    return (
        coupons_df.withColumnRenamed("campaign", "campaign_id")
        .join(dim_campaign_df, "campaign_id", "left")
        .select("coupon_upc", "product_id", "campaign_id", "campaign_type")
    )


def _apply_join_fanout(
    fact_df: DataFrame, dim_df: DataFrame, join_key: str
) -> DataFrame:
    """Replicate fact rows as a left join to ``dim_df`` would.

    Only duplicate dimension keys cause fan-out. There are normally few, so joining just those
    avoids shuffling the fact table even when the dimension is far too large to broadcast.
    """
    duplicate_keys_df = (
        dim_df.groupBy(join_key).agg(count("*").alias("matches")).filter("matches > 1")
    )
    return (
        lookup_join(fact_df, duplicate_keys_df, [join_key], "left")
        .withColumn("match", expr("explode_outer(sequence(1, matches))"))
        .drop("match", "matches")
    )


def fact_transactions(
    sales_df: DataFrame, households_df: DataFrame, products_df: DataFrame
) -> DataFrame:
    """Build the sales fact table, including any fan-out from joining both dimensions.

    No lines are dropped, but a household or product with conflicting rows duplicates its lines.
    The gold audit detects this by reconciling the fact table with silver.
    """
    lines_df = _apply_join_fanout(sales_df, households_df, "household_key")
    return _apply_join_fanout(lines_df, products_df, "product_id").select(
        "household_key",
        "basket_id",
        col("day").alias("day_number"),
        "product_id",
        "store_id",
        "trans_time",
        "week_no",
        "quantity",
        "sales_value",
        "retail_disc",
        "coupon_disc",
        "coupon_match_disc",
    )


def fact_coupon_redemption(
    redemptions_df: DataFrame, dim_coupon_df: DataFrame
) -> DataFrame:
    """Build the redemption fact table, with one row per redemption and eligible product.

    Count redemptions by ``redemption_event_key``, not by rows. A redemption of an unknown coupon
    is kept as a single row with a null product.
    """
    coupon_upc = coalesce("coupon_upc", lit(""))
    event_key = concat_ws("-", "household_key", "day", coupon_upc, "campaign")
    events_df = redemptions_df.withColumn(
        "redemption_event_key", event_key
    ).withColumnsRenamed({"day": "day_number", "campaign": "campaign_id"})
    return tiled_left_join(
        events_df, dim_coupon_df, ["coupon_upc", "campaign_id"]
    ).select(
        "household_key",
        "day_number",
        "coupon_upc",
        "campaign_id",
        "product_id",
        "campaign_type",
        "redemption_event_key",
    )


def fact_store_promotion(placements_df: DataFrame, weeks_df: DataFrame) -> DataFrame:
    """Build the placement fact table. Week dates are null for weeks outside the calendar."""
    return placements_df.join(broadcast(weeks_df), "week_no", "left").select(
        "product_id",
        "store_id",
        "week_no",
        "week_start_date",
        "week_end_date",
        col("display").alias("display_code"),
        col("mailer").alias("mailer_code"),
        "is_unknown_mailer_code",
    )
