"""Sales aggregations by day, department, basket and household."""

from collections import defaultdict
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    count,
    count_distinct,
    expr,
    inline,
    zeroifnull,
)

from tillhouse.functions.days import (
    CALENDAR_DAYS,
    FIRST_DATE,
    day_to_date,
    is_in_calendar,
)
from tillhouse.functions.money import cents, from_cents, total
from tillhouse.operators.catalogue import join_product_labels
from tillhouse.operators.exposure import flag_exposure
from tillhouse.operators.relational import add_deciles
from tillhouse.sources.scratch import materialize

_CALENDAR_START_DATE = date.fromisoformat(FIRST_DATE)


def sales_by_calendar_day(sales: DataFrame, dates: DataFrame) -> DataFrame:
    """Join daily lines, baskets, households and spend to the date dimension, zero-filling gaps."""
    daily_metrics = sales.groupBy(col("day").alias("day_number")).agg(
        count("*").alias("line_count"),
        count_distinct("basket_id").alias("basket_count"),
        count_distinct("household_key").alias("household_count"),
        total("sales_value").alias("spend"),
    )
    return dates.join(daily_metrics, "day_number", "left").fillna(0)


def _month_index(year: int | Column, month: int | Column) -> int | Column:
    return (year - _CALENDAR_START_DATE.year) * 12 + month - _CALENDAR_START_DATE.month


def _calendar_periods() -> Column:
    """Build an array of every ``grain`` and ``period``, with a bitmap of its months in ``span``."""
    month_bitmaps = defaultdict(int)
    for day in (
        _CALENDAR_START_DATE + timedelta(offset) for offset in range(CALENDAR_DAYS)
    ):
        periods = {
            "month": f"{day:%Y-%m}",
            "quarter": f"{day.year}-Q{(day.month + 2) // 3}",
            "year": f"{day.year}",
            "all": "all",
        }
        for period in periods.items():
            month_bitmaps[period] |= 1 << _month_index(day.year, day.month)
    struct_exprs = (
        f"named_struct('grain', '{grain}', 'period', '{period}', 'span', {span}L)"
        for (grain, period), span in month_bitmaps.items()
    )
    return expr(f"array({', '.join(struct_exprs)})")


def department_sales_rollup(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Roll up department lines, baskets, households and spend by month, quarter, year and overall.

    Distinct counts are not additive across periods, and computing them per grain would shuffle
    eight times the sales data. Instead, each basket and household is aggregated once into a bitmap
    of its active months, then counted in every period that overlaps the bitmap.
    """
    sale_date = day_to_date(col("day"))
    group_keys = ["basket_id", "household_key", "month"]
    bitmaps = (
        join_product_labels(sales.filter(is_in_calendar("day")), products, "department")
        .withColumn("month", _month_index(F.year(sale_date), F.month(sale_date)))
        .withColumn("months", expr("shiftleft(1L, month)"))
        .withColumn("cents", cents("sales_value") * col("copies"))
        .groupingSets(
            [["department", key] for key in group_keys], "department", *group_keys
        )
        .agg(
            bit_or("months").alias("months"),
            F.sum("copies").alias("lines"),
            F.sum("cents").alias("cents"),
        )
        .groupBy("department", "months")
        .agg(
            expr("sum(nvl2(month, lines, 0)) AS lines"),
            count("basket_id").alias("baskets"),
            count("household_key").alias("households"),
            expr("sum(nvl2(month, cents, 0)) AS cents"),
        )
    )
    return (
        bitmaps.select("*", inline(_calendar_periods()))
        .filter("months & span != 0")
        .groupBy("department", "grain", "period")
        .agg(
            F.sum("lines").alias("line_count"),
            F.sum("baskets").alias("basket_count"),
            F.sum("households").alias("household_count"),
            from_cents(F.sum("cents")).alias("spend"),
        )
    )


def basket_summary(sales: DataFrame, campaign_windows: DataFrame) -> DataFrame:
    """Return one row per basket with its size, spend, discounts and campaign exposure.

    A basket takes the minimum day and store ID of its lines, and is in a campaign if any line is.
    Duplicate products in a basket are rare, so the distinct product count is computed as the line
    count minus duplicates.
    """
    basket_keys = ["household_key", "basket_id"]
    discount_cols = ("retail_disc", "coupon_disc", "coupon_match_disc")
    flagged_sales = flag_exposure(sales, campaign_windows)
    baskets = flagged_sales.groupBy(*basket_keys).agg(
        F.min("day").alias("day"),
        F.max("in_campaign").alias("in_campaign"),
        F.min("store_id").alias("store_id"),
        count("*").alias("lines"),
        F.sum("quantity").alias("units"),
        F.sum(cents("sales_value")).alias("spend"),
        F.sum(sum(zeroifnull(cents(column)) for column in discount_cols)).alias(
            "discount"
        ),
    )
    duplicate_counts = (
        sales.groupBy(*basket_keys, "product_id")
        .agg((count("*") - 1).alias("repeats"))
        .filter("repeats > 0")
    )
    return (
        baskets.unionByName(duplicate_counts, allowMissingColumns=True)
        .groupBy(*basket_keys)
        .agg(
            F.min("day").alias("day"),
            F.min("store_id").alias("store_id"),
            F.sum("lines").alias("line_count"),
            (F.sum("lines") - zeroifnull(F.sum("repeats"))).alias("product_count"),
            zeroifnull(F.sum("units")).alias("units"),
            from_cents(F.sum("spend")).alias("spend"),
            from_cents(F.sum("discount")).alias("discount"),
            F.max("in_campaign").alias("in_campaign"),
        )
    )


def household_value(
    sales: DataFrame, targets: DataFrame, redemptions: DataFrame
) -> DataFrame:
    """Compute recency, frequency, spend and campaign history per purchasing household.

    Recency is relative to the latest day in ``sales``. Spend deciles are exact; 10 is the highest.
    """
    households = materialize(
        sales.groupBy("household_key").agg(
            F.max("day").cast("int").alias("last_day"),
            count_distinct("day").alias("shopping_days"),
            count_distinct("basket_id").alias("basket_count"),
            F.sum(cents("sales_value")).alias("spend_cents"),
        ),
        "household-totals",
    )
    campaign_counts = targets.groupBy("household_key").agg(
        count_distinct("campaign").alias("targeted")
    )
    redemption_counts = redemptions.groupBy("household_key").agg(
        count("*").alias("redeemed")
    )
    as_of_day = households.agg(F.max("last_day")).scalar()
    return (
        add_deciles(households, "spend_cents", "spend_decile")
        .join(campaign_counts, "household_key", "left")
        .join(redemption_counts, "household_key", "left")
        .select(
            "household_key",
            (as_of_day - col("last_day")).alias("recency_days"),
            "shopping_days",
            "basket_count",
            from_cents("spend_cents").alias("spend"),
            "spend_decile",
            zeroifnull("targeted").alias("campaign_count"),
            zeroifnull("redeemed").alias("redemptions"),
        )
    )
