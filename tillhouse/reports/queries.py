"""Report entry points that read from a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.layers import derive_gold, open_silver
from tillhouse.operators.lift import pair_totals
from tillhouse.operators.queries import dim_household, fact_campaign_lift, reliable_lift
from tillhouse.reports import (
    aftermath,
    coupons,
    experiments,
    lift,
    placements,
    sales,
    sketches,
)
from tillhouse.schemas import HOLDOUT
from tillhouse.sources.tables import read_raw


def category_lift_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize campaign lift by category across all households."""
    return lift.category_lift_summary(fact_campaign_lift(spark, data_dir))


def lift_by_demographic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate lift by age, income and other household attributes."""
    households = dim_household(spark, data_dir)
    return lift.lift_by_demographic(fact_campaign_lift(spark, data_dir), households)


def lift_by_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each campaign's lift against the non-campaign baseline."""
    silver = open_silver(spark, data_dir)
    return lift.lift_by_campaign(silver.sales, silver.products, silver.windows)


def lift_threshold_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the pairs retained and their lift dispersion at each minimum-days threshold."""
    silver = open_silver(spark, data_dir)
    totals = pair_totals(silver.sales, silver.products, silver.windows)
    return lift.lift_threshold_sensitivity(totals)


def campaign_holdout_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each campaign's incremental spend against its randomized holdout group."""
    silver = open_silver(spark, data_dir)
    return experiments.campaign_holdout_effect(
        silver.sales,
        silver.usable_rows("campaign_table"),
        silver.usable_rows("campaign_desc"),
        read_raw(spark, data_dir, HOLDOUT),
    )


def redemption_purchase_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each redemption to the eligible products the household bought that day."""
    silver = open_silver(spark, data_dir)
    redemptions = silver["coupon_redempt"]
    return coupons.redemption_purchase_match(
        redemptions, silver["coupon"], silver.sales
    )


def coupon_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group coupons that share products and therefore have confounded effects."""
    return coupons.coupon_families(open_silver(spark, data_dir).usable_rows("coupon"))


def sales_by_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate placements and their sales by display code and mailer code."""
    silver = open_silver(spark, data_dir)
    return placements.sales_by_placement(silver.sales, silver["causal_data"])


def product_promotion_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each product's sales per store-week with and without a display or mailer."""
    silver = open_silver(spark, data_dir)
    return placements.product_promotion_lift(
        silver.sales, silver.usable_rows("causal_data")
    )


def promotion_channel_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each category's sales and discounts by campaign, display and mailer exposure."""
    silver = open_silver(spark, data_dir)
    return placements.promotion_channel_overlap(
        silver.sales, silver.products, silver.windows, silver.usable_rows("causal_data")
    )


def promotion_post_event_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute incremental sales per store promotion, net of post-promo dip and cannibalization."""
    silver = open_silver(spark, data_dir)
    promotions = silver.usable_rows("causal_data")
    return aftermath.promotion_post_event_analysis(
        silver.sales, promotions, silver.products
    )


def trial_repeat_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure time to repeat purchase by promotion exposure at the first purchase."""
    silver = open_silver(spark, data_dir)
    promotions = silver.usable_rows("causal_data")
    return aftermath.trial_repeat_curves(silver.sales, silver.windows, promotions)


def sales_by_calendar_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join daily sales metrics to the date dimension."""
    silver = open_silver(spark, data_dir)
    return sales.sales_by_calendar_day(silver.sales, derive_gold(silver)["dim_date"])


def department_sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up department sales, baskets and households by month, quarter, year and overall."""
    silver = open_silver(spark, data_dir)
    return sales.department_sales_rollup(silver.sales, silver.products)


def basket_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one summary row per basket."""
    silver = open_silver(spark, data_dir)
    return sales.basket_summary(silver.sales, silver.windows)


def household_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recency, frequency, spend decile and campaign history per purchasing household."""
    silver = open_silver(spark, data_dir)
    targets = silver.usable_rows("campaign_table")
    return sales.household_value(silver.sales, targets, silver["coupon_redempt"])


def approx_category_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct households and baskets per category and week."""
    silver = open_silver(spark, data_dir)
    return sketches.approx_category_reach(silver.sales, silver.products)


def approx_lift_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of reliable lift per shopping day for each category."""
    return sketches.approx_lift_quantiles(reliable_lift(spark, data_dir))


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the household, product and store keys that appear in at least 1% of sales lines."""
    return sketches.find_hot_keys(open_silver(spark, data_dir).sales)
