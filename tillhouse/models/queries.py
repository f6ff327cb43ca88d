"""Entry points that run the models on a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.layers import Silver, open_silver
from tillhouse.models import bootstrap, effects, households, itemsets, offers
from tillhouse.operators.queries import fact_campaign_lift


def category_lift_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's mean lift with a 95% bootstrap confidence interval."""
    return bootstrap.category_lift_intervals(fact_campaign_lift(spark, data_dir))


def season_adjusted_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each department's lift, adjusted for household effects and weekly seasonality."""
    silver = open_silver(spark, data_dir)
    return effects.season_adjusted_lift(silver.sales, silver.products, silver.windows)


def promotion_response_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect of displays and mailers on units sold per store-week, by category."""
    silver = open_silver(spark, data_dir)
    placements = silver.usable_rows("causal_data")
    return effects.promotion_response_model(silver.sales, placements, silver.products)


def frequent_category_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the category itemsets that occur in at least 1% of baskets."""
    silver = open_silver(spark, data_dir)
    return itemsets.frequent_category_sets(silver.sales, silver.products)


def baseline_spend_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each household's spend per shopping day in the absence of campaigns."""
    silver = open_silver(spark, data_dir)
    return households.baseline_spend_model(silver.sales, silver.windows)


def household_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster households into six segments by their share of spend in each department."""
    silver = open_silver(spark, data_dir)
    return households.household_segments(silver.sales, silver.products)


def infer_household_kids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each household has children from its purchases."""
    silver = open_silver(spark, data_dir)
    return households.infer_household_kids(
        silver.sales, silver.products, silver.demographics
    )


def recommend_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten new products per household and flag those that it later bought."""
    silver = open_silver(spark, data_dir)
    return offers.recommend_products(silver.sales, silver.products)


def _load_targeting_inputs(silver: Silver) -> dict[str, DataFrame]:
    return {
        "sales": silver.sales,
        "targets": silver.usable_rows("campaign_table"),
        "campaigns": silver.usable_rows("campaign_desc"),
        "redemptions": silver["coupon_redempt"],
        "demographics": silver.demographics,
    }
