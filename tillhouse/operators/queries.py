"""Queries for the cleansed tables, star schema and lift metrics over a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.layers import Silver, derive_gold, open_bronze, open_silver
from tillhouse.operators import catalogue, cleanse, explore, exposure, lift
from tillhouse.operators.relational import union_with_label
from tillhouse.sources.scratch import materialize


def clean_campaign_desc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed, trimmed and deduplicated campaign definitions."""
    return open_silver(spark, data_dir)["campaign_desc"]


def clean_campaign_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed, trimmed and deduplicated campaign targets."""
    return open_silver(spark, data_dir)["campaign_table"]


def clean_causal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return display and mailer placements, one flagged row per product, store and week."""
    return open_silver(spark, data_dir)["causal_data"]


def clean_coupon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed, trimmed and deduplicated coupon-product-campaign mappings."""
    return open_silver(spark, data_dir)["coupon"]


def clean_coupon_redempt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed, trimmed and deduplicated coupon redemptions."""
    return open_silver(spark, data_dir)["coupon_redempt"]


def clean_hh_demographic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trimmed and deduplicated household demographics, without placeholder rows."""
    return cleanse.clean_hh_demographic(open_bronze(spark, data_dir)["hh_demographic"])


def clean_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed, trimmed and deduplicated products, with unknown categories flagged."""
    return open_silver(spark, data_dir).products


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed sales lines that have valid keys."""
    return open_silver(spark, data_dir).sales


def add_unknown_households(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return demographics, plus a placeholder row for each household that appears only in sales."""
    return open_silver(spark, data_dir)["hh_demographic"]


def dim_household(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the household dimension."""
    return derive_gold(open_silver(spark, data_dir))["dim_household"]


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product dimension."""
    return derive_gold(open_silver(spark, data_dir))["dim_product"]


def dim_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the campaign dimension, with calendar dates."""
    return derive_gold(open_silver(spark, data_dir))["dim_campaign"]


def dim_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct stores found in sales or placements."""
    return derive_gold(open_silver(spark, data_dir))["dim_store"]


def dim_coupon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each coupon's eligible products and campaign type."""
    return derive_gold(open_silver(spark, data_dir))["dim_coupon"]


def fact_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales fact table at line-item grain."""
    return derive_gold(open_silver(spark, data_dir))["fact_transactions"]


def fact_coupon_redemption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per coupon redemption and eligible product."""
    return derive_gold(open_silver(spark, data_dir))["fact_coupon_redemption"]


def fact_store_promotion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the placement fact table, with week start and end dates."""
    return derive_gold(open_silver(spark, data_dir))["fact_store_promotion"]


def fact_campaign_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the campaign lift in spend per purchase day for each household and category."""
    return derive_gold(open_silver(spark, data_dir))["fact_campaign_lift"]


def _build_exposure_windows(silver: Silver, how: str = "inner") -> DataFrame:
    return exposure.exposure_windows(
        silver["campaign_table"], silver["campaign_desc"], how
    )


def exposure_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the day range in which each campaign targeted each household."""
    return exposure.window_lengths(
        _build_exposure_windows(open_silver(spark, data_dir))
    )


def window_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each target's window length, or null if its campaign has no valid definition."""
    return exposure.window_lengths(
        _build_exposure_windows(open_silver(spark, data_dir), "left")
    )


def merged_exposure_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each household's overlapping exposure windows into contiguous periods."""
    return exposure.merged_exposure_periods(open_silver(spark, data_dir).windows)


def flag_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each sales line as inside or outside a campaign window."""
    silver = open_silver(spark, data_dir)
    lines_df = silver.sales.select(
        "household_key", "basket_id", "day", "product_id", "sales_value"
    )
    return exposure.flag_exposure(lines_df, silver.windows)


def exposure_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sales lines inside and outside campaigns."""
    silver = open_silver(spark, data_dir)
    return exposure.exposure_counts(silver.sales, silver.windows)


def household_active_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each household's active days inside and outside campaigns."""
    silver = open_silver(spark, data_dir)
    return exposure.household_active_days(silver.sales, silver.windows)


def enrich_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each sales line with its department, category and sub-category."""
    silver = open_silver(spark, data_dir)
    return catalogue.enrich_transactions(silver.sales, silver.products)


def period_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spend and purchase days per household and category, inside and outside campaigns."""
    silver = open_silver(spark, data_dir)
    return lift.period_spend(silver.sales, silver.products, silver.windows)


def _totals_with_active_days(silver: Silver) -> DataFrame:
    totals_df = lift.pair_totals(silver.sales, silver.products, silver.windows)
    return lift.with_active_days(totals_df, silver.sales, silver.windows)


def raw_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return campaign spend minus baseline spend per household and category."""
    silver = open_silver(spark, data_dir)
    lines_df = catalogue.inner_join_product_labels(
        silver.sales, silver.products, "category"
    )
    return lift.raw_lift(lift.aggregate_pair_spend(lines_df, silver.windows))


def household_day_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lift per active day (a day with any purchase), with a reliability flag."""
    silver = open_silver(spark, data_dir)
    totals_df = lift.aggregate_pair_spend_and_active_days(
        silver.sales, silver.products, silver.windows
    )
    return lift.household_day_lift(totals_df)


def reliable_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lift per active day for pairs that meet the minimum day count in both periods."""
    return lift.reliable_lift(household_day_lift(spark, data_dir))


def reliability_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ``household_day_lift`` rows kept and dropped by the minimum day count."""
    return lift.reliability_summary(household_day_lift(spark, data_dir))


def denominator_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ``household_day_lift`` rows for each of the smallest campaign day counts."""
    return lift.denominator_histogram(household_day_lift(spark, data_dir))


def rank_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top and bottom ten pairs for each lift definition."""
    totals_df = _totals_with_active_days(open_silver(spark, data_dir))
    return lift.rank_lift(materialize(totals_df, "pair-totals"))


def lift_definitions_compared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the three lift definitions and flag whether their signs agree."""
    return lift.lift_definitions_compared(
        _totals_with_active_days(open_silver(spark, data_dir))
    )


def sample_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 1,000 sales lines, ordered by day."""
    return explore.sample_rows(open_silver(spark, data_dir).sales, ["day"])


def sample_targeted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 2,000 sales lines of targeted households."""
    silver = open_silver(spark, data_dir)
    return explore.sample_targeted(silver.sales, silver["campaign_table"])


def sample_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to 20,000 sales lines for a cohort of 20 targeted households."""
    silver = open_silver(spark, data_dir)
    return explore.sample_cohort(silver.sales, silver["campaign_table"])


def profile_table(
    spark: SparkSession, data_dir: str, table: str = "transaction_data"
) -> DataFrame:
    """Return the data type and non-null count of each column in one silver table."""
    return explore.profile_table(open_silver(spark, data_dir)[table])


def profile_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type and non-null count of each column in every silver table."""
    silver = open_silver(spark, data_dir)
    return union_with_label(
        {name: explore.profile_table(df) for name, df in silver.items()}, "table_name"
    )


def household_timeline(
    spark: SparkSession, data_dir: str, household_key: int | None = None
) -> DataFrame:
    """Return a household's purchases and exposure windows; default to the first that has both."""
    silver = open_silver(spark, data_dir)
    if household_key is None:
        household_key = explore.find_first_exposed_household(
            silver.sales, silver.windows
        )
    windows_df = _build_exposure_windows(silver)
    return explore.household_timeline(
        silver.sales, silver.products, windows_df, household_key
    )


def coverage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the household and day coverage of sales, and the lines with no category."""
    silver = open_silver(spark, data_dir)
    return explore.coverage_summary(silver.sales, silver.products)
