"""Lift aggregated by category, household demographic and campaign."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    expr,
    isnull,
    least,
    lit,
    sequence,
    stddev_pop,
    struct,
    when,
)

from tillhouse.functions.money import (
    MICROS_PER_UNIT,
    TOTAL_TYPE,
    to_micros,
    micros_per_period,
)
from tillhouse.operators.exposure import attach_campaigns
from tillhouse.operators.lift import (
    MIN_DAYS,
    PAIR_KEY,
    compute_category_day_lift,
    aggregate_daily_spend,
)
from tillhouse.operators.relational import compute_medians
from tillhouse.operators.star import HOUSEHOLD_ATTRIBUTES
from tillhouse.sources.scratch import materialize


def exclude_catchall_lifts(lift: DataFrame) -> DataFrame:
    """Filter catch-all categories out of ``fact_campaign_lift`` and add ``lift_micros``."""
    return lift.filter("is_catchall_category = 0").withColumn(
        "lift_micros", to_micros("lift_per_day")
    )


def category_lift_summary(lift: DataFrame) -> DataFrame:
    """Summarize campaign lift by category, weighting all households equally."""
    columns = ["category", "lift_micros", "baseline_spend", "campaign_spend"]
    pair_lifts = materialize(
        exclude_catchall_lifts(lift).select(*columns), "category-lifts"
    )
    pair_lifts = pair_lifts.withColumn("group", struct("category"))
    summary = pair_lifts.groupBy("group").agg(
        count("*").alias("household_count"),
        expr("count_if(lift_micros > 0)").alias("gaining_households"),
        expr("count_if(lift_micros < 0)").alias("losing_households"),
        (F.sum("lift_micros") / count("*") / MICROS_PER_UNIT).alias("mean_lift"),
        F.sum("baseline_spend").cast(TOTAL_TYPE).alias("baseline_spend"),
        F.sum("campaign_spend").cast(TOTAL_TYPE).alias("campaign_spend"),
    )
    return summary.join(
        compute_medians(pair_lifts, "lift_micros", ["group"]), "group"
    ).select(
        "group.category",
        "household_count",
        "gaining_households",
        "losing_households",
        "mean_lift",
        (col("median") / MICROS_PER_UNIT).alias("median_lift"),
        "baseline_spend",
        "campaign_spend",
    )


def _per_household_aggregates() -> list[Column]:
    return [
        count("*").alias("pairs"),
        expr("count_if(lift_micros > 0)").alias("gaining"),
        F.sum("lift_micros").alias("lift_micros"),
    ]


def _cross_household_aggregates() -> list[Column]:
    return [
        count("*").alias("household_count"),
        F.sum("pairs").alias("pair_count"),
        F.sum("gaining").alias("gaining_pairs"),
        (F.sum("lift_micros") / F.sum("pairs") / MICROS_PER_UNIT).alias("mean_lift"),
    ]


def lift_by_demographic(lift: DataFrame, households: DataFrame) -> DataFrame:
    """Aggregate lift by each value of each ``dim_household`` attribute.

    A household with conflicting rows is counted once for each distinct attribute value.
    """
    attribute_values = households.unpivot(
        "household_key", HOUSEHOLD_ATTRIBUTES, "attribute", "attribute_value"
    ).distinct()
    return (
        exclude_catchall_lifts(lift)
        .groupBy("household_key")
        .agg(*_per_household_aggregates())
        .join(attribute_values, "household_key")
        .groupBy("attribute", "attribute_value")
        .agg(*_cross_household_aggregates())
    )


def lift_by_campaign(
    sales: DataFrame,
    products: DataFrame,
    campaign_windows: DataFrame,
    min_days: int = MIN_DAYS,
) -> DataFrame:
    """Compute each campaign's lift per purchase day, relative to the no-campaign baseline.

    Days on which campaigns overlap are attributed to each of those campaigns.
    """
    spend_rates = (
        attach_campaigns(
            aggregate_daily_spend(sales, products), campaign_windows, "left"
        )
        .groupBy(*PAIR_KEY, "campaign")
        .agg(F.sum("spend_cents").alias("spend_cents"), count("day").alias("days"))
        .filter(col("days") >= min_days)
        .withColumn("rate", micros_per_period("spend_cents", "days"))
    )
    baseline_rate = F.max(when(isnull("campaign"), col("rate")))
    lift_micros = col("rate") - baseline_rate.over(Window.partitionBy(*PAIR_KEY))
    return (
        spend_rates.withColumn("lift_micros", lift_micros)
        .dropna(subset=["campaign", "lift_micros"])
        .groupBy("campaign", "household_key")
        .agg(*_per_household_aggregates())
        .groupBy("campaign")
        .agg(*_cross_household_aggregates())
        .select(
            "campaign", "pair_count", "household_count", "gaining_pairs", "mean_lift"
        )
    )


def lift_threshold_sensitivity(
    pair_totals: DataFrame, max_threshold: int = 10
) -> DataFrame:
    """Summarize the lift table built from ``pair_totals`` at each ``min_days`` threshold.

    A higher threshold keeps fewer pairs, but their lifts have lower variance.
    """
    max_qualifying_threshold = least(
        "baseline_days", "campaign_days", lit(max_threshold)
    ).cast("int")
    return (
        exclude_catchall_lifts(compute_category_day_lift(pair_totals, min_days=1))
        .withColumn("min_days", explode(sequence(lit(1), max_qualifying_threshold)))
        .groupBy("min_days")
        .agg(
            count("*").alias("pair_count"),
            expr("count_if(lift_micros > 0)").alias("gaining_pairs"),
            (avg("lift_micros") / MICROS_PER_UNIT).alias("mean_lift"),
            (stddev_pop("lift_micros") / MICROS_PER_UNIT).alias("lift_stddev"),
        )
    )
