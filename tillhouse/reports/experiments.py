"""Campaign treatment effects, measured against a randomized holdout group of households."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from tillhouse.functions.money import CENTS_PER_UNIT
from tillhouse.functions.parsing import parse_integer
from tillhouse.operators.exposure import shopping_days
from tillhouse.operators.relational import union_all
from tillhouse.reports.campaigns import campaign_periods

_CAMPAIGN_HOUSEHOLD_KEY = ["campaign", "household_key"]
_ARM_CONDITIONS = {"mailed": "NOT is_held_out", "held_out": "is_held_out"}


def _assign_experiment_arms(targets: DataFrame, raw_holdout: DataFrame) -> DataFrame:
    """Assign each selected household its randomized arm, even if a holdout was mailed anyway."""
    holdout = raw_holdout.withColumn("campaign", parse_integer("campaign", "smallint"))
    arms = [
        targets.select(*_CAMPAIGN_HOUSEHOLD_KEY),
        holdout.dropna().selectExpr(*_CAMPAIGN_HOUSEHOLD_KEY, "true AS drawn"),
    ]
    return (
        union_all(arms)
        .groupBy(*_CAMPAIGN_HOUSEHOLD_KEY)
        .agg((count("drawn") > 0).alias("is_held_out"))
    )


def campaign_holdout_effect(
    sales: DataFrame, targets: DataFrame, campaigns: DataFrame, raw_holdout: DataFrame
) -> DataFrame:
    """Estimate each campaign's effect on daily household spend, with its standard error.

    A household's growth is its spend during the campaign minus its spend in an equally long
    pre-period. More active households are held out less often, so the comparison is stratified by
    pre-period spend, using bands that double in width and are weighted by household count. A band
    needs at least two households per arm, so an outlier such as a shared loyalty card is excluded
    and counted in ``uncompared_households``.
    """
    daily_spend = shopping_days(sales).withColumnRenamed("household_key", "shopper")
    join_condition = expr(
        "shopper = household_key AND day BETWEEN first_day AND end_day"
    )
    household_growth = (
        _assign_experiment_arms(targets, raw_holdout)
        .join(campaign_periods(campaigns), "campaign")
        .withColumn("first_day", expr("start_day - window_days"))
        .join(daily_spend, join_condition, "left")
        .groupBy(*_CAMPAIGN_HOUSEHOLD_KEY, "is_held_out", "window_days")
        .agg(
            expr("sum(IF(day < start_day, spend_cents, 0)) AS before"),
            expr("sum(IF(day >= start_day, spend_cents, 0)) AS during"),
        )
        .withColumn(
            "growth", expr(f"(during - before) / {CENTS_PER_UNIT} / window_days")
        )
        .withColumn(
            "band", expr(f"length(bin(greatest(before, 0) DIV {CENTS_PER_UNIT}))")
        )
    )
    arm_aggs = (
        expr(f"{agg_func}(growth) FILTER (WHERE {is_in_arm}) AS {arm}_{agg_func}")
        for arm, is_in_arm in _ARM_CONDITIONS.items()
        for agg_func in ("count", "avg", "variance")
    )
    effect_variance = (
        "mailed_variance / mailed_count + held_out_variance / held_out_count"
    )
    return (
        household_growth.groupBy("campaign", "band")
        .agg(count("*").alias("size"), *arm_aggs)
        .withColumn(
            "weight", expr("IF(least(mailed_count, held_out_count) > 1, size, NULL)")
        )
        .withColumn(
            "noise", expr(f"nvl2(weight, pow(weight, 2) * ({effect_variance}), NULL)")
        )
        .groupBy("campaign")
        .agg(
            *(
                F.sum(f"{arm}_count").alias(f"{arm}_households")
                for arm in _ARM_CONDITIONS
            ),
            expr("sum(nvl2(weight, 0, size)) AS uncompared_households"),
            expr(
                "sum(weight * (mailed_avg - held_out_avg)) / sum(weight) AS effect_per_day"
            ),
            expr("sqrt(sum(noise)) / sum(weight) AS standard_error"),
        )
    )
