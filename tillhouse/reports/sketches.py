"""Single-pass approximate distinct counts, approximate quantiles and hot key detection."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    count,
    desc,
    grouping,
    inline,
    lit,
    percentile_approx,
    theta_sketch_agg,
    theta_sketch_estimate,
    when,
)

from tillhouse.functions.money import from_micros, to_micros
from tillhouse.operators.catalogue import join_product_labels

PERCENTILES = (5, 25, 50, 75, 95)
SALES_KEYS = ("household_key", "product_id", "store_id")


def approx_category_reach(
    sales: DataFrame, products: DataFrame, precision: int = 12
) -> DataFrame:
    """Count lines and estimate distinct households and baskets per category and ``week_no``.

    Line counts are exact. The estimates use theta sketches with ``2 ** precision`` entries: they
    are exact up to that cardinality and have a standard error of 1.6% above it at the default
    precision. Row order and duplicates do not affect them.
    """
    return (
        join_product_labels(sales, products, "category")
        .groupBy("category", "week_no")
        .agg(
            F.sum("copies").alias("line_count"),
            *(
                theta_sketch_estimate(theta_sketch_agg(column, precision)).alias(alias)
                for column, alias in [
                    ("household_key", "household_estimate"),
                    ("basket_id", "basket_estimate"),
                ]
            ),
        )
    )


def approx_lift_quantiles(
    lift: DataFrame, percentiles: Sequence[int] = PERCENTILES, accuracy: int = 1000
) -> DataFrame:
    """Compute approximate percentiles of ``lift_per_day`` for each category.

    Each result is a value observed in the category, with a rank error of at most ``1 / accuracy``.
    """
    probabilities = [percentile / 100 for percentile in percentiles]
    return (
        lift.groupBy("category")
        .agg(
            count("*").alias("household_count"),
            lit(list(percentiles)).alias("percentile"),
            percentile_approx(to_micros("lift_per_day"), probabilities, accuracy).alias(
                "value"
            ),
        )
        .select(
            "category", "household_count", inline(arrays_zip("percentile", "value"))
        )
        .withColumn("lift_per_day", from_micros(col("value")))
        .select("category", "percentile", "household_count", "lift_per_day")
    )


def find_hot_keys(
    df: DataFrame, keys: Sequence[str] = SALES_KEYS, one_in_n: int = 100
) -> DataFrame:
    """Return the values of each key column that appear in at least ``1 / one_in_n`` of the rows.

    Map-side aggregation makes counting cheap, so ``line_estimate`` is exact. A column has at most
    ``one_in_n`` hot keys, so a top-k over the counts captures all of them plus the grand total,
    and each task only has to emit its top k rows.
    """
    key_name = coalesce(*(when(grouping(key) == 0, key) for key in keys))
    counts = df.groupingSets([[], *([key] for key in keys)], *keys).agg(
        key_name.alias("key_name"), count("*").alias("line_estimate")
    )
    return (
        counts.select("key_name", coalesce(*keys).alias("key_value"), "line_estimate")
        .orderBy(desc("line_estimate"))
        .limit(len(keys) * one_in_n + 1)
        .withColumn("total_lines", F.max("line_estimate").over(Window.partitionBy()))
        .filter(f"key_name IS NOT NULL AND line_estimate * {one_in_n} >= total_lines")
    )
