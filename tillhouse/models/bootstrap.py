"""Bootstrap confidence intervals for each category's mean lift."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, expr, pmod, struct, xxhash64

from tillhouse.functions.money import MICROS_PER_UNIT
from tillhouse.functions.shipping import register_pickle_by_value
from tillhouse.operators.joins import prepare_for_skew_join
from tillhouse.reports.lift import exclude_catchall_lifts
from tillhouse.sources.scratch import materialize

register_pickle_by_value(__name__)


def _compute_resampled_sums(block: pa.Table, replicates: int) -> pa.Table:
    values = np.sort(block["lift_micros"].to_numpy())
    rng = np.random.default_rng(abs(block["seed"][0].as_py()))
    sums = rng.choice(values, (replicates, len(values))).sum(axis=1)
    categories = pa.repeat(block["category"][0], replicates)
    return pa.table(
        {"category": categories, "replicate": np.arange(replicates), "sum": sums}
    )


def category_lift_intervals(
    lift: DataFrame,
    confidence: float = 0.95,
    min_households: int = 5,
    replicates: int = 1000,
    block_rows: int = 4096,
) -> DataFrame:
    """Compute the mean ``lift_per_day`` per category with a percentile bootstrap interval.

    Catch-all categories are excluded. Each category is hash-partitioned into blocks of about
    ``block_rows`` households. Blocks are resampled independently, and each replicate sums one
    resample from every block. For a single-block category this is the standard bootstrap; for
    larger ones the variance differs by about one part in ``block_rows``. Seeds are derived from the
    data, so the bounds do not depend on row order or partitioning.
    """
    columns = ["household_key", "category", "lift_micros"]
    group_key = struct("category").alias("group")
    household_lifts_df = materialize(
        exclude_catchall_lifts(lift).select(*columns), "category-lifts"
    )
    category_totals_df = (
        household_lifts_df.groupBy(group_key)
        .agg(
            count("*").alias("household_count"), F.sum("lift_micros").alias("mean_lift")
        )
        .filter(col("household_count") >= min_households)
    )
    block_id = pmod(
        xxhash64("household_key"), ceil(col("household_count") / block_rows)
    )
    tail_prob = (1 - confidence) / 2
    bounds_df = (
        household_lifts_df.select("*", group_key)
        .join(prepare_for_skew_join(category_totals_df), "group")
        .select("category", "lift_micros", xxhash64("category", block_id).alias("seed"))
        .groupBy("category", "seed")
        .applyInArrow(
            lambda block: _compute_resampled_sums(block, replicates),
            "category string, replicate bigint, sum bigint",
        )
        .groupBy("category", "replicate")
        .agg(F.sum("sum").alias("sum"))
        .groupBy(group_key)
        .agg(
            expr(
                f"percentile_disc({tail_prob}) WITHIN GROUP (ORDER BY sum) AS lower_bound"
            ),
            expr(
                f"percentile_disc({1 - tail_prob}) WITHIN GROUP (ORDER BY sum) AS upper_bound"
            ),
        )
    )
    return category_totals_df.join(bounds_df, "group").select(
        "group.category",
        "household_count",
        *(
            (col(col_name) / col("household_count") / MICROS_PER_UNIT).alias(col_name)
            for col_name in ("mean_lift", "lower_bound", "upper_bound")
        ),
    )
