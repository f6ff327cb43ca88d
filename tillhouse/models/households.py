"""Household models: baseline spend, segmentation and a classifier for the presence of children."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    broadcast,
    coalesce,
    col,
    count,
    expm1,
    expr,
    greatest,
    isnull,
    lit,
    log1p,
    pmod,
    sqrt,
    when,
    xxhash64,
    zeroifnull,
)

from tillhouse.functions.money import CENTS_PER_UNIT, from_cents
from tillhouse.models.learning import TRAIN, SparseProfiles, holdout_split
from tillhouse.operators.catalogue import (
    inner_join_product_labels,
    sum_weighted_cents,
    join_product_labels,
)
from tillhouse.operators.exposure import flag_daily_totals, shopping_days
from tillhouse.sources.scratch import cached, materialize

# Values of kid_category that map to a label. Any other value is treated as missing.
NO_KIDS_VALUES = ("0",)
HAS_KIDS_VALUES = ("1", "2", "3+")

# Log values are summed as fixed-point integers so that predictions do not depend on row order.
_LOG_SCALE = 1_000_000
_SHARES_PER_PARTITION = 5_000_000
_MIN_PARTITIONS = 8
_CLUSTERING_SEEDS = range(5)
_MAX_ITERATIONS = 1_000


def baseline_spend_model(
    sales: DataFrame, windows: DataFrame, prior_days: float = 3
) -> DataFrame:
    """Return actual spend and predicted no-campaign spend per household and shopping day.

    Log spend is modelled as a weekday effect plus a household effect, so ``expected_spend``
    reflects a typical day rather than a mean inflated by outliers. The household effect is shrunk
    toward zero as if the household had ``prior_days`` more days of average spend. The model is fit
    on the ``train`` split: days outside campaigns, with every fifth day held out for testing.
    """
    split = when(col("in_campaign") == 1, "campaign").otherwise(holdout_split("day"))
    flagged = flag_daily_totals(shopping_days(sales.filter("day IS NOT NULL")), windows)
    daily_spend = materialize(
        flagged.select("household_key", "day", split.alias("split"), "spend_cents"),
        "shopping-days",
    ).withColumn("weekday", pmod("day", 7))

    log_spend = log1p(greatest("spend_cents", lit(0)) / CENTS_PER_UNIT)
    train = daily_spend.filter(col("split") == TRAIN).withColumn(
        "log_spend", (log_spend * _LOG_SCALE).cast("bigint")
    )
    mean_level = expr("sum(log_spend) DIV nullif(count(*), 0)").alias("level")
    weekday_effects = broadcast(train.groupBy("weekday").agg(mean_level))
    household_effects = (
        train.join(weekday_effects, "weekday")
        .groupBy("household_key")
        .agg(
            (expr("sum(log_spend - level)") / (count("*") + prior_days)).alias("habit")
        )
    )
    level = coalesce("level", train.agg(mean_level).scalar(), lit(0))
    return (
        daily_spend.join(weekday_effects, "weekday", "left")
        .join(household_effects, "household_key", "left")
        .select(
            "household_key",
            "day",
            "split",
            from_cents("spend_cents").alias("spend"),
            expm1((level + zeroifnull("habit")) / _LOG_SCALE).alias("expected_spend"),
        )
    )


def _compute_convergence_tolerance(shares: DataFrame) -> float:
    """Return the k-means tolerance: 0.001 times the square root of the total feature variance."""
    num_households = shares.select("household_key").distinct().count()
    variance = f"sum(share * share) / {num_households} - pow(sum(share) / {num_households}, 2) AS variance"
    total_variance = (
        shares.groupBy("department")
        .agg(expr(variance))
        .agg(F.sum("variance"))
        .first()[0]
    )
    return 1e-3 * math.sqrt(max(total_variance, 0))


def _cluster_households(shares: DataFrame, num_segments: int) -> DataFrame:
    """Assign each household a ``segment`` using k-means.

    With at most ``num_segments`` distinct feature vectors, each gets its own segment instead.
    """
    num_rows = shares.count()
    if num_rows == 0:
        return shares.select("household_key", lit(0).alias("segment"))
    # K-means samples initial centroids by position, so partitioning and row order must depend only
    # on the data.
    num_partitions = max(_MIN_PARTITIONS, num_rows // _SHARES_PER_PARTITION)
    vectors = SparseProfiles(shares, "department", col("share")).vectors()
    vectors = vectors.repartition(num_partitions, "household_key").sortWithinPartitions(
        "household_key"
    )
    with cached(vectors):
        vector_hash = xxhash64("features")
        hashes = sorted(
            h for (h,) in vectors.select(vector_hash).distinct().take(num_segments + 1)
        )
        if len(hashes) <= num_segments:
            segment_id = (array_position(lit(hashes), vector_hash) - 1).cast("int")
            return materialize(
                vectors.select("household_key", segment_id.alias("segment")), "few"
            )
        for seed in _CLUSTERING_SEEDS:
            kmeans = KMeans(
                k=num_segments,
                seed=seed,
                maxIter=_MAX_ITERATIONS,
                tol=_compute_convergence_tolerance(shares),
            )
            model = kmeans.setPredictionCol("segment").fit(vectors)
            assignments = materialize(
                model.transform(vectors).drop("features"), "segments"
            )
            all_segments_used = (
                assignments.select("segment").distinct().count() == num_segments
            )
            if all_segments_used and model.summary.numIter < _MAX_ITERATIONS:
                return assignments
    raise RuntimeError(
        f"k-means did not settle on {num_segments} segments from any of its starts"
    )


def household_segments(
    sales: DataFrame, products: DataFrame, num_segments: int = 6
) -> DataFrame:
    """Cluster households by their share of spend in each department.

    Only lines with a positive value and a known department are used. ``distance`` is the Euclidean
    distance from the household's shares to its segment's centroid. The result is deterministic.
    """
    with_department = products.filter("department IS NOT NULL")
    shares = materialize(
        inner_join_product_labels(
            sales.filter("sales_value > 0"), with_department, "department"
        )
        .groupBy("household_key", "department")
        .agg(sum_weighted_cents("sales_value").alias("cents"))
        .withColumn(
            "spend_cents", F.sum("cents").over(Window.partitionBy("household_key"))
        )
        .selectExpr(
            "household_key", "department", "spend_cents", "cents / spend_cents AS share"
        ),
        "department-shares",
    )
    assignments = _cluster_households(shares, num_segments)
    segmented_shares = shares.join(assignments, "household_key")
    centroids = (
        segmented_shares.groupBy("segment", "department")
        .agg(F.sum("share").alias("shares"))
        .join(assignments.groupBy("segment").count(), "segment")
        .selectExpr("segment", "department", "shares / count AS centre")
        .withColumn("norm", expr("sum(centre * centre) OVER (PARTITION BY segment)"))
    )
    squared_distance = expr("max(norm) + sum(share * (share - 2 * centre))")
    return (
        segmented_shares.join(centroids, ["segment", "department"])
        .groupBy("household_key", "spend_cents", "segment")
        .agg(sqrt(greatest(squared_distance, lit(0.0))).alias("distance"))
        .select(
            "household_key",
            from_cents("spend_cents").alias("spend"),
            "segment",
            "distance",
        )
    )


def infer_household_kids(
    sales: DataFrame, products: DataFrame, demographics: DataFrame
) -> DataFrame:
    """Predict the probability that each shopping household has children from its purchases alone.

    The features are the square roots of its share of lines in each department and category.
    Households with missing or conflicting labels are marked ``unlabelled`` and are still scored.
    """
    feature_name = expr(
        "explode(array('department ' || department, 'category ' || category))"
    )
    total_lines = F.sum("lines").over(Window.partitionBy("household_key")) / 2
    shares = materialize(
        join_product_labels(sales, products, "department", "category")
        .withColumn("aisle", feature_name)
        .groupBy("household_key", "aisle")
        .agg(F.sum("copies").alias("lines"))
        .select("household_key", "aisle", (col("lines") / total_lines).alias("share")),
        "aisle-shares",
    )
    kids = col("kid_category")
    label = when(kids.isin(*NO_KIDS_VALUES), 0).when(kids.isin(*HAS_KIDS_VALUES), 1)
    labels = demographics.groupBy("household_key").agg(
        when(F.min(label) == F.max(label), F.min(label)).alias("has_kids")
    )
    split = when(isnull("has_kids"), "unlabelled").otherwise(
        holdout_split("household_key")
    )
    train_labels = labels.filter(split == TRAIN).withColumnRenamed("has_kids", "label")
    profiles = SparseProfiles(shares, "aisle", sqrt("share"))
    return (
        profiles.fit_probabilities(train_labels, prior_sd=1.5)
        .join(labels, "household_key", "left")
        .select("household_key", "has_kids", split.alias("split"), "score")
    )
