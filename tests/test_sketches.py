"""Test that the approximate reports stay within their error bounds."""

import numpy as np
from pyspark.sql.functions import col

from tests.support import to_multiset, get_data_dir, run_sql_with_definitions, create_df
from tillhouse.reports import queries, sketches


def test_reach_is_exact_for_small_groups(spark, odd_shop):
    expected = run_sql_with_definitions(
        odd_shop,
        "SELECT category, week_no::VARCHAR, count(*), count(DISTINCT household_key), "
        "count(DISTINCT basket_id) FROM labelled_sales GROUP BY ALL",
    )
    reach_df = queries.approx_category_reach(spark, odd_shop)
    reach_df = reach_df.withColumn("week_no", col("week_no").cast("string"))
    assert to_multiset(reach_df) == to_multiset(expected.itertuples(index=False))


def test_reach_of_large_groups_is_within_tolerance_and_ignores_duplicates(spark):
    products_df = create_df(
        spark, "product_id bigint, commodity_desc string", [(1, "CAKES")]
    )
    sales_df = spark.range(200_000).selectExpr(
        "1L AS product_id",
        "id % 4 AS week_no",
        "id DIV 20 AS household_key",
        "id AS basket_id",
    )
    columns = ["week_no", "household_estimate", "basket_estimate"]
    baseline = to_multiset(
        sketches.approx_category_reach(sales_df, products_df), *columns
    )
    for _, households, baskets in baseline:
        assert abs(households / 10_000 - 1) < 0.05
        assert abs(baskets / 50_000 - 1) < 0.05
    for num_partitions in (1, 5):
        duplicated_df = sales_df.union(sales_df).repartition(num_partitions)
        assert (
            to_multiset(
                sketches.approx_category_reach(duplicated_df, products_df), *columns
            )
            == baseline
        )


def assert_within_rank_error(rows, values_by_category):
    assert {row.category for row in rows} == set(values_by_category)
    assert len(rows) == 5 * len(values_by_category)
    for category, percentile, count, value in rows:
        values = np.sort(values_by_category[category])
        min_rank = np.searchsorted(values, value) + 1
        max_rank = np.searchsorted(values, value, "right")
        tolerance = 0.01 * len(values) + 1
        assert count == len(values)
        assert min_rank <= max_rank
        assert min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance


def test_lift_quantiles_are_input_values_within_rank_error(spark):
    data_dir = get_data_dir("sf0.01")
    lifts_by_category = (
        run_sql_with_definitions(data_dir, "FROM reliable_lift")
        .groupby("category")
        .lift_per_day
    )
    assert_within_rank_error(
        queries.approx_lift_quantiles(spark, data_dir).collect(),
        dict(list(lifts_by_category)),
    )


def test_large_category_quantiles_are_within_rank_error(spark):
    lift_expr = "CAST(pow(hash(id) / 1e8, 3) AS decimal(38,6)) AS lift_per_day"
    lift_df = spark.range(50_000).selectExpr("'CAKES' AS category", lift_expr)
    values_by_category = {"CAKES": lift_df.toArrow()["lift_per_day"].to_pylist()}
    assert_within_rank_error(
        sketches.approx_lift_quantiles(lift_df).collect(), values_by_category
    )
