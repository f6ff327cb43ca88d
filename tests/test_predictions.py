"""Test the predictive models for output rows, holdout accuracy and data leakage."""

from itertools import islice

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr

from tests.support import (
    to_multiset,
    get_data_dir,
    run_sql_with_definitions,
    product,
    make_transaction,
    write_tables,
)
from tillhouse.layers import open_silver
from tillhouse.models import households, offers, queries

AUDIENCE_SQL = """
SELECT DISTINCT household_key, campaign, if(household_key % 5 = 0, 'test', 'train') AS split,
       (day IS NOT NULL)::INT AS redeemed
FROM exposure_windows LEFT JOIN clean_coupon_redempt USING (household_key, campaign)
WHERE start_day IS NOT NULL
"""
SHOPPING_DAYS_SQL = """
SELECT household_key, day,
       CASE WHEN in_campaign = 1 THEN 'campaign' WHEN day % 5 = 0 THEN 'test' ELSE 'train' END
           AS split,
       sum(sales_value)::DECIMAL(20, 2) AS spend
FROM flagged_sales WHERE day IS NOT NULL GROUP BY ALL
"""
PURCHASES_SQL = """
SELECT DISTINCT household_key, product_id, day <= 628 AS is_history
FROM clean_transactions JOIN clean_product USING (product_id)
WHERE sales_value > 0 AND day BETWEEN 1 AND 719
  AND is_unknown_product = 0 AND upper(commodity_desc) <> 'COUPON/MISC ITEMS'
"""
FAMILIES_SQL = """
SELECT household_key, has_kids,
       CASE WHEN has_kids IS NULL THEN 'unlabelled' WHEN household_key % 5 = 0 THEN 'test'
            ELSE 'train' END AS split
FROM (SELECT DISTINCT household_key FROM clean_transactions)
LEFT JOIN (SELECT household_key, min(kid_category <> '0')::INT AS has_kids
           FROM clean_hh_demographic WHERE kid_category IN ('0', '1', '2', '3+')
           GROUP BY ALL HAVING count(DISTINCT kid_category <> '0') = 1) USING (household_key)
"""


def area_under_curve(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    u_statistic = scores.rank()[labels == 1].sum() - positives * (positives + 1) / 2
    return u_statistic / (positives * (len(labels) - positives))


@pytest.mark.parametrize(
    ("query", "rows_for_one_sale"),
    [
        (queries.baseline_spend_model, 1),
        (queries.infer_household_kids, 1),
        (queries.household_segments, 1),
        (queries.recommend_products, 0),
        (queries.category_lift_intervals, 0),
        (queries.season_adjusted_lift, 0),
        (queries.promotion_response_model, 0),
        (queries.frequent_category_sets, 0),
    ],
)
def test_models_handle_empty_and_single_row_input(
    spark, tmp_path, query, rows_for_one_sale
):
    assert query(spark, write_tables(tmp_path / "empty")).collect() == []
    one_sale_dir = write_tables(
        tmp_path / "one_sale",
        campaign_desc=[("Themed", 1, 10, 20)],
        campaign_table=[("Themed", 5, 1)],
        product=[product(100, "CAKES")],
        transaction_data=[make_transaction(household=5, day=5)],
    )
    rows = query(spark, one_sale_dir).collect()
    assert len(rows) == rows_for_one_sale
    assert all(np.isfinite(row[-1]) for row in rows)


def test_kids_model_meets_auc_threshold(spark):
    scored_pdf = (
        queries.infer_household_kids(spark, get_data_dir("sf0.1")).toArrow().to_pandas()
    )
    for _, split_pdf in scored_pdf.dropna().groupby("split"):
        assert area_under_curve(split_pdf.has_kids, split_pdf.score) >= 0.78


def test_kids_model_does_not_leak_test_labels(spark, odd_shop):
    silver = open_silver(spark, odd_shop)

    def score_households(demographics_df):
        scored_df = households.infer_household_kids(
            silver.sales, silver.products, demographics_df
        )
        return dict(scored_df.select("household_key", "score").collect())

    train_df = silver.demographics.where("household_key % 5 != 0")
    assert score_households(train_df) == pytest.approx(
        score_households(silver.demographics)
    )


def test_spend_model_outperforms_median_baseline(spark):
    daily_pdf = (
        queries.baseline_spend_model(spark, get_data_dir("sf0.01"))
        .toArrow()
        .to_pandas()
    )
    daily_pdf["spend"] = daily_pdf.spend.astype(float)
    median = daily_pdf.spend[daily_pdf.split == "train"].median()
    for _, split_pdf in daily_pdf[daily_pdf.split != "campaign"].groupby("split"):
        mae = (split_pdf.spend - split_pdf.expected_spend).abs().mean()
        assert mae < 0.96 * (split_pdf.spend - median).abs().mean()


def test_spend_model_does_not_leak_test_or_campaign_amounts(spark, odd_shop):
    silver = open_silver(spark, odd_shop)
    expected_df = households.baseline_spend_model(silver.sales, silver.windows)
    perturbed_value = expr("IF(split = 'train', sales_value, 77.70)")
    perturbed_df = silver.sales.join(expected_df, ["household_key", "day"])
    perturbed_df = perturbed_df.withColumn("sales_value", perturbed_value).select(
        *silver.sales.columns
    )
    columns = ["household_key", "day", "expected_spend"]
    predictions_df = households.baseline_spend_model(perturbed_df, silver.windows)
    assert to_multiset(predictions_df, *columns) == to_multiset(expected_df, *columns)


def test_segments_match_nearest_centroids_and_are_deterministic(spark):
    data_dir = get_data_dir("sf0.01")
    spend = run_sql_with_definitions(
        data_dir,
        "SELECT household_key, department, sum(sales_value)::DOUBLE AS spend FROM labelled_sales "
        "WHERE sales_value > 0 AND department IS NOT NULL GROUP BY ALL",
    ).pivot_table("spend", "household_key", "department", fill_value=0)
    profiles = spend.div(spend.sum(axis=1), axis=0)

    segments_df = queries.household_segments(spark, data_dir)

    segments_pdf = (
        segments_df.toArrow().to_pandas().set_index("household_key").sort_index()
    )
    centroids = profiles.groupby(segments_pdf.segment).mean()
    distances = np.linalg.norm(profiles.values[:, None] - centroids.values, axis=2)
    assert list(centroids.index) == list(range(6))
    assert segments_pdf.spend.astype(float).values == pytest.approx(
        spend.sum(axis=1).values
    )
    assigned_distances = distances[np.arange(len(segments_pdf)), segments_pdf.segment]
    assert segments_pdf.distance.values == pytest.approx(assigned_distances, abs=1e-7)
    assert np.mean(distances.argmin(axis=1) == segments_pdf.segment) >= 0.98

    silver = open_silver(spark, data_dir)
    rerun_df = households.household_segments(
        silver.sales.repartition(5), silver.products
    )
    assert to_multiset(rerun_df, "household_key", "segment") == to_multiset(
        segments_df, "household_key", "segment"
    )


def test_six_distinct_profiles_produce_six_segments(spark, tmp_path):
    base_sales = [make_transaction(household, product=1) for household in range(200)]
    outlier_sales = [
        make_transaction(household, product=2, value=10**household / 100)
        for household in range(5)
    ]
    products = [product(1, "CAKES", "BAKERY"), product(2, "BEEF", "MEAT")]
    data_dir = write_tables(
        tmp_path, product=products, transaction_data=base_sales + outlier_sales
    )
    segment_sizes = to_multiset(queries.household_segments(spark, data_dir), "segment")
    assert sorted(segment_sizes.values()) == [1, 1, 1, 1, 1, 195]


@pytest.mark.parametrize("cents", [[1], [1, 2]], ids=str)
def test_models_use_rare_predictive_departments_among_many_common_ones(
    spark, tmp_path, cents
):
    rng = np.random.default_rng(3)
    products = [
        product(product_id, f"KIND {product_id}", f"AISLE {product_id}")
        for product_id in range(1_006)
    ]
    transactions = [
        make_transaction(household, product=1_000 + household % 6, value=500)
        for household in range(60)
    ]
    for household in range(60):
        amounts = enumerate(rng.choice(cents, 1_000) / 100)
        transactions += [
            make_transaction(household, product=product_id, value=amount)
            for product_id, amount in amounts
        ]
    demographics = [
        (*[None] * 6, str(household % 2), household) for household in range(60)
    ]
    data_dir = write_tables(
        tmp_path,
        product=products,
        transaction_data=transactions,
        hh_demographic=demographics,
    )
    segments_df = queries.household_segments(spark, data_dir)
    groups = to_multiset(segments_df.selectExpr("segment", "household_key % 6"))
    assert (
        list(groups.values()) == [10] * 6
        and len({segment for segment, _ in groups}) == 6
    )
    scored_pdf = (
        queries.infer_household_kids(spark, data_dir).where("split = 'test'").toPandas()
    )
    assert area_under_curve(scored_pdf.has_kids, scored_pdf.score) == 1


def test_recommends_ten_new_products_per_household_and_outperforms_best_sellers(spark):
    data_dir = get_data_dir("sf0.1")
    purchases = run_sql_with_definitions(data_dir, PURCHASES_SQL)
    history = (
        purchases[purchases.is_history].groupby("household_key").product_id.agg(set)
    )
    holdout = (
        purchases[~purchases.is_history].groupby("household_key").product_id.agg(set)
    )
    buyer_counts = purchases[purchases.is_history].groupby("product_id").size()
    best_sellers = buyer_counts.sort_values(ascending=False, kind="stable").index

    recommendations_pdf = (
        queries.recommend_products(spark, data_dir).toPandas().sort_values("position")
    )
    assert set(recommendations_pdf.household_key) == set(history.index)
    baseline_hits = 0
    for household, household_pdf in recommendations_pdf.groupby("household_key"):
        history_products, holdout_products = history[household], holdout.get(
            household, set()
        )
        assert list(household_pdf.position) == list(range(1, 11))
        assert len(set(household_pdf.product_id) - history_products) == 10
        assert list(household_pdf.hit) == [
            product_id in holdout_products for product_id in household_pdf.product_id
        ]
        baseline_hits += len(
            holdout_products
            & set(islice((p for p in best_sellers if p not in history_products), 10))
        )
    assert recommendations_pdf.hit.sum() >= 1.1 * baseline_hits >= 1_100


def test_recommendations_ignore_holdout_days_and_include_all_candidates_when_few(
    spark, odd_shop
):
    silver = open_silver(spark, odd_shop)
    recommendations_df = offers.recommend_products(
        silver.sales, silver.products, last_history_day=9
    )
    history_only_df = offers.recommend_products(
        silver.sales.where("day <= 9"), silver.products
    )
    assert to_multiset(recommendations_df.drop("hit")) == to_multiset(
        history_only_df.drop("hit")
    )
    history = run_sql_with_definitions(
        odd_shop, PURCHASES_SQL.replace("628", "9")
    ).query("is_history")
    assert to_multiset(
        recommendations_df, "household_key", "product_id"
    ) == to_multiset(
        (household, product_id)
        for household, household_pdf in history.groupby("household_key")
        for product_id in set(history.product_id) - set(household_pdf.product_id)
    )
