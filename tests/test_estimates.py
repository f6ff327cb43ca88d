"""Check distributed regressions, bootstrap intervals and frequent itemsets against brute force."""

from collections import Counter
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from tests.support import (
    to_multiset,
    configured,
    get_data_dir,
    run_sql_with_definitions,
    create_df,
    product,
    make_transaction,
    write_tables,
)
from tillhouse.layers import open_silver
from tillhouse.models import bootstrap, effects, itemsets, queries


@pytest.fixture(params=["odd_shop", "sf0.01"])
def data_dir(request, odd_shop):
    return odd_shop if request.param == "odd_shop" else get_data_dir(request.param)


def test_seasonal_lift_matches_dummy_variable_regression(spark, data_dir):
    observations = run_sql_with_definitions(
        data_dir,
        "SELECT department, household_key, day, in_campaign, sum(sales_value)::DOUBLE AS spend "
        "FROM labelled_sales WHERE department IS NOT NULL AND day BETWEEN 1 AND 719 GROUP BY ALL",
    )
    expected = {}
    for department, rows in observations.groupby("department"):
        exposed_count = rows.in_campaign.sum()
        if min(exposed_count, len(rows) - exposed_count) >= 100:
            dummies = pd.get_dummies(rows.household_key), pd.get_dummies(
                (rows.day + 6) // 7
            )
            design = np.column_stack([rows.in_campaign, *dummies]).astype(float)
            lift = pytest.approx(np.linalg.lstsq(design, rows.spend)[0][0], abs=1e-7)
            expected[department] = (
                len(rows),
                exposed_count,
                rows.household_key.nunique(),
                lift,
            )

    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "17"}):
        fitted = queries.season_adjusted_lift(spark, data_dir).collect()
    assert {row.department: row[1:] for row in fitted} == expected != {}


@pytest.mark.parametrize(
    "windows",
    [[(1, 1, 28)], [(household, 8, 21) for household in (1, 2, 3)]],
    ids=["one household always", "all households in the same weeks"],
)
def test_seasonal_lift_is_null_when_exposure_is_collinear_with_fixed_effects(
    spark, windows
):
    sales_rows = [(key, day, 1, key * day) for key in (1, 2, 3) for day in range(1, 29)]
    schema = "household_key bigint, day smallint, product_id bigint, sales_value decimal(10,2)"
    fitted_df = effects.season_adjusted_lift(
        create_df(spark, schema, sales_rows[3:]),
        create_df(spark, "product_id bigint, department string", [(1, "BAKERY")]),
        create_df(
            spark, "household_key bigint, start_day smallint, end_day smallint", windows
        ),
        min_observations=5,
    )
    assert to_multiset(fitted_df, "observations", "adjusted_lift") == to_multiset(
        [(81, None)]
    )


def test_promotion_effects_match_least_squares_coefficients(spark, data_dir):
    observations = run_sql_with_definitions(
        data_dir,
        """
        SELECT commodity_desc AS category, ln(units) AS response, 1 AS constant,
               coalesce(display <> '0', false)::INT AS on_display,
               coalesce(mailer <> '0', false)::INT AS in_mailer
        FROM (SELECT product_id, store_id, week_no, sum(quantity) AS units
              FROM clean_transactions WHERE week_no IS NOT NULL GROUP BY ALL HAVING units > 0)
        JOIN (SELECT DISTINCT product_id, commodity_desc FROM clean_product
              WHERE is_unknown_product = 0) USING (product_id)
        LEFT JOIN clean_causal_data USING (product_id, store_id, week_no)
        """,
    )
    expected = {}
    for category, rows in observations.groupby("category"):
        design = rows[["constant", "on_display", "in_mailer"]]
        if len(rows) >= 30 and len(design.drop_duplicates()) >= 3:
            coefficients = np.linalg.lstsq(design, rows.response)[0]
            expected[category] = pytest.approx((len(rows), *coefficients), abs=1e-9)
    fitted = queries.promotion_response_model(spark, data_dir).collect()
    assert {row.category: row[1:] for row in fitted} == expected != {}


def create_lift_df(spark, values_by_category):
    rows = [
        (household, category, f"{value:.6f}", int(category == "catch-all"))
        for category, values in values_by_category.items()
        for household, value in enumerate(values)
    ]
    base_schema = "household_key bigint, category string, lift_per_day decimal(38,6)"
    return create_df(spark, f"{base_schema}, is_catchall_category int", rows)


def test_intervals_match_reference_bootstrap_regardless_of_partitioning(spark):
    rng = np.random.default_rng(5)
    eligible_lifts = {
        "smallest": [-3, 0.5, 1, 2, 9],
        "constant": [1.25] * 7,
        None: rng.exponential(size=40).round(6),
        "several blocks": rng.normal(size=1500).round(6),
        "blocks and an outlier": [*rng.normal(size=900).round(6), 4000],
    }
    lifts_df = create_lift_df(
        spark, eligible_lifts | {"too few": [1, 2, 3, 4], "catch-all": range(9)}
    )

    intervals = to_multiset(bootstrap.category_lift_intervals(lifts_df, block_rows=300))

    assert {category for category, *_ in intervals} == set(eligible_lifts)
    for category, count, mean, lower, upper in intervals:
        values = eligible_lifts[category]
        bootstrap_means = rng.choice(values, (20_000, len(values))).mean(axis=1)
        quantiles = np.quantile(bootstrap_means, [0.005, 0.06, 0.94, 0.995])
        assert (count, mean) == (len(values), pytest.approx(np.mean(values)))
        assert (
            quantiles[0]
            <= lower
            <= quantiles[1]
            <= quantiles[2]
            <= upper
            <= quantiles[3]
        ), category
    repartitioned_df = lifts_df.repartition(7)
    assert (
        to_multiset(bootstrap.category_lift_intervals(repartitioned_df, block_rows=300))
        == intervals
    )


def reference_frequent_itemsets(data_dir):
    baskets = run_sql_with_definitions(
        data_dir,
        """
        SELECT coalesce(list(DISTINCT category)
            FILTER (upper(category) NOT IN ('', 'UNKNOWN', 'COUPON/MISC ITEMS')), []) AS items
        FROM labelled_sales GROUP BY household_key, basket_id
        """,
    )["items"]
    frequent_itemsets, size = [], 2
    while size == 2 or any(len(items) == size - 1 for items, *_ in frequent_itemsets):
        counts = Counter(
            items for basket in baskets for items in combinations(sorted(basket), size)
        )
        for items, count in counts.items():
            if count >= 5 and 100 * count >= len(baskets):
                frequent_itemsets.append((items, size, count, count / len(baskets)))
        size += 1
    return frequent_itemsets


@pytest.mark.parametrize(
    "sizes", [{}, {"bitmaps_per_task": 40, "candidates_per_task": 900}]
)
def test_frequent_itemsets_match_reference_regardless_of_tile_size(
    spark, data_dir, sizes
):
    silver = open_silver(spark, data_dir)
    # Each basket partition starts a new block, so disabling coalescing yields more blocks.
    with configured(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": str(not sizes)}
    ):
        actual = to_multiset(
            itemsets.frequent_category_sets(silver.sales, silver.products, **sizes)
        )
    assert actual == to_multiset(reference_frequent_itemsets(data_dir))
    assert max(size for _, size, *_ in actual) >= 3


def test_frequent_itemsets_scale_to_700_frequent_categories(spark, tmp_path):
    catalogue = [product(product_id, f"KIND {product_id}") for product_id in range(702)]
    transactions = [
        make_transaction(household, product=3 * basket_id + offset, basket_id=basket_id)
        for household in range(5)
        for basket_id in range(234)
        for offset in range(3)
    ]
    silver = open_silver(
        spark, write_tables(tmp_path, product=catalogue, transaction_data=transactions)
    )
    itemsets_df = itemsets.frequent_category_sets(
        silver.sales, silver.products, one_in=1_000
    )
    baskets = [
        sorted(f"KIND {3 * basket_id + offset}" for offset in range(3))
        for basket_id in range(234)
    ]
    expected = [
        (items, 5)
        for basket in baskets
        for n in (2, 3)
        for items in combinations(basket, n)
    ]
    assert to_multiset(itemsets_df, "categories", "basket_count") == to_multiset(
        expected
    )
