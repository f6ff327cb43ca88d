"""Test the three lift definitions on a dataset small enough to verify by hand."""

import pytest

from tests.support import to_multiset, product, make_transaction, write_tables
from tillhouse.layers import open_silver
from tillhouse.operators import explore, lift, queries
from tillhouse.plans.study import lift_study

CATCHALL_CATEGORY = "COUPON/MISC ITEMS"
# (household, product ID, days with one transaction each, sales value per transaction)
PURCHASES = [
    (1, 100, [1, 2, 3, 9, 17, 18], 3),
    (1, 100, [1], 22),
    (1, 100, [10, 12, 13, 14, 16], 9),
    (1, 200, [4, 5, 6, 7, 8], 10),
    (1, 200, [10, 11, 12, 13], 5),
    (2, 300, [1, 2, 3, 4, 5], 1),
    (2, 300, [10, 11, 12, 13, 14], 2),
    (2, 400, [1, 2, 3, 4, 5], 4),
    (2, 400, [10, 11, 12, 13, 14], 1),
    (2, 999, [6], 50),
    (3, 100, [10, 11, 12, 13, 14], 1),
]


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    categories = {100: "CAKES", 200: "BEEF", 300: None, 400: CATCHALL_CATEGORY}
    return write_tables(
        tmp_path_factory.mktemp("lift"),
        campaign_desc=[("Themed", 1, 10, 14), ("Themed", 2, 13, 16)],
        campaign_table=[
            ("Themed", *target) for target in [(1, 1), (1, 2), (2, 1), (3, 99)]
        ],
        product=[product(*entry) for entry in categories.items()],
        transaction_data=[
            make_transaction(household, day, product_id, value)
            for household, product_id, days, value in PURCHASES
            for day in days
        ],
    )


def test_lift_per_purchase_day(spark, shop):
    assert to_multiset(queries.fact_campaign_lift(spark, shop)) == to_multiset(
        [
            (1, "CAKES", "40.00", 6, "45.00", 5, "6.666666", "9.000000", "2.333334", 0),
            (2, None, "5.00", 5, "10.00", 5, "1.000000", "2.000000", "1.000000", 0),
            (
                2,
                CATCHALL_CATEGORY,
                "20.00",
                5,
                "5.00",
                5,
                "4.000000",
                "1.000000",
                "-3.000000",
                1,
            ),
        ]
    )


def test_lift_per_shopping_day(spark, shop):
    assert to_multiset(queries.household_day_lift(spark, shop)) == to_multiset(
        [
            (
                1,
                "CAKES",
                "40.00",
                11,
                "45.00",
                6,
                "3.636363",
                "7.500000",
                "3.863637",
                1,
            ),
            (
                1,
                "BEEF",
                "50.00",
                11,
                "20.00",
                6,
                "4.545454",
                "3.333333",
                "-1.212121",
                1,
            ),
            (
                2,
                CATCHALL_CATEGORY,
                "20.00",
                6,
                "5.00",
                5,
                "3.333333",
                "1.000000",
                "-2.333333",
                1,
            ),
            (3, "CAKES", "5.00", 5, "0.00", 0, "1.000000", "0.000000", "-1.000000", 0),
        ]
    )


def test_aggregation_distinguishes_null_days_from_null_categories(spark, tmp_path):
    transactions = [
        make_transaction(1, None, 100, 6),
        make_transaction(1, 2, 300, 1),
        make_transaction(1, 3, 999, 1),
        make_transaction(2, None, 100, 4),
    ]
    products = [product(100, "CAKES"), product(300, None)]
    silver = open_silver(
        spark, write_tables(tmp_path, product=products, transaction_data=transactions)
    )
    pairs_df = lift.aggregate_pair_spend_and_active_days(
        silver.sales, silver.products, silver.windows
    )
    assert to_multiset(
        pairs_df, *lift.PAIR_KEY, "baseline_cents", "baseline_active_days"
    ) == to_multiset([(1, "CAKES", 600, 2), (1, None, 200, 2), (2, "CAKES", 400, 0)])


def test_raw_lift(spark, shop):
    assert to_multiset(
        queries.raw_lift(spark, shop), *lift.PAIR_KEY, "lift"
    ) == to_multiset(
        [
            (1, "CAKES", "5.00"),
            (1, "BEEF", "-30.00"),
            (2, CATCHALL_CATEGORY, "-15.00"),
            (3, "CAKES", "-5.00"),
        ]
    )


def test_min_days_and_catchall_categories_are_configurable(spark, shop):
    silver = open_silver(spark, shop)
    lift_df = lift.fact_campaign_lift(
        silver.sales, silver.products, silver.windows, 4, ["beef"]
    )
    flags = to_multiset(lift_df, "category", "is_catchall_category")
    assert flags == to_multiset(
        [("CAKES", 0), ("BEEF", 1), (None, 0), (CATCHALL_CATEGORY, 0)]
    )


def test_lift_study_ranks_reliable_pairs_and_reports_exclusions(spark, shop):
    silver = open_silver(spark, shop)
    study = lift_study(silver.sales, silver.products, silver.windows, k=2)
    assert to_multiset(
        study.extremes, "direction", "position", "category"
    ) == to_multiset(
        [
            ("top", 1, "CAKES"),
            ("top", 2, "BEEF"),
            ("bottom", 1, CATCHALL_CATEGORY),
            ("bottom", 2, "BEEF"),
        ]
    )
    assert study.findings == {
        "uncategorised_lines": 11,
        "lines_inside_campaigns": 19,
        "lines_outside_campaigns": 28,
        "total_pairs": 4,
        "reliable_pairs": 3,
        "dropped_pairs": 1,
    }


def test_household_timeline_accepts_household_key(spark, shop):
    timeline_df = queries.household_timeline(spark, shop, household_key=2)
    assert to_multiset(
        timeline_df, "row_kind", "household_key", "in_campaign", "campaign"
    ) == {
        ("purchase", 2, 0, None): 11,
        ("purchase", 2, 1, None): 10,
        ("window", 2, None, 1): 1,
    }


def test_samples_are_deterministic_and_do_not_duplicate_rows(spark, shop):
    silver = open_silver(spark, shop)
    sales_df = silver.sales.repartition(5)
    targets_df = silver["campaign_table"]
    sample_df = explore.sample_targeted(sales_df, targets_df, n=3)
    assert to_multiset(sample_df, "day", "sales_value") == to_multiset(
        [(1, "3.00"), (1, "22.00"), (2, "3.00")]
    )
    cohort_df = explore.sample_cohort(sales_df, targets_df, households=2, n=30)
    assert to_multiset(cohort_df, "household_key") == {(1,): 21, (2,): 9}
