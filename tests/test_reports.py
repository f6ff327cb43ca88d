"""Test reports on small datasets with hand-computed expected values."""

import pytest

from tests.support import (
    to_multiset,
    create_df,
    product,
    make_transaction,
    write_tables,
)
from tillhouse.cli import discover_queries
from tillhouse.reports.lift import category_lift_summary

QUERIES = discover_queries()


def make_demographic_row(household_key, age_group):
    return (age_group, "M", "Band 01", "Owner", "Pair", "2", "0", household_key)


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    """Campaign 1 runs on days 10 to 13 and overlaps campaign 2 on day 13. Product 300 is unknown."""
    return write_tables(
        tmp_path_factory.mktemp("by_hand"),
        campaign_desc=[
            ("A", 1, 10, 12),
            ("A", 1, 10, 13),
            ("B", 2, 13, 14),
            ("C", 3, 9, 5),
        ],
        campaign_table=[
            ("A", 1, 1),
            ("again", 1, 1),
            ("A", 8, 1),
            ("B", 1, 2),
            ("D", 2, 9),
        ],
        product=[product(100, "CAKES", "BAKERY"), product(200, "CAKES", "BAKERY")],
        hh_demographic=[
            make_demographic_row(1, "25-34"),
            make_demographic_row(1, "35-44"),
        ],
        coupon=[("01", 100, 1), ("02", 100, 1), (None, 200, 2), ("", 200, 1)],
        coupon_redempt=[
            (1, 10, "01", 1),
            (1, 13, None, 2),
            (1, 13, "", 1),
            (2, 11, "1", 1),
        ],
        causal_data=[
            (100, 7, 2, "1", "0"),
            (100, 7, 2, "0", "B"),
            (100, 7, 3, "1", "B"),
        ]
        + [(200, 7, 2, "0", "K"), (200, 7, 9, "0", "0"), (300, 7, 3, "2", "0")],
        transaction_data=[
            make_transaction(1, 6, 100, "1.00", basket_id=1, week_no=1),
            *2
            * [
                make_transaction(
                    1, 10, 100, "2.00", basket_id=2, week_no=2, coupon_disc="-0.50"
                )
            ],
            make_transaction(
                1,
                13,
                200,
                "8.00",
                basket_id=3,
                week_no=2,
                coupon_disc=None,
                quantity=None,
            ),
            make_transaction(2, 5, 200, "16.00", basket_id=4, week_no=1),
            make_transaction(
                2,
                11,
                100,
                "-3.00",
                basket_id=5,
                week_no=2,
                quantity=-1,
                retail_disc="0.25",
            ),
            make_transaction(2, 32, 200, "4.00", basket_id=4, week_no=3),
            make_transaction(3, None, 300, "13.00", basket_id=6, week_no=None),
            make_transaction("junk", 6, 100, "99.00", week_no=1),
        ],
        feed_lines={
            ("coupon", "a.csv"): [
                "\N{BOM}COUPON_UPC,product_id,campaign\r",
                ",,\r",
                '"1,2",3,4',
            ],
            ("coupons", "b.csv"): ["coupon_upc,product_id,campaign", "1,2,3"],
        },
    )


EXPECTED = {
    "redemption_purchase_match": [
        (1, 10, "01", 1, 2, "4.00", "-1.00", 2),
        (1, 13, None, 2, 0, "0.00", "0.00", None),
        (1, 13, "", 1, 1, "8.00", "0.00", 3),
        (2, 11, "1", 1, 0, "0.00", "0.00", None),
    ],
    "sales_by_placement": [
        ("1", "B", 2, 1, 3, 1, "1.00"),
        ("0", "K", 1, 1, 1, 0, "8.00"),
        ("0", "0", 1, 0, 0, 0, "0.00"),
        ("2", "0", 1, 0, 0, 0, "0.00"),
        (None, None, 0, 0, 4, 4, "34.00"),
    ],
    "promotion_channel_overlap": [
        ("CAKES", 0, 0, 0, 3, "21.00", "0.00", "0.00", "0.00"),
        ("CAKES", 1, 1, 1, 2, "4.00", "0.00", "-1.00", "0.00"),
        ("CAKES", 1, 0, 1, 1, "8.00", "0.00", "0.00", "0.00"),
        ("CAKES", 0, 1, 1, 1, "-3.00", "0.25", "0.00", "0.00"),
        (None, 0, 0, 0, 1, "13.00", "0.00", "0.00", "0.00"),
    ],
    "promotion_post_event_analysis": [
        (100, 7, 2, 3, "CAKES", None, "1.00", None, None, "12.00", None),
        (200, 7, 2, 2, "CAKES", "16.00", "8.00", "4.00", "1.00", "1.00", "-20.00"),
        (300, 7, 3, 3, None, "0.00", "0.00", None, None, None, None),
    ],
    "trial_repeat_curves": [
        (0, 0, 0, 4, 1, 1, 2, 0.5),
        (0, 0, 0, 27, 1, 1, 1, 1.0),
        (1, 0, 1, 19, 1, 0, 1, 0.0),
    ],
    "department_sales_rollup": [
        ("BAKERY", "month", "2020-01", 6, 5, 2, "26.00"),
        ("BAKERY", "month", "2020-02", 1, 1, 1, "4.00"),
        ("BAKERY", "quarter", "2020-Q1", 7, 5, 2, "30.00"),
        ("BAKERY", "year", "2020", 7, 5, 2, "30.00"),
        ("BAKERY", "all", "all", 7, 5, 2, "30.00"),
    ],
    "basket_summary": [
        (1, 1, 6, 7, 1, 1, 1, "1.00", "0.00", 0),
        (1, 2, 10, 7, 2, 1, 2, "4.00", "-1.00", 1),
        (1, 3, 13, 7, 1, 1, 0, "8.00", "0.00", 1),
        (2, 4, 5, 7, 2, 1, 2, "20.00", "0.00", 0),
        (2, 5, 11, 7, 1, 1, -1, "-3.00", "0.25", 0),
        (3, 6, None, 7, 1, 1, 1, "13.00", "0.00", 0),
    ],
    "household_value": [
        (1, 19, 3, 3, "13.00", 1, 2, 3),
        (2, 0, 3, 2, "17.00", 7, 1, 1),
        (3, None, 0, 1, "13.00", 1, 0, 0),
    ],
    "duplicate_keys": [
        ("campaign_desc", "1", 2, 2),
        ("campaign_table", "1|1", 2, 2),
        ("hh_demographic", "1", 2, 2),
        ("transaction_data", "1|2|100|10", 2, 1),
    ],
    "orphan_keys": [
        ("campaign_table", "campaign", "9", 1),
        ("campaign_table", "household_key", "8", 1),
        ("coupon_redempt", "coupon_upc", "1", 1),
        ("causal_data", "product_id", "300", 1),
        ("transaction_data", "product_id", "300", 1),
    ],
    "reconcile_weekly_sales": [
        (1, 3, 2, 3, "17.00", "18.00", "FAIL"),
        (2, 4, 4, 7, "9.00", "21.00", "FAIL"),
        (3, 1, 1, 1, "4.00", "4.00", "PASS"),
        (None, 1, 1, 1, "13.00", "13.00", "PASS"),
    ],
    "validate_feed_files": [
        ("coupon", "a.csv", 3, 2, 1, 1, 1, 3),
        ("coupons", "b.csv", 2, 0, 0, 0, 1, 2),
    ],
}


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_expected_rows(spark, shop, name):
    assert to_multiset(QUERIES[name](spark, shop)) == to_multiset(EXPECTED[name])


@pytest.fixture(scope="module")
def regular(tmp_path_factory):
    """One household pays 1.00 on days 1 to 5, 2.00 on days 11 to 15, and 9.00 on day 16."""
    price_by_day = (
        dict.fromkeys(range(1, 6), 1) | dict.fromkeys(range(11, 16), 2) | {16: 9}
    )
    return write_tables(
        tmp_path_factory.mktemp("regular"),
        campaign_desc=[("A", 1, 11, 15), ("B", 2, 12, 16), ("C", 3, 13, 16)],
        campaign_table=[("", 1, campaign) for campaign in (1, 2, 3)],
        product=[product(100, "CAKES"), product(200, "coupon/misc items")],
        hh_demographic=[
            make_demographic_row(1, "25-34"),
            make_demographic_row(1, None),
        ],
        causal_data=[(100, 7, week, "0", "B") for week in range(11, 20)],
        transaction_data=[
            make_transaction(1, day, product_id, price, week_no=day)
            for day, price in price_by_day.items()
            for product_id in (100, 200)
        ],
    )


def test_overlapping_days_count_for_each_campaign_with_at_least_five_days(
    spark, regular
):
    lift_df = QUERIES["lift_by_campaign"](spark, regular)
    assert to_multiset(lift_df) == to_multiset([(1, 2, 1, 2, 1.0), (2, 2, 1, 2, 2.4)])


def test_household_with_conflicting_demographics_counts_once_per_value(spark, regular):
    lift_df = QUERIES["lift_by_demographic"](spark, regular)
    segments = [("age_group", "25-34"), ("age_group", None), ("kid_category", "0")]
    assert to_multiset(
        lift_df.filter("attribute IN ('age_group', 'kid_category')")
    ) == to_multiset((*segment, 1, 1, 1, 2.166666) for segment in segments)


def test_placements_without_sales_are_excluded_from_store_weeks(spark, regular):
    lift_df = QUERIES["product_promotion_lift"](spark, regular)
    assert to_multiset(lift_df) == to_multiset(
        [(100, 5, "5.00", 6, "19.00", "2.166666")]
    )


def test_median_lift_averages_middle_values_for_even_count(spark):
    schema = (
        "category string, lift_per_day decimal(38,6), is_catchall_category int, "
        "baseline_spend decimal(20,2), campaign_spend decimal(20,2)"
    )
    rows = [(None, lift, 0, 1, 2) for lift in (-1, 0, 3, 10)] + [("MISC", 5, 1, 1, 2)]
    summary_df = category_lift_summary(create_df(spark, schema, rows))
    assert to_multiset(summary_df) == to_multiset(
        [(None, 4, 2, 1, 3.0, 1.5, "4.00", "8.00")]
    )


def test_holdout_effect_excludes_shared_cards_and_uses_random_assignment(
    spark, tmp_path
):
    campaign_sales = [
        make_transaction(household, 11, value=value)
        for household, value in {1: 8, 2: 12, 3: 4}.items()
    ]
    data_dir = write_tables(
        tmp_path,
        campaign_desc=[("A", 1, 10, 11)],
        campaign_table=[("A", household, 1) for household in (1, 2, 3, 9)],
        campaign_holdout=[(3, "01"), (4, "1"), (4, "1"), (None, "1"), (5, "junk")],
        transaction_data=[
            *campaign_sales,
            make_transaction(9, 8, value=500),
            make_transaction(9, 10, value=900),
            make_transaction(4, 7),
        ],
    )
    (effect,) = QUERIES["campaign_holdout_effect"](spark, data_dir).collect()
    assert effect == (1, 3, 2, 1, (4 + 6) / 2 - (2 + 0) / 2, pytest.approx(2**0.5))


def test_key_in_exactly_one_percent_of_rows_is_a_heavy_hitter(spark, tmp_path):
    transactions = [make_transaction(max(i, 2), product=i) for i in range(300)]
    heavy_keys_df = QUERIES["approx_heavy_keys"](
        spark, write_tables(tmp_path, transaction_data=transactions)
    )
    assert to_multiset(heavy_keys_df) == to_multiset(
        [("household_key", 2, 3, 300), ("store_id", 7, 300, 300)]
    )
