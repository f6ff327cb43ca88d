"""Tests for feed cleansing. All dirty rows are synthetic."""

import pytest

from tests.odd_shop import generate_dirty_feeds
from tests.support import to_multiset, product, raw, make_transaction
from tillhouse import schemas
from tillhouse.operators import cleanse


def test_drops_campaigns_with_invalid_ids(spark):
    rows = [
        ("A", campaign, 1, 2) for campaign in (" 12 ", "x", "", "1.5", "40000", None)
    ]
    cleansed_df = cleanse.clean_campaign_desc(raw(spark, schemas.CAMPAIGN_DESC, rows))
    assert to_multiset(cleansed_df) == to_multiset([("A", 12, 1, 2)])


def test_removes_duplicates_but_keeps_conflicting_versions(spark):
    rows = [("A", 1, 5, 9), (" A ", "01", "+5", "9 "), ("A", 1, 5, "x"), ("a", 1, 5, 9)]
    cleansed_df = cleanse.clean_campaign_desc(raw(spark, schemas.CAMPAIGN_DESC, rows))
    assert to_multiset(cleansed_df) == to_multiset(
        [("A", 1, 5, 9), ("A", 1, 5, None), ("a", 1, 5, 9)]
    )


def test_trimming_strips_only_spaces(spark):
    rows = [(" \tA ", 1, 1), ("A\N{NBSP} ", 1, 1), ("  ", 1, 1), ("A", None, 1)]
    cleansed_df = cleanse.clean_campaign_table(raw(spark, schemas.CAMPAIGN_TABLE, rows))
    assert to_multiset(cleansed_df, "description") == to_multiset(
        [("\tA",), ("A\N{NBSP}",), ("",)]
    )


def test_deduplicates_placements_keeping_max_nonzero_codes(spark):
    codes_by_week = {
        1: [("0", "A"), ("5", "0"), (" 5", "A ")],
        2: [("5", "A"), ("A", "A")],
        3: [("0", "0"), (None, None)],
        4: [(" ", "0")],
        5: [("XX", "b"), ("X", "B")],
        "x": [("1", "A")],
    }
    rows = [
        (1, 7, week, *codes) for week, pairs in codes_by_week.items() for codes in pairs
    ]
    cleansed_df = cleanse.clean_causal_data(raw(spark, schemas.CAUSAL_DATA, rows))
    assert to_multiset(cleansed_df.drop("product_id", "store_id")) == to_multiset(
        [
            (1, "5", "A", 0, 0, 0),
            (2, "A", "A", 0, 0, 1),
            (3, "0", "0", 1, 1, 0),
            (4, "", "0", 1, 0, 0),
            (5, "XX", "b", 0, 0, 1),
        ]
    )


def test_coupon_codes_remain_nullable_strings(spark):
    coupons_df = raw(
        spark, schemas.COUPON, [(" 007 ", 1, 2), (None, 1, 2), ("008", "x", 2)]
    )
    assert to_multiset(cleanse.clean_coupon(coupons_df)) == to_multiset(
        [("007", 1, 2), (None, 1, 2)]
    )
    redemptions_df = raw(
        spark, schemas.COUPON_REDEMPT, [(1, 5, "007", 2)] * 2 + [(1, None, "007", 2)]
    )
    assert to_multiset(cleanse.clean_coupon_redempt(redemptions_df)) == to_multiset(
        [(1, 5, "007", 2)]
    )


def test_flags_products_with_unknown_category(spark):
    categories = ["UNKNOWN", " Unknown", " ", None, "CAKES"]
    rows = [product(key, category) for key, category in enumerate(categories)]
    invalid_manufacturer_row = (
        9,
        "x",
        "GROCERY",
        "Own label",
        "CAKES",
        "PLAIN",
        "1 KG",
    )
    cleansed_df = cleanse.clean_product(
        raw(spark, schemas.PRODUCT, [*rows, invalid_manufacturer_row])
    )
    assert to_multiset(cleansed_df, "product_id", "is_unknown_product") == to_multiset(
        enumerate([1, 1, 1, 1, 0])
    )


def test_only_sales_value_and_retail_discount_default_to_zero(spark):
    amount_columns = ["sales_value", "retail_disc", "coupon_disc", "coupon_match_disc"]
    raw_df = raw(
        spark,
        schemas.TRANSACTION_DATA,
        [make_transaction(**dict.fromkeys(amount_columns, "n/a"))],
    )
    assert to_multiset(
        cleanse.clean_transactions(raw_df), *amount_columns
    ) == to_multiset([("0.00", "0.00", None, None)])


def test_transactions_require_keys_but_allow_null_days_and_duplicates(spark):
    rows = [
        make_transaction(1),
        make_transaction(1),
        make_transaction(2, day="x"),
        make_transaction(3, store_id="x"),
        make_transaction(4, basket_id=None),
    ]
    cleansed_df = cleanse.clean_transactions(raw(spark, schemas.TRANSACTION_DATA, rows))
    assert to_multiset(cleansed_df, "household_key", "day") == to_multiset(
        [(1, 1), (1, 1), (2, None)]
    )


def test_adds_one_placeholder_per_unknown_household_idempotently(spark):
    demographics = ("65+", "M", "Band 01", "Owner", "Pair", "2", "0")
    households_df = raw(
        spark, schemas.HH_DEMOGRAPHIC, [(*demographics, 1), (*demographics, None)]
    )
    transactions = [
        make_transaction(1),
        make_transaction(2),
        make_transaction(2),
        make_transaction(3, store_id="x"),
    ]
    sales_df = cleanse.clean_transactions(
        raw(spark, schemas.TRANSACTION_DATA, transactions)
    )

    result_df = cleanse.add_unknown_households(
        cleanse.clean_hh_demographic(households_df), sales_df
    )

    placeholder = ("Unknown", "U", *["Unknown"] * 5, 2)
    assert to_multiset(result_df) == to_multiset(
        [(*demographics, 1), (*demographics, None), placeholder]
    )
    assert to_multiset(
        cleanse.add_unknown_households(result_df, sales_df)
    ) == to_multiset(result_df)


@pytest.mark.parametrize("feed", schemas.FEEDS.values(), ids=schemas.FEEDS)
def test_cleansing_is_idempotent(spark, feed):
    cleansed_df = cleanse.clean_feed(
        raw(spark, feed, generate_dirty_feeds()[feed.name]), feed
    )
    rows = cleansed_df.select(*feed.columns).collect()
    assert to_multiset(
        cleanse.clean_feed(raw(spark, feed, rows), feed), *feed.columns
    ) == to_multiset(rows)
