"""Test edge cases in the star schema's calendar, dimension and fact tables."""

from datetime import date

import pytest

from tests.support import (
    to_multiset,
    configured,
    product,
    make_transaction,
    write_tables,
)
from tillhouse.layers import derive_gold, open_silver
from tillhouse.operators import star


@pytest.fixture(scope="module")
def gold(spark, tmp_path_factory):
    def make_demographic_row(household_key, age_group):
        return (age_group, "M", "Band 01", "Owner", "Pair", "2", "0", household_key)

    data_dir = write_tables(
        tmp_path_factory.mktemp("star"),
        campaign_desc=[
            ("Themed", 1, 1, 31),
            ("Late", 2, 700, 730),
            ("Reversed", 3, 10, 8),
        ],
        coupon=[
            ("A", 100, 1),
            ("A", 101, 1),
            ("A", 102, 1),
            ("B", 100, 2),
            (None, 100, 2),
        ],
        coupon_redempt=[(1, 10, "A", 1), (1, 10, None, 2)],
        causal_data=[(100, 8, week, "1", "0") for week in (1, 103, 104)],
        hh_demographic=[
            make_demographic_row(1, "65+"),
            make_demographic_row(1, "unknown"),
            make_demographic_row(2, None),
        ],
        product=[product(100, "CAKES"), product(100, "BEEF"), product(100, "FISH")],
        transaction_data=[
            make_transaction(key, product=product_id)
            for key in (1, 3)
            for product_id in (100, 999)
        ],
    )
    return derive_gold(open_silver(spark, data_dir))


def test_dim_date_is_independent_of_session_time_zone(spark):
    with configured(spark, {"spark.sql.session.timeZone": "Pacific/Honolulu"}):
        days = star.dim_date(star.calendar_seed(spark)).collect()
    assert len(days) == 719
    assert days[0] == (1, date(2020, 1, 1), 2020, 1, 1, "January", 4, "Wednesday", 0, 1)
    assert days[-1] == (
        719,
        date(2021, 12, 19),
        2021,
        4,
        12,
        "December",
        1,
        "Sunday",
        1,
        103,
    )


def test_week_offset_matches_point_of_sale_week_numbers(spark):
    dates_df = star.dim_date(star.calendar_seed(spark, days=120), week_offset=2)
    assert all(day.week_no == (day.day_number + 8) // 7 for day in dates_df.collect())


def test_campaigns_outside_calendar_range_are_dropped(gold):
    assert to_multiset(gold["dim_campaign"]) == to_multiset(
        [
            (1, "Themed", 1, 31, date(2020, 1, 1), date(2020, 1, 31), 31),
            (3, "Reversed", 10, 8, date(2020, 1, 10), date(2020, 1, 8), -1),
        ]
    )
    campaign_types = to_multiset(gold["dim_coupon"], "campaign_id", "campaign_type")
    assert campaign_types == {(1, "Themed"): 3, (2, None): 2}


def test_unknown_age_group_flags_household_as_unknown(gold):
    flags = to_multiset(gold["dim_household"], "household_key", "is_unknown_household")
    assert flags == to_multiset([(1, 0), (1, 1), (2, 0), (3, 1)])


def test_dim_store_includes_stores_from_sales_and_placements(gold):
    assert to_multiset(gold["dim_store"]) == to_multiset([(7,), (8,)])


def test_duplicate_dimension_keys_fan_out_fact_rows(gold):
    row_counts = to_multiset(gold["fact_transactions"], "household_key", "product_id")
    assert row_counts == {(1, 100): 6, (1, 999): 2, (3, 100): 3, (3, 999): 1}


def test_redemption_has_one_row_per_product_with_same_event_key(gold):
    assert to_multiset(
        gold["fact_coupon_redemption"], "redemption_event_key", "product_id"
    ) == to_multiset(
        [("1-10-A-1", 100), ("1-10-A-1", 101), ("1-10-A-1", 102), ("1-10--2", None)]
    )


def test_placement_outside_calendar_range_is_kept_with_null_dates(gold):
    weeks = to_multiset(
        gold["fact_store_promotion"], "week_no", "week_start_date", "week_end_date"
    )
    assert weeks == to_multiset(
        [
            (1, date(2020, 1, 1), date(2020, 1, 7)),
            (103, date(2021, 12, 15), date(2021, 12, 19)),
            (104, None, None),
        ]
    )
