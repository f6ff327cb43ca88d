"""Test the day-bitmap exposure operators against a naive day-in-window comparison."""

from itertools import groupby

import pytest
from hypothesis import example, given
from hypothesis import strategies as st

from tests.support import to_multiset, create_df
from tillhouse.operators import exposure

WINDOW_SCHEMA = (
    "household_key bigint, campaign smallint, start_day smallint, end_day smallint"
)
WINDOW_BOUNDS = (
    st.none()
    | st.sampled_from([-65, -64, -1, 0, 63, 64, 127, 128])
    | st.integers(-70, 140)
)
WINDOWS = st.lists(
    st.tuples(st.integers(1, 8), st.integers(1, 3), WINDOW_BOUNDS, WINDOW_BOUNDS),
    min_size=20,
)
EXTREME_WINDOWS = [
    (1, 1, -32768, 32767),
    (2, 1, 32767, 32767),
    (2, 1, 5, 9),
    (2, 2, 10, 10),
] * 2
DAYS = [None, -32768, 32767, 7, *range(-72, 143)]
HOUSEHOLD_DAYS = [(household, day) for household in range(1, 10) for day in DAYS]


def get_active_campaigns(windows, household, day):
    return {
        campaign
        for window_household, campaign, start, end in windows
        if window_household == household
        and None not in (start, day, end)
        and start <= day <= end
    }


@pytest.mark.parametrize(
    "flag_rows", [exposure.flag_exposure, exposure.flag_daily_totals]
)
@given(windows=WINDOWS)
@example(windows=EXTREME_WINDOWS)
def test_flags_exposure_without_duplicating_rows(spark, flag_rows, windows):
    sales_df = create_df(spark, "household_key bigint, day smallint", HOUSEHOLD_DAYS)
    flagged_df = flag_rows(sales_df, create_df(spark, WINDOW_SCHEMA, windows))
    assert to_multiset(flagged_df) == to_multiset(
        (*row, int(bool(get_active_campaigns(windows, *row)))) for row in HOUSEHOLD_DAYS
    )


@given(WINDOWS)
@example(EXTREME_WINDOWS)
def test_attach_campaigns_returns_one_row_per_active_campaign(spark, windows):
    sales_df = create_df(spark, "household_key bigint, day smallint", HOUSEHOLD_DAYS)
    joined_df = exposure.attach_campaigns(
        sales_df, create_df(spark, WINDOW_SCHEMA, windows), "left"
    )
    assert to_multiset(joined_df) == to_multiset(
        (*row, campaign)
        for row in HOUSEHOLD_DAYS
        for campaign in get_active_campaigns(windows, *row) or [None]
    )


@given(WINDOWS)
@example(EXTREME_WINDOWS)
def test_merged_periods_match_consecutive_exposed_days(spark, windows):
    expected = []
    for household in {window[0] for window in windows}:
        household_windows = [
            window
            for window in windows
            if window[0] == household and None not in window
        ]
        days = sorted(
            {
                day
                for *_, start, end in household_windows
                for day in range(start, end + 1)
            }
        )
        for _, indexed_days in groupby(
            enumerate(days), key=lambda item: item[1] - item[0]
        ):
            period_days = [day for _, day in indexed_days]
            campaigns = set().union(
                *(
                    get_active_campaigns(household_windows, household, day)
                    for day in period_days
                )
            )
            expected.append(
                (
                    household,
                    period_days[0],
                    period_days[-1],
                    len(period_days),
                    len(campaigns),
                )
            )
    merged_df = exposure.merged_exposure_periods(
        create_df(spark, WINDOW_SCHEMA, windows)
    )
    assert to_multiset(merged_df) == to_multiset(expected)
