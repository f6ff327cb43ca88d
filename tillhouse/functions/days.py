"""Calendar conversions and bitmap operations for day numbers.

A set of days is stored as one 64-bit mask per 64-day block that it overlaps. This turns a range
join between days and intervals into an equi-join on the block followed by a bit test.
"""

from pyspark.sql import Column
from pyspark.sql.functions import ceil, col, date_add, expr, lit

# Day numbers in the feeds are 1-based. The calendar covers days 1 to 719, starting on this date.
FIRST_DATE = "2020-01-01"
CALENDAR_DAYS = 719


def day_to_date(day: Column, first_date: str = FIRST_DATE) -> Column:
    return date_add(lit(first_date).cast("date"), day.cast("int") - 1)


def day_to_week(day: Column, offset: int | Column = 0) -> Column:
    """Return the 1-based week number. ``offset`` is the number of days in week 1 before day 1."""
    return ceil((day + offset) / 7).cast("int")


def is_in_calendar(day_col: str) -> Column:
    return col(day_col).between(1, CALENDAR_DAYS)


def day_to_block(day_col: str) -> Column:
    return expr(f"shiftright(`{day_col}`, 6)")


def interval_mask(start_col: str, end_col: str, block_col: str) -> Column:
    """Return the bitmask of a block's days within an inclusive interval, which must overlap it."""
    first_bit = f"greatest(`{start_col}` - `{block_col}` * 64, 0)"
    last_bit = f"least(`{end_col}` - `{block_col}` * 64, 63)"
    return expr(
        f"shiftleft(-1L, {first_bit}) & shiftrightunsigned(-1L, 63 - {last_bit})"
    )


def mask_contains_day(mask_col: str, day_col: str) -> Column:
    """Check whether the day's bit is set. The mask must belong to the day's block."""
    return expr(f"getbit(`{mask_col}`, `{day_col}` & 63) = 1")
