"""Sentinel labels used in the feeds, and helpers for 0/1 flags and label matching."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import upper, when

# Placeholder for a missing category or demographic value, and its marital status code.
UNKNOWN = "Unknown"
UNKNOWN_MARITAL_STATUS = "U"
# The display or mailer code of a product that was not promoted through that channel.
NO_PLACEMENT = "0"
# Bookkeeping categories, which say little about what a household buys.
CATCHALL_CATEGORIES = ("COUPON/MISC ITEMS",)


def flag(condition: Column) -> Column:
    """Return 1 where the condition is true, and 0 where it is false or null."""
    return when(condition, 1).otherwise(0)


def is_in_ignore_case(column: Column | str, labels: Iterable[str]) -> Column:
    """Check whether the value is one of ``labels``, ignoring case."""
    return upper(column).isin([label.upper() for label in labels])
