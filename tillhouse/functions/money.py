"""Exact fixed-point money arithmetic on integers.

Amounts are summed as cents and rates are stored as micros (millionths of a currency unit). This is
as exact as a wide decimal, but takes only one machine word per value in aggregation buffers and
shuffled rows. Results are converted back to decimals only in an operator's final projection.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit

TOTAL_TYPE = "decimal(20,2)"
RATE_TYPE = "decimal(38,6)"
CENTS_PER_UNIT = 100
MICROS_PER_UNIT = 1_000_000
_MICROS_PER_CENT = MICROS_PER_UNIT // CENTS_PER_UNIT


def cents(amount_col: str) -> Column:
    """Convert a line-item amount to cents. Its ten digits fit a double without precision loss."""
    return expr(
        f"CAST(rint(CAST(`{amount_col}` AS double) * {CENTS_PER_UNIT}) AS bigint)"
    )


def from_cents(value: Column | str) -> Column:
    """Convert cents to a decimal total, treating null as 0.00."""
    return (coalesce(value, lit(0)) * lit(Decimal("0.01"))).cast(TOTAL_TYPE)


def total(amount_col: str) -> Column:
    """Sum an amount column, returning 0.00 if it has no non-null values."""
    return from_cents(F.sum(cents(amount_col)))


def to_micros(rate_col: str) -> Column:
    return (col(rate_col).cast("decimal(19,6)") * MICROS_PER_UNIT).cast("bigint")


def from_micros(value: Column) -> Column:
    return (value * lit(Decimal("0.000001"))).cast(RATE_TYPE)


def micros_per_period(spend_cents_col: str, periods_col: str) -> Column:
    """Return spend per period in micros, truncated toward zero, or 0 when there are no periods.

    The quotient and the remainder are scaled separately so that a large total cannot overflow.
    """
    whole = f"(`{spend_cents_col}` DIV `{periods_col}`) * {_MICROS_PER_CENT}"
    fraction = f"((`{spend_cents_col}` % `{periods_col}`) * {_MICROS_PER_CENT}) DIV `{periods_col}`"
    return expr(f"IF(`{periods_col}` > 0, {whole} + {fraction}, 0)")
