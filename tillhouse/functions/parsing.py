"""Strict parsers for numeric strings. Malformed input yields null instead of raising an error.

A valid number is an optional sign and ASCII digits, with optional surrounding whitespace. Spark's
casts are more lenient: they skip control characters and accept non-ASCII digits. Scanning every
value for those would cost more than the cast itself, so each parser first tries a fast path that
covers nearly all values.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, trim

from tillhouse.functions.codegen import isolate_codegen
from tillhouse.schemas import MONEY, TEXT

# Characters allowed in numeric strings.
_INTEGER_CHARS = r"-+0-9\s"
_AMOUNT_CHARS = _INTEGER_CHARS + ".eE"
# Spark treats 0e50 as an overflow, and would expand every digit of 1e-99999999.
_SCIENTIFIC_ZERO_PATTERN = r"^\s*[+-]?((0+(\.0*)?|\.0+)[eE][+-]?\d+|(\d+(\.\d*)?|\.\d+)[eE]-0*[1-9]\d{5,})\s*\z"
# The smallest non-negative integer with 1, 2, ... 19 digits.
_MIN_VALUE_BY_DIGIT_COUNT = ", ".join(
    ["0L", *(f"{10**power}L" for power in range(1, 19))]
)


def _try_cast_sql(column: str, data_type: str) -> str:
    return f"try_cast(`{column}` AS {data_type})"


def _contains_only_sql(sql_expr: str, allowed_chars: str) -> str:
    return f"{sql_expr} NOT RLIKE r'[^{allowed_chars}]'"


def _is_all_digits_sql(column: str, data_type: str) -> str:
    """Build the fast-path check for digit-only strings.

    If the parsed value has as many digits as the string has bytes, every byte must be a digit.
    """
    min_value = f"get(array({_MIN_VALUE_BY_DIGIT_COUNT}), octet_length(`{column}`) - 1)"
    return f"{_try_cast_sql(column, data_type)} >= {min_value}"


def are_valid_integers(column_types: Mapping[str, str]) -> Column:
    """Return true where every column parses as its integer type, otherwise false or null."""
    if not column_types:
        return lit(True)
    all_digits = " AND ".join(
        _is_all_digits_sql(*item) for item in column_types.items()
    )
    all_castable = " AND ".join(
        f"{_try_cast_sql(*item)} IS NOT NULL" for item in column_types.items()
    )
    columns = ", ".join(f"`{column}`" for column in column_types)
    all_chars_valid = _contains_only_sql(f"concat({columns})", _INTEGER_CHARS)
    return expr(f"({all_digits}) OR ({all_chars_valid} AND {all_castable})")


def parse_integer(column: str, data_type: str) -> Column:
    is_safe = f"{_is_all_digits_sql(column, data_type)} OR {_contains_only_sql(f'`{column}`', _INTEGER_CHARS)}"
    return expr(f"IF({is_safe}, {_try_cast_sql(column, data_type)}, NULL)")


def parse_money(column: str) -> Column:
    """Parse an amount in decimal or scientific notation, rounding half away from zero to cents."""
    quoted_col = f"`{column}`"
    zero = f"CAST(0 AS {MONEY})"
    parsed = _try_cast_sql(column, MONEY)
    cases = {
        f"{quoted_col} = '0'": zero,
        f"trim(LEADING '.-0123456789' FROM {quoted_col}) = ''": parsed,
        f"{quoted_col} RLIKE r'{_SCIENTIFIC_ZERO_PATTERN}'": zero,
        _contains_only_sql(quoted_col, _AMOUNT_CHARS): parsed,
    }
    branches = " ".join(
        f"WHEN {condition} THEN {value}" for condition, value in cases.items()
    )
    return isolate_codegen(expr(f"CASE {branches} END"))


def parse_column(column: str, data_type: str) -> Column:
    """Parse a raw column as one of the feed data types. Text columns are trimmed."""
    if data_type == TEXT:
        return trim(column)
    if data_type == MONEY:
        return parse_money(column)
    return parse_integer(column, data_type)
