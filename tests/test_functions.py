"""Test numeric parsing and money arithmetic against pure-Python reference implementations."""

import re
from decimal import ROUND_DOWN, ROUND_HALF_UP, Decimal

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.support import create_df
from tillhouse.functions.money import cents, from_cents, from_micros, micros_per_period
from tillhouse.functions.parsing import are_valid_integers, parse_integer, parse_money

# Synthetic malformed values and boundary values for each numeric type.
EDGE_CASE_STRINGS = [
    *[
        None,
        "",
        " ",
        "+",
        "-",
        ".",
        "0",
        "-0",
        "00",
        "007",
        "+7",
        "+ 7",
        "--7",
        "7-",
        "1 2",
        "1_0",
    ],
    *[
        " 12 ",
        "\t12\n",
        "\v12\f\r",
        "\x0012",
        "12\x00",
        "12\x1a",
        "\x7f12",
        "12\N{NBSP}",
        "１２",
    ],
    *[
        "1.",
        ".5",
        "7.5",
        "1e2",
        "2.5E0",
        "1e-3",
        "1e",
        "1.2.3",
        "$2.5",
        "n/a",
        "NaN",
        "0x1F",
        "1d",
    ],
    *["1.005", "-1.005", "1.004999", "99999999.99", "99999999.995", "123456789.0"],
    *[
        "32767",
        "32768",
        "-32768",
        "-32769",
        "2147483648",
        str(2**63 - 1),
        str(2**63),
        "9" * 50,
    ],
    *["0" * 30 + "1", "1.５", "1.5\x00", "\x011.5", "1e999999999", "e-999999"],
    *["0e50", "-.0E+999", "1e-99999999", " 2.5e-123456789012 ", "1e-000001"],
]
TEXTS = st.lists(
    st.text("0123456789" * 3 + "+-. \t\x01x", max_size=7), min_size=200, max_size=300
)
WHITE_SPACE = " \t\n\v\f\r"


def reference_parse_integer(text, bits):
    if text is None or not re.fullmatch(r"[+-]?[0-9]+", text.strip(WHITE_SPACE)):
        return None
    return int(text) if -(2 ** (bits - 1)) <= int(text) < 2 ** (bits - 1) else None


def reference_parse_money(text):
    pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    if text is None or not re.fullmatch(pattern, text.strip(WHITE_SPACE)):
        return None
    if Decimal(text).copy_abs() >= Decimal("99999999.995"):
        return None
    return Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP)


def evaluate(spark, texts, *columns):
    df = create_df(spark, "text string", [(text,) for text in texts]).repartition(2)
    return df.select("text", *columns).collect()


@pytest.mark.parametrize(
    ("data_type", "bits"), [("smallint", 16), ("int", 32), ("bigint", 64)]
)
@given(texts=TEXTS)
@example(texts=EDGE_CASE_STRINGS)
def test_parse_integer_accepts_only_optional_sign_and_ascii_digits(
    spark, data_type, bits, texts
):
    columns = parse_integer("text", data_type), are_valid_integers({"text": data_type})
    for text, value, is_valid in evaluate(spark, texts, *columns):
        assert value == reference_parse_integer(text, bits), repr(text)
        assert bool(is_valid) == (value is not None), repr(text)


@given(texts=TEXTS)
@example(texts=EDGE_CASE_STRINGS)
def test_parse_money_rounds_half_away_from_zero(spark, texts):
    for text, value in evaluate(spark, texts, parse_money("text")):
        assert value == reference_parse_money(text), repr(text)


@given(st.lists(st.integers(-(10**10) + 1, 10**10 - 1), min_size=200, max_size=300))
@example([10**10 - 1, -(10**10) + 1, 0, 1, 29, 57, 115])
def test_cents_round_trip_exactly(spark, amounts):
    df = create_df(
        spark, "amount decimal(10,2)", [(Decimal(n).scaleb(-2),) for n in amounts]
    )
    result = df.select("amount", cents("amount"), from_cents(cents("amount"))).collect()
    assert all(
        amount_cents == amount * 100 and round_tripped == amount
        for amount, amount_cents, round_tripped in result
    )


def test_rates_are_truncated_toward_zero_without_overflow(spark):
    cases = [
        (2000, 3),
        (-2000, 3),
        (1, 7),
        (0, 5),
        (10**17 + 1, 719),
        (500, 0),
        (None, 0),
    ]
    df = create_df(spark, "spend bigint, days bigint", cases)
    for spend, days, rate in df.select(
        "*", from_micros(micros_per_period("spend", "days"))
    ).collect():
        exact_rate = Decimal(spend) / 100 / days if days else Decimal(0)
        assert rate == exact_rate.quantize(Decimal("0.000001"), ROUND_DOWN)


def test_from_cents_returns_zero_for_null(spark):
    (total,) = spark.range(1).select(from_cents(lit(None).cast("bigint"))).first()
    assert str(total) == "0.00"
