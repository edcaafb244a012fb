"""Tests for the parsers on boundary values and invalid input. All test data is synthetic."""

import random
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Context, Decimal

import pytest
from pyspark.sql import functions as F

from tallyloom.functions import dates, numbers
from tallyloom.session import temporary_settings
from tests.support import assert_converts, make_df, collect_tuples, parse_utc

pytestmark = pytest.mark.usefixtures("either_ansi_mode")

EXACT_CONTEXT = Context(prec=60, rounding=ROUND_HALF_UP)
INVALID_NUMBERS = dict.fromkeys(
    [
        None,
        "",
        " ",
        ".",
        "+",
        "1e",
        "1,200",
        "₹5",
        "1.5f",
        "0x10",
        "NaN",
        "inf",
        "१२",
        "\x001",
    ]
)


def test_amounts_round_half_away_from_zero(spark):
    expected = {
        "647.62": Decimal("647.62"),
        " 5.\t": Decimal(5),
        ".00005": Decimal("0.0001"),
        "-0.00005": Decimal("-0.0001"),
        "1.039e+03": Decimal(1039),
        "99999999999999.9999": Decimal("99999999999999.9999"),
        "99999999999999.99995": None,
    }
    assert_converts(spark, numbers.parse_amount, expected | INVALID_NUMBERS)


def test_extreme_exponents_do_not_raise_or_hang(spark):
    expected = {
        "1e-999999999": 0,
        "0e999999999": 0,
        "1e2147483647": None,
        "1e99999999999": None,
    }
    assert_converts(spark, numbers.parse_amount, expected)
    assert_converts(spark, numbers.parse_quantity, expected)


def test_quantities_truncate_toward_zero(spark):
    expected = {
        "+1": 1,
        "1.0": 1,
        "-2.7": -2,
        "-.9": 0,
        "1e1": 10,
        "0." + "9" * 30: 0,
        "2147483647.9": 2147483647,
        "2147483648": None,
    }
    assert_converts(spark, numbers.parse_quantity, expected | INVALID_NUMBERS)


def test_bigint_quantities_preserve_precision(spark):
    expected = {"9007199254740993.5": 9007199254740993, "9223372036854775808": None}
    assert_converts(
        spark, lambda text: numbers.parse_quantity(text, "bigint"), expected
    )


def test_parse_double_accepts_only_finite_values(spark):
    expected = {" 1.25 ": 1.25, "1E-2": 0.01, "1e400": None}
    assert_converts(spark, numbers.parse_double, expected | INVALID_NUMBERS)


def test_parsing_random_numeric_strings_matches_python_decimal(spark):
    rng = random.Random(8)

    def generate_digits(max_length):
        return "".join(rng.choices("0459", k=rng.randint(0, max_length)))

    inputs = [
        rng.choice(["", "-", " +"])
        + f"{generate_digits(16)}{rng.choice('0459')}.{generate_digits(8)}"
        + rng.choice(["", "\t", f"e{rng.randint(-9, 9)}"])
        for _ in range(3_000)
    ]
    amounts = {
        text: Decimal(text).quantize(Decimal("0.0001"), context=EXACT_CONTEXT)
        for text in inputs
    }
    quantities = {text: int(Decimal(text)) for text in inputs}
    expected_amounts = {
        text: value if abs(value) < 10**14 else None for text, value in amounts.items()
    }
    expected_quantities = {
        text: n if -(2**31) <= n < 2**31 else None for text, n in quantities.items()
    }
    assert_converts(spark, numbers.parse_amount, expected_amounts)
    assert_converts(spark, numbers.parse_quantity, expected_quantities)


def test_parse_digits_accepts_only_digits_and_commas(spark):
    invalid = dict.fromkeys(
        ["0.3", "-5", "+5", " 5", "5\n", ",", "none", "१२", "2147483648", None]
    )
    expected = {"1,299": 1299, "007": 7, "0": 0, ",5,": 5, "2147483647": 2147483647}
    assert_converts(spark, numbers.parse_digits, expected | invalid)


def test_parse_bool(spark):
    expected = {
        " TRUE ": True,
        "y": True,
        "1": True,
        "No": False,
        "f": False,
        "0": False,
    }
    assert_converts(
        spark, numbers.parse_bool, expected | dict.fromkeys(["maybe", "on", "", None])
    )


def test_parse_date_is_strict_and_maps_years_to_2000s(spark):
    expected = {"04-30-22": date(2022, 4, 30), "02-29-00": date(2000, 2, 29)}
    invalid = dict.fromkeys(
        ["5-6-22", "02-29-21", "13-45-22", "01-06-22 ", "01-06-22\n", None]
    )
    assert_converts(
        spark, dates.parse_date, expected | {"12-31-99": date(2099, 12, 31)} | invalid
    )


def test_warehouse_dates_allow_unpadded_fields_and_pivot_at_1969(spark):
    expected = {
        "5-6-22": datetime(2022, 5, 6),
        "12-31-68": datetime(2068, 12, 31),
        "01-01-69": datetime(1969, 1, 1),
        "11-04-18": datetime(2018, 11, 4),
    }
    invalid = dict.fromkeys(["0-1-22", "2-30-22", "01-06-2022", "01/06/22", None])
    # Midnight on 2018-11-04 falls in a DST gap in this time zone.
    with temporary_settings(spark, {"spark.sql.session.timeZone": "America/Sao_Paulo"}):
        assert_converts(spark, dates.parse_warehouse_date, expected | invalid)


def test_month_keys(spark):
    date_col = dates.date_literal(date(2021, 6, 15))
    result = spark.range(1).select(
        dates.month_label(date_col),
        dates.ledger_month_label(date_col),
        dates.month_start(date_col),
        dates.month_start(dates.month_label(date_col)),
    )
    assert collect_tuples(result) == [
        ("2021-06", "Jun-21", date(2021, 6, 1), date(2021, 6, 1))
    ]


def test_hour_and_date_truncation_use_utc(spark):
    timestamps = [
        (parse_utc("2022-01-01T23:45:10"),),
        (parse_utc("1969-12-31T23:59:59.5"),),
    ]
    with temporary_settings(spark, {"spark.sql.session.timeZone": "Asia/Kolkata"}):
        result = make_df(spark, "at timestamp", timestamps).select(
            dates.hour_start(F.col("at")), dates.utc_date(F.col("at"))
        )
        assert collect_tuples(result) == [
            (parse_utc("2022-01-01T23:00"), date(2022, 1, 1)),
            (parse_utc("1969-12-31T23:00"), date(1969, 12, 31)),
        ]
