"""Test column expressions against hand-computed cases and exact Python arithmetic."""

import re
from datetime import datetime
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from pesoledger.functions import dates, formats, money, rut, text
from pesoledger.functions.lists import count_non_null
from tests.support import create_df, values

amounts = st.integers(-(10**18) + 1, 10**18 - 1).map(
    lambda cents: Decimal(cents).scaleb(-2)
)


def batches_of(strategy):
    return st.lists(strategy, min_size=30, max_size=60)


def round_half_up(number):
    """Round to the nearest integer, with ties rounded away from zero."""
    magnitude = int(abs(Fraction(number)) + Fraction(1, 2))
    return -magnitude if number < 0 else magnitude


@pytest.fixture(scope="module")
def check(spark):
    """Assert that an expression over column ``x`` maps each input to its expected output."""

    def assert_cases(expression, dtype, cases):
        df = create_df(spark, f"x {dtype}", [(case,) for case in cases])
        assert dict(zip(cases, values(df.select(expression.alias("y"))))) == cases

    return assert_cases


@pytest.mark.parametrize(
    ("expression", "cases"),
    [
        (
            lambda: formats.format_thousands("x", digits=4),
            {
                0: "0",
                "-0.49": "0",
                "2.5": "3",
                "-2.5": "-3",
                "9999.49": "9,999",
                None: None,
            }
            | {"9999.50": "######", "-9999.50": "######"},
        ),
        (
            lambda: formats.format_currency("x", digits=8),
            {
                0: "$0",
                "-0.49": "$0",
                "-0.50": "-$1",
                -1234: "-$1,234",
                10**8: "#" * 12,
                None: None,
            },
        ),
        (
            lambda: formats.format_padded("x", digits=7),
            {5: "         5", -9999999: "-9,999,999", 10**7: "#" * 10, None: None},
        ),
        (
            lambda: formats.format_two_decimals("x", digits=2),
            {
                0: ".00",
                "0.5": ".50",
                "-0.05": "-.05",
                -10: "-10.00",
                100: "######",
                None: None,
            },
        ),
        (
            lambda: formats.format_plain("x"),
            {
                0: "0",
                1200: "1200",
                "10.10": "10.1",
                "-0.25": "-.25",
                "100.05": "100.05",
            },
        ),
        (
            lambda: formats.format_plain(col("x").cast("long")),
            {0: "0", 1200: "1200", None: None},
        ),
        (
            lambda: formats.format_plain("x", formats.DOT_THOUSANDS),
            {"1234.5": "1234,5"},
        ),
        (
            lambda: formats.format_currency("x", separators=formats.DOT_THOUSANDS),
            {-1234: "-$1.234"},
        ),
        (
            lambda: money.round_to_long(money.percent_of("x", 115)),
            {50: 58, -50: -58, None: None},
        ),
        (
            lambda: money.bracket_number("x", [10, 20]),
            {10: 1, "10.01": 2, 21: 3, None: None},
        ),
    ],
)
def test_amount_expressions(check, expression, cases):
    check(expression(), "decimal(18,2)", cases)


@pytest.mark.parametrize("separators", [formats.COMMA_THOUSANDS, formats.DOT_THOUSANDS])
@given(numbers=batches_of(amounts))
def test_format_and_parse_round_trip(spark, separators, numbers):
    formatted_columns = [
        formats.format_currency("x", separators=separators),
        formats.format_plain("x", separators),
    ]
    df = create_df(spark, "x decimal(18,2)", [(number,) for number in numbers])
    parsed_df = df.select(
        *(formats.parse_number(column, separators) for column in formatted_columns)
    )
    assert values(parsed_df.toDF("whole", "exact")) == [
        (round_half_up(n), n) for n in numbers
    ]


def test_non_numeric_text_parses_to_null(check):
    cases = {
        "7.5%": Decimal("7.5"),
        "%": None,
        "####": None,
        "  1,200": 1200,
        None: None,
    }
    check(formats.parse_number("x"), "string", cases)


@pytest.mark.parametrize(
    "marks", [(",", ","), ("", "."), ("1", "."), ("..", ","), ("$", ",")]
)
def test_ambiguous_separators_are_rejected(marks):
    with pytest.raises(ValueError, match="separators"):
        formats.Separators(*marks)


@given(pairs=batches_of(st.tuples(amounts, amounts.filter(bool))))
def test_rounded_quotient_is_exact(spark, pairs):
    df = create_df(spark, "n decimal(18,2), d decimal(18,2)", pairs)
    expected = [round_half_up(Fraction(n) / Fraction(d)) for n, d in pairs]
    assert values(df.select(money.rounded_quotient("n", "d").alias("q"))) == expected


@given(pairs=batches_of(st.tuples(amounts, st.integers(1, 8))))
def test_rounded_int_quotient_is_exact(spark, pairs):
    df = create_df(spark, "n decimal(28,2), d long", pairs)
    expected = [round_half_up(Fraction(n) / d) for n, d in pairs]
    assert (
        values(df.select(money.rounded_int_quotient("n", "d").alias("q"))) == expected
    )


def test_trillion_row_mean_avoids_double_rounding_and_overflow(spark):
    totals = [
        ("499999999999.99", 10**12),
        (25 * 10**19 + 5 * 10**11, 10**12),
        (None, 0),
    ]
    means_df = create_df(spark, "n decimal(28,2), d long", totals).select(
        money.rounded_int_quotient("n", "d")
    )
    assert values(means_df.toDF("mean")) == [0, 250_000_001, None]


def test_fraction_comparison_is_exact_even_when_cross_products_overflow(spark):
    cases = {
        (1, 3, 2, 6): False,
        (10**17 + 1, 3, 10**17, 3): True,
        (-1, 3, 0, 1): False,
        (10**30, 10**20, 10**29, 10**20): True,
    }
    df = create_df(
        spark, ", ".join(f"{name} decimal(38,2)" for name in "abcd"), list(cases)
    )
    exceeds = money.fraction_exceeds(*map(col, "abcd")).alias("exceeds")
    assert values(df.select(exceeds)) == list(cases.values())


@pytest.mark.parametrize("value", [None, "", "12 pesos", "NaN", float("inf"), True])
def test_parameter_must_be_finite_number(value):
    with pytest.raises(ValueError, match="rate must be a number"):
        money.exact(value, "rate")


def test_float_parameter_preserves_literal_digits():
    assert money.exact(1.15) == Decimal("1.15")
    assert str(money.exact("9.5e2")) == "950"


@given(phrases=batches_of(st.text("aAzÑñéÜж李1 _-'.\n😀", max_size=12)))
def test_capitalises_each_alphanumeric_sequence(check, phrases):
    expected = {
        phrase: re.sub(r"[^\W_]+", lambda match: match[0].capitalize(), phrase)
        for phrase in phrases
    }
    check(text.capitalised("x"), "string", expected | {None: None})


def test_text_helpers(check):
    check(
        text.concat_null_as_empty(" ", lit("a"), "x", lit("c")),
        "string",
        {"b": "a b c", None: "a  c"},
    )
    check(
        text.substring_after("x", "@"),
        "string",
        {"a@b@c": "b@c", "abc": "abc", "a@": ""},
    )
    check(
        text.text_or_default("x", "none"),
        "string",
        {"": "none", " ": " ", None: "none"},
    )
    check(count_non_null("x"), "array<int>", {(1, None, 1): 2, (): 0, None: 0})


def test_elapsed_years_ignores_time_of_day_and_truncates_toward_zero(check):
    cases = {
        "2015-06-15T23:59": 10,
        "2015-06-16": 9,
        "2026-06-14": 0,
        "2026-06-15": -1,
        None: None,
    }
    check(dates.elapsed_years("x", datetime(2025, 6, 15)), "timestamp_ntz", cases)


def test_leap_day_anniversary_is_last_day_of_february(check):
    check(
        dates.elapsed_years("x", datetime(2025, 2, 28)),
        "timestamp_ntz",
        {"2000-02-29": 25},
    )
    check(
        dates.elapsed_years("x", datetime(2024, 2, 28)),
        "timestamp_ntz",
        {"2000-02-29": 23},
    )


def test_elapsed_days_ignores_dst_transitions(check, configure):
    configure("spark.sql.session.timeZone", "America/Santiago")
    due_time = dates.timestamp_ntz_lit(datetime(2023, 9, 2, 0, 45))
    cases = {
        "2023-09-03T00:44": 0,
        "2023-09-03T00:45": 1,
        "2023-09-01T12:00": 0,
        None: None,
    }
    check(dates.elapsed_days(due_time, "x"), "timestamp_ntz", cases)


def test_period_includes_start_and_excludes_end(check):
    cases = {
        "2024-12-01": True,
        "2024-12-31T23:59:59.999999": True,
        "2025-01-01": False,
    }
    check(
        dates.Period.month(2024, 12).holds("x"), "timestamp_ntz", cases | {None: None}
    )


def test_date_formatting(check):
    cases = {
        "2024-05-05": "05 de Mayo      ",
        "2024-09-30": "30 de Septiembre",
        None: None,
    }
    check(dates.format_spanish_day_month("x"), "timestamp_ntz", cases)
    check(dates.format_year("x"), "timestamp_ntz", {"0999-01-01": "0999", None: None})


def test_rut_helpers(check):
    # These national IDs are synthetic.
    check_digit_cases = {
        12345678: "5",
        6: "K",
        0: "0",
        14: "0",
        9999999999: "5",
        -5: None,
        10**10: None,
    }
    check(rut.compute_check_digit("x"), "long", check_digit_cases)
    format_cases = {1234567: "  1,234,567-K", 123456789: "###########-K"}
    check(rut.format_padded_rut("x", lit("K")), "long", format_cases)
    check(rut.format_rut("x", lit(None)), "long", {7: "7-"})
    check(
        rut.rut_join_key("x"),
        "string",
        {" 01.234-k": "1234K", "0-0": None, "1,2": "1,2"},
    )
    well_formed_cases = {
        "1.234-k": True,
        "5": False,
        "1-9\n": False,
        "12345678901-2": False,
        "K-1": False,
    }
    check(rut.is_well_formed(rut.normalize_rut("x")), "string", well_formed_cases)
