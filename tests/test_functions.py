"""Tests for exact decimal arithmetic, date functions and string casting."""

from datetime import date
from decimal import Decimal
from fractions import Fraction
from math import floor

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col
from pyspark.sql.types import BooleanType, DateType, DecimalType, LongType

from tests.building import create_df
from tests.comparing import collect_rows
from tillframe.functions.arithmetic import exceeds_percent, percent, precise_mean, ratio
from tillframe.functions.dates import in_years, week_start
from tillframe.functions.text import try_cast_text


def evaluate_expression(spark, schema, rows, expression):
    return [
        value
        for (value,) in collect_rows(create_df(spark, schema, rows).select(expression))
    ]


def round_half_away_from_zero(value: Fraction, scale: int) -> Fraction:
    magnitude = Fraction(floor(abs(value) * 10**scale + Fraction(1, 2)), 10**scale)
    return magnitude if value >= 0 else -magnitude


amount_strategy = st.decimals(-(10**19), 10**19, places=4) | st.decimals(
    -50, 50, places=1
)


@pytest.mark.parametrize("precision", [24, 38])
@given(
    pairs=st.lists(
        st.tuples(amount_strategy, amount_strategy), min_size=40, max_size=40
    )
)
def test_percent_matches_exact_fractions(spark, precision, pairs):
    result = evaluate_expression(
        spark,
        f"a decimal({precision},4), b decimal({precision},4)",
        pairs,
        percent("a", "b"),
    )
    assert result == [
        round_half_away_from_zero(100 * Fraction(a) / Fraction(b), 2) if b else None
        for a, b in pairs
    ]


def test_percent_avoids_double_rounding(spark):
    cases = {
        ("1234499999999999.9999", 10**16): Decimal("12.34"),
        (12345, 100000): Decimal("12.35"),
        (-1005, 100000): Decimal("-1.01"),
        (1005, -100000): Decimal("-1.01"),
        (1, 0): None,
        (None, 1): None,
        (1, None): None,
    }
    assert evaluate_expression(
        spark, "a decimal(38,4), b decimal(38,4)", list(cases), percent("a", "b")
    ) == list(cases.values())


def test_ratio_of_counts(spark):
    result = evaluate_expression(
        spark,
        "a long, b long",
        [(1, 3), (1, 32), (2**62, 2**63 - 1), (0, 0)],
        ratio("a", "b", 4),
    )
    assert result == [Decimal("0.3333"), Decimal("0.0313"), Decimal("0.5"), None]


def test_ratio_rejects_scale_too_large_for_exact_result(spark):
    with pytest.raises(ValueError):
        ratio("a", "b", 6)


def test_exceeds_percent_is_strict_unrounded_and_signed(spark):
    rows = [(20, 100), ("20.0001", 100), (-50, -100), (50, -100), (5, 0), (None, 1)]
    result = evaluate_expression(
        spark, "a decimal(24,4), b decimal(24,4)", rows, exceeds_percent("a", "b", 20)
    )
    assert result == [False, True, True, False, None, None]


def test_precise_mean_ignores_nulls_and_keeps_18_decimal_places(spark):
    one_third = Decimal("0." + "3" * 18)
    assert evaluate_expression(
        spark, "a decimal(14,4)", [(1,), (0,), (0,), (None,)], precise_mean("a")
    ) == [one_third]
    assert evaluate_expression(
        spark, "a decimal(14,4)", [(None,)], precise_mean("a")
    ) == [None]


def test_in_years_includes_boundary_dates(spark):
    days = [
        ("2010-12-31",),
        ("2011-01-01",),
        ("2012-06-01",),
        ("2013-12-31",),
        ("2014-01-01",),
        (None,),
    ]
    assert evaluate_expression(
        spark, "day date", days, in_years("day", 2011, 2013)
    ) == [False, True, False, True, False, None]


def test_week_start_returns_monday(spark):
    days = [("2012-01-01",), ("2012-01-02",), ("1969-12-31",)]
    mondays = [date(2011, 12, 26), date(2012, 1, 2), date(1969, 12, 29)]
    assert evaluate_expression(spark, "day date", days, week_start("day")) == mondays


# The malformed strings are synthetic test data.
@pytest.mark.parametrize(
    "target, good, bad",
    [
        (
            DecimalType(5, 2),
            {
                "1.005": Decimal("1.01"),
                " -1.005 ": Decimal("-1.01"),
                "999.994": Decimal("999.99"),
                "0" * 50 + "7": Decimal(7),
                "1.004" + "9" * 50: Decimal(1),
                "0." + "0" * 60 + "1": Decimal(0),
            },
            [
                "999.995",
                "1.2e3",
                "$4",
                "+1",
                ".5",
                "1.",
                "1,5",
                "1 2",
                "\t1",
                "1\n",
                "NaN",
                "٣",
                "-",
                "9" * 50,
            ],
        ),
        (
            LongType(),
            {
                "2.5": 3,
                "-2.5": -3,
                "0014": 14,
                "9223372036854775807.4": 2**63 - 1,
                "-9223372036854775808": -(2**63),
            },
            ["9223372036854775807.5", "-9223372036854775809", "9" * 24, "2 pcs"],
        ),
        (
            DateType(),
            {
                " 2012-02-29 ": date(2012, 2, 29),
                "0001-01-01": date(1, 1, 1),
                "1582-10-10": date(1582, 10, 10),
            },
            [
                "2013-02-29",
                "2013-1-1",
                "2013-01",
                "0000-01-01",
                "2013-01-01T00",
                "01/02/2013",
                "12013-01-01",
            ],
        ),
    ],
    ids=["decimal", "integer", "date"],
)
def test_try_cast_text_casts_valid_input_and_returns_null_otherwise(
    spark, target, good, bad
):
    expected = {**good, **dict.fromkeys([*bad, "", "  ", None])}
    converted = evaluate_expression(
        spark,
        "text string",
        [(text,) for text in expected],
        try_cast_text(col("text"), target),
    )
    assert dict(zip(expected, converted)) == expected


def test_try_cast_text_rejects_unsupported_types(spark):
    with pytest.raises(TypeError):
        try_cast_text(col("text"), BooleanType())
