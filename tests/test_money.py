"""Test that rounding is exact, applied only once and independent of ANSI mode."""

import random
from decimal import Decimal
from fractions import Fraction

import pytest

from tallycart.functions.money import rounded_percent, rounded_ratio
from tests.support import collect_rows, session_settings


def divide_round_half_up(dividend, divisor):
    if dividend is None or not divisor:
        return None
    cents = Fraction(dividend) / Fraction(divisor) * 100
    return int(abs(cents) + Fraction(1, 2)) * (1 if cents > 0 else -1) / 100


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_rounded_ratio_and_percent_match_exact_arithmetic(spark, ansi):
    rng = random.Random(3)
    cents = [
        (2001, 200),
        (-2001, 200),
        (2001, -200),
        (5, 0),
        (10**18 - 1, 1),
        (499_999_999, 10**11),
    ]
    cents += [
        (rng.randrange(-(10**12), 10**12), rng.choice([200, 800, 777]))
        for _ in range(300)
    ]
    pairs = [(Decimal(a) / 100, Decimal(b) / 100) for a, b in cents] + [
        (None, Decimal(1))
    ]
    df = spark.createDataFrame(pairs, "a decimal(38,2), b decimal(38,2)")
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        result = collect_rows(
            df.select(rounded_ratio("a", "b"), rounded_percent("a", "b"))
        )
    assert result == [
        (divide_round_half_up(a, b), divide_round_half_up(a and a * 100, b))
        for a, b in pairs
    ]
