"""Money arithmetic.

Amounts are summed as decimals, so totals do not depend on partitioning, and are cast to double
only for output. The ``rounded_*`` functions round once, to two decimal places, with ties rounded
away from zero (HALF_UP). Division by zero always returns null.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, lit, try_divide

ColumnOrName = Column | str

# Spark reduces the scale to 6 when dividing a high-precision sum, which can round a value to an
# exact half cent. Casting the dividend to this type guarantees a scale of at least 14.
_DIVIDEND_TYPE = "decimal(38,16)"


def _to_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def as_double(amount: ColumnOrName) -> Column:
    """Cast an exact amount to the nearest double."""
    return _to_column(amount).cast("double")


def zero_if_null(value: ColumnOrName) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def sum_or_zero(value: ColumnOrName) -> Column:
    """Aggregate: return the sum, or 0 if there are no non-null values."""
    return zero_if_null(F.sum(value))


def precise_ratio(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Divide two exact numbers, returning a decimal with a scale of at least 14."""
    return try_divide(_to_column(dividend).cast(_DIVIDEND_TYPE), divisor)


def precise_mean(value: ColumnOrName) -> Column:
    """Aggregate: return the mean of the non-null values as a decimal with a scale of 16."""
    return precise_ratio(F.sum(value), count(value))


def round_amount(value: ColumnOrName) -> Column:
    """Round an exact number to two decimal places and cast it to double."""
    return F.round(value, 2).cast("double")


def round_approximate_amount(value: ColumnOrName, accurate_scale: int) -> Column:
    """Apply ``round_amount`` to a value accurate to only ``accurate_scale`` decimal places.

    Rounding to that scale first removes accumulated error, such as in a sum of thirds, so a true
    half cent is still rounded as a tie.
    """
    return round_amount(F.round(value, accurate_scale))


def rounded_ratio(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Divide two exact numbers and round to two decimal places."""
    return round_amount(precise_ratio(dividend, divisor))


def rounded_percent(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded to two decimal places."""
    return rounded_ratio(_to_column(part) * 100, total)


def rounded_growth(current: ColumnOrName, previous: ColumnOrName) -> Column:
    """Return the percent change from ``previous`` to ``current``, rounded to two decimal places."""
    return rounded_percent(_to_column(current) - _to_column(previous), previous)


def rounded_mean(value: ColumnOrName) -> Column:
    """Aggregate: return the mean of the non-null values, rounded to two decimal places."""
    return round_amount(precise_mean(value))


def ratio(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Return the unrounded quotient as a double."""
    return try_divide(as_double(dividend), as_double(divisor))


def percent(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return ``part`` as an unrounded percentage of ``total``."""
    return ratio(_to_column(part) * 100, total)


def mean(value: ColumnOrName) -> Column:
    """Aggregate: return the unrounded mean of the non-null values as a double."""
    return as_double(precise_mean(value))


def clip(value: ColumnOrName, low: float, high: float) -> Column:
    """Clamp the value between ``low`` and ``high``. Null becomes ``low``."""
    return least(greatest(value, lit(low)), lit(high))


def totals_match(left: float, right: float) -> bool:
    """Check whether two totals match to the cent, or within double precision for large values."""
    return math.isclose(left, right, rel_tol=2**-50, abs_tol=0.001)
