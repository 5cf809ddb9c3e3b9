"""Business rules shared across reports."""

from collections.abc import Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    isnotnull,
    lit,
    month,
    when,
    year,
)

# Start date and control/treatment variants of the checkout A/B test.
AB_TEST_START = date(2024, 6, 1)
CONTROL, TREATMENT = VARIANTS = ("A", "B")

# Orders placed within this many days after signup count as new-customer orders.
NEW_CUSTOMER_DAYS = 60

# A customer whose mean discount exceeds this percentage is a high-discount customer.
HIGH_DISCOUNT_PCT = 20


def is_returned() -> Column:
    """Check whether the order was returned. Any flag other than 1, including null, is false."""
    return col("is_returned").eqNullSafe(1)


def has_valid_variant(variants: Sequence[str] = VARIANTS) -> Column:
    """Check whether the order's A/B variant exactly matches one of ``variants``."""
    return col("ab_variant").isin(list(variants))


def is_in_ab_test(
    start_date: date = AB_TEST_START, variants: Sequence[str] = VARIANTS
) -> Column:
    """Check whether the order is part of the checkout A/B test."""
    return (col("order_date") >= lit(start_date)) & has_valid_variant(variants)


def days_since_signup() -> Column:
    """Return the days from signup to the order date, negative for orders before signup."""
    return datediff("order_date", "signup_date")


def is_new_customer(window_days: int = NEW_CUSTOMER_DAYS) -> Column:
    """Check whether the order was placed 0 to ``window_days`` days after signup, inclusive."""
    return days_since_signup().between(0, window_days)


def customer_type(window_days: int = NEW_CUSTOMER_DAYS) -> Column:
    """Return ``New`` or ``Repeat``. Orders before signup or with no signup date are ``Repeat``."""
    return when(is_new_customer(window_days), "New").otherwise("Repeat")


def discount_segment(threshold: float = HIGH_DISCOUNT_PCT) -> Column:
    """Aggregate: return the discount segment of a group of orders (standard if no discounts).

    Compares the sum with count * threshold instead of dividing, so rounding error cannot push a
    mean that equals the threshold above it.
    """
    is_high_discount = F.sum("discount_pct") > count("discount_pct") * Decimal(
        str(threshold)
    )
    return when(is_high_discount, f"High Discount (>{threshold:g}%)").otherwise(
        f"Standard Discount (<={threshold:g}%)"
    )


def discount_out_of_range() -> Column:
    """Check whether the discount is below 0 or above 100 percent. A null discount returns null."""
    return ~col("discount_pct").between(0, 100)


def period_mismatch() -> Column:
    """Check whether the stored year or month is null or differs from a non-null ``order_date``."""
    same_year = year("order_date").eqNullSafe(col("order_year"))
    same_month = month("order_date").eqNullSafe(col("order_month"))
    return isnotnull("order_date") & ~(same_year & same_month)
