"""Date bucketing expressions, all independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_format,
    date_from_unix_date,
    floor,
    month,
    trunc,
    unix_seconds,
    year,
)

SECONDS_PER_DAY = 86_400


def month_start(date_col: Column | str) -> Column:
    """Truncate to the first day of the month, a cheaper grouping key than a formatted string."""
    return trunc(date_col, "month")


def year_month(date_col: Column | str) -> Column:
    """Format a date as ``yyyy-MM``, which sorts chronologically."""
    return date_format(date_col, "yyyy-MM")


def month_index(date_col: Column | str) -> Column:
    """Return months since the start of year 0, for computing calendar month differences."""
    return year(date_col) * 12 + month(date_col) - 1


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )
