"""Column expressions for strict parsing of CSV lines and fields.

Spark's CSV parser requires the same column order in every file and tolerates stray quotes,
exponents and extra decimal places. Imports must report those, so they use these expressions.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substr,
    when,
)
from pyspark.sql.types import DataType, DateType, DecimalType, StringType

# A field is either quoted, with inner quotes doubled, or contains no commas or quotes. Possessive
# quantifiers keep matching linear and non-recursive regardless of line length.
_QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'"{_QUOTED_TEXT_PATTERN}"|[^,"]*+'
_LINE_PATTERN = rf"\A(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+\z"


def opens_quoted_field(line: Column) -> Column:
    """Check whether a line, parsed as the start of a record, ends inside a quoted field."""
    return line.contains('"') & line.rlike(
        rf'\A(?:(?:{_FIELD_PATTERN}),)*+"{_QUOTED_TEXT_PATTERN}\z'
    )


def continues_quoted_field(line: Column) -> Column:
    """Check whether a line starting inside a quoted field is valid and also ends inside one."""
    reopen_pattern = rf'",(?:(?:{_FIELD_PATTERN}),)*+"{_QUOTED_TEXT_PATTERN}'
    return ~line.contains('"') | line.rlike(
        rf"\A{_QUOTED_TEXT_PATTERN}(?:{reopen_pattern})?\z"
    )


def closes_quoted_field(line: Column) -> Column:
    """Check whether a line starting inside a quoted field is a valid end of its record."""
    return line.contains('"') & line.rlike(
        rf'\A{_QUOTED_TEXT_PATTERN}"(?:,(?:{_FIELD_PATTERN}))*+\r?\z'
    )


def raw_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes. Return null if it is not valid CSV."""
    fields = regexp_extract_all(concat(lit(","), line), lit(f",({_FIELD_PATTERN})"), 1)
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(_LINE_PATTERN), fields
    )


def field_text(field: Column) -> Column:
    """Unquote a raw field, preserving spaces. Return null if it is empty."""
    unquoted = replace(substr(field, lit(2), length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def parse_field(field: Column, dtype: DataType) -> Column:
    """Parse a raw field as ``dtype``. Return null if it is empty, malformed or out of range.

    Numbers must be ASCII digits with an optional minus sign and must not exceed the type's scale.
    Dates must be valid ``yyyy-MM-dd`` dates. Both may be quoted and padded with spaces.
    """
    if isinstance(dtype, StringType):
        return field_text(field)
    if isinstance(dtype, DateType):
        regex = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
    elif isinstance(dtype, DecimalType):
        regex = rf"-?[0-9]++(?:\.[0-9]{{1,{dtype.scale}}})?"
    else:
        regex = "-?[0-9]++"
    return when(
        field.rlike(rf'\A"? *+{regex} *+"?\z'), btrim(field, lit('" ')).try_cast(dtype)
    )
