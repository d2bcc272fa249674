"""Strict timestamp and number parsing. Malformed values become null instead of raising."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType, StructField

TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}\z"
)
DECIMAL_PATTERN = r"\A-?[0-9]{1,15}(?:\.[0-9]+)?\z"
INTEGER_PATTERN = r"\A-?[0-9]{1,15}(?:\.0+)?\z"


def parse_timestamp(text: Column) -> Column:
    """Parse ``yyyy-MM-dd[T ]HH:mm:ss`` as ``timestamp_ntz``, so the session time zone cannot shift it."""
    return F.when(text.rlike(TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def parse_created_at() -> Column:
    """Parse the ``created_at`` column of a ticket or request, returning null if it is malformed."""
    return parse_timestamp(F.col("created_at"))


def parse_double(text: Column) -> Column:
    """Parse a decimal string as a double. Exponents, plus signs and whitespace are not accepted."""
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def parse_bigint(text: Column) -> Column:
    """Parse a plain decimal string as a bigint. Any fractional part must be zero."""
    return F.when(
        text.rlike(INTEGER_PATTERN), F.substring_index(text, ".", 1).try_cast("bigint")
    )


def finite_or_null(column: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(column.try_cast("double")) < math.inf, column)


def nan_to_null(column: Column) -> Column:
    """Replace NaN with null."""
    return F.when(~F.isnan(column), column)


def normalize_for_comparison(field: StructField) -> Column:
    """Normalize a column for equality checks: NaN becomes null and -0.0 becomes 0.0."""
    column = F.col(field.name)
    return (
        nan_to_null(column) + 0.0
        if isinstance(field.dataType, FractionalType)
        else column
    )


def to_finite_doubles(column_names: tuple[str, ...]) -> dict[str, Column]:
    """Cast the given numeric columns to double, replacing non-finite values with null."""
    return {
        name: finite_or_null(F.col(name).try_cast("double")) for name in column_names
    }
