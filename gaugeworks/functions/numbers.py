"""Numeric parsing and arithmetic expressions that return null instead of raising errors."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    least,
    lit,
    log1p,
    regexp_extract,
    signum,
    when,
)

_DECIMAL_PATTERN = (
    r"(?U)\A\s*([+-]?(?:[0-9]++\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*\z"
)
_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"

# With this many buckets per factor of e, values within a bucket differ by about 0.1%.
_BUCKETS_PER_LOG_UNIT = 1024


def parse_decimal(text: Column) -> Column:
    """Parse a decimal with optional sign, exponent and surrounding whitespace; null if invalid.

    A plain cast would also accept formats such as ``1d``, ``0x1p3`` and ``NaN``.
    """
    return regexp_extract(text, _DECIMAL_PATTERN, 1).try_cast("double")


def parse_signed_integer(text: Column) -> Column:
    """Parse an integer of any length as the nearest double; null if invalid."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("double"))


def matched_number(text: Column) -> Column:
    """Cast a regex-validated numeric string to double; an empty string becomes null."""
    return text.try_cast("double")


def is_finite(value: Column) -> Column:
    """Check that a value is neither NaN nor infinite, in a form that allows predicate pushdown."""
    return (value > float("-inf")) & (value < float("inf"))


def log_scale_bucket(value: Column) -> Column:
    """Return a log-scale bucket index that is monotonically non-decreasing in the value.

    The buckets split values of any magnitude into narrow ranges without sampling the data.
    """
    return floor(
        signum(value) * log1p(least(F.abs(value), lit(1e308))) * _BUCKETS_PER_LOG_UNIT
    )


def sum_where(condition: Column, column: Column | str) -> Column:
    """Sum a column over the rows that match a condition, returning 0 if none match."""
    value = col(column) if isinstance(column, str) else column
    return coalesce(F.sum(when(condition, value)), lit(0))
