"""UTC timestamp arithmetic with microsecond precision, independent of the session time zone."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    expr,
    lit,
    max_by,
    pmod,
    regexp_extract,
    timestamp_add,
    timestamp_diff,
    timestamp_micros,
    unix_micros,
    unix_seconds,
    when,
)

MINUTE = 60
FIVE_MINUTES = 5 * MINUTE
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS_PER_SECOND = 1_000_000

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
_NTZ_EPOCH_SQL = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"[0-9]{2}:[0-9]{2}:[0-9]{2}"


def floor_time(timestamp: Column | str, seconds: int) -> Column:
    """Round a timestamp down to a multiple of ``seconds``."""
    micros = unix_micros(timestamp)
    return timestamp_micros(micros - pmod(micros, seconds * MICROS_PER_SECOND))


def ceil_time(timestamp: Column | str, seconds: int) -> Column:
    """Round a timestamp up to a multiple of ``seconds``."""
    micros = unix_micros(timestamp)
    return timestamp_micros(micros + pmod(-micros, seconds * MICROS_PER_SECOND))


def time_bucket_index(timestamp: Column | str, seconds: int) -> Column:
    """Return the index of a timestamp's ``seconds``-wide bucket, starting at 0 at the epoch."""
    return (unix_seconds(floor_time(timestamp, seconds)) / seconds).cast("long")


def shift_time(timestamp: Column | str, seconds: Column | int) -> Column:
    """Add a whole number of seconds to a timestamp."""
    return timestamp_micros(
        unix_micros(timestamp) + lit(seconds).cast("long") * MICROS_PER_SECOND
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / MICROS_PER_SECOND


def latest_value(value_col: str, time_col: str, id_col: str) -> Column:
    """Aggregate a column to its latest value by timestamp, breaking ties by highest 64-bit ID.

    The timestamp and ID are packed into one decimal. Ordering by a struct would force a sort
    aggregate instead of a hash aggregate, which takes three times as long.
    """
    sort_key = expr(
        f"CAST(unix_micros({time_col}) AS decimal(18, 0)) * {2**64}BD + {id_col}"
    )
    return max_by(value_col, sort_key).alias(value_col)


def parse_sample_time(text: Column) -> Column:
    """Strictly parse ``yyyy-MM-dd HH:mm:ss`` as UTC, returning null for invalid input."""
    return when(
        text.rlike(rf"\A{_DATE_PATTERN} {_TIME_PATTERN}\z"), _parse_utc_timestamp(text)
    )


def format_sample_time(timestamp: Column | str) -> Column:
    """Format a timestamp as the UTC string that ``parse_sample_time`` accepts."""
    return timestamp_add("SECOND", unix_seconds(timestamp), expr(_NTZ_EPOCH_SQL)).cast(
        "string"
    )


def parse_log_time(text: Column) -> Column:
    """Parse an ISO timestamp ending in ``Z`` or ``+00:00Z``, returning null for invalid input.

    Up to six fractional digits are accepted.
    """
    pattern = rf"\A({_DATE_PATTERN}T{_TIME_PATTERN}(?:\.[0-9]{{1,6}})?)(?:\+00:00)?Z\z"
    return _parse_utc_timestamp(regexp_extract(text, pattern, 1))


def to_micros(timestamp: datetime) -> int:
    """Convert a timezone-aware datetime to epoch microseconds."""
    return (timestamp - _EPOCH) // timedelta(microseconds=1)


def from_micros(micros: int) -> datetime:
    """Convert epoch microseconds to a UTC datetime."""
    return _EPOCH + timedelta(microseconds=micros)


def _parse_utc_timestamp(text: Column) -> Column:
    epoch = expr(_NTZ_EPOCH_SQL)
    timestamp_ntz = text.try_cast("timestamp_ntz")
    return timestamp_micros(timestamp_diff("MICROSECOND", epoch, timestamp_ntz))
