"""Expressions over the eight columns that identify a series."""

from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    isnotnull,
    isnull,
    lit,
    replace,
    sha2,
    to_json,
    when,
    xxhash64,
)

from gaugeworks.model import ROLE_READINGS, SERIES, wire_name

EXPOSITION_ORDER = (
    "component",
    "host",
    "farm",
    "interval_label",
    "info",
    "port",
    "metric",
)

# The exposition format requires these three characters to be escaped in label values.
_ESCAPES = (("\\", "\\\\"), ('"', '\\"'), ("\n", "\\n"))


def series_key() -> Column:
    """Return a deterministic series key: the SHA-256 of the labels serialized as a JSON array."""
    return sha2(to_json(array(*SERIES)), 256)


def series_hash() -> Column:
    """Return a 64-bit series hash. Null flags are included because Spark's hashes skip nulls."""
    return xxhash64(*SERIES, *(isnull(name) for name in SERIES))


@cache
def series_text() -> Column:
    """Return ``family{label="value",...}`` with null labels omitted and values escaped."""
    pairs = [
        concat(lit(f'{wire_name(label)}="'), _escape_label_value(col(label)), lit('"'))
        for label in EXPOSITION_ORDER
    ]
    return concat("family", lit("{"), concat_ws(",", *pairs), lit("}"))


def label_names() -> Column:
    """Return the names of the non-null labels as a comma-separated string."""
    non_null_names = [
        when(isnotnull(label), wire_name(label)) for label in EXPOSITION_ORDER
    ]
    return concat_ws(",", *non_null_names)


def decode_daemon_role(reading: Column) -> Column:
    """Map a status reading to its control daemon role, defaulting to ``other``."""
    roles = [when(reading == value, role) for role, value in ROLE_READINGS.items()]
    return coalesce(*roles, lit("other"))


def _escape_label_value(value: Column) -> Column:
    for character, escape in _ESCAPES:
        value = replace(value, lit(character), lit(escape))
    return value
