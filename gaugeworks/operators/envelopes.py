"""Parse the JSON envelopes that log shippers wrap around status lines.

There are two layouts: flat (``message``, ``hostname``, ``log_path``) and nested (``message``,
``host.name``, ``log.file.path``). A flat key takes precedence, even if null or empty. The nested
key is used only when the flat key is missing or equals ``Unknown``.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    is_valid_utf8,
    isnotnull,
    isnull,
    lit,
    octet_length,
    regexp_extract_all,
    struct,
    try_validate_utf8,
    when,
)

from gaugeworks.functions.json_values import Json
from gaugeworks.operators.parsing import with_pushdown_barrier, with_parsed_json

# Placeholder for an unknown host or path, used both by log shippers and in our output.
UNKNOWN = "Unknown"

ENVELOPE = Json("document")


def with_payload_json(messages: DataFrame) -> DataFrame:
    """Parse payloads into the ``ENVELOPE`` column if they are UTF-8 and exactly one JSON value."""
    return with_parsed_json(
        messages, try_validate_utf8(col("payload").cast("string")), ENVELOPE
    )


def parse_envelopes(messages: DataFrame) -> DataFrame:
    """Add ``host``, ``component``, ``message_class``, ``message`` and ``fault`` to every message.

    ``fault`` is null for a valid envelope. Otherwise it is ``empty``, ``undecodable``,
    ``invalid_json`` or ``bad_envelope``, and the other four columns are null.
    """
    parsed = with_payload_json(messages).withColumns(_extract_text_fields())
    return with_pushdown_barrier(parsed, "_envelope", _build_envelope()).select(
        *messages.columns, "_envelope.*"
    )


def parse_valid_envelopes(messages: DataFrame) -> DataFrame:
    """Apply :func:`parse_envelopes` and keep only messages with a valid envelope."""
    return parse_envelopes(messages).filter(isnull("fault")).drop("fault")


def extract_component(path: Column) -> Column:
    """Return the daemon name (the log file name up to its last hyphen), or null if no hyphen."""
    return _extract_first_group(path, r"(?s)\A(?>.*/)?+(.*)-")


def extract_message_class(message: Column) -> Column:
    """Return the tag from a line's ``[tag]`` prefix, or null if there is no such prefix."""
    return _extract_first_group(message, r"\A\[([^\]\n]*)\]")


def _extract_first_group(text: Column, pattern: str) -> Column:
    """Return the first capture group. Unlike ``regexp_extract``, return null on no match."""
    return get(regexp_extract_all(text, lit(pattern), 1), 0)


def _needs_fallback(flat: Json) -> Column:
    return coalesce(flat.text() == UNKNOWN, ~flat.exists())


def _flat_or_nested(flat: Json, *nested_path: Json) -> Column:
    """Return a string field from either layout, or null if it or a parent has the wrong type."""
    *parents, nested = nested_path
    is_absent = ~nested.exists()
    for parent in parents:
        is_absent &= parent.is_object() | ~parent.exists()
    nested_text = coalesce(nested.text(), when(is_absent, UNKNOWN))
    return when(_needs_fallback(flat), nested_text).otherwise(flat.text())


@cache
def _extract_text_fields() -> dict[str, Column]:
    host, log = ENVELOPE["host"], ENVELOPE["log"]
    return {
        "_message": ENVELOPE["message"].text(),
        "_host": _flat_or_nested(ENVELOPE["hostname"], host, host["name"]),
        "_path": _flat_or_nested(
            ENVELOPE["log_path"], log, log["file"], log["file"]["path"]
        ),
    }


@cache
def _build_envelope() -> Column:
    payload = col("payload")
    flat_host = ENVELOPE["hostname"]
    has_valid_host = (
        when(isnotnull("_host"), True)
        .when(_needs_fallback(flat_host), ENVELOPE["host"]["name"].is_null())
        .otherwise(flat_host.is_null())
    )
    fault = (
        when(isnotnull(ENVELOPE.column), "bad_envelope")
        .when(payload.isNull() | (octet_length(payload) == 0), "empty")
        .when(is_valid_utf8(payload.cast("string")), "invalid_json")
        .otherwise("undecodable")
    )
    fields = {
        "host": col("_host"),
        "component": extract_component(col("_path")),
        "message_class": extract_message_class(col("_message")),
        "message": col("_message"),
    }
    null_string = lit(None).cast("string")
    valid_envelope = struct(
        *(fields[name].alias(name) for name in fields), null_string.alias("fault")
    )
    invalid_envelope = struct(
        *(null_string.alias(name) for name in fields), fault.alias("fault")
    )
    is_valid = isnotnull("_message") & isnotnull("_path") & has_valid_host
    return when(is_valid, valid_envelope).otherwise(invalid_envelope)
