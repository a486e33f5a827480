"""Encode and decode the JSON gauge records that the converter sends to the exporter::

    {"name": "coverage", "type": "gauge", "time": "2025-03-11 00:55:01",
     "labels": {"host": "h", "component": "c", "farm": "f", "metric": "m", "interval": "total"},
     "values": {"doubleValue": 7.0}}

Legacy publishers send a flat object instead, with ``command`` in place of ``name``.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    get,
    inline,
    left,
    length,
    lit,
    nullif,
    replace,
    struct,
    substr,
    to_json,
    when,
)

from gaugeworks.functions.clock import parse_sample_time
from gaugeworks.functions.json_values import Json
from gaugeworks.functions.text import capture, matched
from gaugeworks.model import LABELS, SERIES, wire_name
from gaugeworks.operators.line_formats import COVERAGE_INTERVALS
from gaugeworks.operators.parsing import with_pushdown_barrier, with_parsed_json

VALID = "valid"
RECORD_TYPE = "gauge"

_RECORD = Json("_document")
_FAMILY_NAME = "[A-Za-z_][A-Za-z0-9_]*"
_MESSAGE_LABELS = LABELS[:3]
_VALUE_LABELS = LABELS[3:]

# Fast path for valid records in the converter's key order with no string escapes. Nearly all
# records qualify, and a single regex parses them several times faster than the JSON parser.
_PLAIN_TEXT = r'(?:"([^"\\\x00-\x1f]++)"|null)'
_PLAIN_LABELS = "".join(
    f'(?:, ?"{wire_name(label)}": ?{_PLAIN_TEXT})?+' for label in LABELS[1:]
)
_PLAIN_RECORD = (
    rf'\{{"name": ?"({_FAMILY_NAME})", ?"type": ?"{RECORD_TYPE}", ?"time": ?{_PLAIN_TEXT}, ?'
    rf'"labels": ?\{{"{LABELS[0]}": ?{_PLAIN_TEXT}{_PLAIN_LABELS}\}}, ?"values": ?\{{'
    r'"doubleValue": ?(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)\}\}\z'
)
_PLAIN_GROUPS = ("family", "sample_time", *LABELS, "reading")


@cache
def record_opening() -> Column:
    """Return the JSON prefix shared by all records from one message.

    Requires ``family``, ``sample_time``, ``host``, ``component`` and ``farm``; nulls are written.
    """
    shared_fields = struct(
        col("family").alias("name"),
        lit(RECORD_TYPE).alias("type"),
        col("sample_time").alias("time"),
        struct(*_MESSAGE_LABELS).alias("labels"),
    )
    shared_json = to_json(shared_fields, {"ignoreNullFields": "false"})
    return left(shared_json, length(shared_json) - len("}}"))


def record_json(prefix: Column | None = None) -> Column:
    """Serialize a row's series, ``sample_time`` and ``reading`` as a JSON record.

    Null labels are omitted, except for those in the prefix.

    Args:
        prefix: :func:`record_opening`, if precomputed before the message was exploded into rows.
    """
    labels = struct(*(col(label).alias(wire_name(label)) for label in _VALUE_LABELS))
    labels_json = substr(to_json(labels, {"ignoreNullFields": "true"}), lit(2))
    separator = when(coalesce(*_VALUE_LABELS).isNotNull(), ",").otherwise("")
    # JSON has no infinity literal, but 1e999 is a valid number that parses back to infinity.
    reading_json = replace(col("reading").cast("string"), lit("Infinity"), lit("1e999"))
    prefix_json = record_opening() if prefix is None else prefix
    values_json = concat(lit(',"values":{"doubleValue":'), reading_json, lit("}}"))
    return concat(prefix_json, separator, labels_json, values_json)


def decode_records(records_df: DataFrame) -> DataFrame:
    """Decode each ``payload``, adding ``status`` and, if valid, series, timestamps and ``reading``.

    ``status`` is ``valid``, ``legacy`` (the old flat schema), ``bad_shape`` (any other object) or
    ``invalid_json`` (anything but exactly one object).
    """
    payload = col("payload")
    groups = col("_groups")
    captured_df = records_df.withColumn(
        "_groups", when(payload.startswith("{"), _capture_plain_groups())
    )
    parsed_df = with_parsed_json(
        captured_df, when(matched(groups), None).otherwise(payload), _RECORD
    )
    record = when(matched(groups), _decode_from_groups()).otherwise(_decode_from_json())
    decoded_df = with_pushdown_barrier(parsed_df, "_record", record).select(
        *records_df.columns, "_record.*"
    )
    return decoded_df.withColumn("event_ts", parse_sample_time(col("sample_time")))


def filter_valid_records(decoded_df: DataFrame) -> DataFrame:
    """Keep the decoded records that are valid gauge updates."""
    return decoded_df.filter(col("status") == VALID)


def upgrade_legacy(records_df: DataFrame) -> DataFrame:
    """Return ``record_id``, series, ``sample_time`` and ``reading`` for each legacy reading.

    A legacy record holds one reading under ``value`` or, if that key is absent, one under the name
    of each interval that it reports.
    """

    def extract_reading(key: str, interval: Column) -> Column:
        return struct(
            interval.alias("interval_label"), _RECORD[key].number().alias("reading")
        )

    readings = when(
        _RECORD["value"].exists(),
        array(extract_reading("value", _RECORD["interval"].text())),
    ).otherwise(
        array([extract_reading(name, lit(name)) for name in COVERAGE_INTERVALS])
    )
    payload = col("payload")
    is_legacy_candidate = payload.contains('"command"') | payload.contains("\\u")
    return (
        with_parsed_json(records_df.filter(is_legacy_candidate), payload, _RECORD)
        .filter(_is_legacy())
        .select(
            "record_id",
            _RECORD["command"].text().alias("family"),
            *(
                _RECORD[label].text().alias(label)
                for label in LABELS
                if label != "interval_label"
            ),
            _RECORD["time"].text().alias("sample_time"),
            inline(readings),
        )
        .dropna(subset=["family", "reading"])
        .select("record_id", *SERIES, "sample_time", "reading")
    )


def _is_legacy() -> Column:
    return _RECORD["command"].exists() & ~_RECORD["name"].exists()


def _build_decoded_struct(status: Column, fields: dict[str, Column]) -> Column:
    names = (*SERIES, "sample_time", "reading")
    return struct(
        status.alias("status"), *(fields.get(n, lit(None)).alias(n) for n in names)
    )


def _capture_plain_groups() -> Column:
    return capture(col("payload"), _PLAIN_RECORD)


@cache
def _decode_from_groups() -> Column:
    fields = {
        name: nullif(get("_groups", index), lit(""))
        for index, name in enumerate(_PLAIN_GROUPS, start=1)
    }
    return _build_decoded_struct(
        lit(VALID), {**fields, "reading": fields["reading"].try_cast("double")}
    )


@cache
def _decode_from_json() -> Column:
    labels = {label: _RECORD["labels"][wire_name(label)] for label in LABELS}
    fields = {
        "family": _RECORD["name"].text(),
        **{label: value.text() for label, value in labels.items()},
        "sample_time": _RECORD["time"].text(),
        "reading": _RECORD["values"]["doubleValue"].number(),
    }
    is_valid = (
        fields["family"].rlike(rf"\A{_FAMILY_NAME}\z")
        & (_RECORD["type"].text() == RECORD_TYPE)
        & fields["reading"].isNotNull()
        & _RECORD["labels"].is_object()
    )
    for value in labels.values():
        is_valid &= value.is_text_or_nothing()
    error_status = when(~_RECORD.is_object(), "invalid_json").when(
        _is_legacy(), "legacy"
    )
    invalid_record = _build_decoded_struct(error_status.otherwise("bad_shape"), {})
    return when(is_valid, _build_decoded_struct(lit(VALID), fields)).otherwise(
        invalid_record
    )
