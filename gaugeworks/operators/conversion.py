"""Convert raw messages into gauge rows, recording a rejection reason for those that yield none.

Conversion is a single pass of built-in expressions with no shuffle, for both batch and streaming.
"""

from collections.abc import Iterable, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    flatten,
    forall,
    get,
    isnotnull,
    lit,
    posexplode,
    posexplode_outer,
    size,
    struct,
    substr,
    substring,
    transform,
    when,
)
from pyspark.sql.types import StructType

from gaugeworks.functions.text import (
    capture,
    capture_all,
    capture_first,
    count_capture_groups,
    matched,
)
from gaugeworks.operators.envelopes import parse_envelopes
from gaugeworks.operators.farms import FarmRules
from gaugeworks.operators.line_classes import BUILT_IN_CLASSES, LineClass
from gaugeworks.operators.parsing import with_pushdown_barrier

OK = "ok"
ERROR_OUTCOMES = ("undecodable", "invalid_json", "bad_envelope", "parse_error")
WARNING_OUTCOMES = ("no_match",)
IGNORED_OUTCOMES = ("empty", "unknown_class", "no_records")

# Maximum characters of a payload or line in the evidence column. Rejects keep the full payload.
PARSE_ERROR_PREVIEW = 200
NO_MATCH_PREVIEW = 100

REJECTS_SCHEMA = (
    "message_id bigint, topic string, partition_id bigint, msg_offset bigint, "
    "arrived_at timestamp, outcome string, message_class string, severity string, "
    "evidence string, payload binary"
)


def convert_messages(
    messages: DataFrame, classes: Sequence[LineClass] = BUILT_IN_CLASSES
) -> DataFrame:
    """Parse raw messages, returning one row per message.

    Adds the envelope's ``host``, ``component``, ``message_class`` and ``message``, and:

    * ``outcome``: ``ok``, an envelope fault, ``unknown_class``, ``no_match`` (the line doesn't
      match its class's pattern), ``parse_error`` (invalid timestamp or number) or ``no_records``.
    * ``family``, ``sample_time`` and ``gauges``, the array of values. These are null unless the
      outcome is ``ok``: a message is never partially converted.
    * ``record_count``: the number of values.
    """
    return _parse_lines(parse_envelopes(messages), tuple(classes))


def extract_gauges(
    messages: DataFrame,
    rules: FarmRules,
    classes: Sequence[LineClass] = BUILT_IN_CLASSES,
) -> DataFrame:
    """Convert messages, tag them with their farms and apply :func:`explode_gauges`."""
    return explode_gauges(rules.tag(convert_messages(messages, classes)))


def extract_class_gauges(
    messages: DataFrame, rules: FarmRules, line_class: LineClass
) -> DataFrame:
    """Run :func:`extract_gauges` for one class, skipping payloads that can't contain its tag."""
    payload_text = col("payload").cast("string")
    may_contain_tag = payload_text.contains(
        f"[{line_class.tag}]"
    ) | payload_text.contains("\\")
    return extract_gauges(messages.filter(may_contain_tag), rules, [line_class])


def explode_gauges(converted: DataFrame, keep_rejected: bool = False) -> DataFrame:
    """Explode converted messages into one row per gauge, with its 1-based position in ``ord``.

    With ``keep_rejected``, a message without gauges produces one row with null gauge columns.
    """
    explode = posexplode_outer if keep_rejected else posexplode
    passthrough_cols = [name for name in converted.columns if name != "gauges"]
    exploded = converted.select(
        *passthrough_cols, explode("gauges").alias("_place", "_gauge")
    )
    return exploded.select(
        *passthrough_cols, (col("_place") + 1).alias("ord"), "_gauge.*"
    )


def with_diagnostics(converted: DataFrame) -> DataFrame:
    """Add ``severity`` and ``evidence``, drop ``message`` and clear ``payload`` on ``ok`` rows."""
    outcome = col("outcome")
    payload_text = col("payload").cast("string")
    severity = when(outcome.isin(*ERROR_OUTCOMES), "ERROR").when(
        outcome.isin(*WARNING_OUTCOMES), "WARNING"
    )
    evidence = (
        when(outcome.isin("invalid_json", "bad_envelope"), payload_text)
        .when(outcome == "parse_error", substring(payload_text, 1, PARSE_ERROR_PREVIEW))
        .when(outcome == "no_match", substring("message", 1, NO_MATCH_PREVIEW))
    )
    payload = when(outcome != OK, col("payload"))
    columns = {"severity": severity, "evidence": evidence, "payload": payload}
    return converted.withColumns(columns).drop("message")


def rejects(diagnostics: DataFrame) -> DataFrame:
    """Return rejected messages with the columns needed to trace and replay them."""
    return diagnostics.filter(col("outcome") != OK).to(
        StructType.fromDDL(REJECTS_SCHEMA)
    )


def restore_raw_messages(rejected: DataFrame) -> DataFrame:
    """Convert the output of :func:`rejects` back into raw messages for reprocessing."""
    return rejected.drop("outcome", "message_class", "severity", "evidence")


def filter_unparsed_lines(converted: DataFrame) -> DataFrame:
    """Return messages with a valid envelope whose line produced no gauges."""
    return converted.filter(isnotnull("message") & (col("outcome") != OK))


def _parse_lines(envelopes: DataFrame, classes: tuple[LineClass, ...]) -> DataFrame:
    head, gauges, line = _build_line_expressions(classes)
    parsed = envelopes.withColumn("_head", head).withColumn("_gauges", gauges)
    passthrough_cols = [name for name in envelopes.columns if name != "fault"]
    return with_pushdown_barrier(parsed, "_line", line).select(
        *passthrough_cols, "_line.*"
    )


@cache
def _build_line_expressions(
    classes: tuple[LineClass, ...],
) -> tuple[Column, Column, Column]:
    """Return the expressions for ``_head``, ``_gauges`` and ``_line``, in dependency order."""
    head, gauges = col("_head"), col("_gauges")
    mismatch_outcome = _dispatch_by_class(
        (c, lit("parse_error" if c.block else "no_match")) for c in classes
    )
    failure_outcome = (
        when(isnotnull("fault"), col("fault"))
        .when(~matched(head), coalesce(mismatch_outcome, lit("unknown_class")))
        .when(size(gauges) == 0, "no_records")
        .otherwise("parse_error")
    )
    result_fields = {
        "family": _dispatch_by_class((c, lit(c.tag.lower())) for c in classes),
        "sample_time": get(head, 1),
        "gauges": gauges,
    }

    def build_line_struct(
        outcome: Column, record_count: Column, values: dict[str, Column]
    ) -> Column:
        fields = [values.get(name, lit(None)).alias(name) for name in result_fields]
        return struct(
            outcome.alias("outcome"), *fields, record_count.alias("record_count")
        )

    is_ok = (size(gauges) > 0) & forall(gauges["reading"], isnotnull)
    return (
        _dispatch_by_class((c, _match_head(c)) for c in classes),
        when(matched(head), _dispatch_by_class((c, _parse_gauges(c)) for c in classes)),
        when(is_ok, build_line_struct(lit(OK), size(gauges), result_fields)).otherwise(
            build_line_struct(failure_outcome, lit(0), {})
        ),
    )


def _dispatch_by_class(branches: Iterable[tuple[LineClass, Column]]) -> Column:
    """Branch on ``message_class``, so a line is matched only against its own class's patterns."""
    tag = col("message_class")
    return coalesce(
        *(when(tag == line_class.tag, value) for line_class, value in branches)
    )


def _match_head(line_class: LineClass) -> Column:
    capture_fn = capture_first if line_class.block else capture
    return capture_fn(col("message"), line_class.head)


@cache
def _parse_gauges(line_class: LineClass) -> Column:
    def build_gauges(groups: Column, first_group: int, pattern: str) -> Column:
        group_indices = range(first_group, count_capture_groups(pattern) + 1)
        return line_class.gauges(*(get(groups, index) for index in group_indices))

    if line_class.block is None:
        return build_gauges(col("_head"), 2, line_class.head)
    body = substr("message", lit(line_class.skip + 1))
    blocks = capture_all(body, line_class.block, line_class.dead_end)
    return flatten(
        transform(blocks, lambda groups: build_gauges(groups, 1, line_class.block))
    )
