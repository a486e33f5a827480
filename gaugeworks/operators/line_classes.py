"""Status line classes, each defined by a regex and a function mapping its capture groups to gauges.

To add a class, build a :class:`LineClass` and pass ``register(your_class)`` wherever a job takes
``classes``.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    get,
    lit,
    regexp_extract,
    replace,
    split,
    struct,
    when,
)

from gaugeworks.functions.numbers import (
    parse_decimal,
    matched_number,
    parse_signed_integer,
)
from gaugeworks.functions.text import lower_case
from gaugeworks.model import ROLE_READINGS
from gaugeworks.operators import line_formats as formats

Label = Column | str | None


@dataclass(frozen=True)
class LineClass:
    """Parsing rules for lines that start with ``[tag]``.

    Patterns are Java regular expressions, and their capture groups must not contain newlines.

    Attributes:
        tag: The class name. Its lowercase form is the gauge family.
        head: A pattern whose first group is the sample time. Without ``block`` it must match at
            the start of the line and its remaining groups are passed to ``gauges``. With
            ``block`` it may match anywhere.
        gauges: Takes one string column per group and returns an array of :func:`gauge` structs.
            A null reading causes the whole message to be rejected.
        block: A pattern that repeats in the line; each match's groups are passed to ``gauges``.
        skip: The number of leading characters to skip before searching for blocks.
        dead_end: A pattern without capture groups for text to skip where a block fails to match.
    """

    tag: str
    head: str
    gauges: Callable[..., Column]
    block: str | None = None
    skip: int = 0
    dead_end: str | None = None


def gauge(
    reading: Column,
    metric: Label = None,
    interval_label: Label = None,
    info: Label = None,
    port: Label = None,
) -> Column:
    """Build a gauge struct from a reading and its labels, which may be columns or literals."""
    labels = {
        "metric": metric,
        "interval_label": interval_label,
        "info": info,
        "port": port,
    }
    fields = [lit(value).cast("string").alias(name) for name, value in labels.items()]
    return struct(*fields, reading.cast("double").alias("reading"))


def _snake_case(title: Column) -> Column:
    return replace(lower_case(title), lit(" "), lit("_"))


def _parse_coverage(counter: Column, *values: Column) -> Column:
    pairs = zip(formats.COVERAGE_INTERVALS, values, strict=True)
    return array(
        [gauge(matched_number(v), counter, interval_label=name) for name, v in pairs]
    )


def _parse_cluster(title: Column, value: Column) -> Column:
    bounds = split(btrim(value, lit("[]")), ", ")
    log_range_gauges = [
        gauge(parse_decimal(get(bounds, index)), metric)
        for index, metric in enumerate(formats.CLUSTER_LOG_METRICS)
    ]
    scalar_gauge = gauge(parse_decimal(value), _snake_case(title))
    return (
        when(title.isin(*formats.CLUSTER_NUMERIC_TITLES), array(scalar_gauge))
        .when(title == formats.CLUSTER_LOG_TITLE, array(log_range_gauges))
        .otherwise(array())
    )


def _parse_stopwatch(operation: Column, *values: Column) -> Column:
    pairs = zip(formats.STOPWATCH_STATISTICS, values, strict=True)
    return array([gauge(parse_decimal(v), operation, info=name) for name, v in pairs])


def _parse_named_count(name: Column, count: Column) -> Column:
    return array(gauge(matched_number(count), name))


def _parse_role(word: Column) -> Column:
    branches = [when(word == role, reading) for role, reading in ROLE_READINGS.items()]
    return array(gauge(coalesce(*branches, lit(0.0))))


def _parse_engine_node(node: Column, *counts: Column) -> Column:
    pairs = zip(formats.INC_ENGINE_RUN_KINDS, counts, strict=True)
    return array(
        [gauge(matched_number(count), node, info=kind) for kind, count in pairs]
    )


def _parse_flow_cache(enabled: Column, *counts: Column) -> Column:
    readings = [enabled == "true", *map(matched_number, counts)]
    pairs = zip(formats.LFLOW_CACHE_METRICS, readings, strict=True)
    return array([gauge(reading, metric) for metric, reading in pairs])


def _parse_mac_table(title: Column, value: Column) -> Column:
    occupancy_gauges = [
        gauge(
            matched_number(regexp_extract(value, formats.FDB_OCCUPANCY_VALUE, group)),
            metric,
        )
        for group, metric in enumerate(formats.FDB_OCCUPANCY_METRICS, start=1)
    ]
    static_gauge = gauge(parse_signed_integer(value), formats.FDB_STATIC_METRIC)
    event = regexp_extract(title, formats.FDB_EVENT_TITLE, 1)
    event_gauge = gauge(
        when(event != "", parse_signed_integer(value)), _snake_case(event)
    )
    return (
        when(title == formats.FDB_OCCUPANCY_TITLE, array(occupancy_gauges))
        .when(title == formats.FDB_STATIC_TITLE, array(static_gauge))
        .when(title.startswith(formats.FDB_EVENT_PREFIX), array(event_gauge))
        .otherwise(array())
    )


def _parse_port(port: Column, *values: Column) -> Column:
    readings = [
        coalesce(parse_decimal(v), lit(formats.UNKNOWN_PORT_COUNTER)) for v in values
    ]
    pairs = zip(formats.PORT_METRICS, readings, strict=True)
    return array([gauge(reading, metric, port=port) for metric, reading in pairs])


BUILT_IN_CLASSES = (
    LineClass("COVERAGE", formats.COVERAGE, _parse_coverage),
    LineClass("CLUSTER", formats.CLUSTER, _parse_cluster),
    LineClass(
        "STOPWATCH",
        formats.STOPWATCH,
        _parse_stopwatch,
        formats.STOPWATCH_BLOCK,
        formats.STOPWATCH_SKIP,
    ),
    LineClass(
        "MEMORY",
        formats.MEMORY,
        _parse_named_count,
        formats.MEMORY_BLOCK,
        formats.MEMORY_SKIP,
    ),
    LineClass("NORTHD_STATUS", formats.NORTHD_STATUS, _parse_role),
    LineClass(
        "INC_ENGINE",
        formats.INC_ENGINE,
        _parse_engine_node,
        formats.INC_ENGINE_BLOCK,
        dead_end=formats.INC_ENGINE_SKIP_PATTERN,
    ),
    LineClass("LFLOW_CACHE", formats.LFLOW_CACHE, _parse_flow_cache),
    LineClass("DPCTL_CT_STATS", formats.DPCTL_CT_STATS, _parse_named_count),
    LineClass("FDB_STATS", formats.FDB_STATS, _parse_mac_table),
    LineClass("OTHER_COUNT", formats.OTHER_COUNT, _parse_named_count),
    LineClass(
        "OFCTL_DUMP_PORTS",
        formats.OFCTL_DUMP_PORTS,
        _parse_port,
        formats.PORT_BLOCK,
        dead_end=formats.PORT_SKIP_PATTERN,
    ),
)


def register(
    *new_classes: LineClass, classes: Sequence[LineClass] = BUILT_IN_CLASSES
) -> tuple[LineClass, ...]:
    """Return ``classes`` with ``new_classes`` appended, without modifying the input.

    Raises:
        ValueError: If a tag is registered more than once.
    """
    combined = (*classes, *new_classes)
    tags = [line_class.tag for line_class in combined]
    duplicate_tags = sorted({tag for tag in tags if tags.count(tag) > 1})
    if duplicate_tags:
        raise ValueError(f"line classes registered twice: {', '.join(duplicate_tags)}")
    return combined


def get_built_in_class(tag: str) -> LineClass:
    """Return the built-in line class for the given tag."""
    return {line_class.tag: line_class for line_class in BUILT_IN_CLASSES}[tag]
