"""Reports on where and why the converter drops messages."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    inline,
    isnotnull,
    lit,
    map_entries,
    regexp_replace,
    struct,
    substring,
    transform,
    when,
)

from gaugeworks.functions.json_values import Json, get_json_type
from gaugeworks.operators.conversion import filter_unparsed_lines
from gaugeworks.operators.envelopes import ENVELOPE, with_payload_json
from gaugeworks.operators.farms import FarmRules

LINE_PREFIX_LENGTH = 100

# Nested objects whose keys are profiled in addition to the envelope's top-level keys.
PROFILED_OBJECTS = ("host", "log", "log.file")


def count_conversion_outcomes(converted: DataFrame, rules: FarmRules) -> DataFrame:
    """Count messages, records and hosts per farm, message class and outcome.

    Messages with an invalid envelope have a null farm, and unknown classes are grouped under a null
    class. ``share`` is the outcome's fraction of all messages for that farm and class.
    """
    counts = (
        rules.tag(converted)
        .groupBy(
            when(isnotnull("message"), col("farm")).alias("farm"),
            when(col("outcome") != "unknown_class", col("message_class")).alias(
                "message_class"
            ),
            "outcome",
        )
        .agg(
            count("*").alias("messages"),
            F.sum("record_count").alias("records"),
            count_distinct("host").alias("hosts"),
        )
    )
    total_messages = F.sum("messages").over(Window.partitionBy("farm", "message_class"))
    return counts.withColumn("share", col("messages") / total_messages)


def unparsed_line_shapes(converted: DataFrame) -> DataFrame:
    """Group lines that produced no records by outcome and prefix, with numbers masked as ``#``."""
    masked_message = regexp_replace(
        regexp_replace("message", "[0-9]+", "#"), r"[ \t\r\n]+", " "
    )
    return (
        filter_unparsed_lines(converted)
        .groupBy(
            "outcome", substring(masked_message, 1, LINE_PREFIX_LENGTH).alias("shape")
        )
        .agg(
            count("*").alias("messages"),
            count_distinct("host").alias("hosts"),
            F.min("message_id").alias("example_message_id"),
        )
    )


def profile_envelope_keys(messages: DataFrame) -> DataFrame:
    """Return the message count and first and last arrival per key path and JSON type."""
    nested_keys = [_keys(ENVELOPE[path], f"{path}.") for path in PROFILED_OBJECTS]
    # A top-level "host.name" key has the same path as the nested one; count the message only once.
    keys = array_distinct(concat(_keys(ENVELOPE, ""), *nested_keys))
    return (
        with_payload_json(messages)
        .select("arrived_at", inline(keys))
        .groupBy("key_path", "json_type")
        .agg(
            count("*").alias("messages"),
            F.min("arrived_at").alias("first_arrival"),
            F.max("arrived_at").alias("last_arrival"),
        )
    )


def _keys(value: Json, prefix: str) -> Column:
    def describe_entry(entry: Column) -> Column:
        path = concat(lit(prefix), entry["key"])
        return struct(
            path.alias("key_path"), get_json_type(entry["value"]).alias("json_type")
        )

    return coalesce(transform(map_entries(value.members()), describe_entry), array())
