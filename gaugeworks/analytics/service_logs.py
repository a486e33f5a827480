"""Reports built from the converter's service logs, which are its only source of monitoring data.

The input may contain duplicate lines. Reports parse before deduplicating, so only the required
columns are shuffled rather than the raw log text.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    expr,
    isnotnull,
    isnull,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from gaugeworks.functions.clock import HOUR, MINUTE, floor_time, parse_log_time
from gaugeworks.functions.json_values import Json
from gaugeworks.functions.numbers import sum_where
from gaugeworks.operators.ordered import with_preceding_aggregates, with_previous
from gaugeworks.operators.parsing import with_pushdown_barrier, with_parsed_json
from gaugeworks.session import checkpoint

_LOG_ORDER = ("logged_at", "line_id")
_LINE_JSON = Json("_document")


def parse_service_logs(logs: DataFrame) -> DataFrame:
    """Parse and deduplicate log lines. The parsed fields are null when ``readable`` is false."""
    return _parse_log_lines(logs).distinct()


def service_error_rates(logs: DataFrame) -> DataFrame:
    """Return throughput, warnings and errors per instance and hour."""
    counts = (
        _get_readable_lines(logs)
        .select("instance_name", *_LOG_ORDER, "log_level", "message", "message_count")
        .distinct()
        .groupBy("instance_name", floor_time("logged_at", HOUR).alias("hour_start"))
        .agg(
            count_if(_message_equals("message taken")).alias("taken"),
            sum_where(_message_equals("records sent"), "message_count").alias(
                "records_sent"
            ),
            sum_where(_message_equals("records dropped"), "message_count").alias(
                "records_dropped"
            ),
            count_if(col("log_level") == "WARNING").alias("warnings"),
            count_if(col("log_level").isin("ERROR", "CRITICAL")).alias("errors"),
        )
    )
    return counts.withColumn("error_rate", try_divide("errors", "taken"))


def sessionize_service_runs(logs: DataFrame) -> DataFrame:
    """Return each run of each instance, from one ``service starting`` line up to the next.

    A crash leaves no stop line, so a run without one has ``crashed`` if another follows it and is
    still ``running`` otherwise.
    """
    lines = _get_readable_lines(logs).select(
        "instance_name", *_LOG_ORDER, "message", "consumer_group"
    )
    start_flag = _message_equals("service starting").cast("long")
    sessionized_lines = with_preceding_aggregates(
        checkpoint(lines.distinct()),
        ["instance_name"],
        _LOG_ORDER,
        floor_time("logged_at", MINUTE),
        earlier_starts=(F.sum, start_flag),
    ).withColumn("run_no", (zeroifnull("earlier_starts") + start_flag).cast("int"))
    consumer_group_entry = when(
        isnotnull("consumer_group"), struct(*_LOG_ORDER, "consumer_group")
    )
    runs = checkpoint(
        sessionized_lines.filter(col("run_no") > 0)
        .groupBy("instance_name", "run_no")
        .agg(
            F.min("logged_at").alias("started_at"),
            F.max("logged_at").alias("last_line_at"),
            F.min(consumer_group_entry)["consumer_group"].alias("consumer_group"),
            count_if(_message_equals("message taken")).alias("taken"),
            bool_or(_message_equals("rule file missing")).alias("without_rules"),
            bool_or(_message_equals("service stopped")).alias("stopped"),
        )
    )
    next_runs = runs.select(
        "instance_name",
        (col("run_no") - 1).alias("run_no"),
        col("started_at").alias("next_started_at"),
    )
    run_status = when(col("stopped"), "clean").when(
        isnull("next_started_at"), "running"
    )
    return runs.join(next_runs, ["instance_name", "run_no"], "left").select(
        *runs.drop("stopped").columns,
        run_status.otherwise("crashed").alias("ending"),
        "next_started_at",
    )


def find_consumer_offset_gaps(logs: DataFrame) -> DataFrame:
    """Find forward (``skipped``) and backward (``reread``) jumps in each partition's offsets."""
    partition_keys = ["topic", "partition_id"]
    consumed_offsets = (
        _get_readable_lines(logs)
        .filter(_message_equals("message taken"))
        .select("instance_name", *_LOG_ORDER, *partition_keys, "msg_offset")
        .dropna(subset=[*partition_keys, "msg_offset"])
        .distinct()
    )
    time_bucket = floor_time("logged_at", MINUTE)
    offset_pairs = with_previous(
        consumed_offsets, partition_keys, _LOG_ORDER, time_bucket, ["msg_offset"]
    )
    offset_gap = (
        col("msg_offset").cast("decimal(20, 0)") - col("previous_msg_offset") - 1
    )
    return offset_pairs.filter(offset_gap != 0).select(
        "line_id",
        "instance_name",
        *partition_keys,
        "logged_at",
        col("previous_msg_offset").alias("previous_offset"),
        "msg_offset",
        when(offset_gap > 0, "skipped").otherwise("reread").alias("kind"),
        F.abs(offset_gap).try_cast("long").alias("messages"),
    )


def _message_equals(message: str) -> Column:
    return col("message") == message


def _get_readable_lines(logs: DataFrame) -> DataFrame:
    return _parse_log_lines(logs).filter("readable")


def _parse_log_lines(logs: DataFrame) -> DataFrame:
    required_cols, line_struct = _build_line_expressions()
    parsed_logs = with_parsed_json(logs, col("log_line"), _LINE_JSON).withColumns(
        required_cols
    )
    return with_pushdown_barrier(parsed_logs, "_line", line_struct).select(
        "line_id", "instance_name", "_line.*"
    )


@cache
def _build_line_expressions() -> tuple[dict[str, Column], Column]:
    """Return the columns required for a line to be readable, and a struct of all parsed fields."""
    required_cols = {
        "logged_at": parse_log_time(_LINE_JSON["timestamp"].text()),
        "log_level": _LINE_JSON["level"].text(),
        "component": _LINE_JSON["component"].text(),
        "message": _LINE_JSON["message"].text(),
    }
    context = _LINE_JSON["context"]
    fields = {
        **{name: col(name) for name in required_cols},
        "topic": context["topic"].text(),
        "consumer_group": context["consumer_group"].text(),
        "error_text": context["error"].text(),
        "partition_id": context["partition"].integer(),
        "msg_offset": context["offset"].integer(),
        "message_count": context["message_count"].integer(),
    }
    is_readable = expr(" AND ".join(f"{name} IS NOT NULL" for name in required_cols))
    output_cols = [
        when(is_readable, value).alias(name) for name, value in fields.items()
    ]
    return required_cols, struct(is_readable.alias("readable"), *output_cols)
