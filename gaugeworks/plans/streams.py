"""Named queries that run a streaming service over a stored topic and return its final output."""

from dataclasses import replace
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_micros

from gaugeworks.analytics.service_logs import parse_service_logs
from gaugeworks.functions.clock import HOUR, floor_time, from_micros
from gaugeworks.model import SERIES
from gaugeworks.operators.exposition import parse_current_lines
from gaugeworks.operators.gauges import latest_arrival
from gaugeworks.operators.records import decode_records
from gaugeworks.session import checkpoint, work_folder
from gaugeworks.sources import tables
from gaugeworks.streaming import (
    converter,
    exporter,
    record_monitors,
    restarts,
    sample_monitors,
)
from gaugeworks.streaming.dashboards import DashboardFeed
from gaugeworks.streaming.message_log import MessageLog
from gaugeworks.streaming.service import Monitor, StreamSettings

# (start, stop) times of three service runs, in seconds from the start of the topic's last hour.
RESTART_SCHEDULE = ((-HOUR, -60), (0, 30), (90, HOUR))


def publish_records_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the converter and return the published JSON records with their decoded fields."""
    settings = _converter_settings(spark, data_dir)
    converter.start_converter(spark, settings).awaitTermination()
    published = converter.read_published(spark, settings)
    return decode_records(published).select(
        col("payload").alias("record_json"), *SERIES, "sample_time", "reading"
    )


def export_gauges_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the exporter and return the gauges in its final exposition."""
    settings = exporter.ExporterSettings(
        **_build_stream_locations(spark, data_dir, "metric_records")
    )
    exporter.start_exporter(spark, settings).awaitTermination()
    return parse_current_lines(exporter.exposition(spark, settings).read())


def raw_to_exposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the converter and exporter end to end on raw messages and return the exported gauges."""
    converter_settings = _converter_settings(spark, data_dir)
    exporter_settings = exporter.ExporterSettings(
        source=converter_settings.output, **_create_work_folders(spark)
    )
    for stage in exporter.start_converter_and_exporter(
        spark, converter_settings, exporter_settings
    ):
        stage.awaitTermination()
    return parse_current_lines(exporter.exposition(spark, exporter_settings).read())


def restart_consumption_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which of three converter runs around an hour boundary consumes each message, if any."""
    messages = tables.read_table(spark, data_dir, "raw_messages")
    settings = _converter_settings(spark, data_dir)
    runs = _get_restart_windows(messages)
    for started_at, stopped_at in runs:
        restarts.replay_converter_run(spark, settings, started_at, stopped_at)
    consumed = restarts.read_messages_by_run(
        spark, settings, [started_at for started_at, _ in runs]
    )
    return (
        messages.select("message_id")
        .join(consumed, "message_id", "left")
        .fillna({"published": 0})
    )


def restart_exporter_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scrape the shared output path after each of three exporter runs around an hour boundary."""
    settings = exporter.ExporterSettings(
        **_build_stream_locations(spark, data_dir, "metric_records")
    )
    runs = _get_restart_windows(tables.read_table(spark, data_dir, "metric_records"))
    scrapes = []
    for run_number, (started_at, stopped_at) in enumerate(runs, start=1):
        consumed_count = restarts.replay_exporter_run(
            spark, settings, started_at, stopped_at
        )
        window_name = restarts.window_name(started_at, restarts.EXPORTER_WINDOW_FORMAT)
        scrape = parse_current_lines(
            exporter.exposition(spark, settings).read()
        ).select(
            lit(run_number).alias("run_no"),
            lit(window_name).alias("window_name"),
            lit(consumed_count).cast("long").alias("taken"),
            "*",
        )
        scrapes.append(checkpoint(scrape))
    return reduce(DataFrame.union, scrapes)


def log_consumed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the converter at DEBUG level and return its parsed per-message log lines."""
    log_dir = work_folder(spark, "message-log")
    settings = replace(
        _converter_settings(spark, data_dir), message_log=log_dir, log_level="DEBUG"
    )
    converter.start_converter(spark, settings).awaitTermination()
    return parse_service_logs(MessageLog(spark, log_dir).read()).select(
        "topic", "partition_id", "msg_offset", "log_level", "message", "message_count"
    )


def raw_to_dashboard_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw messages on top of the archived history and return the stored counter rates."""
    converter_settings = _converter_settings(spark, data_dir)
    feed = DashboardFeed(
        spark,
        StreamSettings(source=converter_settings.output, **_create_work_folders(spark)),
    )
    for stage in feed.start_with_converter(
        converter_settings, tables.read_history_for_shuffle(spark, data_dir)
    ):
        stage.awaitTermination()
    return feed.read()


def restart_with_new_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the latest rollout, assigning each message's farm by the rules active on arrival."""
    rule_files = tables.farm_rule_files(spark, data_dir)
    last_arrival = latest_arrival(tables.read_table(spark, data_dir, "raw_messages"))
    deployed_files = rule_files.filter(col("deployed_at") <= last_arrival)
    (last_rollout_micros,) = deployed_files.agg(
        unix_micros(F.max("deployed_at"))
    ).first()
    settings = StreamSettings(
        **_build_stream_locations(spark, data_dir, "raw_messages")
    )
    restarts.replay_roll_out(
        rule_files, settings, from_micros(last_rollout_micros or 0)
    )
    return restarts.read_tagged(spark, settings)


def stream_reject_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the converter's messages, records and rejects per minute."""
    return _run_and_read_output(
        record_monitors.RejectRate, spark, data_dir, "raw_messages"
    )


def stream_latest_gauges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest value per series from the gauge change feed."""
    return _run_and_read_output(
        record_monitors.GaugeFeed, spark, data_dir, "metric_records"
    )


def stream_distinct_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate redelivered samples in the record stream."""
    return _run_and_read_output(
        record_monitors.DistinctSamples, spark, data_dir, "metric_records"
    )


def stream_gauge_expiries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an expiry event whenever a gauge receives no update for one minute."""
    return _run_and_read_output(
        record_monitors.GaugeExpiries, spark, data_dir, "metric_records"
    )


def stream_farm_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each farm's event rates over sliding windows, excluding late samples."""
    return _run_and_read_output(
        sample_monitors.FarmWindows, spark, data_dir, "metric_history"
    )


def stream_status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track control daemon role changes, correcting them as late samples arrive."""
    return _run_and_read_output(
        sample_monitors.StatusChanges, spark, data_dir, "metric_history"
    )


def stream_backlog_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for sustained database backlogs, with their firing and resolution times."""
    return _run_and_read_output(
        sample_monitors.BacklogAlerts, spark, data_dir, "metric_history"
    )


def _get_restart_windows(topic: DataFrame) -> list[list[datetime]]:
    (last_hour_micros,) = topic.agg(
        unix_micros(floor_time(F.max("arrived_at"), HOUR))
    ).first()
    hour_start = from_micros(last_hour_micros or 0)
    return [
        [hour_start + timedelta(seconds=seconds) for seconds in run]
        for run in RESTART_SCHEDULE
    ]


def _create_work_folders(spark: SparkSession) -> dict[str, str]:
    work_dir = work_folder(spark, "stream")
    return {"output": f"{work_dir}/output", "checkpoint": f"{work_dir}/checkpoint"}


def _build_stream_locations(
    spark: SparkSession, data_dir: str, table: str
) -> dict[str, str]:
    return {
        "source": tables.get_table_path(data_dir, table),
        **_create_work_folders(spark),
    }


def _converter_settings(
    spark: SparkSession, data_dir: str
) -> converter.ConverterSettings:
    return converter.ConverterSettings(
        **_build_stream_locations(spark, data_dir, "raw_messages"),
        rules=tables.get_table_path(data_dir, "farm_rules"),
        rejects=work_folder(spark, "rejects"),
    )


def _run_and_read_output(
    monitor_cls: type[Monitor], spark: SparkSession, data_dir: str, table: str
) -> DataFrame:
    monitor = monitor_cls(
        spark, StreamSettings(**_build_stream_locations(spark, data_dir, table))
    )
    monitor.start().awaitTermination()
    return monitor.read()
