"""Service restart handling: hourly consumption windows, outage recovery and rule file rollouts."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, concat_ws, count, get, lit
from pyspark.sql.streaming import StreamingQuery

from gaugeworks.functions.clock import from_micros, to_micros
from gaugeworks.logs import log_event
from gaugeworks.operators.envelopes import parse_valid_envelopes
from gaugeworks.operators.farms import DeployedRules
from gaugeworks.sources import tables
from gaugeworks.sources.files import HadoopFileSystem
from gaugeworks.sources.outputs import BatchFolder
from gaugeworks.sources.rule_files import read_deployments
from gaugeworks.streaming.converter import (
    ConverterSettings,
    read_published,
    read_rejected,
    start_converter,
)
from gaugeworks.streaming.exporter import (
    ExporterSettings,
    exposition,
    open_gauge_state,
    start_exporter,
)
from gaugeworks.streaming.service import StreamSettings, start_foreach_batch

_LOG = logging.getLogger(__name__)

WINDOW_NAME_FORMAT = "%d%m%Y-%H"
EXPORTER_WINDOW_FORMAT = "%Y%m%d%H"
TAGGED_SCHEMA = "message_id bigint, host string, file_id bigint, farm string"


class ReadPosition:
    """A consumer's position in a topic: a starting arrival time and its Spark checkpoint.

    Stopping a run leaves the time unchanged, and the next run resumes from the checkpoint.
    A bounded run that consumes everything up to its end time advances the position to that time.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self._folder = base_dir
        self._files = HadoopFileSystem(spark, base_dir)

    @property
    def time(self) -> datetime | None:
        """The arrival time before which nothing remains to be consumed, or None if never set."""
        dir_names = [
            name for name in self._files.names(self._folder) if name.startswith("from_")
        ]
        return max(
            (from_micros(int(name.removeprefix("from_"))) for name in dir_names),
            default=None,
        )

    @property
    def checkpoint(self) -> str:
        """The checkpoint directory for reading from :attr:`time` onward."""
        return (
            f"{self._folder}/beginning" if self.time is None else self._leg(self.time)
        )

    def move_to(self, time: datetime) -> None:
        """Advance the position; an earlier time leaves it unchanged."""
        self._files.make_folder(self._leg(time))

    def run_until(
        self, end_time: datetime, start_query: Callable[[], StreamingQuery]
    ) -> None:
        """Run a bounded query and advance to ``end_time``, unless a previous attempt already did."""
        if self.time is None or self.time < end_time:
            start_query().awaitTermination()
            self.move_to(end_time)

    def _leg(self, start_time: datetime) -> str:
        return f"{self._folder}/from_{to_micros(start_time)}"


def window_name(started_at: datetime, name_format: str = WINDOW_NAME_FORMAT) -> str:
    """Return the name of a run's consumption window: the UTC date and hour of its start."""
    return started_at.astimezone(timezone.utc).strftime(name_format)


def run_name(started_at: datetime) -> str:
    """Return the identifier that a run tags its output with."""
    return started_at.astimezone(timezone.utc).isoformat()


def start_converter_in_window(
    spark: SparkSession,
    settings: ConverterSettings,
    started_at: datetime,
    until: datetime | None = None,
) -> StreamingQuery:
    """Start the converter from the read position of its hourly consumption window.

    The first run in an hour starts at the latest message, because fresh gauges matter more than a
    stale backlog. Later runs in that hour resume where the previous run stopped.
    """
    position = _open_window_position(spark, settings, started_at)
    if position.time is None:
        position.move_to(started_at)
    window_settings = replace(settings, checkpoint=position.checkpoint)
    return start_converter(
        spark, window_settings, position.time, until, run_name(started_at)
    )


def replay_converter_run(
    spark: SparkSession,
    settings: ConverterSettings,
    started_at: datetime,
    stopped_at: datetime,
) -> None:
    """Replay a recorded topic as if the converter had run from ``started_at`` to ``stopped_at``."""
    replay_settings = replace(settings, trigger_seconds=None)
    position = _open_window_position(spark, settings, started_at)
    position.run_until(
        stopped_at,
        lambda: start_converter_in_window(
            spark, replay_settings, started_at, stopped_at
        ),
    )


def read_messages_by_run(
    spark: SparkSession, settings: ConverterSettings, start_times: Sequence[datetime]
) -> DataFrame:
    """Read the converter run that consumed each message and the message's ``published`` record count.

    ``run_no`` is the run's 1-based index in ``start_times``.
    """
    records_df = read_published(spark, settings).withColumnRenamed(
        "record_id", "message_id"
    )
    rejected_df = read_rejected(spark, settings).select("message_id", "run")
    run_no = array_position(lit(list(map(run_name, start_times))), col("run")).cast(
        "int"
    )
    window_name_col = get(lit(list(map(window_name, start_times))), run_no - 1)
    return (
        records_df.unionByName(rejected_df, allowMissingColumns=True)
        .groupBy(
            "message_id", run_no.alias("run_no"), window_name_col.alias("window_name")
        )
        .agg(count("ord").cast("int").alias("published"))
    )


def start_exporter_in_window(
    spark: SparkSession,
    settings: ExporterSettings,
    started_at: datetime,
    until: datetime | None = None,
) -> StreamingQuery:
    """Start the exporter from the read position and gauge state of its hourly consumption window.

    The first run in an hour starts at the latest record with an empty exposition. All windows
    write the exposition to the same path.
    """
    position, window_settings = _open_exporter_window(spark, settings, started_at)
    if position.time is None:
        exposition(spark, settings).replace(
            spark.range(0).select(lit("").alias("value"))
        )
        position.move_to(started_at)
    resume_settings = replace(window_settings, checkpoint=position.checkpoint)
    return start_exporter(spark, resume_settings, position.time, until)


def replay_exporter_run(
    spark: SparkSession,
    settings: ExporterSettings,
    started_at: datetime,
    stopped_at: datetime,
) -> int:
    """Run the exporter over a time range of a recorded topic and return the number of records consumed."""
    replay_settings = replace(settings, trigger_seconds=None, wall_clock=False)
    position, window_settings = _open_exporter_window(spark, settings, started_at)
    consumed_before = open_gauge_state(spark, window_settings).version.notes.get(
        "taken", 0
    )
    position.run_until(
        stopped_at,
        lambda: start_exporter_in_window(
            spark, replay_settings, started_at, stopped_at
        ),
    )
    return (
        open_gauge_state(spark, window_settings).version.notes.get("taken", 0)
        - consumed_before
    )


def convert_until(
    spark: SparkSession,
    settings: ConverterSettings,
    stopped_at: datetime,
    output: BatchFolder | None = None,
) -> None:
    """Convert a recorded topic up to ``stopped_at`` and advance the read position to that time."""
    position = ReadPosition(spark, settings.checkpoint)
    replay_settings = replace(
        settings, trigger_seconds=None, checkpoint=position.checkpoint
    )
    position.run_until(
        stopped_at,
        lambda: start_converter(
            spark, replay_settings, position.time, stopped_at, output=output
        ),
    )


def start_after_outage(
    spark: SparkSession,
    settings: ConverterSettings,
    deletions_df: DataFrame,
    restarted_at: datetime,
) -> StreamingQuery:
    """Resume after :func:`convert_until`, even if retention has deleted unread messages.

    A partition that has lost an unread message is logged and reset to its latest position, since
    fresh gauges matter more than an incomplete backlog. Other partitions resume normally.

    Args:
        spark: The Spark session.
        settings: The converter's source, output and checkpoint settings.
        deletions_df: One row per ``topic`` and ``partition_id`` with deleted messages, where
            ``deleted_through`` is the arrival time of the last deleted message.
        restarted_at: The time of the restart.
    """
    position = ReadPosition(spark, settings.checkpoint)
    if position.time is not None:
        deletions_df = deletions_df.filter(col("deleted_through") >= position.time)
    topic_partition = concat_ws("/", "topic", "partition_id")
    truncated_partitions = deletions_df.select(
        "topic", "partition_id", topic_partition
    ).collect()
    for topic, partition, _ in truncated_partitions:
        log_event(
            _LOG, logging.WARNING, "position lost", topic=topic, partition=partition
        )
    should_skip = topic_partition.isin([row[-1] for row in truncated_partitions]) & (
        col("arrived_at") < restarted_at
    )
    resume_settings = replace(settings, checkpoint=position.checkpoint)
    return start_converter(spark, resume_settings, position.time, skip=should_skip)


def start_tagging(
    rule_files_df: DataFrame, settings: StreamSettings, until: datetime | None = None
) -> StreamingQuery:
    """Start tagging messages with their farms, using the rule files deployed so far.

    To roll out a new file, add it to ``rule_files_df`` and restart. Each message uses the rules in
    effect at its arrival time, so a backlog from the previous run isn't tagged with newer rules.
    """
    spark = rule_files_df.sparkSession
    rules = DeployedRules(read_deployments(rule_files_df))
    output = BatchFolder(spark, settings.output)
    position = ReadPosition(spark, settings.checkpoint)

    def tag_batch(messages_df: DataFrame, batch_name: str) -> None:
        tagged_df = rules.tag(
            parse_valid_envelopes(tables.repartition_small_input(messages_df))
        )
        output.add(
            tagged_df.select("message_id", "host", "file_id", "farm"), batch_name
        )

    stream_df = settings.open_source(
        spark, tables.RAW_MESSAGES_SCHEMA, position.time, until
    )
    return start_foreach_batch(
        stream_df, tag_batch, replace(settings, checkpoint=position.checkpoint)
    )


def replay_roll_out(
    rule_files_df: DataFrame, settings: StreamSettings, restart_at: datetime
) -> None:
    """Tag a recorded topic in two runs: up to a restart with the files deployed before it, then with all files."""
    replay_settings = replace(settings, trigger_seconds=None)
    pre_restart_files_df = rule_files_df.filter(col("deployed_at") < restart_at)
    position = ReadPosition(rule_files_df.sparkSession, settings.checkpoint)
    position.run_until(
        restart_at,
        lambda: start_tagging(pre_restart_files_df, replay_settings, restart_at),
    )
    start_tagging(rule_files_df, replay_settings).awaitTermination()


def read_tagged(spark: SparkSession, settings: StreamSettings) -> DataFrame:
    """Read the output of :func:`start_tagging`."""
    return BatchFolder(spark, settings.output).read(TAGGED_SCHEMA)


def _open_window_position(
    spark: SparkSession, settings: StreamSettings, started_at: datetime
) -> ReadPosition:
    return ReadPosition(spark, f"{settings.checkpoint}/{window_name(started_at)}")


def _open_exporter_window(
    spark: SparkSession, settings: ExporterSettings, started_at: datetime
) -> tuple[ReadPosition, ExporterSettings]:
    window_dir = (
        f"{settings.checkpoint}/{window_name(started_at, EXPORTER_WINDOW_FORMAT)}"
    )
    return ReadPosition(spark, window_dir), replace(
        settings, state=f"{window_dir}/gauges"
    )
