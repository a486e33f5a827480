"""Shared streaming service utilities: settings, micro-batch handling and graceful shutdown."""

import logging
import signal
import threading
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from gaugeworks.logs import log_event
from gaugeworks.session import (
    read_with_small_partitions,
    clone_session,
    apply_workload_defaults,
)
from gaugeworks.sources.tables import repartition_small_input
from gaugeworks.sources.topics import read_stream, get_max_topic_bytes

_LOG = logging.getLogger(__name__)
_POLL_SECONDS = 0.2


@dataclass(frozen=True, kw_only=True)
class StreamSettings:
    """Source, output and checkpoint settings for a streaming service.

    Attributes:
        source: The input topic: ``kafka://brokers/name``, or a Parquet file or directory.
        output: The output directory, or a topic for the converter.
        checkpoint: The directory that stores the read position. Reuse it to resume a run.
        trigger_seconds: The trigger interval. None processes all available input and stops.
        batch_size: The maximum number of files or Kafka messages per micro-batch. Never affects results.
        kafka_options: Options for Spark's Kafka connector, such as ``kafka.security.protocol``.
    """

    source: str
    output: str
    checkpoint: str
    trigger_seconds: float | None = None
    batch_size: int | None = None
    kafka_options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def open_source(
        self,
        spark: SparkSession,
        schema: str,
        since: datetime | None = None,
        until: datetime | None = None,
    ) -> DataFrame:
        """Open the input topic as a stream, optionally bounded by arrival time."""
        return read_stream(
            spark,
            self.source,
            schema,
            self.batch_size,
            since,
            until,
            self.kafka_options,
        )

    def open_in_small_tasks(
        self,
        spark: SparkSession,
        schema: str,
        since: datetime | None = None,
        until: datetime | None = None,
    ) -> DataFrame:
        """Open the input topic with small partitions, for services that hold each task's parsed rows in memory."""
        apply_workload_defaults(spark)
        return read_with_small_partitions(
            spark, lambda session: self.open_source(session, schema, since, until)
        )


class Monitor(ABC):
    """A streaming job that keeps an output table up to date."""

    def __init__(self, spark: SparkSession, settings: StreamSettings):
        self._spark = spark
        self._settings = settings

    @abstractmethod
    def start(self) -> StreamingQuery:
        """Start reading the source, or resume where the last run stopped."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the current output."""

    def _source(self, schema: str) -> DataFrame:
        return self._settings.open_source(self._spark, schema)

    def _stateful_source(self, schema: str, state_conf: dict[str, str]) -> DataFrame:
        """Open the source in a cloned session, for a job that parses before its stateful operator."""
        source_df = self._settings.open_source(
            clone_session(self._spark, state_conf), schema
        )
        return repartition_small_input(
            source_df, get_max_topic_bytes(self._spark, self._settings.source)
        )


def start_foreach_batch(
    stream_df: DataFrame,
    batch_handler: Callable[[DataFrame, str], None],
    settings: StreamSettings,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a ``foreachBatch`` query that passes each micro-batch and its name to ``batch_handler``.

    Batch names are stable across retries and unique across all streams, so a handler can use them
    to make its writes idempotent.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        batch_handler(batch_df, f"{query_id}-{batch_id:010d}")

    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    if settings.trigger_seconds is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{settings.trigger_seconds} seconds")
    return writer.start(checkpointLocation=settings.checkpoint)


def serve(start_queries: Callable[[], Sequence[StreamingQuery]]) -> None:
    """Run queries until they all finish, one fails, or SIGINT or SIGTERM requests a shutdown."""
    stop_requested = threading.Event()

    def request_stop(signum: int, _frame: object) -> None:
        signal_name = signal.Signals(signum).name
        log_event(
            _LOG,
            logging.INFO,
            "stop requested",
            signal=signal_name,
            signal_number=signum,
        )
        stop_requested.set()

    log_event(_LOG, logging.INFO, "service starting")
    previous_handlers = {
        sig: signal.signal(sig, request_stop) for sig in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        queries = start_queries()
        while any(q.isActive for q in queries) and not any(
            q.exception() for q in queries
        ):
            if stop_requested.wait(_POLL_SECONDS):
                break
        for query in queries:
            stop_after_batch(query)
        for query in queries:
            query.awaitTermination()
    finally:
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)
    log_event(_LOG, logging.INFO, "service stopped")


def stop_after_batch(query: StreamingQuery) -> None:
    """Wait for the in-flight micro-batch to complete, then stop the query."""

    def get_progress_timestamp() -> str | None:
        progress = query.lastProgress
        return None if progress is None else progress.timestamp

    initial_timestamp = get_progress_timestamp()
    while (
        query.isActive
        and query.status["isTriggerActive"]
        and get_progress_timestamp() == initial_timestamp
    ):
        query.awaitTermination(_POLL_SECONDS)
    query.stop()
