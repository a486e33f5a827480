"""The exporter service: reads JSON records and writes exposition text for the live gauges.

Each micro-batch is merged into a gauge state table. The service's clock is the maximum arrival time
seen so far. It is monotonic, so expired gauges can be evicted permanently, and the final output
doesn't depend on batch size or read order.
"""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnotnull,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from gaugeworks.logs import log_event
from gaugeworks.model import GAUGE_TTL_SECONDS, SERIES, SERIES_SCHEMA
from gaugeworks.operators.exposition import format_current_lines, open_exposition
from gaugeworks.operators.gauges import has_expired
from gaugeworks.operators.records import VALID, decode_records, filter_valid_records
from gaugeworks.session import cached
from gaugeworks.sources import tables, topics
from gaugeworks.sources.outputs import TextDocument, VersionedTable
from gaugeworks.streaming.converter import ConverterSettings, start_converter_before
from gaugeworks.streaming.service import StreamSettings, start_foreach_batch

_LOG = logging.getLogger(__name__)

# Only the converter's output directories have ``ord``; it is null for other topics.
_POSITION_SCHEMA = "record_id bigint, ord int, arrived_at timestamp"
_RECORDS_SCHEMA = f"{_POSITION_SCHEMA}, payload string"
_STATE_SCHEMA = f"{SERIES_SCHEMA}, {_POSITION_SCHEMA}, reading double"


@dataclass(frozen=True, kw_only=True)
class ExporterSettings(StreamSettings):
    """Settings for the exporter.

    Attributes:
        lifetime_seconds: The gauge TTL: how long a gauge is exposed after its last update.
        wall_clock: Also advance the clock with processing time, so gauges expire when input stops.
        state: The gauge state table's directory. Defaults to ``gauges`` in the output directory.
    """

    lifetime_seconds: int = GAUGE_TTL_SECONDS
    wall_clock: bool = False
    state: str | None = None


def open_gauge_state(spark: SparkSession, settings: ExporterSettings) -> VersionedTable:
    """Open the exporter's state table of live gauges."""
    return VersionedTable(
        spark, settings.state or f"{settings.output}/gauges", _STATE_SCHEMA
    )


def exposition(spark: SparkSession, settings: ExporterSettings) -> TextDocument:
    """Open the current exposition document, at ``exposition`` in the output directory."""
    return open_exposition(spark, settings.output)


def start_exporter(
    spark: SparkSession,
    settings: ExporterSettings,
    since: datetime | None = None,
    until: datetime | None = None,
    ticks: DataFrame | None = None,
) -> StreamingQuery:
    """Start the exporter's streaming query.

    Args:
        spark: The session to run in.
        settings: The exporter settings, including its source and output.
        since: Inclusive lower bound on record arrival time.
        until: Exclusive upper bound on record arrival time.
        ticks: An extra stream whose ``arrived_at`` advances the clock without updating a gauge.
    """
    state = open_gauge_state(spark, settings)
    document = exposition(spark, settings)

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        latest_arrival = unix_micros(F.max("arrived_at"))
        latest, count = batch_df.agg(latest_arrival, F.count("record_id")).first()
        if latest is None:
            return
        notes = state.version.notes
        clock = max(latest, notes.get("clock", latest))
        is_replay = notes.get("batch") == batch_id
        now = timestamp_micros(lit(clock))
        is_live = ~has_expired("arrived_at", now, settings.lifetime_seconds)
        is_tick_only = (
            settings.wall_clock and not count and not is_replay and document.exists()
        )
        if is_tick_only and state.read().filter(~is_live).isEmpty():
            return
        total_records = notes.get("taken", 0) + (0 if is_replay else count)
        state_df = state.read().filter(is_live)
        decoded_df = decode_records(tables.repartition_small_input(batch_df)).select(
            "status", *state_df.columns
        )
        # Cache only unexpired or invalid records; the rest of a backlog isn't needed.
        with cached(
            decoded_df.filter(is_live | (col("status") != VALID))
        ) as filtered_df:
            _log_invalid_records(filtered_df, batch_id)
            last_update = F.max(
                struct("arrived_at", "record_id", "ord", "reading")
            ).alias("last")
            updates_df = (
                filter_valid_records(filtered_df).drop("status").unionByName(state_df)
            )
            gauges_df = (
                updates_df.groupBy(*SERIES).agg(last_update).select(*SERIES, "last.*")
            )
            state.replace(gauges_df, clock=clock, batch=batch_id, taken=total_records)
        document.replace(format_current_lines(state.read()))

    stream = settings.open_source(spark, _RECORDS_SCHEMA, since, until)
    if settings.wall_clock:
        rate_stream = spark.readStream.format("rate").load(numPartitions=1)
        stream = _with_ticks(
            stream, rate_stream.withColumnRenamed("timestamp", "arrived_at")
        )
    if ticks is not None:
        stream = _with_ticks(stream, ticks)
    return start_foreach_batch(stream, process_batch, settings)


def start_converter_and_exporter(
    spark: SparkSession, converter: ConverterSettings, exporter: ExporterSettings
) -> list[StreamingQuery]:
    """Start the converter and an exporter that reads its output; each tracks its own offsets.

    Unless the exporter uses the wall clock, rejected messages also advance its clock.
    """
    converter_query = start_converter_before(spark, converter, exporter)
    rejected_df = None
    if not exporter.wall_clock:
        rejected_df = topics.read_stream(
            spark, converter.rejects, "arrived_at timestamp"
        )
    return [converter_query, start_exporter(spark, exporter, ticks=rejected_df)]


def _with_ticks(records_df: DataFrame, ticks: DataFrame) -> DataFrame:
    return records_df.unionByName(ticks.select("arrived_at"), allowMissingColumns=True)


def _log_invalid_records(decoded_df: DataFrame, batch_id: str) -> None:
    """Log one warning per invalid record status. Ticks have no record ID and are excluded."""
    invalid_df = decoded_df.filter((col("status") != VALID) & isnotnull("record_id"))
    status_counts_df = invalid_df.groupBy("status").agg(
        F.count("*"), F.min("record_id")
    )
    for status, record_count, first_id in status_counts_df.collect():
        context = {
            "error": status,
            "message_count": record_count,
            "first_record_id": first_id,
        }
        log_event(_LOG, logging.WARNING, "records invalid", batch=batch_id, **context)
