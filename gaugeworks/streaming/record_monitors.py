"""Streaming monitors on the raw and record topics: reject rates, gauge changes, expiry and deduplication."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnull,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from gaugeworks.functions.clock import DAY, MINUTE, floor_time, shift_time
from gaugeworks.model import GAUGE_TTL_SECONDS, SERIES, SERIES_SCHEMA
from gaugeworks.operators import conversion
from gaugeworks.operators.gauges import has_expired, last_arrived
from gaugeworks.operators.records import decode_records, filter_valid_records
from gaugeworks.session import cached
from gaugeworks.sources import tables
from gaugeworks.sources.outputs import BatchFolder, VersionedTable
from gaugeworks.sources.partitions import (
    TimePartitionedTable,
    get_arrival_day_bounds,
    series_bucket,
    time_partition,
)
from gaugeworks.streaming.service import Monitor, StreamSettings, start_foreach_batch

_PARTITION_SECONDS = 10 * MINUTE
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class RejectRate(Monitor):
    """Counts messages, records and rejects per minute of arrival time.

    There is no watermark, so late messages are never dropped. The state is one row per minute.
    """

    SCHEMA = (
        "minute_start timestamp, messages bigint, records bigint, failed bigint, ignored bigint, "
        "failure_rate double"
    )

    def __init__(self, spark: SparkSession, settings: StreamSettings):
        super().__init__(spark, settings)
        day_partition = time_partition("minute_start", DAY)
        self._minutes = VersionedTable(
            spark, settings.output, self.SCHEMA, day_partition
        )

    def start(self) -> StreamingQuery:
        outcome = col("outcome")
        failure_outcomes = (*conversion.ERROR_OUTCOMES, *conversion.WARNING_OUTCOMES)
        # Each task emits one row per minute, so more state stores would only add commit overhead.
        state_conf = {"spark.sql.shuffle.partitions": "2"}
        minute_stats_df = (
            conversion.convert_messages(
                self._stateful_source(tables.RAW_MESSAGES_SCHEMA, state_conf)
            )
            .groupBy(floor_time("arrived_at", MINUTE).alias("minute_start"))
            .agg(
                count("*").alias("messages"),
                F.sum("record_count").alias("records"),
                count_if(outcome.isin(*failure_outcomes)).alias("failed"),
                count_if(outcome.isin(*conversion.IGNORED_OUTCOMES)).alias("ignored"),
            )
            .withColumn("failure_rate", col("failed") / col("messages"))
        )
        return start_foreach_batch(
            minute_stats_df, self._upsert, self._settings, "update"
        )

    def read(self) -> DataFrame:
        """Read the current statistics for each minute."""
        return self._minutes.read()

    def _upsert(self, updates_df: DataFrame, _batch_name: str) -> None:
        with cached(updates_df):
            self._minutes.upsert(updates_df, ["minute_start"])


class GaugeFeed(Monitor):
    """Publishes a gauge change feed for sinks that need incremental updates instead of a full exposition.

    Each micro-batch appends one row per updated series to ``changes`` and upserts it into the
    ``current`` snapshot. Nothing expires, so the state is one row per series, stored in RocksDB.
    """

    SCHEMA = f"{SERIES_SCHEMA}, reading double, updated_at timestamp, updates bigint"

    def __init__(self, spark: SparkSession, settings: StreamSettings):
        super().__init__(spark, settings)
        self._changes = BatchFolder(spark, f"{settings.output}/changes")
        self._current = VersionedTable(
            spark, f"{settings.output}/current", self.SCHEMA, series_bucket()
        )

    def start(self) -> StreamingQuery:
        state_conf = {"spark.sql.streaming.stateStore.providerClass": _ROCKSDB}
        gauges_df = (
            filter_valid_records(
                decode_records(
                    self._stateful_source(tables.METRIC_RECORDS_SCHEMA, state_conf)
                )
            )
            .groupBy(*SERIES)
            .agg(
                last_arrived("reading"),
                F.max("arrived_at").alias("updated_at"),
                count("*").alias("updates"),
            )
        )
        return start_foreach_batch(gauges_df, self._add, self._settings, "update")

    def read(self) -> DataFrame:
        """Read the latest row for each series."""
        return self._current.read()

    def changes(self) -> DataFrame:
        """Read the full change feed; ``updates`` orders the rows within a series."""
        return self._changes.read(self.SCHEMA)

    def _add(self, changes_df: DataFrame, batch_name: str) -> None:
        with cached(changes_df):
            self._changes.add(changes_df, batch_name)
            self._current.upsert(changes_df, SERIES)


class DistinctSamples(Monitor):
    """Deduplicates samples, regardless of how often or how late they are redelivered.

    The deduplication key is the series, raw time string and reading. A state store would have to
    retain every sample indefinitely, so the output table serves as the state: it is partitioned by
    event time, and each micro-batch is checked only against the partitions it overlaps.
    """

    SCHEMA = f"{SERIES_SCHEMA}, sample_time string, reading double, event_ts timestamp"

    def __init__(self, spark: SparkSession, settings: StreamSettings):
        super().__init__(spark, settings)
        null_ts_bucket = when(isnull("event_ts"), series_bucket())
        self._samples = TimePartitionedTable(
            spark,
            settings.output,
            self.SCHEMA,
            "event_ts",
            _PARTITION_SECONDS,
            null_ts_bucket,
        )

    def start(self) -> StreamingQuery:
        return start_foreach_batch(
            self._source(tables.METRIC_RECORDS_SCHEMA), self._add, self._settings
        )

    def read(self) -> DataFrame:
        """Read the deduplicated samples."""
        return self._samples.read().drop("event_ts")

    def _add(self, records_df: DataFrame, _batch_name: str) -> None:
        valid_df = filter_valid_records(
            decode_records(tables.repartition_small_input(records_df))
        )
        self._samples.cover(get_arrival_day_bounds(records_df))
        self._samples.insert_new(valid_df)


class GaugeExpiries(Monitor):
    """Emits an event whenever a gauge expires, using the latest arrival time as the clock.

    A *session* (a "life" in method and column names) is a sequence of updates at most one gauge TTL
    apart. Open sessions are the job's state. They share a table with the events, so a single commit
    moves a session from state to output. Events are append-only: if a late record changes or
    invalidates one, the same row is appended again with ``retracted`` set.
    """

    SCHEMA = (
        f"{SERIES_SCHEMA}, alive_from timestamp, updates bigint, "
        "last struct<arrived_at: timestamp, record_id: bigint, reading: double>, "
        "expired boolean, retracted boolean, batch string"
    )
    _OPEN = "open"

    def __init__(self, spark: SparkSession, settings: StreamSettings):
        super().__init__(spark, settings)
        expiry_partition = time_partition(_expired_at(), _PARTITION_SECONDS)
        partition = when(col("expired"), expiry_partition).otherwise(self._OPEN)
        self._lives = VersionedTable(spark, settings.output, self.SCHEMA, partition)

    def start(self) -> StreamingQuery:
        return start_foreach_batch(
            self._source(tables.METRIC_RECORDS_SCHEMA), self._advance, self._settings
        )

    def read(self) -> DataFrame:
        """Read the events that haven't been retracted: one per expired session."""
        return _to_expiry_events(
            _apply_retractions(self._lives.read().filter("expired"))
        )

    def events(self) -> DataFrame:
        """Read every event and retraction, with the ``batch`` that appended it."""
        return _to_expiry_events(
            self._lives.read().filter("expired"), "retracted", "batch"
        )

    def open_lives(self) -> DataFrame:
        """Read the open sessions: one row per unexpired gauge."""
        return self._lives.read([self._OPEN])

    def _advance(self, records_df: DataFrame, batch_name: str) -> None:
        version = self._lives.version
        min_arrival = F.min("arrived_at")
        max_arrival = F.max("arrived_at")
        min_micros, max_micros, first_partition = records_df.agg(
            unix_micros(min_arrival),
            unix_micros(max_arrival),
            time_partition(min_arrival, _PARTITION_SECONDS),
        ).first()
        if max_micros is None or version.notes.get("batch") == batch_name:
            return
        clock_micros = max(max_micros, version.notes.get("clock", max_micros))
        # A record can only affect sessions that hadn't expired at its arrival time.
        is_late = min_micros < version.notes.get("clock", min_micros)
        partitions = [
            name for name in version.folders if is_late and name >= first_partition
        ]
        recent_df = self._lives.read(partitions)
        emitted_df = _apply_retractions(
            recent_df.filter(
                col("expired") & (unix_micros(_expired_at()) >= min_micros)
            )
        )
        # Updates within one TTL-sized period always share a session, so pre-aggregate them: each
        # series then feeds at most one row per period into the window that merges sessions.
        partial_sessions_df = (
            filter_valid_records(
                decode_records(tables.repartition_small_input(records_df))
            )
            .groupBy(
                *SERIES, floor_time("arrived_at", GAUGE_TTL_SECONDS).alias("period")
            )
            .agg(
                F.min("arrived_at").alias("alive_from"),
                count("*").alias("updates"),
                struct(
                    F.max("arrived_at").alias("arrived_at"),
                    last_arrived("record_id"),
                    last_arrived("reading"),
                ).alias("last"),
            )
            .drop("period")
        )
        stored_dfs = [
            df.select(partial_sessions_df.columns)
            for df in (self.open_lives(), emitted_df)
        ]
        is_expired = has_expired("last.arrived_at", timestamp_micros(lit(clock_micros)))
        sessions_df = _merge_sessions(
            reduce(DataFrame.union, stored_dfs, partial_sessions_df)
        ).select(
            *partial_sessions_df.columns,
            is_expired.alias("expired"),
            lit(False).alias("retracted"),
        )
        if is_late:
            sessions_df = _apply_retractions(
                sessions_df.unionByName(emitted_df.withColumn("retracted", lit(True)))
            )
        output_df = sessions_df.withColumn("batch", lit(batch_name))
        self._lives.append(
            output_df, replacing=[self._OPEN], clock=clock_micros, batch=batch_name
        )


def _expired_at() -> Column:
    return shift_time("last.arrived_at", GAUGE_TTL_SECONDS)


def _to_expiry_events(sessions_df: DataFrame, *extra_cols: str) -> DataFrame:
    time_cols = ["alive_from", _expired_at().alias("expired_at")]
    last_reading = col("last.reading").alias("last_reading")
    return sessions_df.select(*SERIES, *time_cols, "updates", last_reading, *extra_cols)


def _apply_retractions(df: DataFrame) -> DataFrame:
    """Cancel each retraction against a matching row and return the remaining rows and retractions."""
    return (
        df.groupBy(*SERIES, "alive_from", "updates", "last", "expired")
        .agg(F.sum(when(col("retracted"), -1).otherwise(1)).alias("balance"))
        .filter(col("balance") != 0)
        .withColumn("retracted", col("balance") < 0)
        .drop("balance")
    )


def _merge_sessions(partial_sessions_df: DataFrame) -> DataFrame:
    """Merge each series' partial sessions that overlap or are at most one gauge TTL apart."""
    series_window = Window.partitionBy(*SERIES).orderBy("alive_from")
    preceding_window = series_window.rowsBetween(Window.unboundedPreceding, -1)
    follows_expiry = has_expired(
        F.max("last.arrived_at").over(preceding_window), col("alive_from")
    )
    return (
        partial_sessions_df.withColumn("follows_expiry", follows_expiry)
        .withColumn("life", count_if("follows_expiry").over(series_window))
        .groupBy(*SERIES, "life")
        .agg(
            F.min("alive_from").alias("alive_from"),
            F.sum("updates").alias("updates"),
            F.max("last").alias("last"),
        )
    )
