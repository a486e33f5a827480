"""Streaming monitors on archived samples: sliding averages, role changes and alerts.

A watermark would drop samples depending on micro-batch boundaries, and without one a state store
grows unbounded. These jobs therefore keep their state in time-partitioned tables, and each
micro-batch reads only the partitions it affects.
"""

from abc import abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_union,
    coalesce,
    col,
    collect_set,
    explode,
    get,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    struct,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from gaugeworks.functions.clock import (
    DAY,
    HOUR,
    floor_time,
    seconds_between,
    shift_time,
)
from gaugeworks.functions.series import decode_daemon_role
from gaugeworks.model import SERIES, SERIES_SCHEMA
from gaugeworks.operators.joins import lookup_join, null_safe_join
from gaugeworks.operators.points import matches_labels, points, filter_usable_samples
from gaugeworks.operators.runs import OPENING_POINTS, RUN_SCHEMA, find_runs, merge_runs
from gaugeworks.session import cached, checkpoint
from gaugeworks.sources import tables
from gaugeworks.sources.outputs import BatchFolder, VersionedTable
from gaugeworks.sources.partitions import (
    TimePartitionedTable,
    get_arrival_day_bounds,
    series_bucket,
    time_partition,
)
from gaugeworks.streaming.service import Monitor, StreamSettings, start_foreach_batch

# A sample is on time if its arrival time minus its event time falls within this range.
ON_TIME_RANGE_SECONDS = (-60, 600)

BACKLOG_METRICS = ("entries_not_yet_committed", "entries_not_yet_applied")

_BOOKMARKS_SCHEMA = (
    f"{SERIES_SCHEMA}, days array<timestamp>, since timestamp, run struct<{RUN_SCHEMA}>"
)


class FarmWindows(Monitor):
    """Computes the mean and peak event rate per farm and counter in 15-minute windows sliding by 5 minutes.

    Whether a sample is on time depends only on its own event and arrival times. Early and late
    samples go to a side output.
    """

    SCHEMA = (
        "farm string, metric string, window_start timestamp, samples bigint, total double, "
        "max_rate double"
    )

    def __init__(self, spark: SparkSession, settings: StreamSettings):
        super().__init__(spark, settings)
        self._windows = VersionedTable(
            spark,
            f"{settings.output}/windows",
            self.SCHEMA,
            time_partition("window_start", DAY),
        )
        self._seen = VersionedTable(
            spark,
            f"{settings.output}/seen",
            "sample_id bigint, arrived_at timestamp",
            time_partition("arrived_at", HOUR),
        )
        self._untimely = BatchFolder(spark, f"{settings.output}/untimely")

    def start(self) -> StreamingQuery:
        samples_df = filter_usable_samples(self._source(tables.METRIC_HISTORY_SCHEMA))
        rates_df = samples_df.filter(
            matches_labels("coverage", interval_label="info_1m")
        )
        return start_foreach_batch(rates_df, self._add, self._settings)

    def read(self) -> DataFrame:
        """Read the current aggregates for each window."""
        mean_rate = (col("total") / col("samples")).alias("mean_rate")
        return self._windows.read().select(
            "farm", "metric", "window_start", "samples", mean_rate, "max_rate"
        )

    def untimely(self) -> DataFrame:
        """Read the samples that arrived too late, or too early because of clock skew."""
        return self._untimely.read(tables.METRIC_HISTORY_SCHEMA)

    def _add(self, samples_df: DataFrame, batch_name: str) -> None:
        """Process unseen samples, marking them as seen last so that a retried batch finds the same ones."""
        seen_df = self._seen.read(self._seen.overlap_with(samples_df))
        is_on_time = seconds_between("event_ts", "arrived_at").between(
            *ON_TIME_RANGE_SECONDS
        )
        with cached(
            samples_df.distinct().join(seen_df, "sample_id", "left_anti")
        ) as new_df:
            if self._windows.version.notes.get("batch") != batch_name:
                self._add_to_windows(new_df.filter(is_on_time), batch_name)
            self._untimely.add(new_df.filter(~is_on_time), batch_name)
            self._seen.append(new_df)

    def _add_to_windows(self, samples_df: DataFrame, batch_name: str) -> None:
        increments_df = samples_df.select(
            "farm",
            "metric",
            window("event_ts", "15 minutes", "5 minutes")["start"].alias(
                "window_start"
            ),
            lit(1).alias("samples"),
            col("reading").alias("total"),
            col("reading").alias("max_rate"),
        )
        partitions = self._windows.overlap_with(increments_df)
        updated_df = (
            increments_df.unionByName(self._windows.read(partitions))
            .groupBy("farm", "metric", "window_start")
            .agg(
                F.sum("samples").alias("samples"),
                F.sum("total").alias("total"),
                F.max("max_rate").alias("max_rate"),
            )
        )
        self._windows.append(updated_df, replacing=partitions, batch=batch_name)


class RunMonitor(Monitor):
    """Incrementally maintains a table derived from runs of consecutive equal states in each series.

    A late or corrected sample is ordered by event time and may split, merge or invalidate runs that
    were already reported. Samples are therefore stored, partitioned by day and series bucket, and
    each series has a *bookmark*: a recent midnight and a snapshot of its run at that time. Each
    micro-batch recomputes the runs of the affected series from their bookmarks and upserts or
    deletes their result rows. Only a sample that predates the bookmark (over a day late) triggers
    a full recomputation of its series.

    Retries are safe: a retried batch only stores duplicate samples, which are counted once.
    """

    SCHEMA: str

    def __init__(self, spark: SparkSession, settings: StreamSettings):
        super().__init__(spark, settings)
        output_dir = settings.output
        bucket = series_bucket()
        self._columns = StructType.fromDDL(self.SCHEMA).names
        extra_key_fields = [
            f"{label} string" for label in SERIES if label not in self._columns
        ]
        storage_schema = ", ".join(
            [self.SCHEMA, *extra_key_fields, "next_ts timestamp"]
        )
        self._result = TimePartitionedTable(
            spark, f"{output_dir}/result", storage_schema, "next_ts", DAY, bucket
        )
        self._samples = TimePartitionedTable(
            spark,
            f"{output_dir}/samples",
            tables.METRIC_HISTORY_SCHEMA,
            "event_ts",
            DAY,
            bucket,
        )
        self._bookmarks = VersionedTable(
            spark, f"{output_dir}/bookmarks", _BOOKMARKS_SCHEMA, bucket
        )

    @abstractmethod
    def watched(self) -> Column:
        """Return the filter condition that selects the samples to monitor."""

    @abstractmethod
    def state(self) -> Column:
        """Return a point's state as a string column."""

    @abstractmethod
    def report(self, runs_df: DataFrame) -> DataFrame:
        """Derive result rows from runs, preserving the series key and ``next_ts``."""

    def start(self) -> StreamingQuery:
        samples_df = filter_usable_samples(
            self._source(tables.METRIC_HISTORY_SCHEMA)
        ).filter(self.watched())
        return start_foreach_batch(samples_df, self._add, self._settings)

    def read(self) -> DataFrame:
        """Read the current result."""
        return self._result.read().select(self._columns)

    def _add(self, samples_df: DataFrame, _batch_name: str) -> None:
        with cached(samples_df):
            days = get_arrival_day_bounds(samples_df)
            if not days:
                return
            self._samples.cover(days)
            self._result.cover(days)
            self._samples.append(samples_df)
            affected_df = checkpoint(self._touched_series(samples_df))
        days = affected_df.withColumn("event_ts", explode("days")).filter(
            _is_at_or_after_bookmark("event_ts")
        )
        partitions = self._samples.partitions_of(days)
        daily_runs_df = checkpoint(
            self._daily_runs(self._samples.read(partitions), affected_df)
        )
        self._upsert_result(
            merge_runs(daily_runs_df.drop("next_since"), SERIES),
            affected_df,
            partitions,
        )
        self._move_bookmarks(daily_runs_df, affected_df)

    def _touched_series(self, samples_df: DataFrame) -> DataFrame:
        """Return each affected series with the bookmark it resumes from, if any, and its ``next_since``."""
        previous_day = floor_time(
            shift_time(least("event_ts", "arrived_at"), -DAY), DAY
        )
        batch_series_df = samples_df.groupBy(*SERIES).agg(
            collect_set(floor_time("event_ts", DAY)).alias("new_days"),
            F.max(previous_day).alias("yesterday"),
        )
        bookmarks_df = self._bookmarks.read(self._bookmarks.overlap_with(samples_df))
        can_resume = array_min("new_days") >= col("since")
        return null_safe_join(batch_series_df, bookmarks_df, SERIES, "left").select(
            *SERIES,
            array_union(coalesce("days", "new_days"), "new_days").alias("days"),
            greatest("since", "yesterday").alias("next_since"),
            *(when(can_resume, col(name)).alias(name) for name in ("since", "run")),
        )

    def _daily_runs(self, stored_df: DataFrame, affected_df: DataFrame) -> DataFrame:
        """Return the affected series' bookmarked runs and the runs within each subsequent day."""
        samples_df = lookup_join(
            stored_df, affected_df.select(*SERIES, "since"), SERIES, ["sample_id"]
        )
        recent_points_df = points(
            samples_df.filter(_is_at_or_after_bookmark("event_ts"))
        )
        daily_points_df = recent_points_df.withColumn(
            "day", floor_time("event_ts", DAY)
        )
        runs_df = find_runs(daily_points_df, [*SERIES, "day"], self.state()).drop("day")
        bookmarked_runs_df = affected_df.filter(isnotnull("run")).select(
            *SERIES, "run.*"
        )
        next_bookmarks_df = affected_df.select(*SERIES, "next_since")
        return null_safe_join(
            runs_df.unionByName(bookmarked_runs_df), next_bookmarks_df, SERIES
        )

    def _upsert_result(
        self, runs_df: DataFrame, affected_df: DataFrame, partitions: list[str]
    ) -> None:
        """Replace the result rows of the recomputed runs.

        A closed run is stored in the partition of the sample that ended it, and an open run in the
        partition for a null ``next_ts``.
        """
        open_keys_df = affected_df.withColumn("next_ts", lit(None).cast("timestamp"))
        partitions = [*partitions, *self._result.overlap_with(open_keys_df)]
        recomputed_series_df = affected_df.select(
            *SERIES, "since", lit(True).alias("is_touched")
        )
        stored_df = self._result.read(partitions)
        unchanged_df = null_safe_join(
            stored_df, recomputed_series_df, SERIES, "left"
        ).filter(isnull("is_touched") | ~_is_at_or_after_bookmark("next_ts"))
        result_dfs = [
            df.select(stored_df.columns) for df in (unchanged_df, self.report(runs_df))
        ]
        self._result.append(result_dfs[0].union(result_dfs[1]), replacing=partitions)

    def _move_bookmarks(self, daily_runs_df: DataFrame, affected_df: DataFrame) -> None:
        earlier_runs_df = daily_runs_df.filter(
            col("first_ts") < col("next_since")
        ).drop("next_since")
        run_struct = struct(*StructType.fromDDL(RUN_SCHEMA).names).alias("run")
        last_runs_df = (
            merge_runs(earlier_runs_df, SERIES)
            .filter(isnull("next_ts"))
            .select(*SERIES, run_struct)
        )
        next_bookmarks_df = affected_df.select(
            *SERIES, "days", col("next_since").alias("since")
        )
        self._bookmarks.upsert(
            null_safe_join(next_bookmarks_df, last_runs_df, SERIES, "left"),
            SERIES,
            affected_df,
        )


def _is_at_or_after_bookmark(time_col: str) -> Column:
    """Return whether ``time_col`` is at or after ``since``; true if either is null."""
    return coalesce(col(time_col) >= col("since"), lit(True))


class StatusChanges(RunMonitor):
    """Reports every role change of a control daemon, such as a failover or a pause."""

    SCHEMA = (
        "sample_id bigint, farm string, host string, component string, changed_at timestamp, "
        "from_state string, to_state string, previous_ts timestamp"
    )

    def watched(self) -> Column:
        return matches_labels("northd_status")

    def state(self) -> Column:
        return decode_daemon_role(col("reading"))

    def report(self, runs_df: DataFrame) -> DataFrame:
        return runs_df.filter(isnotnull("previous_ts")).withColumnsRenamed(
            {
                "first_sample_id": "sample_id",
                "first_ts": "changed_at",
                "previous_state": "from_state",
                "state": "to_state",
            }
        )


class BacklogAlerts(RunMonitor):
    """Alerts on database members with uncommitted or unapplied entries.

    An alert fires on the third consecutive positive reading and resolves on the next non-positive one.
    """

    SCHEMA = (
        f"{SERIES_SCHEMA}, started_at timestamp, fired_at timestamp, resolved_at timestamp, "
        "points bigint, peak_reading double"
    )

    def watched(self) -> Column:
        return matches_labels("cluster", metric=BACKLOG_METRICS)

    def state(self) -> Column:
        return when(col("reading") > 0, "backlog").otherwise("clear")

    def report(self, runs_df: DataFrame) -> DataFrame:
        is_sustained_backlog = (col("state") == "backlog") & (
            col("points") >= OPENING_POINTS
        )
        return runs_df.filter(is_sustained_backlog).withColumns(
            {
                "started_at": col("first_ts"),
                "fired_at": get("opening_times", OPENING_POINTS - 1),
                "resolved_at": col("next_ts"),
            }
        )
