"""A persisted sample archive with time-based retention."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import unix_micros

from gaugeworks.functions.clock import DAY, HOUR, MICROS_PER_SECOND
from gaugeworks.operators.points import is_usable, points
from gaugeworks.sources import tables
from gaugeworks.sources.outputs import VersionedTable
from gaugeworks.sources.partitions import (
    TimePartitionedTable,
    get_arrival_day_bounds,
    time_partition,
)


class SampleArchive:
    """Samples partitioned by event hour, so that duplicates and corrections share a partition.

    Attributes:
        samples: The archive table.
        quarantine: Deduplicated samples that lack an event time or a finite reading.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = tables.METRIC_HISTORY_SCHEMA
        day_partition = time_partition("arrived_at", DAY)
        self.samples = TimePartitionedTable(
            spark, f"{path}/samples", schema, "event_ts", HOUR
        )
        self.quarantine = VersionedTable(
            spark, f"{path}/quarantine", schema, day_partition
        )

    def add(self, history: DataFrame) -> None:
        """Append samples without validation or deduplication."""
        self.samples.cover(get_arrival_day_bounds(history))
        self.samples.append(history)

    def maintain(self, retention_seconds: int) -> None:
        """Compact the archive to its valid, deduplicated, unexpired points.

        A row expires if it arrived before the start of the latest arrival hour minus the retention
        period. Deduplication runs first, so a superseded sample doesn't reappear when its
        correction expires. Fully expired partitions are dropped without being read, and clean
        partitions are not rewritten.
        """
        table = self.samples
        arrival = unix_micros("arrived_at")
        partitions = table.read().groupBy(table.partition_by)
        arrival_bounds = partitions.agg(F.min(arrival), F.max(arrival)).collect()
        latest_arrival = max(
            (max_arrival for *_, max_arrival in arrival_bounds), default=0
        )
        cutoff = (
            latest_arrival
            - latest_arrival % (HOUR * MICROS_PER_SECOND)
            - retention_seconds * MICROS_PER_SECOND
        )
        dirty_partitions = {
            name for name, min_arrival, _ in arrival_bounds if min_arrival < cutoff
        }
        dirty_partitions.update(
            table.changed_since(table.version.notes.get("maintained", 0))
        )
        if not dirty_partitions:
            return
        samples = table.read(
            name
            for name, _, max_arrival in arrival_bounds
            if name in dirty_partitions and max_arrival >= cutoff
        )
        self.quarantine.insert_new(
            samples.filter((arrival >= cutoff) & ~is_usable().eqNullSafe(True))
        )
        retained_points = points(samples).filter(arrival >= cutoff)
        table.append(
            retained_points,
            replacing=dirty_partitions,
            maintained=table.version.number + 1,
        )
