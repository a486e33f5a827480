"""Batch conversion jobs for topic dumps. Rerunning a job overwrites its output."""

from collections.abc import Sequence
from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, when
from pyspark.sql.types import StructType

from gaugeworks.functions.clock import DAY, parse_sample_time
from gaugeworks.model import SERIES_SCHEMA
from gaugeworks.operators import conversion
from gaugeworks.operators.farms import FarmRules
from gaugeworks.operators.line_classes import BUILT_IN_CLASSES, LineClass
from gaugeworks.operators.records import record_json, upgrade_legacy
from gaugeworks.session import setting
from gaugeworks.sources.outputs import VersionedTable
from gaugeworks.sources.partitions import time_partition

METRICS_SCHEMA = (
    f"message_id bigint, ord int, arrived_at timestamp, {SERIES_SCHEMA}, sample_time string, "
    "event_ts timestamp, reading double"
)
UPGRADED_SCHEMA = f"record_id bigint, {SERIES_SCHEMA}, sample_time string, reading double, payload string"


class MetricsBackfill:
    """Backfill of the metrics and rejects tables from a raw message dump.

    Both tables are partitions of one output, so they are written in a single pass with no shuffle
    or cache and committed atomically. Every message ends up in exactly one of them. Each table is
    further partitioned by UTC arrival date.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._metrics = StructType.fromDDL(METRICS_SCHEMA)
        self._rejects = StructType.fromDDL(conversion.REJECTS_SCHEMA)
        fields = {field.name: field for field in (*self._metrics, *self._rejects)}
        table_name = when(col("outcome") == conversion.OK, "metrics").otherwise(
            "rejects"
        )
        schema = StructType(list(fields.values())).toDDL()
        partition = concat_ws("-", table_name, time_partition("arrived_at", DAY))
        self._table = VersionedTable(spark, path, schema, partition, rebalance=False)

    def run(
        self,
        messages: DataFrame,
        rules: FarmRules,
        line_classes: Sequence[LineClass] = BUILT_IN_CLASSES,
        day: date | None = None,
    ) -> None:
        """Convert raw messages and overwrite both tables, or only their partitions for ``day``."""
        if day:
            day_start = datetime.combine(day, time(), timezone.utc)
            arrival = col("arrived_at")
            messages = messages.filter(
                (arrival >= day_start) & (arrival < day_start + timedelta(1))
            )
        partitions_to_replace = [
            *self._partitions("metrics", day),
            *self._partitions("rejects", day),
        ]
        converted = conversion.with_diagnostics(
            rules.tag(conversion.convert_messages(messages, line_classes))
        )
        with_event_ts = converted.withColumn(
            "event_ts", parse_sample_time(col("sample_time"))
        )
        # Concurrent writers keep one file open per partition, avoiding a sort before the write.
        with setting(
            messages.sparkSession, "spark.sql.maxConcurrentOutputFileWriters", "8"
        ):
            self._table.append(
                conversion.explode_gauges(with_event_ts, keep_rejected=True),
                partitions_to_replace,
            )

    def metrics(self, day: date | None = None) -> DataFrame:
        """Read the long-format table: one row per value, traceable by ``message_id``."""
        return self._table.read(self._partitions("metrics", day)).select(
            self._metrics.names
        )

    def rejects(self, day: date | None = None) -> DataFrame:
        """Read the rejected messages, which produced no metric values."""
        return self._table.read(self._partitions("rejects", day)).select(
            self._rejects.names
        )

    def _partitions(self, table_name: str, day: date | None) -> list[str]:
        prefix = f"{table_name}-{day}" if day else table_name
        return [name for name in self._table.version.folders if name.startswith(prefix)]


def quarantine(messages: DataFrame, path: str) -> VersionedTable:
    """Write only the rejected messages, with their original payload bytes."""
    table = VersionedTable(messages.sparkSession, path, conversion.REJECTS_SCHEMA)
    table.replace(
        conversion.rejects(
            conversion.with_diagnostics(conversion.convert_messages(messages))
        )
    )
    return table


def upgrade_records(records: DataFrame, path: str) -> VersionedTable:
    """Write each legacy numeric value as a current-format ``payload`` alongside its fields."""
    table = VersionedTable(records.sparkSession, path, UPGRADED_SCHEMA)
    table.replace(upgrade_legacy(records).withColumn("payload", record_json()))
    return table
