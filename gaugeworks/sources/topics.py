"""Topic sources and sinks: ``kafka://broker,broker/name``, or a Parquet file or directory."""

import math
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    current_timestamp,
    expr,
    lit,
    shiftleft,
    timestamp_micros,
    when,
)
from pyspark.sql.types import StructType

from gaugeworks.functions.clock import to_micros
from gaugeworks.session import apply_workload_defaults
from gaugeworks.sources.files import HadoopFileSystem
from gaugeworks.sources.outputs import BatchFolder

KAFKA_SCHEME = "kafka://"

# Maximum micro-batch size when processing a backlog.
FILES_PER_BATCH = 1_000
OFFSETS_PER_BATCH = 100_000_000

# A hot Kafka partition is split into tasks of at most this many messages.
OFFSETS_PER_TASK = 200_000

# A message ID stores the offset in this many low bits and the partition in the high bits.
_OFFSET_BITS = 48

# Kafka's timestampType for broker-assigned timestamps. Other timestamps come from the producer.
_LOG_APPEND_TIME = 1
_MAX_PRODUCER_TIMESTAMP_AGE = "INTERVAL 7 DAYS"


class SinkRejectedError(Exception):
    """A sink rejected records. ``refused`` matches the affected messages (all by default)."""

    def __init__(self, error: str, refused: Column | None = None):
        super().__init__(error)
        self.refused = lit(True) if refused is None else refused


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector on the classpath.

    ``options`` are passed through to the connector and override the defaults set here.
    """

    brokers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    @classmethod
    def parse(
        cls, location: str, options: Mapping[str, str] | None = None
    ) -> "KafkaTopic":
        """Parse a ``kafka://broker,broker/name`` URI."""
        brokers, _, name = location.removeprefix(KAFKA_SCHEME).partition("/")
        if not brokers or not name:
            raise ValueError(f"expected {KAFKA_SCHEME}BROKERS/TOPIC, got {location!r}")
        return cls(brokers, name, options or {})

    def read_options(
        self, since: datetime | None, batch_size: int | None
    ) -> dict[str, str]:
        """Return source options that start from the latest offsets, or from ``since`` if given.

        If retention has deleted unread messages, Spark logs the data loss and continues.
        """
        start_options = {"startingOffsets": "latest"}
        if since is not None:
            start_options = {
                "startingTimestamp": str(to_micros(since) // 1000),
                "startingOffsetsByTimestampStrategy": "latest",
            }
        return {
            "kafka.bootstrap.servers": self.brokers,
            "subscribe": self.name,
            "maxOffsetsPerTrigger": str(batch_size or OFFSETS_PER_BATCH),
            "maxRecordsPerPartition": str(OFFSETS_PER_TASK),
            "failOnDataLoss": "false",
            **start_options,
            **self.options,
        }

    def add(self, df: DataFrame, batch_id: str, day: str = "") -> None:
        """Send each ``payload`` as an unkeyed message. Retrying a batch may produce duplicates.

        Raises:
            SinkRejectedError: If the Kafka client still fails after its own retries and Spark's.
        """
        options = {
            "kafka.bootstrap.servers": self.brokers,
            "topic": self.name,
            **self.options,
        }
        try:
            df.select(F.col("payload").alias("value")).write.save(
                format="kafka", **options
            )
        except Py4JJavaError as exc:
            causes = [
                line for line in str(exc).splitlines() if "org.apache.kafka." in line
            ]
            if not causes:
                raise
            raise SinkRejectedError(causes[0].strip()) from exc


def from_kafka(kafka_df: DataFrame, schema: str) -> DataFrame:
    """Map Kafka source rows to a topic dump schema, whose first column is the message ID.

    A producer timestamp is used as the arrival time only if it is within the past week. Otherwise
    processing time is used, so that a producer can't move a service's clock into the future.

    Raises:
        ValueError: If the schema has columns that Kafka messages lack, as the sample schema does.
    """
    id_field, *other_fields = StructType.fromDDL(schema).fields
    message_id = shiftleft(F.col("partition").cast("long"), _OFFSET_BITS) + F.col(
        "offset"
    )
    timestamp = F.col("timestamp")
    now = current_timestamp()
    is_plausible = timestamp.between(now - expr(_MAX_PRODUCER_TIMESTAMP_AGE), now)
    is_trusted = (F.col("timestampType") == _LOG_APPEND_TIME) | is_plausible
    column_exprs = {
        "topic": F.col("topic"),
        "partition_id": F.col("partition"),
        "msg_offset": F.col("offset"),
        "arrived_at": when(is_trusted, timestamp).otherwise(now),
        "payload": F.col("value"),
        "ord": lit(None),
    }
    if missing := [col.name for col in other_fields if col.name not in column_exprs]:
        raise ValueError(
            f"Kafka messages have no {', '.join(missing)}; read a Parquet folder"
        )
    return kafka_df.select(
        message_id.alias(id_field.name),
        *(
            column_exprs[col.name].cast(col.dataType).alias(col.name)
            for col in other_fields
        ),
    )


def read_stream(
    spark: SparkSession,
    location: str,
    schema: str,
    batch_size: int | None = None,
    since: datetime | None = None,
    until: datetime | None = None,
    kafka_options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a topic as a streaming DataFrame.

    Args:
        spark: The session used for reads.
        location: The topic's Kafka URI or Parquet path.
        schema: The row schema, which must include ``arrived_at``.
        batch_size: The maximum number of files or Kafka messages per micro-batch.
        since: Inclusive lower bound on arrival time; for Kafka, it only sets the starting offsets.
        until: Exclusive upper bound on arrival time.
        kafka_options: Additional Kafka connector options.
    """
    apply_workload_defaults(spark)
    if location.startswith(KAFKA_SCHEME):
        options = KafkaTopic.parse(location, kafka_options).read_options(
            since, batch_size
        )
        df = from_kafka(
            spark.readStream.format("kafka").options(**options).load(), schema
        )
    else:
        reader = spark.readStream.schema(schema).options(
            recursiveFileLookup=True, maxFilesPerTrigger=batch_size or FILES_PER_BATCH
        )
        df = reader.parquet(_to_file_source_path(spark, location))
        if since is not None:
            df = df.filter(
                F.col("arrived_at") >= timestamp_micros(lit(to_micros(since)))
            )
    if until is not None:
        df = df.filter(F.col("arrived_at") < timestamp_micros(lit(to_micros(until))))
    return df


def get_max_topic_bytes(spark: SparkSession, location: str) -> float:
    """Return an upper bound on a topic's size in bytes; infinite unless it is a single file."""
    if location.startswith(KAFKA_SCHEME):
        return math.inf
    fs = HadoopFileSystem(spark, location)
    return fs.size(location) if fs.is_file(location) else math.inf


def open_sink(
    spark: SparkSession, location: str, kafka_options: Mapping[str, str] | None = None
) -> KafkaTopic | BatchFolder:
    """Open a topic as a sink for batches with a ``payload`` column."""
    if location.startswith(KAFKA_SCHEME):
        return KafkaTopic.parse(location, kafka_options)
    return BatchFolder(spark, location)


def _to_file_source_path(spark: SparkSession, location: str) -> str:
    """Convert a file path to a glob, since the file source accepts only directories and globs."""
    if not HadoopFileSystem(spark, location).is_file(location):
        return location
    folder, slash, name = location.rpartition("/")
    return f"{folder}{slash}{{{name}}}"
