"""Builders for small test tables. All hosts, log lines and malformed data are synthetic."""

import json
from collections.abc import Iterable
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from gaugeworks.sources.tables import SCHEMAS

NOON = datetime(2025, 6, 1, 12, tzinfo=timezone.utc)
TIME = "2025-06-01 12:00:00"

# One well-formed body for each line format.
BODIES = [
    ("COVERAGE", "frame_drop   1.5/sec  2.25/sec   3.125/sec   total: 400"),
    ("CLUSTER", "Term: 7"),
    ("CLUSTER", "Entries not yet applied: 0"),
    ("CLUSTER", "Log: [10, 25]"),
    (
        "STOPWATCH",
        "| Statistics for 'sync' |  Total samples: 9 |  Maximum: 8 msec |  Minimum: 1 msec "
        "|  95th percentile: 7.5 msec |  Short term average: 2.5 msec "
        "|  Long term average: 3.25 msec ",
    ),
    ("MEMORY", "heap-KB: 512 watchers:3"),
    ("NORTHD_STATUS", "Status: standby"),
    ("INC_ENGINE", "| Node: routes | - recompute:  2 | - compute:  30 | - cancel:  1 "),
    (
        "LFLOW_CACHE",
        "| Enabled: true | high-watermark : 9 | total : 8 | cache-expr : 3 | cache-matches : 5 "
        "| trim count : 1 | Mem usage (KB) : 64",
    ),
    ("DPCTL_CT_STATS", "  tcp: 41"),
    ("FDB_STATS", "  Current/maximum MAC entries in the table: 12/2048"),
    ("FDB_STATS", "  Current static MAC entries in the table : 2"),
    ("FDB_STATS", "  Total number of learned MAC entries     : 77"),
    ("OTHER_COUNT", "[rule_rows] 19"),
    (
        "OFCTL_DUMP_PORTS",
        "|  port  3: rx pkts=1, bytes=2, drop=3, errs=?, frame=5, over=6, crc=7 "
        "|   tx pkts=8, bytes=9, drop=10, errs=11, coll=12 ",
    ),
]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def after_noon(seconds: float) -> datetime:
    """Return ``NOON`` plus the given number of seconds."""
    return NOON + timedelta(seconds=seconds)


def make_status_line(tag: str, body: str, time: str = TIME) -> str:
    """Build a status log line."""
    return f"[{tag}] [{time}] {body}"


def envelope(message: str, host: str | None = "north-1") -> bytes:
    """Wrap a log line in a flat JSON envelope."""
    fields = {
        "message": message,
        "hostname": host,
        "log_path": "/logs/vswitch-status.log",
    }
    return json.dumps(fields).encode()


def make_record_payload(
    reading: object, name: object = "memory", time: object = TIME, **labels
) -> str:
    """Build the JSON payload of a gauge record."""
    values = {"doubleValue": reading}
    return json.dumps(
        dict(name=name, type="gauge", time=time, labels=labels, values=values)
    )


def sample(seconds: float, reading: float | None, family: str, **columns) -> dict:
    """Build an archive row that arrives one second after its event time."""
    timestamps = {
        "event_ts": after_noon(seconds),
        "arrived_at": after_noon(seconds + 1),
    }
    return {**timestamps, "family": family, "reading": reading, **columns}


def make_arrow_table(
    table_name: str, rows: Iterable[dict], first_id: int = 1
) -> pa.Table:
    """Build an Arrow table with an input table's schema, filling in default IDs and broker metadata."""
    columns = [column.split() for column in SCHEMAS[table_name].split(", ")]
    schema = pa.schema([(name, _ARROW_TYPES[data_type]) for name, data_type in columns])
    defaults = {"topic": "lines", "partition_id": 0, "arrived_at": NOON}
    populated_rows = [
        {schema.names[0]: row_id, "msg_offset": row_id, **defaults, **row}
        for row_id, row in enumerate(rows, first_id)
    ]
    return pa.Table.from_pylist(populated_rows, schema)


def make_df(spark: SparkSession, table_name: str, rows: Iterable[dict]) -> DataFrame:
    """Return the result of :func:`make_arrow_table` as a DataFrame."""
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def make_rules_df(
    spark: SparkSession, *rules: tuple[str | None, str | None]
) -> DataFrame:
    """Build a rule table from (pattern, farm) pairs, ranked in the order given."""
    return make_df(
        spark,
        "farm_rules",
        [{"host_pattern": pattern, "farm": farm} for pattern, farm in rules],
    )


def write_topic_file(topic_dir: Path, table: pa.Table) -> None:
    """Atomically add a Parquet file to a directory that simulates a topic."""
    topic_dir.mkdir(parents=True, exist_ok=True)
    temp_path = topic_dir / "_draft"
    pq.write_table(table, temp_path)
    temp_path.rename(topic_dir / f"{len(list(topic_dir.iterdir())):04d}.parquet")
