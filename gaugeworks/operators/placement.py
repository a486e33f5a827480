"""Repartitioning strategies for samples that are about to be grouped by a nearly unique key.

By default Spark runs a partial aggregation before the shuffle, which removes almost no rows and
spills them all, then scatters them so that their labels compress poorly. These functions
repartition first, co-locating similar rows and scaling the partition count to the data volume. An
aggregation or window whose keys include the series and ``PERIOD`` then needs no further shuffle.
"""

import math

from pyspark.sql import DataFrame

from gaugeworks.functions.clock import HOUR, floor_time
from gaugeworks.model import SERIES
from gaugeworks.session import TASK_BYTES

PERIOD = "_period"
ROWS_PER_TASK = 600_000

# Labels shared by all values from one status line, or from one port within it.
_SOURCE_COLUMNS = ("host", "component", "family", "port")

# The sort order that compresses samples best, both in files and in downstream shuffles.
SAMPLE_ORDER = (
    *_SOURCE_COLUMNS,
    *(label for label in SERIES if label not in _SOURCE_COLUMNS),
    "event_ts",
)


def by_source(
    samples: DataFrame, time: str = "event_ts", seconds: int = HOUR
) -> DataFrame:
    """Add a ``PERIOD`` time bucket and repartition by host, component, family, port and period."""
    partition_args = _partition_count_args(
        samples, _input_file_bytes(samples) / TASK_BYTES
    )
    bucketed_df = samples.withColumn(PERIOD, floor_time(time, seconds))
    return bucketed_df.repartition(*partition_args, *_SOURCE_COLUMNS, PERIOD)


def repartition_by_hour_range(samples: DataFrame) -> DataFrame:
    """Add the hour as ``PERIOD`` and range-partition evenly by hour, series and event time.

    The result can be written to an hourly table without another shuffle, in about one file per
    task. The input is read three times, so it should be materialized or cached. Downstream grouping
    keys must also include ``event_ts``.
    """
    partition_args = _partition_count_args(samples, samples.count() / ROWS_PER_TASK)
    bucketed_df = samples.withColumn(PERIOD, floor_time("event_ts", HOUR))
    return bucketed_df.repartitionByRange(*partition_args, PERIOD, *SAMPLE_ORDER)


def _partition_count_args(df: DataFrame, num_tasks: float) -> list[int]:
    """Return the partition count if it exceeds default parallelism, else ``[]`` so Spark decides."""
    return (
        [math.ceil(num_tasks)]
        if num_tasks > df.sparkSession.sparkContext.defaultParallelism
        else []
    )


def _input_file_bytes(df: DataFrame) -> int:
    """Return the total size of the input files; Spark's own estimate multiplies sizes at joins."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    scans = (leaves.apply(i) for i in range(leaves.size()))
    return sum(
        s.relation().sizeInBytes() for s in scans if s.nodeName() == "LogicalRelation"
    )
