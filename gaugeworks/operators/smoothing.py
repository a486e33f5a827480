"""Exponential smoothing for series of any length.

Each point applies an affine transform, ``decay * s + addend``, to the previous smoothed value
``s``, and an hour of points composes into one such transform. A prefix scan over the hourly
transforms gives each hour's carry-in value, so the hours can then be smoothed independently.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    greatest,
    isnotnull,
    lead,
    least,
    lit,
    min_by,
    row_number,
    when,
)

from gaugeworks.functions.clock import HOUR, floor_time


def smooth_exponentially(
    points_df: DataFrame, keys: Sequence[str], alpha: float
) -> DataFrame:
    """Return ``keys``, ``event_ts``, ``reading`` and ``smoothed`` for every point.

    A key's first smoothed value is its first reading. Each subsequent value is
    ``alpha * reading + (1 - alpha) * previous_smoothed``.
    """
    decay = 1.0 - alpha
    hourly_df = points_df.select(
        *keys, floor_time("event_ts", HOUR).alias("hour"), "event_ts", "reading"
    )
    hour_window = Window.partitionBy(*keys, "hour").orderBy("event_ts")
    running_window = hour_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    is_first_row = row_number().over(hour_window) == 1
    # The carry-in row has a null timestamp, so it sorts first within its hour.
    seeded_df = hourly_df.unionByName(
        _compute_carry_in_values(hourly_df, keys, alpha), allowMissingColumns=True
    )
    transforms_df = seeded_df.withColumns(
        {
            "decay": when(is_first_row, 0.0).otherwise(decay),
            "addend": when(is_first_row, 1.0).otherwise(alpha) * col("reading"),
            "low": F.min("reading").over(running_window),
            "high": F.max("reading").over(running_window),
        }
    )
    smoothed_df = _scan(
        transforms_df.sortWithinPartitions(*keys, "hour", "event_ts"), "smoothed"
    )
    return smoothed_df.filter(isnotnull("event_ts")).select(
        *keys, "event_ts", "reading", "smoothed"
    )


def _compute_carry_in_values(
    hourly_df: DataFrame, keys: Sequence[str], alpha: float
) -> DataFrame:
    """Return the smoothed value just before each hour as ``reading``, except for a key's first."""
    decay = lit(1.0 - alpha)
    age = (
        row_number().over(Window.partitionBy(*keys, "hour").orderBy(desc("event_ts")))
        - 1
    )
    hourly_agg_df = (
        hourly_df.withColumn("share", F.pow(decay, age) * alpha)
        .groupBy(*keys, "hour")
        .agg(
            F.pow(decay, count("*")).alias("decay"),
            F.sum(col("share") * col("reading")).alias("addend"),
            min_by("reading", "event_ts").alias("opening"),
            F.min("reading").alias("low"),
            F.max("reading").alias("high"),
        )
    )
    series_window = Window.partitionBy(*keys).orderBy("hour")
    is_first_hour = row_number().over(series_window) == 1
    initial_term = when(is_first_hour, col("decay") * col("opening")).otherwise(0.0)
    transforms_df = hourly_agg_df.withColumns(
        {
            "decay": when(is_first_hour, 0.0).otherwise(col("decay")),
            "addend": col("addend") + initial_term,
            "low": F.min("low").over(series_window),
            "high": F.max("high").over(series_window),
            "next_hour": lead("hour").over(series_window),
        }
    )
    hour_end_df = _scan(transforms_df.sortWithinPartitions(*keys, "hour"), "reading")
    return hour_end_df.filter(isnotnull("next_hour")).select(
        *keys, col("next_hour").alias("hour"), "reading"
    )


def _scan(transforms_df: DataFrame, name: str) -> DataFrame:
    """Apply each partition's affine transforms in order; a ``decay`` of 0 resets the state.

    The result is clamped to ``[low, high]``, since floating-point error could push it out of range.
    """
    scanned_df = transforms_df.mapInArrow(_scan_batches, transforms_df.schema)
    return scanned_df.withColumn(name, greatest("low", least("high", "addend")))


def _scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace ``addend`` with the running value, using a recursive-doubling prefix scan."""
    carry_in = 0.0
    for batch in filter(len, batches):
        decay = np.array(batch["decay"])
        value = np.array(batch["addend"])
        stride = 1
        while decay[stride:].any():
            value[stride:] += decay[stride:] * value[:-stride]
            decay[stride:] = decay[stride:] * decay[:-stride]
            stride *= 2
        value += decay * carry_in
        carry_in = value[-1]
        addend_index = batch.schema.get_field_index("addend")
        yield batch.set_column(addend_index, batch.field(addend_index), pa.array(value))
