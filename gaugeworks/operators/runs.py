"""Maximal runs of consecutive points with the same state (gaps and islands).

In addition to its keys and ``state``, a run has these columns:

* ``first_ts``, ``last_ts``, ``points``: time range and size; ``first_sample_id``: first point's ID;
* ``opening_times``: timestamps of the first few points; ``peak_reading``: maximum reading;
* ``previous_state``, ``previous_ts``, ``next_ts``: from the adjacent runs, null at either end.

Each point starts as a run of length one, and runs from separate time ranges can be merged. Runs are
therefore computed per hour, and only the first and last runs of each hour need a second pass.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    get,
    isnull,
    lag,
    last,
    lead,
    least,
    lit,
    max_by,
    struct,
    when,
)

from gaugeworks.functions.clock import HOUR, floor_time

OPENING_POINTS = 3

RUN_SCHEMA = (
    "state string, first_ts timestamp, last_ts timestamp, points bigint, first_sample_id bigint, "
    "opening_times array<timestamp>, peak_reading double, previous_state string, "
    "previous_ts timestamp, next_ts timestamp"
)


def find_runs(points_df: DataFrame, keys: Sequence[str], state: Column) -> DataFrame:
    """Return the runs of a string-valued state, treating null as a state of its own.

    ``points_df`` must have ``sample_id``, ``reading`` and an ``event_ts`` that is unique per key.
    """
    single_point_runs_df = points_df.select(
        *keys,
        floor_time("event_ts", HOUR).alias("_hour"),
        state.alias("state"),
        col("event_ts").alias("first_ts"),
        col("event_ts").alias("last_ts"),
        lit(1).alias("points"),
        col("sample_id").alias("first_sample_id"),
        array("event_ts").alias("opening_times"),
        col("reading").alias("peak_reading"),
        lit(None).cast("string").alias("previous_state"),
        lit(None).cast("timestamp").alias("previous_ts"),
        lit(None).cast("timestamp").alias("next_ts"),
    )
    return merge_runs(
        _merge_adjacent_runs(single_point_runs_df, [*keys, "_hour"]).drop("_hour"), keys
    )


def merge_runs(runs_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge runs that were computed over non-overlapping time ranges."""
    is_boundary = isnull("previous_ts") | isnull("next_ts")
    return runs_df.filter(~is_boundary).unionByName(
        _merge_adjacent_runs(runs_df.filter(is_boundary), keys)
    )


def _merge_adjacent_runs(runs_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Fill in missing previous and next values, then merge adjacent runs with the same state."""
    time_window = Window.partitionBy(*keys).orderBy("first_ts")
    running_window = time_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    previous_state = when(isnull("previous_ts"), lag("state").over(time_window))
    linked_df = runs_df.withColumns(
        {
            "previous_state": previous_state.otherwise(col("previous_state")),
            "previous_ts": coalesce("previous_ts", lag("last_ts").over(time_window)),
            "next_ts": coalesce("next_ts", lead("first_ts").over(time_window)),
            "_points_before": F.sum("points").over(running_window) - col("points"),
        }
    )
    is_run_start = isnull("previous_ts") | ~col("state").eqNullSafe(
        col("previous_state")
    )
    start_columns = ("first_ts", "first_sample_id", "previous_state", "previous_ts")
    run_start = last(
        when(is_run_start, struct(*start_columns, "_points_before")), ignorenulls=True
    )
    offset = (col("_points_before") - col("_opener._points_before")).try_cast("int")
    opening_times = [
        F.max(get("opening_times", i - offset)) for i in range(OPENING_POINTS)
    ]
    opening_count = least(F.sum("points"), lit(OPENING_POINTS)).cast("int")
    return (
        linked_df.withColumn("_opener", run_start.over(running_window))
        .groupBy(
            *keys,
            "state",
            *(col("_opener")[name].alias(name) for name in start_columns),
        )
        .agg(
            F.max("last_ts").alias("last_ts"),
            F.sum("points").alias("points"),
            F.slice(array(opening_times), 1, opening_count).alias("opening_times"),
            F.max("peak_reading").alias("peak_reading"),
            max_by("next_ts", "last_ts").alias("next_ts"),
        )
    )
