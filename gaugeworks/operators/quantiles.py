"""Exact order statistics for groups of any size.

Spark's exact ``percentile`` holds all values of a group in one task's memory. Here a fine-grained
histogram locates the bucket (``_band``) containing each requested rank, and only those buckets are
sorted. Each is split into many slices in case the values are concentrated in one bucket.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    call_function,
    col,
    count,
    lit,
    shiftright,
    when,
    width_bucket,
    zeroifnull,
)

from gaugeworks.functions.numbers import log_scale_bucket
from gaugeworks.operators.joins import salted_join
from gaugeworks.operators.ordered import with_preceding_aggregates

Position = Callable[[Column], Column]

SLICES_PER_BAND = 1024


def value_counts(df: DataFrame, keys: Sequence[str], value: Column) -> DataFrame:
    """Return the ``occurrences`` of each ``value`` in each group."""
    return df.groupBy(*keys, value.alias("value")).agg(count("*").alias("occurrences"))


def percentile_position(percent: int) -> Position:
    """Return the nearest-rank position of a percentile: ``ceil(percent * n / 100)``."""
    return lambda size: call_function("div", size * percent + 99, lit(100))


def compute_order_statistics(
    counts_df: DataFrame, keys: Sequence[str], **positions: Position
) -> DataFrame:
    """Return each group's ``size`` and its values at the given positions in ascending order.

    Args:
        counts_df: The result of :func:`value_counts`.
        keys: The grouping columns.
        positions: For each output column, a function from the group's size to a 1-based position.
    """

    def contains_position(position: Position) -> Column:
        offset = position(col("size")) - col("_below")
        return (offset > 0) & (offset <= col("occurrences"))

    value = col("value")
    occurrences = F.sum("occurrences")
    bucketed_df = counts_df.withColumn("_band", log_scale_bucket(value))
    group_window = Window.partitionBy(*keys)
    bucket_keys = [*keys, "_band"]
    target_buckets_df = (
        bucketed_df.groupBy(bucket_keys)
        .agg(
            occurrences.alias("occurrences"),
            F.min(value).alias("_low"),
            F.max(value).alias("_high"),
        )
        .withColumn("size", occurrences.over(group_window))
        .withColumn(
            "_below",
            occurrences.over(group_window.orderBy("_band")) - col("occurrences"),
        )
        .filter(
            array_contains(
                array([contains_position(p) for p in positions.values()]), True
            )
        )
        .drop("occurrences")
    )
    ranked_df = with_preceding_aggregates(
        salted_join(bucketed_df, target_buckets_df, bucket_keys, ["value"]),
        bucket_keys,
        ["value"],
        width_bucket(value, "_low", "_high", SLICES_PER_BAND),
        _below_in_band=(F.sum, col("occurrences")),
    ).withColumn("_below", col("_below") + zeroifnull("_below_in_band"))
    return ranked_df.groupBy(*keys, "size").agg(
        *(
            F.max(when(contains_position(p), col("value"))).alias(name)
            for name, p in positions.items()
        )
    )


def compute_medians(
    df: DataFrame, keys: Sequence[str], value: Column, name: str
) -> DataFrame:
    """Return each group's ``size`` and median, averaging the two middle values for an even size."""
    middle_df = compute_order_statistics(
        value_counts(df, keys, value),
        keys,
        lower=lambda size: shiftright(size + 1, 1),
        upper=lambda size: shiftright(size, 1) + 1,
    )
    return middle_df.select(
        *keys, "size", (col("lower") / 2 + col("upper") / 2).alias(name)
    )
