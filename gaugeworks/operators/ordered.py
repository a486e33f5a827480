"""Skew-resistant window operations that never collect all rows of a key in one task.

A window partitioned only by key sends a hot key to a single task. Here the caller also supplies a
*slice*: a value that is non-decreasing in the sort order, such as a timestamp floored to the hour.
Rows are sorted within each key and slice, and only a few rows per slice are processed across slices.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, col, expr, lag, lead, lit

Aggregate = Callable[[str], Column]

HOT_KEY_FRACTION = 0.001


def with_lookback(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    slice_by: Column,
    lookback_rows: int,
    build_columns: Callable[[WindowSpec], dict[str, Column]],
) -> DataFrame:
    """Add window columns that read at most ``lookback_rows`` preceding rows.

    Rows with fewer predecessors are dropped. Most rows are computed within their own slice. The
    first rows of a slice use a second window over just the first and last ``lookback_rows`` rows
    of every slice.
    """
    slice_window = Window.partitionBy(*keys, "_slice").orderBy(*order_by)
    key_window = Window.partitionBy(*keys).orderBy(*order_by)
    flagged_df = df.withColumn("_slice", slice_by).withColumns(
        {
            **build_columns(slice_window),
            "_opens": lag(lit(False), lookback_rows, True).over(slice_window),
            "_closes": lead(lit(False), lookback_rows, True).over(slice_window),
        }
    )
    has_full_lookback = lag(lit(True), lookback_rows, False).over(key_window)
    boundary_df = (
        flagged_df.filter(col("_opens") | col("_closes"))
        .withColumns({**build_columns(key_window), "_has_enough": has_full_lookback})
        .filter(col("_opens") & col("_has_enough"))
        .drop("_has_enough")
    )
    return (
        flagged_df.filter(~col("_opens"))
        .unionByName(boundary_df)
        .drop("_slice", "_opens", "_closes")
    )


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    slice_by: Column,
    lag_columns: Sequence[str],
) -> DataFrame:
    """Add ``previous_NAME`` for each of ``lag_columns``, dropping each key's first row."""

    def build_lag_columns(window: WindowSpec) -> dict[str, Column]:
        return {f"previous_{name}": lag(name).over(window) for name in lag_columns}

    return with_lookback(df, keys, order_by, slice_by, 1, build_lag_columns)


def with_preceding_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    slice_by: Column,
    **aggregates: tuple[Aggregate, Column],
) -> DataFrame:
    """Add aggregates over all preceding rows of the same key; null on a key's first row.

    Each aggregate is ``name=(function, value)``. The function must be able to merge its own partial
    results, as ``sum``, ``min`` and ``max`` can. The aggregate of all earlier slices is prepended
    to each slice as one carry-in row. ``df`` is read twice.
    """
    values_df = df.withColumns(
        {"_slice": slice_by, **{name: value for name, (_, value) in aggregates.items()}}
    )
    agg_exprs = {name: agg_fn(name) for name, (agg_fn, _) in aggregates.items()}

    def aggregate_preceding(window: WindowSpec) -> dict[str, Column]:
        frame = window.rowsBetween(Window.unboundedPreceding, -1)
        return {name: aggregate.over(frame) for name, aggregate in agg_exprs.items()}

    carry_in_df = (
        values_df.groupBy(*keys, "_slice")
        .agg(*(aggregate.alias(name) for name, aggregate in agg_exprs.items()))
        .withColumns(aggregate_preceding(Window.partitionBy(*keys).orderBy("_slice")))
    )
    slice_window = Window.partitionBy(*keys, "_slice").orderBy(
        asc_nulls_first("_is_row"), *order_by
    )
    return (
        values_df.withColumn("_is_row", lit(True))
        .unionByName(carry_in_df, allowMissingColumns=True)
        .withColumns(aggregate_preceding(slice_window))
        .filter("_is_row")
        .drop("_slice", "_is_row")
    )


def is_hot_key(df: DataFrame, keys: Sequence[str]) -> Column:
    """Return a predicate that matches every key holding a significant fraction of the rows.

    This lets callers use fine-grained slices for hot keys only, as other keys don't benefit. One
    pass with a frequent-items sketch finds them and returns at most ``1 / HOT_KEY_FRACTION`` keys.
    """
    key_hash = f"xxhash64({', '.join(keys)})"
    (hot_hashes,) = (
        df.selectExpr(f"{key_hash} AS key").freqItems(["key"], HOT_KEY_FRACTION).first()
    )
    return expr(
        f"{key_hash} IN ({', '.join(map(str, hot_hashes))})" if hot_hashes else "false"
    )


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows per key, with their 1-based row number as ``place``.

    Spark limits every group to ``limit`` rows before the shuffle, so large groups don't cause skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= limit)
