"""Build clean time series from the archive, which has duplicates, corrections and unusable rows.

A *point* is the canonical sample for a series and timestamp: of those with a finite reading, the
one with the highest ``sample_id``. Filter the archive by label before calling these functions so
that the filter is pushed down to the file scan.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, max_by, when

from gaugeworks.functions.clock import DAY, floor_time, latest_value, seconds_between
from gaugeworks.functions.numbers import is_finite
from gaugeworks.model import SERIES
from gaugeworks.operators.ordered import with_previous
from gaugeworks.operators.placement import PERIOD, by_source


def matches_labels(family: str, **labels: str | Sequence[str]) -> Column:
    """Return a predicate that matches a family and, for each label, the given value or values."""
    condition = col("family") == family
    for label, allowed in labels.items():
        condition &= col(label).isin(
            [allowed] if isinstance(allowed, str) else list(allowed)
        )
    return condition


def is_usable() -> Column:
    """Return whether a sample has an event timestamp and a finite reading."""
    return isnotnull("event_ts") & is_finite(col("reading"))


def filter_usable_samples(history_df: DataFrame) -> DataFrame:
    """Keep the rows that have an event timestamp and a finite reading."""
    return history_df.filter(is_usable())


def deduplicate_samples(history_df: DataFrame) -> DataFrame:
    """Drop exact duplicates. Requires the series columns and ``arrived_at``; others are optional."""
    return by_source(history_df, "arrived_at").distinct().drop(PERIOD)


def points(
    history_df: DataFrame,
    partitioner: Callable[[DataFrame], DataFrame] = by_source,
    keep_period: bool = False,
) -> DataFrame:
    """Return one row per series and ``event_ts``, with the archive's columns.

    Args:
        history_df: The sample archive.
        partitioner: Performs the only shuffle. Choose one that the next step can also reuse.
        keep_period: Whether to keep the ``PERIOD`` column used for partitioning.
    """
    points_df = (
        partitioner(filter_usable_samples(history_df))
        .groupBy(*SERIES, "event_ts", PERIOD)
        .agg(
            F.max("sample_id").alias("sample_id"),
            max_by("arrived_at", "sample_id").alias("arrived_at"),
            max_by("reading", "sample_id").alias("reading"),
        )
    )
    return points_df if keep_period else points_df.drop(PERIOD)


def last_reading() -> Column:
    """Aggregate usable samples to the ``reading`` of their latest point.

    Ties are broken by ``sample_id``, so there is no need to deduplicate with :func:`points` first.
    """
    return latest_value("reading", "event_ts", "sample_id")


def has_plausible_timestamp() -> Column:
    """Return whether event time is within a day of arrival, ruling out e.g. clocks left at 1970."""
    return F.abs(seconds_between("event_ts", "arrived_at")) <= DAY


def with_previous_point(points_df: DataFrame) -> DataFrame:
    """Add ``previous_event_ts`` and ``previous_reading``, dropping each series' first point."""
    period = col(PERIOD) if PERIOD in points_df.columns else floor_time("event_ts", DAY)
    return with_previous(
        points_df, SERIES, ["event_ts"], period, ["event_ts", "reading"]
    )


def compute_counter_deltas(history_df: DataFrame) -> DataFrame:
    """Return the ``increase`` and ``elapsed_seconds`` between a counter's consecutive points.

    A decrease means the counter was reset by a restart (``was_reset``), so the entire new reading
    counts as the increase. Negative readings mean "unknown" and are skipped.
    """
    reading = col("reading")
    previous = col("previous_reading")
    points_df = points(
        history_df, lambda df: by_source(df, seconds=DAY), keep_period=True
    )
    return with_previous_point(points_df.filter(reading >= 0)).select(
        *SERIES,
        "event_ts",
        seconds_between("previous_event_ts", "event_ts").alias("elapsed_seconds"),
        when(reading < previous, reading)
        .otherwise(reading - previous)
        .alias("increase"),
        (reading < previous).alias("was_reset"),
    )


def pivot_metrics(
    history_df: DataFrame, family: str, metrics: Sequence[str]
) -> DataFrame:
    """Pivot points to one column per metric, grouped by timestamp and all other labels.

    Rows missing any of the metrics are dropped.
    """
    readings = [
        max_by("reading", when(col("metric") == metric, col("sample_id"))).alias(metric)
        for metric in metrics
    ]
    return (
        filter_usable_samples(history_df.filter(matches_labels(family, metric=metrics)))
        .groupBy(*(label for label in SERIES if label != "metric"), "event_ts")
        .agg(*readings)
        .dropna(subset=list(metrics))
    )
