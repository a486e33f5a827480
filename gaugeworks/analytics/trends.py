"""Time series resampling, smoothing, anomaly detection and latency trends."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    explode,
    isnan,
    isnull,
    percentile_approx,
    stddev_samp,
    struct,
    try_divide,
    unix_seconds,
)

from gaugeworks.functions.clock import (
    DAY,
    FIVE_MINUTES,
    HOUR,
    ceil_time,
    floor_time,
    shift_time,
)
from gaugeworks.functions.numbers import is_finite
from gaugeworks.model import SERIES
from gaugeworks.operators.ordered import with_lookback
from gaugeworks.operators.points import (
    matches_labels,
    last_reading,
    points,
    filter_usable_samples,
)
from gaugeworks.operators.smoothing import smooth_exponentially

SMOOTHING_WEIGHT = 0.25
BASELINE_POINTS = 12
ANOMALY_Z_SCORE = 4.0

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
LATENCY_QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}


def resample_series(
    history: DataFrame, step_seconds: int = FIVE_MINUTES, fill_steps: int = 2
) -> DataFrame:
    """Resample each series to a regular interval of ``step_seconds``.

    Each grid timestamp is forward-filled from the latest point less than ``fill_steps`` steps old.
    Values are not interpolated, and longer gaps are left unfilled.
    """
    first_grid_ts = ceil_time("event_ts", step_seconds)
    grid = array(
        [shift_time(first_grid_ts, i * step_seconds) for i in range(fill_steps)]
    )
    return (
        filter_usable_samples(history)
        .withColumn("grid_ts", explode(grid))
        .groupBy(*SERIES, "grid_ts")
        .agg(F.max("event_ts").alias("source_ts"), last_reading())
    )


def smoothed_series(history: DataFrame, weight: float = SMOOTHING_WEIGHT) -> DataFrame:
    """Apply exponential smoothing to the five-second event rates, one step per point."""
    rates = points(history.filter(matches_labels("coverage", interval_label="info_5s")))
    return smooth_exponentially(rates, SERIES, weight)


def detect_rolling_anomalies(
    history: DataFrame,
    baseline_points: int = BASELINE_POINTS,
    z_threshold: float = ANOMALY_Z_SCORE,
) -> DataFrame:
    """Return rate and latency points whose absolute rolling z-score exceeds ``z_threshold``.

    A point is skipped if its baseline of preceding points is too short or has zero variance.
    """

    def compute_baseline_stats(window: WindowSpec) -> dict[str, Column]:
        baseline_window = window.rowsBetween(-baseline_points, -1)
        return {
            "baseline_mean": avg("reading").over(baseline_window),
            "deviation": stddev_samp("reading").over(baseline_window),
        }

    is_monitored = (
        matches_labels("coverage", interval_label="info_1m") | _is_recent_timing()
    )
    day = floor_time("event_ts", DAY)
    with_baseline = with_lookback(
        points(history.filter(is_monitored)),
        SERIES,
        ["event_ts"],
        day,
        baseline_points,
        compute_baseline_stats,
    )
    z_score = try_divide(col("reading") - col("baseline_mean"), "deviation")
    return with_baseline.select(
        *SERIES, "event_ts", "reading", "baseline_mean", z_score.alias("z_score")
    ).filter((F.abs("z_score") > z_threshold) & ~isnan("z_score"))


def compute_operation_latency_trends(history: DataFrame) -> DataFrame:
    """Return p95 latency statistics per operation, farm and hour, with the hour-over-hour ratio."""
    slowest_first = struct(-col("reading"), isnull("host"), "host")
    hourly_stats = (
        points(history.filter(matches_labels("stopwatch", info="percentile_95th")))
        .groupBy("farm", "metric", floor_time("event_ts", HOUR).alias("hour_start"))
        .agg(
            count("*").alias("points"),
            avg("reading").alias("mean_p95"),
            F.max("reading").alias("max_p95"),
            F.min(slowest_first)["host"].alias("worst_host"),
        )
    )
    hourly_window = Window.partitionBy("farm", "metric").orderBy(
        unix_seconds("hour_start")
    )
    previous_hour_mean = F.max("mean_p95").over(
        hourly_window.rangeBetween(-HOUR, -HOUR)
    )
    return hourly_stats.withColumn(
        "change_ratio", try_divide("mean_p95", previous_hour_mean)
    )


def estimate_latency_quantiles(history: DataFrame) -> DataFrame:
    """Estimate median and tail latency per operation and farm, using bounded memory."""
    estimates = percentile_approx(
        "reading", list(LATENCY_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        history.filter(_is_recent_timing() & is_finite(col("reading")))
        .select("sample_id", "farm", "metric", "reading")
        .distinct()
        .groupBy("farm", "metric")
        .agg(
            count("*").alias("samples"),
            *(estimates[i].alias(name) for i, name in enumerate(LATENCY_QUANTILES)),
        )
    )


def _is_recent_timing() -> Column:
    return matches_labels("stopwatch", info="short_term_average")
