"""Two-feature least-squares models, solved in closed form from Spark aggregates."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    covar_pop,
    desc,
    expm1,
    greatest,
    inline,
    lag,
    least,
    lit,
    log1p,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from gaugeworks.functions.clock import HOUR, floor_time
from gaugeworks.model import SERIES
from gaugeworks.operators.joins import null_safe_join, salted_join
from gaugeworks.operators.ordered import with_lookback, top_per_group
from gaugeworks.operators.points import matches_labels, points, pivot_metrics
from gaugeworks.session import checkpoint

# Two features are treated as collinear once their squared cosine similarity reaches this value.
COLLINEARITY_THRESHOLD = 0.9999

HORIZONS = (1, 2, 3)
MIN_FORECAST_POINTS = 15

# Maximum forecast increase over the last reading, on the natural log scale.
_MAX_LOG_CHANGE = 5.0

# Floating-point sums depend on summation order. Rounding makes reruns reproducible.
_ROUNDING_DECIMALS = 6


def fit_cache_memory_model(history: DataFrame) -> DataFrame:
    """Estimate the kilobytes used per cached expression and per cached match for each farm."""
    x = col("cache_expr")
    y = col("cache_matches")
    target = col("mem_usage")
    per_expr, per_match = _solve_normal_equations(
        *map(F.sum, (x * x, x * y, y * y, x * target, y * target))
    )
    return (
        pivot_metrics(
            history, "lflow_cache", ["cache_expr", "cache_matches", "mem_usage"]
        )
        .groupBy("farm")
        .agg(
            F.count("*").alias("reports"),
            per_expr.alias("kb_per_expr"),
            per_match.alias("kb_per_match"),
        )
    )


def forecast_connection_counts(history: DataFrame) -> DataFrame:
    """Hold out the last three points of each connection count series and forecast them.

    Each series reverts to its own mean. For each horizon, one model pooled over all series predicts
    the change in log count from its deviation from that mean and its most recent change.
    ``naive``, the last training reading, is the baseline forecast.
    """
    counts = checkpoint(
        points(history.filter(matches_labels("dpctl_ct_stats"))).select(
            *SERIES, "event_ts", "reading"
        )
    )
    origins = checkpoint(_get_forecast_origins(counts))
    training = salted_join(
        counts, origins.select(*SERIES, "origin_ts"), SERIES, ["event_ts"]
    )
    moments = checkpoint(
        _compute_training_moments(training.filter(col("event_ts") <= col("origin_ts")))
    )
    reversion, momentum = _solve_normal_equations(
        *map(F.sum, ("xx", "xy", "yy", "xt", "yt"))
    )
    weights = moments.groupBy("horizon").agg(
        F.round(zeroifnull(reversion), _ROUNDING_DECIMALS).alias("reversion"),
        F.round(zeroifnull(momentum), _ROUNDING_DECIMALS).alias("momentum"),
    )
    log_count = _log_transform(col("naive"))
    log_change = col("reversion") * (log_count - col("usual_level")) + col(
        "momentum"
    ) * (log_count - _log_transform(col("before_naive")))
    baseline = greatest("naive", lit(0.0))
    forecast = baseline + (1 + baseline) * expm1(
        least(log_change, lit(_MAX_LOG_CHANGE))
    )
    predicted = greatest(
        when(forecast < float("inf"), forecast).otherwise(baseline), lit(0.0)
    )
    held_out = origins.select(*SERIES, "naive", "before_naive", inline("held_out"))
    return (
        null_safe_join(held_out, moments, [*SERIES, "horizon"])
        .join(weights, "horizon")
        .select(*SERIES, "event_ts", "actual", "naive", predicted.alias("predicted"))
    )


def _solve_normal_equations(
    xx: Column, xy: Column, yy: Column, xt: Column, yt: Column
) -> tuple[Column, Column]:
    """Return the weights of features x and y for target t, or nulls if x and y are collinear."""
    determinant = when(xy * xy < COLLINEARITY_THRESHOLD * xx * yy, xx * yy - xy * xy)
    x_weight = try_divide(xt * yy - yt * xy, determinant)
    y_weight = try_divide(yt * xx - xt * xy, determinant)
    return x_weight, y_weight


def _log_transform(count: Column) -> Column:
    return log1p(greatest(count, lit(0.0)))


def _get_forecast_origins(counts: DataFrame) -> DataFrame:
    """Return the held-out points and the last two training points of each series."""
    rank, num_held_out = col("place"), len(HORIZONS)
    target = struct(
        (num_held_out + 1 - rank).alias("horizon"),
        "event_ts",
        col("reading").alias("actual"),
    )
    return (
        top_per_group(counts, SERIES, [desc("event_ts")], num_held_out + 2)
        .groupBy(*SERIES)
        .agg(
            collect_list(when(rank <= num_held_out, target)).alias("held_out"),
            F.max(when(rank == num_held_out + 1, col("event_ts"))).alias("origin_ts"),
            F.max(when(rank == num_held_out + 1, col("reading"))).alias("naive"),
            F.max(when(rank == num_held_out + 2, col("reading"))).alias("before_naive"),
        )
    )


def _compute_training_moments(training: DataFrame) -> DataFrame:
    """Return centred sums of squares and products per series and horizon, skipping short series."""
    max_lag = max(HORIZONS) + 1

    def build_lags(window: WindowSpec) -> dict[str, Column]:
        return {f"lag_{n}": lag("level", n).over(window) for n in range(1, max_lag + 1)}

    def build_example(horizon: int) -> Column:
        origin = col(f"lag_{horizon}")
        return struct(
            lit(horizon).alias("horizon"),
            origin.alias("x"),
            (origin - col(f"lag_{horizon + 1}")).alias("y"),
            (col("level") - origin).alias("t"),
        )

    log_counts = training.select(
        *SERIES, "event_ts", _log_transform(col("reading")).alias("level")
    )
    lagged = with_lookback(
        log_counts,
        SERIES,
        ["event_ts"],
        floor_time("event_ts", 4 * HOUR),
        max_lag,
        build_lags,
    )
    column_pairs = ("xx", "xy", "yy", "xt", "yt")
    return (
        lagged.select(
            *SERIES, "level", inline(array([build_example(h) for h in HORIZONS]))
        )
        .groupBy(*SERIES, "horizon")
        .agg(
            F.count("*").alias("examples"),
            F.round(avg("level"), _ROUNDING_DECIMALS).alias("usual_level"),
            *((covar_pop(*pair) * F.count("*")).alias(pair) for pair in column_pairs),
        )
        .filter(col("examples") + max_lag + len(HORIZONS) >= MIN_FORECAST_POINTS)
    )
