"""Capacity reports on daemon memory, cache and table utilization."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    max_by,
    regr_slope,
    struct,
    try_divide,
    when,
)

from gaugeworks.functions.clock import FIVE_MINUTES, HOUR, floor_time, seconds_between
from gaugeworks.model import SERIES
from gaugeworks.operators.gauges import latest_arrival
from gaugeworks.operators.joins import salted_join
from gaugeworks.operators.points import (
    has_plausible_timestamp,
    matches_labels,
    last_reading,
    points,
    pivot_metrics,
    filter_usable_samples,
)
from gaugeworks.operators.quantiles import compute_medians
from gaugeworks.session import checkpoint

ADDITIVE_METRIC_FAMILIES = ("dpctl_ct_stats", "memory", "other_count")

# An outlier needs at least MIN_PEERS peers and is over OUTLIER_MAD_THRESHOLD MADs from the median.
MIN_PEERS = 5
OUTLIER_MAD_THRESHOLD = 5

MIN_GROWTH_POINTS = 3
GROWTH_TOLERANCE = 1e-6


def sum_gauges_by_farm(history: DataFrame) -> DataFrame:
    """Sum the last reading of each series per farm, metric and five-minute window."""
    window_start = floor_time("event_ts", FIVE_MINUTES).alias("window_start")
    return (
        filter_usable_samples(
            history.filter(col("family").isin(*ADDITIVE_METRIC_FAMILIES))
        )
        .groupBy(*SERIES, window_start)
        .agg(last_reading())
        .groupBy("farm", "family", "metric", "window_start")
        .agg(
            count("*").alias("series_count"),
            F.sum("reading").alias("total_reading"),
            F.max("reading").alias("max_reading"),
        )
    )


def detect_memory_outliers(history: DataFrame) -> DataFrame:
    """Flag outliers by comparing each daemon's latest memory readings with the farm median.

    Spread is measured by the median absolute deviation (MAD), which is robust to outliers.
    """
    daemon_keys = ["host", "component"]
    peer_keys = ["farm", "metric"]
    latest_readings = checkpoint(
        filter_usable_samples(history.filter(matches_labels("memory")))
        .groupBy(*daemon_keys, "metric")
        .agg(F.max(struct("event_ts", "sample_id", "farm", "reading")).alias("last"))
        .select(*daemon_keys, "metric", "last.farm", "last.reading")
    )
    medians = compute_medians(latest_readings, peer_keys, col("reading"), "peer_median")
    with_medians = checkpoint(
        salted_join(
            latest_readings,
            medians.withColumnRenamed("size", "peers"),
            peer_keys,
            daemon_keys,
        )
    )
    abs_deviation = F.abs(col("reading") - col("peer_median"))
    peer_mads = compute_medians(
        with_medians, peer_keys, abs_deviation, "peer_mad"
    ).drop("size")
    is_outlier = (
        (col("peers") >= MIN_PEERS)
        & (col("peer_mad") > 0)
        & (abs_deviation > OUTLIER_MAD_THRESHOLD * col("peer_mad"))
    )
    return salted_join(with_medians, peer_mads, peer_keys, daemon_keys).withColumn(
        "is_outlier", is_outlier
    )


def memory_growth(history: DataFrame) -> DataFrame:
    """Return each memory series' least-squares slope per hour. Steady growth indicates a leak."""
    memory_samples = history.filter(matches_labels("memory"))
    # Measure time from the latest arrival instead of the Unix epoch to avoid losing precision.
    relative_seconds = seconds_between(latest_arrival(memory_samples), "event_ts")
    slope = regr_slope("reading", "seconds") * HOUR
    growth = when(F.abs(slope) < GROWTH_TOLERANCE, 0.0).otherwise(slope)
    return (
        points(memory_samples)
        .filter(has_plausible_timestamp())
        .withColumn("seconds", relative_seconds)
        .groupBy(*SERIES)
        .agg(
            count("*").alias("points"),
            max_by("reading", "event_ts").alias("last_reading"),
            growth.alias("growth_per_hour"),
        )
        .filter(col("points") >= MIN_GROWTH_POINTS)
    )


def compute_mac_table_utilization(history: DataFrame) -> DataFrame:
    """Return each switch's MAC table utilization and when it first reached capacity."""
    current_entries = col("current_mac_entries")
    max_entries = col("maximum_mac_entries")
    return (
        pivot_metrics(
            history, "fdb_stats", ["current_mac_entries", "maximum_mac_entries"]
        )
        .filter(max_entries > 0)
        .groupBy("farm", "host", "component")
        .agg(
            count("*").alias("pairs"),
            avg(current_entries / max_entries).alias("mean_fill"),
            F.max(current_entries / max_entries).alias("peak_fill"),
            count_if(current_entries >= max_entries).alias("full_pairs"),
            F.min(when(current_entries >= max_entries, col("event_ts"))).alias(
                "first_full_at"
            ),
        )
    )


def compute_flow_cache_usage(history: DataFrame) -> DataFrame:
    """Return the size and memory usage of enabled flow caches per farm and hour."""
    is_enabled = col("enable") == 1
    entries = when(is_enabled, col("total"))
    memory_kb = when(is_enabled, col("mem_usage"))
    return (
        pivot_metrics(history, "lflow_cache", ["enable", "total", "mem_usage"])
        .groupBy("farm", floor_time("event_ts", HOUR).alias("hour_start"))
        .agg(
            count("*").alias("reports"),
            count_if(~is_enabled).alias("disabled_reports"),
            avg(entries).alias("mean_entries"),
            F.max(memory_kb).alias("peak_kb"),
            try_divide(F.sum(memory_kb), F.sum(entries)).alias("kb_per_entry"),
        )
    )
