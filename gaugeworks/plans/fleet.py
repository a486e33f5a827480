"""Named queries on the health and capacity of the fleet."""

from pyspark.sql import DataFrame, SparkSession

from gaugeworks.analytics import capacity, control_plane, counters, trends
from gaugeworks.sources import tables


def daemon_restarts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect daemon restarts from event counter resets."""
    return counters.daemon_restarts(tables.metric_history(spark, data_dir))


def farm_coverage_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up event totals by farm, component and counter, with subtotals at each level."""
    return counters.farm_coverage_rollup(tables.metric_history(spark, data_dir))


def top_coverage_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten busiest (host, event counter) pairs per farm and hour."""
    return counters.top_coverage_counters(tables.metric_history(spark, data_dir))


def busiest_ports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten switch ports by traffic in each farm."""
    return counters.busiest_ports(tables.metric_history(spark, data_dir))


def port_loss_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute packet drop and error ratios per switch port and direction."""
    return counters.port_loss_ratios(tables.metric_history(spark, data_dir))


def engine_recompute_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often each engine node falls back to a full recomputation."""
    return counters.engine_recompute_share(tables.metric_history(spark, data_dir))


def farm_gauge_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum connections, memory metrics and generic counts per farm at five-minute intervals."""
    return capacity.sum_gauges_by_farm(tables.metric_history(spark, data_dir))


def peer_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each daemon's latest memory metrics with its farm peers to detect outliers."""
    return capacity.detect_memory_outliers(tables.metric_history(spark, data_dir))


def memory_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the growth rate of each memory metric to help detect leaks."""
    return capacity.memory_growth(tables.metric_history(spark, data_dir))


def mac_table_pressure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MAC table utilization for each switch."""
    return capacity.compute_mac_table_utilization(
        tables.metric_history(spark, data_dir)
    )


def flow_cache_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute flow cache size, memory usage and downtime per farm and hour."""
    return capacity.compute_flow_cache_usage(tables.metric_history(spark, data_dir))


def rolling_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect rate and timing anomalies against the previous twelve points of each series."""
    return trends.detect_rolling_anomalies(tables.metric_history(spark, data_dir))


def operation_latency_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute tail latency, its change and the slowest host per operation, farm and hour."""
    return trends.compute_operation_latency_trends(
        tables.metric_history(spark, data_dir)
    )


def approx_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail latency per operation and farm."""
    return trends.estimate_latency_quantiles(tables.metric_history(spark, data_dir))


def cluster_elections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect leader elections in each database cluster."""
    return control_plane.detect_cluster_elections(
        tables.metric_history(spark, data_dir)
    )


def cluster_replication_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each database member's log replication lag behind the most up-to-date member."""
    return control_plane.compute_replication_lag(tables.metric_history(spark, data_dir))


def election_latency_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a farm's operation latency in the 15 minutes before and after each election."""
    return control_plane.compute_election_latency_impact(
        tables.metric_history(spark, data_dir)
    )


def northd_active_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check at five-minute intervals whether each farm has exactly one active control daemon."""
    return control_plane.count_northd_roles(tables.metric_history(spark, data_dir))
