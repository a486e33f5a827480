"""Health reports for each farm's database clusters and control plane daemons.

A cluster is keyed by (farm, component), and its members are the hosts that report for it.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    asc_nulls_last,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    isnotnull,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from gaugeworks.functions.clock import FIVE_MINUTES, MINUTE, floor_time, shift_time
from gaugeworks.functions.numbers import log_scale_bucket
from gaugeworks.functions.series import decode_daemon_role
from gaugeworks.model import ROLE_READINGS
from gaugeworks.operators.joins import salted_join
from gaugeworks.operators.ordered import with_preceding_aggregates
from gaugeworks.operators.points import (
    has_plausible_timestamp,
    matches_labels,
    last_reading,
    points,
    filter_usable_samples,
)
from gaugeworks.session import checkpoint

IMPACT_PERIOD_SECONDS = 15 * MINUTE

_CLUSTER_KEYS = ("farm", "component")


def detect_cluster_elections(history: DataFrame) -> DataFrame:
    """Return one election per cluster term, excluding each cluster's lowest term.

    Terms are ordered by value rather than time, so a stale term from a lagging member doesn't count
    as a new election.
    """
    terms = (
        points(history.filter(matches_labels("cluster", metric="term")))
        .filter(has_plausible_timestamp())
        .groupBy(*_CLUSTER_KEYS, col("reading").alias("term"))
        .agg(
            F.min("event_ts").alias("first_seen"),
            count_distinct("host").alias("members"),
        )
    )
    numbered_terms = with_preceding_aggregates(
        checkpoint(terms),
        _CLUSTER_KEYS,
        ["term"],
        log_scale_bucket(col("term")),
        election_no=(F.sum, lit(1)),
        previous_term=(F.max, col("term")),
    )
    return numbered_terms.filter(isnotnull("election_no")).select(
        *_CLUSTER_KEYS,
        col("election_no").cast("int"),
        "term",
        "previous_term",
        "first_seen",
        "members",
    )


def compute_replication_lag(history: DataFrame) -> DataFrame:
    """Return each member's lag behind its cluster's highest log index per five-minute window."""
    log_indexes = history.filter(matches_labels("cluster", metric="highest_log_index"))
    member_indexes = _get_last_reading_per_window(log_indexes).withColumnRenamed(
        "reading", "log_index"
    )
    join_keys = [*_CLUSTER_KEYS, "window_start"]
    max_indexes = member_indexes.groupBy(*join_keys).agg(
        count("*").alias("members"), F.max("log_index").alias("leading_index")
    )
    lag = col("leading_index") - col("log_index")
    return salted_join(member_indexes, max_indexes, join_keys, ["host"]).select(
        *member_indexes.columns, "members", lag.alias("entries_behind")
    )


def count_northd_roles(history: DataFrame) -> DataFrame:
    """Count northd daemons by role per farm and five-minute window. Exactly one should be active."""
    daemons = _get_last_reading_per_window(
        history.filter(matches_labels("northd_status"))
    )
    role = decode_daemon_role(col("reading"))
    active_count = col("active_daemons")
    counts = daemons.groupBy("farm", "window_start").agg(
        *(
            count_if(role == name).alias(f"{name}_daemons")
            for name in (*ROLE_READINGS, "other")
        )
    )
    verdict = when(active_count == 0, "none_active").when(active_count == 1, "healthy")
    return counts.withColumn("verdict", verdict.otherwise("several_active"))


def compute_election_latency_impact(
    history: DataFrame, period_seconds: int = IMPACT_PERIOD_SECONDS
) -> DataFrame:
    """Return the count and mean of a farm's latencies in the periods before and after each election.

    Avoids a range join, which would pair every election with every nearby latency point. Time is
    split into buckets of ``period_seconds``, so any period is a suffix of one bucket plus a prefix
    of the next. Three marker rows per election are unioned with the latencies: one period before
    it, at the election, and one period after it. Running sums within each bucket then give the
    suffix and prefix totals for both periods.
    """
    election_keys = [*_CLUSTER_KEYS, "election_no", "first_seen"]
    markers = (
        detect_cluster_elections(history)
        .select(*election_keys, explode(lit([-1, 0, 1])).alias("mark"))
        .withColumn("event_ts", shift_time("first_seen", col("mark") * period_seconds))
    )
    latencies = (
        points(history.filter(matches_labels("stopwatch", info="short_term_average")))
        .groupBy("farm", "event_ts")
        .agg(count("*").alias("points"), F.sum("reading").alias("total"))
    )
    # Periods are start-inclusive, so a marker sorts before a latency row with the same timestamp.
    bucket_window = Window.partitionBy("farm", "bucket").rowsBetween(
        Window.unboundedPreceding, -1
    )
    windows_by_side = {
        "left": bucket_window.orderBy("event_ts", asc_nulls_last("mark")),
        "right": bucket_window.orderBy(desc("event_ts"), asc_nulls_first("mark")),
    }
    running_sums = {
        f"{name}_{side}": zeroifnull(F.sum(name).over(window))
        for name in ("points", "total")
        for side, window in windows_by_side.items()
    }
    marker_sums = (
        markers.unionByName(latencies, allowMissingColumns=True)
        .withColumn("bucket", floor_time("event_ts", period_seconds))
        .withColumns(running_sums)
        .filter(isnotnull("mark"))
    )

    def sum_period(start_marker: int, name: str) -> Column:
        partial_sum = when(col("mark") == start_marker, col(f"{name}_right"))
        return F.sum(
            partial_sum.when(col("mark") == start_marker + 1, col(f"{name}_left"))
        )

    return marker_sums.groupBy(*election_keys).agg(
        sum_period(-1, "points").alias("points_before"),
        try_divide(sum_period(-1, "total"), sum_period(-1, "points")).alias(
            "mean_before"
        ),
        sum_period(0, "points").alias("points_after"),
        try_divide(sum_period(0, "total"), sum_period(0, "points")).alias("mean_after"),
    )


def _get_last_reading_per_window(samples: DataFrame) -> DataFrame:
    """Return each daemon's last ``reading`` per five-minute window, omitting empty windows."""
    return (
        filter_usable_samples(samples)
        .groupBy(
            *_CLUSTER_KEYS,
            "host",
            floor_time("event_ts", FIVE_MINUTES).alias("window_start"),
        )
        .agg(last_reading())
    )
