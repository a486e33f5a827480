"""Gauge semantics: each series holds its most recently received value until its TTL expires.

Updates are ordered by arrival time, not event time, so a late-arriving sample overwrites a newer one.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    isnull,
    sequence,
    struct,
    when,
)

from gaugeworks.functions.clock import (
    MINUTE,
    ceil_time,
    floor_time,
    format_sample_time,
    latest_value,
    shift_time,
)
from gaugeworks.model import GAUGE_TTL_SECONDS, SERIES


def last_arrived(number: str) -> Column:
    """Aggregate a numeric column to its latest value by ``arrived_at``, then ``record_id``."""
    return latest_value(number, "arrived_at", "record_id")


def latest_arrival(df: DataFrame) -> Column:
    """Return the maximum ``arrived_at``, which batch jobs use as the current time."""
    return df.agg(F.max("arrived_at")).scalar()


def has_expired(
    updated_at: Column | str, now: Column, ttl_seconds: int = GAUGE_TTL_SECONDS
) -> Column:
    """Return whether the time since a gauge's last update exceeds its TTL."""
    return shift_time(updated_at, ttl_seconds) < now


def latest_gauges(valid_records: DataFrame, now: Column) -> DataFrame:
    """Return the latest record, update count and expiry flag for each series.

    Spark falls back to a sort aggregate when the aggregation buffer contains a string. To avoid
    sorting every row, records are pre-aggregated with a hash aggregate: parsed sample times are
    aggregated numerically, and unparseable ones become part of the grouping key.
    """
    unparsed_time = when(isnull("event_ts"), col("sample_time")).alias("unreadable")
    preaggregated = valid_records.groupBy(*SERIES, unparsed_time).agg(
        F.max("arrived_at").alias("arrived_at"),
        *map(last_arrived, ["record_id", "event_ts", "reading"]),
        count("*").alias("updates"),
    )
    latest = F.max(
        struct("arrived_at", "record_id", "unreadable", "event_ts", "reading")
    )
    gauges = preaggregated.groupBy(*SERIES).agg(
        latest.alias("last"), F.sum("updates").alias("updates")
    )
    return gauges.select(
        *SERIES,
        "last.record_id",
        coalesce("last.unreadable", format_sample_time("last.event_ts")).alias(
            "sample_time"
        ),
        "last.reading",
        col("last.arrived_at").alias("updated_at"),
        "updates",
        has_expired("last.arrived_at", now).alias("expired"),
    )


def build_scrape_snapshots(valid_records: DataFrame) -> DataFrame:
    """Return a snapshot of the gauges visible to a scrape at each minute boundary."""
    first_scrape = ceil_time("arrived_at", MINUTE)
    last_scrape = floor_time(shift_time("arrived_at", GAUGE_TTL_SECONDS), MINUTE)
    scrape_times = sequence(first_scrape, last_scrape, expr("INTERVAL 1 MINUTE"))
    exploded = valid_records.withColumn("scrape_at", explode(scrape_times))
    return exploded.groupBy("scrape_at", *SERIES).agg(
        last_arrived("reading"), F.max("arrived_at").alias("updated_at")
    )
