"""Series and label cardinality reports. Cardinality drives the exporter's memory usage."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    isnotnull,
    octet_length,
    row_number,
    struct,
    when,
)

from gaugeworks.functions.clock import HOUR, floor_time
from gaugeworks.functions.series import label_names, series_key
from gaugeworks.model import LABELS, SERIES
from gaugeworks.operators.exposition import format_type_line, format_sample_line
from gaugeworks.operators.gauges import latest_arrival
from gaugeworks.operators.points import deduplicate_samples

# A heavy hitter accounts for at least 1/N of the archived rows, where N is this value.
HEAVY_HITTER_SHARE_DENOMINATOR = 200


def build_series_catalog(history: DataFrame) -> DataFrame:
    """Return each archived series with a stable key, sample count, and first and last arrival."""
    series_stats = (
        deduplicate_samples(history.select("sample_id", "arrived_at", *SERIES))
        .groupBy(*SERIES)
        .agg(
            count("*").alias("samples"),
            F.min("arrived_at").alias("first_arrival"),
            F.max("arrived_at").alias("last_arrival"),
        )
    )
    return series_stats.select(series_key().alias("series_key"), "*")


def summarize_family_label_sets(valid_records: DataFrame) -> DataFrame:
    """Return each family's label sets, flagging the one with the most series as ``is_usual``."""
    label_sets = (
        valid_records.groupBy(*SERIES)
        .agg(count("*").alias("records"))
        .groupBy("family", label_names().alias("label_names"))
        .agg(count("*").alias("series_count"), F.sum("records").alias("records"))
    )
    rank_window = Window.partitionBy("family").orderBy(
        desc("series_count"), "label_names"
    )
    return label_sets.withColumn("is_usual", row_number().over(rank_window) == 1)


def compute_scrape_sizes(snapshots: DataFrame) -> DataFrame:
    """Return the series count, host count and exposition size in bytes per scrape and family."""
    sample_bytes, header_bytes = (
        octet_length(line) + len("\n")
        for line in (format_sample_line(), format_type_line())
    )
    return snapshots.groupBy("scrape_at", "family").agg(
        count("*").alias("series_count"),
        count_distinct("host").alias("hosts"),
        (header_bytes + F.sum(sample_bytes)).alias("text_bytes"),
    )


def compute_label_cardinality(history: DataFrame) -> DataFrame:
    """Return the series count, cardinality and most frequent value per family and label."""
    label_value_counts = (
        history.select(*SERIES)
        .distinct()
        .unpivot("family", list(LABELS), "label_name", "value")
        .filter(isnotnull("value"))
        .groupBy("family", "label_name", "value")
        .agg(count("*").alias("series"))
    )
    return label_value_counts.groupBy("family", "label_name").agg(
        F.sum("series").alias("series_count"),
        count("*").alias("distinct_values"),
        F.min(struct(-col("series"), "value"))["value"].alias("top_value"),
        F.max("series").alias("top_series"),
    )


def compute_series_churn(history: DataFrame) -> DataFrame:
    """Count active, new and ended series per family, farm and hour.

    No series counts as ended in the archive's last hour, which may be incomplete. Each series is
    deduplicated to one row per hour before the window functions run.
    """
    series_hours = history.select(
        *SERIES, floor_time("arrived_at", HOUR).alias("hour_start")
    ).distinct()
    hour = col("hour_start")
    series_window = Window.partitionBy(*SERIES)
    counts = (
        series_hours.withColumns(
            {
                "is_first": hour == F.min(hour).over(series_window),
                "is_last": hour == F.max(hour).over(series_window),
            }
        )
        .groupBy("family", "farm", "hour_start")
        .agg(
            count("*").alias("active_series"),
            count_if("is_first").alias("new_series"),
            count_if("is_last").alias("ended_series"),
        )
    )
    is_complete_hour = hour < floor_time(latest_arrival(history), HOUR)
    return counts.withColumn(
        "ended_series", when(is_complete_hour, col("ended_series")).otherwise(0)
    )


def find_heavy_hitters(
    history: DataFrame, one_in: int = HEAVY_HITTER_SHARE_DENOMINATOR
) -> DataFrame:
    """Return the (host, family) pairs that account for at least ``1 / one_in`` of all rows.

    Counts are exact. Partial aggregation before the shuffle makes them about as cheap as a sketch.
    """
    return (
        history.groupBy("host", "family")
        .agg(count("*").alias("rows_estimate"))
        .withColumn("total_rows", history.agg(count("*")).scalar())
        .filter(col("rows_estimate") * one_in >= col("total_rows"))
    )
