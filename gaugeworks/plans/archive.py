"""Named queries that index, reshape and export the sample archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_micros

from gaugeworks.analytics import cardinality, counters, rule_audits, trends
from gaugeworks.functions.clock import HOUR, floor_time, from_micros
from gaugeworks.jobs import archive
from gaugeworks.jobs.retention import SampleArchive
from gaugeworks.operators.exposition import parse_timestamped_lines
from gaugeworks.operators.farms import FarmRules
from gaugeworks.session import work_folder
from gaugeworks.sources import tables

RETENTION_SECONDS = 2 * HOUR


def series_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every archived series with a stable identifier and its lifetime."""
    return cardinality.build_series_catalog(
        tables.read_history_for_shuffle(spark, data_dir)
    )


def label_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labels and values that drive series cardinality in each family."""
    return cardinality.compute_label_cardinality(tables.metric_history(spark, data_dir))


def series_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the series that are active, appear and disappear in each hour."""
    return cardinality.compute_series_churn(tables.metric_history(spark, data_dir))


def approx_heavy_emitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the host and family pairs that account for at least 0.5% of the archive's rows."""
    return cardinality.find_heavy_hitters(tables.metric_history(spark, data_dir))


def host_farm_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each host's farm label history as validity periods."""
    return rule_audits.build_host_farm_history(tables.metric_history(spark, data_dir))


def counter_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute increases and rates for every cumulative counter, accounting for resets."""
    return counters.counter_rates(tables.metric_history(spark, data_dir))


def resample_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample all series to a five-minute grid, forward-filling gaps shorter than ten minutes."""
    return trends.resample_series(tables.metric_history(spark, data_dir))


def smoothed_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five-second event rates, exponentially smoothed to prevent alert flapping."""
    return trends.smoothed_series(tables.metric_history(spark, data_dir))


def approx_active_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate active series counts by farm and hour from persisted sketches."""
    sketches = archive.SeriesSketches(spark, work_folder(spark, "series-sketches"))
    sketches.build(tables.metric_history(spark, data_dir))
    return sketches.estimates()


def hourly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the hourly rollup through the last full hour, then refresh it with the remaining data."""
    history_df = tables.metric_history(spark, data_dir)
    rollup = archive.HourlyRollup(spark, work_folder(spark, "hourly-rollup"))
    (last_hour,) = history_df.agg(
        unix_micros(floor_time(F.max("arrived_at"), HOUR))
    ).first()
    if last_hour is not None:
        rollup.refresh(history_df, until=from_micros(last_hour))
        rollup.refresh(history_df)
    return rollup.table.read()


def expire_and_compact_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a copy of the archive without expired, duplicate, superseded or unusable samples."""
    sample_archive = SampleArchive(spark, work_folder(spark, "sample-archive"))
    sample_archive.add(tables.metric_history(spark, data_dir))
    sample_archive.maintain(RETENTION_SECONDS)
    return sample_archive.samples.read()


def relabel_history_farms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the proposed rules to an archive copy and return each sample's old and new farm."""
    rules = FarmRules(tables.proposed_farm_rules(spark, data_dir))
    history_df = tables.read_history_for_shuffle(spark, data_dir)
    relabelled_df = archive.relabel_farms(
        history_df, rules, work_folder(spark, "relabelled")
    ).read()
    is_changed = ~col("farm").eqNullSafe(col("old_farm"))
    return relabelled_df.select(
        "sample_id", "host", "old_farm", "farm", is_changed.alias("changed")
    )


def backfill_exposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the whole archive as timestamped exposition text and return the parsed lines."""
    history_df = tables.read_history_for_shuffle(spark, data_dir)
    folder = archive.export_exposition(
        history_df, work_folder(spark, "exposition"), "gzip"
    )
    return parse_timestamped_lines(folder.read())
