"""Named queries on JSON records and the gauges they update."""

from pyspark.sql import DataFrame, SparkSession

from gaugeworks.analytics import cardinality, delivery
from gaugeworks.jobs import backfill, merges
from gaugeworks.model import SERIES
from gaugeworks.operators import gauges
from gaugeworks.operators.records import decode_records, filter_valid_records
from gaugeworks.session import work_folder
from gaugeworks.sources import tables


def decode_metric_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode records into typed columns and classify each as valid, legacy or malformed."""
    decoded = decode_records(tables.metric_records(spark, data_dir))
    return decoded.select(
        "record_id", "status", *SERIES, "sample_time", "event_ts", "reading"
    )


def upgrade_legacy_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate each numeric value in legacy flat records to a record in the current schema."""
    records = tables.metric_records(spark, data_dir)
    return (
        backfill.upgrade_records(records, work_folder(spark, "upgrade"))
        .read()
        .drop("payload")
    )


def latest_gauges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest value per series and its expiry status as of the latest arrival."""
    as_of = gauges.latest_arrival(tables.read_table(spark, data_dir, "metric_records"))
    return gauges.latest_gauges(_read_valid_records(spark, data_dir), as_of)


def gauge_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the label sets in each gauge family and flag the most common one."""
    return cardinality.summarize_family_label_sets(_read_valid_records(spark, data_dir))


def scrape_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct per-minute scrape snapshots to backfill monitoring after an outage."""
    return gauges.build_scrape_snapshots(_read_valid_records(spark, data_dir))


def scrape_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the series count and byte size of each family in each per-minute scrape."""
    return cardinality.compute_scrape_sizes(
        gauges.build_scrape_snapshots(_read_valid_records(spark, data_dir))
    )


def out_of_order_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find out-of-order records that overwrite a gauge with an older sample."""
    return delivery.find_out_of_order_updates(_read_valid_records(spark, data_dir))


def upsert_gauge_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the table of current gauge values from the archive, upsert new records and return it."""
    table = merges.GaugeTable(spark, work_folder(spark, "gauge-table"))
    table.seed(tables.metric_history(spark, data_dir))
    table.merge(tables.metric_records(spark, data_dir))
    return table.gauges.read()


def merge_records_into_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge new records into the archive and return one value per series and timestamp."""
    archive = merges.PointArchive(spark, work_folder(spark, "point-archive"))
    archive.seed(tables.read_history_for_shuffle(spark, data_dir))
    archive.merge(tables.metric_records(spark, data_dir))
    return archive.points.read().select(*SERIES, "event_ts", "reading", "merge_action")


def _read_valid_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_records(decode_records(tables.metric_records(spark, data_dir)))
