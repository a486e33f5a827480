"""Named queries on the operational health of topics, shippers and converter instances."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from gaugeworks.analytics import delivery, service_logs, shippers
from gaugeworks.sources import tables


def partition_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit both topics for missing offsets and partition skew."""

    def audit_table(table: str) -> DataFrame:
        partitions = delivery.audit_topic_partitions(
            tables.read_table(spark, data_dir, table)
        )
        return partitions.select(lit(table).alias("source_table"), "*")

    return audit_table("raw_messages").unionByName(audit_table("metric_records"))


def repeated_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate payloads sent by shippers and report the wasted bytes."""
    return delivery.find_duplicate_deliveries(
        tables.read_table(spark, data_dir, "raw_messages")
    )


def shipper_file_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report bytes lost in transit and redelivered lines for each host's log files."""
    return shippers.find_shipper_file_gaps(tables.raw_messages(spark, data_dir))


def conflicting_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find conflicting samples for the same series and timestamp, e.g. from hostname collisions."""
    return delivery.find_conflicting_samples(tables.metric_history(spark, data_dir))


def delivery_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sample delivery delay per host to reveal stalled shippers and clock skew."""
    return delivery.delivery_delay(tables.metric_history(spark, data_dir))


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which a host reported no samples, including ongoing gaps."""
    return delivery.reporting_gaps(tables.metric_history(spark, data_dir))


def parse_service_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse converter logs into typed columns and flag malformed lines."""
    return service_logs.parse_service_logs(tables.service_logs(spark, data_dir))


def service_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly throughput, warnings and errors for each converter instance."""
    return service_logs.service_error_rates(tables.service_logs(spark, data_dir))


def service_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize converter logs into runs with start time, consumed volume and end status."""
    return service_logs.sessionize_service_runs(tables.service_logs(spark, data_dir))


def consumed_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find skipped or reprocessed messages from the consumer offsets in the logs."""
    return service_logs.find_consumer_offset_gaps(tables.service_logs(spark, data_dir))
