"""Schemas and readers for the input tables, each stored as ``NAME.parquet`` in one directory."""

from pyspark.sql import DataFrame, SparkSession

from gaugeworks.model import SERIES_SCHEMA
from gaugeworks.session import read_with_small_partitions, apply_workload_defaults

SPREAD_BELOW_BYTES_PER_CORE = 4 * 2**20

_BROKER_METADATA_SCHEMA = (
    "topic string, partition_id bigint, msg_offset bigint, arrived_at timestamp"
)

RAW_MESSAGES_SCHEMA = f"message_id bigint, {_BROKER_METADATA_SCHEMA}, payload binary"
METRIC_RECORDS_SCHEMA = f"record_id bigint, {_BROKER_METADATA_SCHEMA}, payload string"
METRIC_HISTORY_SCHEMA = f"sample_id bigint, arrived_at timestamp, event_ts timestamp, {SERIES_SCHEMA}, reading double"
SERVICE_LOGS_SCHEMA = "line_id bigint, instance_name string, log_line string"
FARM_RULES_SCHEMA = "rule_rank bigint, host_pattern string, farm string"
FARM_RULE_FILES_SCHEMA = "file_id bigint, deployed_at timestamp, yaml_text string"

SCHEMAS = {
    "raw_messages": RAW_MESSAGES_SCHEMA,
    "metric_records": METRIC_RECORDS_SCHEMA,
    "metric_history": METRIC_HISTORY_SCHEMA,
    "service_logs": SERVICE_LOGS_SCHEMA,
    "farm_rules": FARM_RULES_SCHEMA,
    "proposed_farm_rules": FARM_RULES_SCHEMA,
    "farm_rule_files": FARM_RULE_FILES_SCHEMA,
}


def get_table_path(data_dir: str, table: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet file or directory with an explicit schema."""
    apply_workload_defaults(spark)
    return spark.read.schema(schema).parquet(path)


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table from the data directory without repartitioning it."""
    return read(spark, get_table_path(data_dir, table), SCHEMAS[table])


def repartition_small_input(
    df: DataFrame, size_bytes: float | None = None
) -> DataFrame:
    """Repartition a small input across all cores before expensive parsing.

    A small input has too few row groups to use every core. A larger input already has enough
    parallelism and is returned without a shuffle. Streaming inputs require ``size_bytes``.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if size_bytes is None:
        size_bytes = int(
            str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
        )
    if size_bytes > num_cores * SPREAD_BELOW_BYTES_PER_CORE:
        return df
    return df.repartition(num_cores, df.columns[0])


def raw_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the dump of the converter's input topic."""
    return repartition_small_input(read_table(spark, data_dir, "raw_messages"))


def metric_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the dump of the exporter's input topic."""
    return repartition_small_input(read_table(spark, data_dir, "metric_records"))


def metric_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive of delivered samples."""
    return read_table(spark, data_dir, "metric_history")


def read_history_for_shuffle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive in small partitions to avoid spills in jobs that shuffle every row."""
    apply_workload_defaults(spark)
    return read_with_small_partitions(
        spark, lambda session: metric_history(session, data_dir)
    )


def service_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the log lines collected from the converter instances."""
    return repartition_small_input(read_table(spark, data_dir, "service_logs"))


def farm_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the active farm rules."""
    return read_table(spark, data_dir, "farm_rules")


def proposed_farm_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the farm rules proposed to replace the active ones."""
    return read_table(spark, data_dir, "proposed_farm_rules")


def farm_rule_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the deployed versions of the rule file."""
    return read_table(spark, data_dir, "farm_rule_files")
