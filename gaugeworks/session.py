"""Spark session configuration and shared storage for intermediate results."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# An input split of this size from a sample or payload file expands to 100-200 MB in memory.
TASK_BYTES = 6 * 2**20

# Performance tuning for these tables. These settings do not affect query results.
WORKLOAD_DEFAULTS = {
    # Labels and status lines compress about 30x, so each megabyte of input or shuffle data is far
    # more work than Spark's default minimum partition sizes assume.
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # This small-key optimization doubles the time to group by the eight-string series key.
    "spark.sql.codegen.aggregate.map.twolevel.enabled": "false",
}

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Unlike the default INT96, this type has row-group statistics, so time filters skip data.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of every column triples the time to build a query plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def session_builder(name: str) -> SparkSession.Builder:
    """Return a session builder configured with ``SESSION_SETTINGS``."""
    return SparkSession.builder.appName(name).config(map=SESSION_SETTINGS)


def apply_workload_defaults(spark: SparkSession) -> None:
    """Apply ``WORKLOAD_DEFAULTS`` without overriding explicitly configured values."""
    for key, value in WORKLOAD_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def clone_session(spark: SparkSession, overrides: dict[str, str]) -> SparkSession:
    """Clone a session with configuration overrides, leaving the original unchanged."""
    session = spark.newSession()
    for key, value in {
        **spark.conf.getAll,
        **overrides,
    }.items() - session.conf.getAll.items():
        # Application-level settings can't be modified at runtime and are already inherited.
        with suppress(AnalysisException):
            session.conf.set(key, value)
    return session


def read_with_small_partitions(
    spark: SparkSession, read_fn: Callable[[SparkSession], DataFrame]
) -> DataFrame:
    """Read a batch or streaming file source with input partitions capped at ``TASK_BYTES``.

    Spark splits files using the configuration of the session that opened them. The source is
    therefore opened in a cloned session and shared through a global temp view, so the caller's
    other scans are unaffected. A Parquet row group is never split.
    """
    key = "spark.sql.files.maxPartitionBytes"
    view_name = f"scan_{uuid.uuid4().hex}"
    configured_bytes = spark._jvm.org.apache.spark.util.Utils.byteStringAsBytes(
        spark.conf.get(key)
    )
    read_fn(
        clone_session(spark, {key: str(min(configured_bytes, TASK_BYTES))})
    ).createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors, defaulting to a temporary one in local mode.

    Raises:
        RuntimeError: If running on a cluster with no shared directory configured.
    """
    shared_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if shared_dir:
        return shared_dir.rstrip("/")
    if spark.sparkContext.master.split("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="gaugeworks-"))
    return spark.sparkContext.getCheckpointDir()


def work_folder(spark: SparkSession, job_name: str) -> str:
    """Return a unique path in the shared directory for one job run."""
    return f"{get_shared_folder(spark)}/gaugeworks/{job_name}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory so it survives executor loss."""
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(get_shared_folder(df.sparkSession))
    return df.checkpoint()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within a ``with`` block; lost partitions are recomputed from lineage."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a session setting, restoring the previous value on exit."""
    previous_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)
