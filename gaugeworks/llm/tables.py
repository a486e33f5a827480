"""Readers for the corpus tables in a data directory, and configuration used by the queries."""

import logging
import os

from pyspark.sql import DataFrame, SparkSession

from gaugeworks.sources.tables import get_table_path, repartition_small_input

SURROGATE_KEY_SETTING = "spark.gaugeworks.surrogates.secret"

_INSECURE_DEFAULT_KEY = "not a secret"
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to 8 MB, unless a size is already configured on the session.

    The JVM and Python each hold several off-heap copies of a batch, and Spark's default is 64 MB.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, "8m")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: ``doc_id``, ``text`` and any additional columns."""
    use_small_batches(spark)
    return repartition_small_input(
        spark.read.parquet(get_table_path(data_dir, "documents"))
    )


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels for a subset of documents: ``doc_id`` and ``quality`` (1 means good)."""
    return spark.read.parquet(get_table_path(data_dir, "labels"))


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the crawled pages: ``page_id``, ``url`` and ``html``."""
    use_small_batches(spark)
    return repartition_small_input(
        spark.read.parquet(get_table_path(data_dir, "pages"))
    )


def get_tokenizer_path(name: str) -> str:
    """Return the path of a tokenizer vocabulary under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def get_surrogate_key(spark: SparkSession) -> bytes:
    """Return the session's surrogate secret, or warn and use an insecure default for testing."""
    key = spark.conf.get(SURROGATE_KEY_SETTING, None)
    if not key:
        logging.getLogger(__name__).warning(
            "%s is unset, so anyone can test guesses against the surrogates",
            SURROGATE_KEY_SETTING,
        )
    return (key or _INSECURE_DEFAULT_KEY).encode()
