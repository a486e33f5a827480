"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the data directory. All stages but
the last preserve their input columns, including any extra ones. See each operator for how it handles
null or empty text, null or duplicate ids, duplicate rows and empty tables.
"""

from pyspark.sql import DataFrame, SparkSession

from gaugeworks.llm import tables
from gaugeworks.llm.exact_dedup import drop_exact_duplicates
from gaugeworks.llm.pii import pseudonymize_pii
from gaugeworks.llm.quality_ranker import drop_low_quality_documents
from gaugeworks.llm.queries import pack_with_checksums
from gaugeworks.llm.simhash import drop_near_duplicates
from gaugeworks.session import work_folder


def keep_good_documents(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Filter out low-quality documents using a ranker trained on the ``labels`` table."""
    tables.use_small_batches(spark)
    return drop_low_quality_documents(docs, tables.labels(spark, data_dir))


def remove_exact_copies(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate documents, ignoring whitespace differences and keeping the first occurrence."""
    return drop_exact_duplicates(docs)


def remove_near_copies(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop near-duplicates by SimHash fingerprint, keeping the first document in each cluster."""
    tables.use_small_batches(spark)
    return drop_near_duplicates(docs)


def replace_entities(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace PII with surrogate values and update ``n_chars``."""
    tables.use_small_batches(spark)
    return pseudonymize_pii(docs, tables.get_surrogate_key(spark), length="n_chars")


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack documents into sequences, returning each chunk with its position and token ids."""
    tables.use_small_batches(spark)
    return pack_with_checksums(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("pii_surrogates", replace_entities),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each output to the shared directory as Parquet."""
    work_dir = work_folder(spark, "corpus")
    docs = tables.read_documents(spark, data_dir)
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{work_dir}/{name}")
        docs = spark.read.parquet(f"{work_dir}/{name}")
    return docs
