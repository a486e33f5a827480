"""Bounded samples of labelled documents for training the quality models."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    crc32,
    explode,
    pmod,
    xxhash64,
)

from gaugeworks.llm.documents import doc_id
from gaugeworks.llm.statistics import FEATURES, features
from gaugeworks.session import checkpoint

MAX_TRAINING_ROWS = 50_000
NUM_FOLDS = 5


class Examples(NamedTuple):
    """A feature matrix with one row per document, and the matching boolean quality labels."""

    features: np.ndarray
    good: np.ndarray


def held_out() -> Column:
    """Return whether ``doc_id`` is in the fold held out from training; false for null ids."""
    fold = crc32(doc_id().cast("string").cast("binary")) % NUM_FOLDS
    return fold.eqNullSafe(0).alias("held_out")


def collect_labelled_examples(
    docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS
) -> Examples:
    """Collect up to ``max_rows`` labelled examples to the driver, excluding the held-out fold.

    Sampling is by id hash, so it doesn't depend on partitioning. Labels with a null id or a
    ``quality`` other than 0 or 1 are ignored, as are conflicting labels. Duplicate ids produce a
    single example.
    """
    valid_labels = labels.select(doc_id(), "quality").filter(
        col("doc_id").isNotNull() & col("quality").isin(0, 1) & ~held_out()
    )
    mean_labels = valid_labels.groupBy("doc_id").agg(avg("quality").alias("quality"))
    sampled_labels = _sample(
        mean_labels.filter(col("quality").isin(0, 1)), ["doc_id"], max_rows
    )
    table, matrix = _collect_features(docs, sampled_labels)
    return Examples(matrix, table["quality"].to_numpy() == 1)


def collect_preference_examples(
    docs: DataFrame, preferences: DataFrame, max_rows: int = MAX_TRAINING_ROWS
) -> tuple[np.ndarray, np.ndarray]:
    """Return feature matrices for the ``preferred`` and ``other`` documents of sampled pairs.

    Distinct pairs are sampled by hash, covering at most ``max_rows`` documents in total. Pairs with
    a null or unknown id are ignored.
    """
    id_cols = ["preferred", "other"]
    distinct_pairs = (
        preferences.select([col(name).cast("long") for name in id_cols])
        .dropna()
        .distinct()
    )
    pairs = checkpoint(_sample(distinct_pairs, id_cols, max_rows // 2))
    ids = pairs.select(explode(array(id_cols)).alias("doc_id")).distinct()
    table, matrix = _collect_features(docs, ids)
    index_by_id = {
        document_id: index
        for index, document_id in enumerate(table["doc_id"].to_pylist())
    }
    index_pairs = sorted(
        (index_by_id[a], index_by_id[b])
        for a, b in pairs.collect()
        if {a, b} <= index_by_id.keys()
    )
    preferred_indices, other_indices = np.array(index_pairs, np.int64).reshape(-1, 2).T
    return matrix[preferred_indices], matrix[other_indices]


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -log_odds))


def _sample(df: DataFrame, keys: list[str], limit: int) -> DataFrame:
    """Sample up to ``limit`` rows deterministically by hashing ``keys``.

    Pre-filtering keeps the input to the top-k sort near ``2 * limit`` rows across all tasks.
    """
    hash_fraction = pmod(xxhash64(*keys), 2**53) / 2**53
    return (
        df.filter(hash_fraction * df.count() < 2 * limit)
        .orderBy(hash_fraction, *keys)
        .limit(limit)
    )


def _collect_features(
    docs: DataFrame, sample: DataFrame
) -> tuple[pa.Table, np.ndarray]:
    """Collect the rows of a bounded sample whose ``doc_id`` is in ``docs``, and their features."""
    table = (
        docs.select(doc_id(), "text")
        .join(broadcast(sample), "doc_id")
        .select(*sample.columns, features())
        .groupBy(sample.columns)
        .agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    values = table["features"].combine_chunks().flatten().to_numpy()
    return table, values.reshape(-1, len(FEATURES))
