"""Classify document quality using two fixed rules and boosted trees over text statistics."""

from collections.abc import Iterator, Mapping
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame

from gaugeworks.llm.boosted_trees import BoostingParams, Forest, fit_forest
from gaugeworks.llm.documents import doc_id, text_bytes
from gaugeworks.llm.statistics import (
    FEATURES,
    TextCounts,
    compute_text_counts,
    build_feature_matrix,
)
from gaugeworks.llm.training import MAX_TRAINING_ROWS, collect_labelled_examples

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MIN_PROBABILITY = 0.5
# All else equal, predicted quality is non-increasing (-1) or non-decreasing (1) in these features.
MONOTONE_CONSTRAINTS = {
    "distinct_word_share": 1,
    "repeat_word_share": -1,
    "dup_line_share": -1,
    "symbol_share": -1,
    "exclamation_share": -1,
}

_PREDICTIONS_SCHEMA = (
    f"doc_id long, {', '.join(f'{name} long' for name in TextCounts._fields)}, "
    "base_failed boolean, probability double, kept boolean"
)


def fit_quality_trees(
    docs: DataFrame,
    labels: DataFrame,
    monotone_constraints: Mapping[str, int] = MONOTONE_CONSTRAINTS,
    params: BoostingParams = BoostingParams(),
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> Forest:
    """Fit boosted trees to ``labels.quality`` using at most ``max_training_rows`` documents."""
    if unknown := set(monotone_constraints) - set(FEATURES):
        raise ValueError(f"no such features: {sorted(unknown)}")
    examples = collect_labelled_examples(docs, labels, max_training_rows)
    return fit_forest(
        examples, [monotone_constraints.get(name, 0) for name in FEATURES], params
    )


def classify_documents(
    docs: DataFrame, forest: Forest, min_probability: float = MIN_PROBABILITY
) -> DataFrame:
    """Compute statistics for each full text and classify it, in one pass without a shuffle.

    Rows are classified independently, regardless of id. Null and empty texts have no words and are
    rejected. If the forest had no usable training data, the fixed rules alone decide the result.

    Returns:
        One row per input row: ``doc_id``, the ``TextCounts`` fields, ``base_failed`` (too few words
        or too many repeated words), the predicted ``probability`` of high quality, and ``kept``
        (passes both the rules and the model).
    """
    classify = partial(_classify_batches, forest, min_probability)
    return docs.select(doc_id(), text_bytes()).mapInArrow(classify, _PREDICTIONS_SCHEMA)


def _classify_batches(
    forest: Forest, min_probability: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = compute_text_counts(batch["text"])
        is_repetitive = (
            100 * counts.n_repeat_words > MAX_REPEATED_PERCENT * counts.n_words
        )
        fails_rules = (counts.n_words < MIN_WORDS) | is_repetitive
        probability = forest.probabilities(build_feature_matrix(counts))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                **counts._asdict(),
                "base_failed": fails_rules,
                "probability": probability,
                "kept": ~fails_rules & (probability >= min_probability),
            }
        )
