"""Score document quality with a Bradley-Terry model, thresholded at a corpus quantile.

The model assigns each text a strength (a logit) that is linear in its features, such that one text
is preferred to another with probability ``sigmoid(difference of strengths)``. It is trained with
logistic loss on the feature differences of preference pairs. The lowest-ranked fraction of the
corpus is then rejected.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, exp, floor

from gaugeworks.llm.documents import doc_id, text_bytes
from gaugeworks.llm.statistics import compute_text_counts, build_feature_matrix
from gaugeworks.llm.training import (
    MAX_TRAINING_ROWS,
    Examples,
    collect_labelled_examples,
    collect_preference_examples,
    sigmoid,
)
from gaugeworks.session import checkpoint

# Scores are shifted so that the cutoff maps to this value. It also weights errors when choosing
# the quantile: keeping a low-quality text costs this value, and rejecting a good one 1 minus it.
SCORE_THRESHOLD = 0.3
PAIRS_PER_EXAMPLE = 4

_THRESHOLD_LOGIT = math.log(SCORE_THRESHOLD / (1 - SCORE_THRESHOLD))
# Quantiles come from an exact histogram of all documents, with this many bins per unit of strength.
_BINS_PER_UNIT = 512
_MAX_LOGIT = 32
_NEWTON_STEPS = 50


@dataclass(frozen=True)
class Ranker:
    """Linear ranking model. When fitted to labels, strength is the log odds of high quality."""

    weights: np.ndarray
    intercept: float

    def strengths(self, features: np.ndarray) -> np.ndarray:
        """Return the strength of each row of the feature matrix."""
        strengths = (features * self.weights).sum(axis=1) + self.intercept
        return strengths.clip(-_MAX_LOGIT, _MAX_LOGIT)

    def strength(self) -> Column:
        """Return a column expression for the strength of ``text``."""

        @arrow_udf("double")
        def predict_strength_udf(texts: pa.Array) -> pa.Array:
            return pa.array(
                self.strengths(build_feature_matrix(compute_text_counts(texts)))
            )

        return predict_strength_udf(text_bytes()).alias("strength")


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    reject_fraction: float | None = None,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Score each text in full and mark those below a score quantile as rejected.

    Within a run, the score depends only on the text, with null treated as empty, so identical texts
    get the same result. Unless both label classes are present, every text scores 0.5 and is kept.

    Args:
        docs: Input documents.
        labels: ``doc_id`` and ``quality``; a text labelled 1 is preferred to one labelled 0.
        reject_fraction: Quantile cutoff. Ties at the threshold are kept, so at most this fraction
            is rejected. Defaults to the corpus quantile that best separates the labelled examples.
        max_training_rows: Maximum number of labelled documents to train on.

    Returns:
        One row per input row: ``doc_id``, ``score`` from 0 to 1, and ``kept``, which is true if the
        score is at least ``SCORE_THRESHOLD``.
    """
    examples = collect_labelled_examples(docs, labels, max_training_rows)
    ranker = fit_ranker(examples)
    scored = checkpoint(docs.select(doc_id(), ranker.strength()))
    return _apply_threshold(
        scored, _compute_threshold(scored, ranker, examples, reject_fraction)
    )


def score_by_preferences(
    docs: DataFrame,
    preferences: DataFrame,
    reject_fraction: float,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Score documents like ``score_quality``, but train on (``preferred``, ``other``) id pairs.

    Preferences don't indicate how many texts are low quality, so ``reject_fraction`` is required.
    If there are no usable pairs, all texts tie and are kept.
    """
    preferred, other = collect_preference_examples(docs, preferences, max_training_rows)
    ranker = Ranker(np.zeros(preferred.shape[1]), 0.0)
    if len(preferred):
        weights = fit_preferences(preferred - other)
        ranker = Ranker(weights, -float(np.mean((preferred + other) @ weights)) / 2)
    scored = checkpoint(docs.select(doc_id(), ranker.strength()))
    return _apply_threshold(
        scored, _compute_threshold(scored, ranker, None, reject_fraction)
    )


def drop_low_quality_documents(
    docs: DataFrame,
    labels: DataFrame,
    reject_fraction: float | None = None,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Return the rows that ``score_quality`` keeps. Texts are scored twice to avoid a shuffle."""
    examples = collect_labelled_examples(docs, labels, max_training_rows)
    ranker = fit_ranker(examples)
    threshold = _compute_threshold(
        docs.select(ranker.strength()), ranker, examples, reject_fraction
    )
    return docs.filter(_logit_to_score(ranker.strength(), threshold) >= SCORE_THRESHOLD)


def fit_ranker(
    examples: Examples, pairs_per_example: int = PAIRS_PER_EXAMPLE
) -> Ranker:
    """Fit a ranker on positive/negative example pairs, sampled evenly within each class."""
    features, is_positive = examples
    if is_positive.all() or not is_positive.any():
        return Ranker(np.zeros(features.shape[1]), 0.0)
    rng = np.random.default_rng(0)
    positive_idx, negative_idx = (
        rng.permutation(
            np.resize(np.flatnonzero(class_mask), pairs_per_example * len(is_positive))
        )
        for class_mask in (is_positive, ~is_positive)
    )
    weights = fit_preferences(features[positive_idx] - features[negative_idx])
    # Pairs determine the order but not the intercept, so calibrate scale and shift on the labels.
    strengths = features @ weights
    mean_strength = strengths.mean()
    signed_features = (
        np.column_stack([strengths - mean_strength, np.ones(len(is_positive))])
        * (2.0 * is_positive - 1)[:, None]
    )
    scale, shift = _minimise_logistic_loss(signed_features, ridge=0.1)
    return Ranker(weights * scale, float(shift - scale * mean_strength))


def fit_preferences(
    feature_diffs: np.ndarray, ridge_per_pair: float = 1e-3
) -> np.ndarray:
    """Return Bradley-Terry weights fitted to feature differences (preferred minus other)."""
    rms = np.sqrt((feature_diffs**2).mean(axis=0)).clip(min=0.01)
    return (
        _minimise_logistic_loss(
            feature_diffs / rms, ridge_per_pair * len(feature_diffs)
        )
        / rms
    )


def _minimise_logistic_loss(features: np.ndarray, ridge: float) -> np.ndarray:
    """Minimise the L2-penalised sum of ``log(1 + exp(-x @ weights))`` with damped Newton steps."""

    def loss(weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, -(features @ weights)).sum()
            + ridge * (weights @ weights) / 2
        )

    weights = np.zeros(features.shape[1])
    for _ in range(_NEWTON_STEPS):
        error_prob = sigmoid(-(features @ weights))
        hessian = (
            features.T * (error_prob * (1 - error_prob))
        ) @ features + ridge * np.eye(len(weights))
        step = np.linalg.solve(hessian, features.T @ error_prob - ridge * weights)
        current_loss = loss(weights)
        while loss(weights + step) > current_loss:
            step /= 2
        weights = weights + step
        if np.abs(step).max() < 1e-8:
            break
    return weights


def _compute_threshold(
    scored: DataFrame,
    ranker: Ranker,
    examples: Examples | None,
    reject_fraction: float | None,
) -> float:
    """Return the strength at the rejection quantile, using a histogram of all documents."""
    bin_col = floor((col("strength") - _THRESHOLD_LOGIT) * _BINS_PER_UNIT).alias("step")
    histogram = scored.groupBy(bin_col).count().toArrow().sort_by("step")
    bins = histogram["step"].to_numpy()
    counts = histogram["count"].to_numpy()
    bin_edges = np.union1d(np.union1d(bins, bins + 1), [0])
    cumulative_counts = np.append(0, counts.cumsum())[np.searchsorted(bins, bin_edges)]
    cdf = cumulative_counts / max(counts.sum(), 1)
    thresholds = bin_edges / _BINS_PER_UNIT + _THRESHOLD_LOGIT
    if reject_fraction is None:
        cost = _compute_misclassification_cost(
            thresholds, ranker.strengths(examples.features), examples.good
        )
        reject_fraction = cdf[np.lexsort([np.abs(bin_edges), cost])[0]]
    # All thresholds between two adjacent scores give the same quantile; pick the best calibrated.
    at_quantile = cdf == cdf[cdf <= reject_fraction].max()
    return float(thresholds[at_quantile][np.abs(bin_edges[at_quantile]).argmin()])


def _compute_misclassification_cost(
    thresholds: np.ndarray, strengths: np.ndarray, is_positive: np.ndarray
) -> np.ndarray:
    false_negatives = np.searchsorted(np.sort(strengths[is_positive]), thresholds)
    false_positives = (~is_positive).sum() - np.searchsorted(
        np.sort(strengths[~is_positive]), thresholds
    )
    return (
        (1 - SCORE_THRESHOLD) * false_negatives + SCORE_THRESHOLD * false_positives
    ) * is_positive.any()


def _apply_threshold(scored: DataFrame, threshold: float) -> DataFrame:
    score = _logit_to_score(col("strength"), threshold)
    return scored.select(
        "doc_id", score.alias("score"), (score >= SCORE_THRESHOLD).alias("kept")
    )


def _logit_to_score(logit: Column, threshold: float) -> Column:
    return 1 / (1 + exp(threshold - _THRESHOLD_LOGIT - logit))
