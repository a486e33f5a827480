"""Test text statistics against a reference, and both quality models on held-out documents."""

import re
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col

from gaugeworks.llm import queries, tables
from gaugeworks.llm.boosted_trees import fit_forest
from gaugeworks.llm.quality_ranker import (
    drop_low_quality_documents,
    fit_preferences,
    score_by_preferences,
    score_quality,
)
from gaugeworks.llm.quality_rules import fit_quality_trees, classify_documents
from gaugeworks.llm.training import (
    Examples,
    held_out,
    collect_labelled_examples,
    sigmoid,
)
from tests.llm.corpus import (
    make_low_quality_text,
    make_edge_case_rows,
    make_clean_text,
    table,
    to_sorted_tuples,
)

LABELS_SCHEMA = "doc_id long, quality int"
ROWS = [
    (n, make_low_quality_text(n) if n % 7 == 0 else make_clean_text(n, 60 + n % 90))
    for n in range(100, 500)
]


@pytest.fixture(scope="module")
def labels(spark):
    """Return correct training labels, flipped held-out labels and some invalid rows."""
    holdout_flags = {
        doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id, _ in ROWS
    }
    rows = [
        (doc_id, int((doc_id % 7 != 0) != is_held_out))
        for doc_id, is_held_out in holdout_flags.items()
    ]
    return spark.createDataFrame(
        [*rows, *rows[:9], (None, 1), (4, None), (5, 0), (5, 1)], LABELS_SCHEMA
    )


def reference_quality_counts(text):
    text = text or ""
    word_re = r"[^\x20\x09-\x0D]+"
    words = re.findall(word_re, text)
    lines = [x for x in text.split("\n") if re.search(word_re, x)]
    trigram_starts = {}
    for n in range(len(words) - 2):
        trigram_starts.setdefault(tuple(words[n : n + 3]), []).append(n)
    repeated_positions = {
        n + k
        for starts in trigram_starts.values()
        if len(starts) > 1
        for n in starts
        for k in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        sum(line in lines[:n] for n, line in enumerate(lines)),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def test_counts_and_predictions_on_edge_cases_and_labelled_texts(spark, labels):
    half_repeated = "a b c d e " * 5 + " ".join(map(str, range(25)))
    rows = [
        *ROWS,
        *make_edge_case_rows(),
        (20, half_repeated),
        (21, "e " + half_repeated),
        (22, make_clean_text(1, 49)),
    ]
    docs = table(spark, rows)
    predictions = classify_documents(docs, fit_quality_trees(docs, labels)).collect()
    stat_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]
    assert to_sorted_tuples(
        [row[name] for name in ["doc_id", *stat_cols]] for row in predictions
    ) == to_sorted_tuples(
        (doc_id, *reference_quality_counts(text)) for doc_id, text in rows
    )
    assert not any(row.kept and row.base_failed for row in predictions)
    assert all(
        row.kept == (row.doc_id % 7 != 0)
        for row in predictions
        if row.doc_id in range(100, 500)
    )


def test_monotonic_constraints_hold_on_non_monotonic_data():
    rng = np.random.default_rng(1)
    features = rng.uniform(-2, 2, (3000, 3))
    log_odds = features[:, 0] - features[:, 1] + 2 * np.sin(4 * features).sum(axis=1)
    examples = Examples(features, rng.random(3000) < sigmoid(log_odds))

    def compute_deltas(forest, feature_index):
        grid = np.repeat(features[:40], 50, axis=0)
        grid[:, feature_index] = np.tile(np.linspace(-3, 3, 50), 40)
        return np.diff(forest.probabilities(grid).reshape(40, 50))

    constrained = fit_forest(examples, [1, -1, 0])
    unconstrained = fit_forest(examples, [0, 0, 0])
    assert (
        compute_deltas(constrained, 0).min() >= 0 < compute_deltas(constrained, 0).max()
    )
    assert (
        compute_deltas(constrained, 1).max() <= 0 > compute_deltas(constrained, 1).min()
    )
    assert (
        compute_deltas(constrained, 2).min() < 0 < compute_deltas(constrained, 2).max()
    )
    assert compute_deltas(unconstrained, 0).min() < 0


def test_fit_preferences_recovers_true_weights():
    rng = np.random.default_rng(2)
    true_weights = np.array([2.0, -1.0, 0.0])
    differences = rng.normal(size=(20_000, 3))
    first_preferred = rng.random(20_000) < sigmoid(differences @ true_weights)
    fitted_weights = fit_preferences(
        differences * np.where(first_preferred, 1, -1)[:, None], 1e-6
    )
    assert fitted_weights == pytest.approx(true_weights, abs=0.1)


def test_ranker_separates_classes_and_filter_matches_scores(spark, labels):
    docs = table(spark, ROWS + make_edge_case_rows())
    scored = score_quality(docs, labels).collect()
    assert len(scored) == docs.count() and all(0 <= row.score <= 1 for row in scored)
    assert all(
        row.kept == (row.doc_id % 7 != 0)
        for row in scored
        if row.doc_id in range(100, 500)
    )
    filtered_df = drop_low_quality_documents(docs, labels)
    assert filtered_df.columns == docs.columns
    assert to_sorted_tuples(filtered_df.select("doc_id")) == to_sorted_tuples(
        [r.doc_id] for r in scored if r.kept
    )


@pytest.mark.parametrize("share", [0.0, 0.5])
def test_quantile_threshold_caps_rejection_rate(spark, labels, share):
    num_rejected = (
        score_quality(table(spark, ROWS), labels, share).filter("NOT kept").count()
    )
    assert share - 0.02 <= num_rejected / len(ROWS) <= share


@pytest.mark.parametrize("count", [0, 30])
def test_pairwise_preferences_generalise_to_unseen_documents(spark, count):
    low_quality_ids = [doc_id for doc_id, _ in ROWS if doc_id % 7 == 0]
    pairs = [(doc_id + 1, doc_id) for doc_id in low_quality_ids[:count]] * 2 + [
        (None, 101),
        (101, 9999),
    ]
    preferences_df = spark.createDataFrame(pairs, "preferred int, other long")
    scored_df = score_by_preferences(
        table(spark, ROWS), preferences_df, len(low_quality_ids) / len(ROWS)
    )
    assert sorted(
        row.doc_id for row in scored_df.collect() if not row.kept
    ) == low_quality_ids * bool(count)


def test_training_sample_is_bounded_and_independent_of_partitioning(spark, labels):
    docs = table(spark, ROWS + ROWS)
    sample = collect_labelled_examples(docs, labels, max_rows=40)
    repartitioned = collect_labelled_examples(
        docs.repartition(5), labels.repartition(2), max_rows=40
    )
    assert len(sample.good) == 40 and np.array_equal(
        sample.features, repartitioned.features
    )


@pytest.mark.parametrize("rows", [[], ROWS[:9]])
def test_models_reject_nothing_without_labels(spark, rows):
    docs = table(spark, rows)
    empty_labels_df = spark.createDataFrame([], LABELS_SCHEMA)
    scored = score_quality(docs, empty_labels_df).collect()
    assert [(row.score, row.kept) for row in scored] == [(0.5, True)] * len(rows)
    predictions = classify_documents(
        docs, fit_quality_trees(docs, empty_labels_df)
    ).collect()
    assert [row.kept != row.base_failed for row in predictions] == [True] * len(rows)


def test_quality_queries_are_accurate_on_held_out_documents(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    holdout_df = tables.labels(spark, data_dir).filter(held_out())
    scores = (
        queries.compute_quality_scores(spark, data_dir)
        .join(holdout_df, "doc_id")
        .collect()
    )
    assert all(row.held_out and row.predicted == (row.score >= 0.3) for row in scores)
    assert np.mean([row.predicted == row.quality for row in scores]) > 0.97
    predictions_df = queries.classify_document_quality(spark, data_dir).join(
        holdout_df, "doc_id"
    )
    predictions = predictions_df.filter(~col("base_failed")).collect()
    assert np.mean([row.kept == row.quality for row in predictions]) > 0.97
