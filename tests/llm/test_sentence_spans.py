"""Compare sentence span deduplication with a sequential scan of the corpus."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from gaugeworks.llm.sentence_spans import SpanConfig, remove_repeated_spans
from tests.llm.corpus import (
    make_edge_case_rows,
    make_clean_text,
    table,
    to_sorted_tuples,
)


def test_dedup_matches_sequential_scan_of_three_sentence_spans(spark):
    rng = random.Random(1)
    sentence_pool = [make_clean_text(n, 6) for n in range(7)]
    docs = [rng.choices(sentence_pool, k=rng.randint(0, 12)) for _ in range(60)]
    seen, expected = set(), []
    for doc_id, sentences in enumerate(docs):
        removed = set()
        for start in range(len(sentences) - 2):
            span = tuple(sentences[start : start + 3])
            removed.update(range(start, start + 3) if span in seen else [])
            seen.add(span)
        expected_text = "".join(
            f"{sentence} " for n, sentence in enumerate(sentences) if n not in removed
        )
        expected.append((doc_id, expected_text, len(removed)))
    rows = [
        (n, "".join(f"{sentence} " for sentence in sentences))
        for n, sentences in enumerate(docs)
    ]
    rng.shuffle(rows)
    deduped_df = remove_repeated_spans(table(spark, rows))
    assert to_sorted_tuples(
        deduped_df.select("doc_id", "text", "n_removed_sentences")
    ) == to_sorted_tuples(expected)


def test_preserves_columns_and_first_occurrences_on_edge_cases(spark):
    docs = table(spark, make_edge_case_rows())
    deduped_df = remove_repeated_spans(docs.withColumn("n_removed_chars", docs["name"]))
    expected = [
        (doc_id, "" if (doc_id, text) == (None, make_clean_text(6)) else text)
        for doc_id, text in make_edge_case_rows()
    ]
    assert to_sorted_tuples(
        deduped_df.drop("n_removed_sentences", "n_removed_chars")
    ) == to_sorted_tuples(table(spark, expected))
    assert sum(row.n_removed_chars for row in deduped_df.collect()) == len(
        make_clean_text(6)
    )


def test_matching_ignores_whitespace_differences_and_short_sentences(spark):
    passage = make_clean_text(1, 40)
    rows = [
        (1, f"Yes. No. Maybe. {passage}"),
        (2, "Yes. No. Maybe. Other words follow here."),
    ]
    rows.append((3, "  Before it.\n" + passage.replace(" ", " \t") + "\nAfter it."))
    deduped_df = remove_repeated_spans(table(spark, rows)).select("doc_id", "text")
    assert to_sorted_tuples(deduped_df) == [*rows[:2], (3, "  Before it.\nAfter it.")]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_spans(table(spark, [])).collect() == []


@settings(database=None, deadline=None)
@given(st.sets(st.integers(0, 50)), st.integers(0, 40), st.integers(0, 40))
def test_shared_passage_over_fifty_words_yields_common_span(
    sentence_ends, left_offset, right_offset
):
    passage = " ".join(
        f"w{n}" + "." * (n in sentence_ends or n == 50) for n in range(51)
    )
    left_spans = {
        span
        for span, _, _ in SpanConfig().spans("a " * left_offset + passage + " more")
    }
    right_spans = {
        span for span, _, _ in SpanConfig().spans("b " * right_offset + passage)
    }
    assert left_spans & right_spans


@settings(database=None, deadline=None)
@given(st.text('ab .!"\n 。'))
def test_split_preserves_text_and_yields_no_blank_sentences(text):
    sentences = SpanConfig(long_words=3).split(text)
    assert "".join(sentences) == text.lstrip()
    assert all(0 < len(sentence.split()) <= 3 for sentence in sentences)
