"""Compare block-based exact deduplication with a simple group-by on normalised text."""

import re
from collections import defaultdict

import duckdb
import pytest

from gaugeworks.llm import queries
from gaugeworks.llm.exact_dedup import (
    EXACT_DUPLICATES_SQL,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tests.comparison import assert_same_rows
from tests.llm.corpus import id_order, make_edge_case_rows, table, to_sorted_tuples


def reference_exact_dedup(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    return [
        (doc_id, min(ids, key=id_order), len(ids), rank == 0)
        for ids in groups.values()
        for rank, doc_id in enumerate(sorted(ids, key=id_order))
    ]


def make_dedup_edge_case_rows():
    """Return rows whose texts share blocks or differ by one block or in length, plus a hot key."""
    texts = ["ab" * n for n in range(9)] + [
        "abcdef",
        "cdabef",
        "abcdefg",
        "😀" * 5,
        "😀" * 4 + "😁",
    ]
    texts += ["a b", "a\n\tb", " a b", "a b ", "A b", "a b"]
    return list(enumerate(texts * 2 + ["abcdef"] * 400))


@pytest.mark.parametrize(
    "rows, block_chars",
    [(make_edge_case_rows(), 2**16), (make_dedup_edge_case_rows(), 2), ([], 8)],
)
def test_duplicate_groups_match_reference(spark, rows, block_chars):
    groups_df = find_exact_duplicates(table(spark, rows), block_chars)
    result_df = groups_df.select("doc_id", "keep_id", "group_size", "kept")
    assert to_sorted_tuples(result_df) == to_sorted_tuples(reference_exact_dedup(rows))


def test_dedup_keeps_one_complete_row_per_group(spark):
    rows = [(3, "a  b"), (2, "a\nb"), (2, "a\nb"), (None, "a b")]
    rows += [(2, "c"), (None, None), (None, "d")]
    deduped_df = drop_exact_duplicates(table(spark, rows))
    expected_df = table(spark, [(2, "a\nb"), (2, "c"), (None, None), (None, "d")])
    assert deduped_df.columns == expected_df.columns
    assert to_sorted_tuples(deduped_df) == to_sorted_tuples(expected_df)


def test_query_matches_reference_sql_without_python_udfs(spark, data_root):
    result_df = queries.report_exact_duplicates(spark, str(data_root / "sf0.001"))
    with duckdb.connect() as conn:
        conn.read_parquet(f"{data_root}/sf0.001/documents.parquet").create_view(
            "documents"
        )
        assert_same_rows(result_df, conn.sql(EXACT_DUPLICATES_SQL).to_arrow_table())
    assert not re.search(
        "Python|Arrow|Pandas", result_df._jdf.queryExecution().toString()
    )
