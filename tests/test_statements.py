"""Tests that each query with reference SQL matches it on sample and edge-case data."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from gaugeworks.plans import catalogue
from gaugeworks.plans.statements import has_statement
from gaugeworks.sources.tables import SCHEMAS
from tests.builders import make_arrow_table
from tests.comparison import assert_same_rows, run_reference_sql

QUERIES = catalogue()
QUERIES_WITH_SQL = [name for name in QUERIES if has_statement(name)]


@pytest.fixture(scope="module")
def data_dirs(data_root, odd_dir, tmp_path_factory) -> dict[str, Path]:
    empty_dir = tmp_path_factory.mktemp("empty")
    for table in SCHEMAS:
        pq.write_table(make_arrow_table(table, []), empty_dir / f"{table}.parquet")
    return {"sample": data_root / "sf0.01", "odd": odd_dir, "empty": empty_dir}


@pytest.fixture(scope="module")
def results(spark, data_dirs, request):
    """Run the selected queries concurrently, since one query on small tables leaves cores idle."""

    def run_query(name: str, data: str):
        return QUERIES[name](spark, str(data_dirs[data])).toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["data"]): pool.submit(run_query, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("data", ["sample", "odd"])
def test_query_matches_reference_sql(results, data_dirs, name, data):
    expected = run_reference_sql(name, data_dirs[data])
    assert expected.num_rows > 0
    assert_same_rows(results[name, data].result(), expected)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("data", ["empty"])
def test_query_returns_no_rows_for_empty_tables(results, name, data):
    assert results[name, data].result().num_rows == 0
