"""Helpers for running reference SQL and comparing results regardless of row order."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from gaugeworks.plans.statements import load_statement
from gaugeworks.sources.tables import SCHEMAS


def run_reference_sql(query_name: str, data_dir: Path) -> pa.Table:
    """Run a query's reference SQL in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for table_name in SCHEMAS:
            path = data_dir / f"{table_name}.parquet"
            if path.exists():
                file_glob = path / "*.parquet" if path.is_dir() else path
                conn.read_parquet(str(file_glob)).create_view(table_name)
        return conn.sql(load_statement(query_name)).to_arrow_table()


def to_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Return rows as sorted tuples, with timestamps in UTC."""
    table = _table(result)
    sort_indices = sorted(
        range(table.num_columns), key=lambda i: table[i].type == pa.float64()
    )

    def sort_key(row: tuple) -> list:
        return [
            (row[i] is None, row[i] if row[i] is not None else 0) for i in sort_indices
        ]

    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and unordered rows match, allowing for floating-point error from summation order."""
    actual = _table(actual)
    expected = _table(expected)
    assert actual.column_names == expected.column_names
    actual_rows = to_sorted_rows(actual)
    expected_rows = to_sorted_rows(expected)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert row == expected_row or all(
            map(_values_match, row, expected_row)
        ), f"{row} is not {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def _table(result: DataFrame | pa.Table) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected
