"""Helpers for comparing Spark results with DuckDB results and plain Python values."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.sources.datasets import SCHEMAS, dataset_path


@cache
def _connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(dataset_path(data_dir, name))
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(name)
    return connection


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the raw tables in ``data_dir``."""
    return _connect_duckdb(data_dir).sql(sql).to_arrow_table()


def _collect_result(result):
    return result.toArrow() if isinstance(result, DataFrame) else result


def to_tuples(result: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    """Convert a result to a list of tuples, preserving row order."""
    result = _collect_result(result)
    if isinstance(result, pa.Table):
        return list(zip(*(column.to_pylist() for column in result.columns)))
    return [tuple(row) for row in result]


def _sort_key(row: tuple) -> tuple:
    non_float_key = [repr(None if isinstance(value, float) else value) for value in row]
    return non_float_key, [
        f"{value + 0.0:.8e}" if isinstance(value, float) else "" for value in row
    ]


def _values_match(left: object, right: object, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(
            left, right, rel_tol=tolerance, abs_tol=tolerance
        )
    return type(left) is type(right) and left == right


def _tables_identical(found, wanted) -> bool:
    """Check whether both inputs are Arrow tables with identical types and rows (fast path)."""
    if not (isinstance(found, pa.Table) and isinstance(wanted, pa.Table)):
        return False
    if found.schema.types != wanted.schema.types or len(found) != len(wanted):
        return False
    return not len(duckdb.sql("FROM found EXCEPT ALL FROM wanted").to_arrow_table())


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that both results contain the same rows, including duplicates, in any order."""
    actual, expected = _collect_result(actual), _collect_result(expected)
    if _tables_identical(actual, expected):
        return
    actual_rows, expected_rows = (
        sorted(to_tuples(result), key=_sort_key) for result in (actual, expected)
    )
    for left, right in zip(actual_rows, expected_rows):
        rows_match = len(left) == len(right) and all(
            _values_match(a, b, tolerance) for a, b in zip(left, right)
        )
        assert rows_match, f"found {left}, expected {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(actual: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that a DataFrame has the same columns and rows as a DuckDB query result."""
    expected = run_sql(data_dir, sql)
    assert actual.columns == expected.column_names
    assert_same_rows(actual, expected)
