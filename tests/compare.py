"""Helpers for comparing Spark results with independently computed rows."""

from __future__ import annotations

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tidegauge.schemas import INPUT_TABLES

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table in `data_dir`."""
    connection = duckdb.connect()
    for name in INPUT_TABLES:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
    return connection


def _sort_key(row: tuple) -> tuple:
    non_float_reprs = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_reprs, [value for value in row if isinstance(value, float)]


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows are equal, ignoring order and floating-point rounding error."""
    actual = sorted(map(tuple, actual), key=_sort_key)
    expected = sorted(map(tuple, expected), key=_sort_key)
    mismatches = [
        (actual_row, expected_row)
        for actual_row, expected_row in zip(actual, expected)
        if len(actual_row) != len(expected_row)
        or not all(map(_values_match, actual_row, expected_row))
    ]
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows for {len(expected)}: {mismatches[:2]}"
    assert not mismatches, f"{len(mismatches)} rows differ: {mismatches[:2]}"


def assert_matches_sql(
    df: DataFrame, connection: duckdb.DuckDBPyConnection, sql: str
) -> None:
    """Assert that `df` has the same column names, types and rows as the SQL query result."""
    expected = connection.sql(sql)
    expected_types = [
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert df.dtypes == list(zip(expected.columns, expected_types))
    assert_same_rows(df.collect(), expected.fetchall())
