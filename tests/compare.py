"""Helpers for comparing Spark results with DuckDB results."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def open_tables(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory database with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def spark_type(kind) -> str:
    """Convert a DuckDB type to the equivalent Spark type string."""
    if kind.id == "list":
        return f"array<{spark_type(kind.children[0][1])}>"
    if kind.id == "map":
        return f"map<{','.join(spark_type(child) for _, child in kind.children)}>"
    if kind.id == "struct":
        return f"struct<{','.join(f'{name}:{spark_type(child)}' for name, child in kind.children)}>"
    return SPARK_TYPES.get(kind.id, kind.id)


def _normalize_value(value):
    if hasattr(value, "asDict"):
        value = value.asDict()
    if isinstance(value, dict):
        return tuple((key, _normalize_value(value[key])) for key in sorted(value))
    return tuple(map(_normalize_value, value)) if isinstance(value, list) else value


def normalize_and_sort_rows(rows) -> list[tuple]:
    """Convert Spark or DuckDB rows to plain tuples, sorted by their non-float values."""
    normalized_rows = [tuple(map(_normalize_value, row)) for row in rows]
    return sorted(
        normalized_rows,
        key=lambda row: repr([cell for cell in row if not isinstance(cell, float)]),
    )


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected


def assert_same_rows(actual, expected) -> None:
    """Assert that two collections of rows match, ignoring order."""
    actual = normalize_and_sort_rows(actual)
    expected = normalize_and_sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"got {actual_row!r:.600}, expected {expected_row!r:.600}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> int:
    """Assert that the schema and rows match the DuckDB query result, and return the row count."""
    with open_tables(data_dir) as connection:
        expected = connection.sql(sql)
        expected_dtypes = list(zip(expected.columns, map(spark_type, expected.types)))
        assert (
            result_df.dtypes == expected_dtypes
        ), f"got {result_df.dtypes}, expected {expected_dtypes}"
        rows = result_df.collect()
        assert_same_rows(rows, expected.fetchall())
    return len(rows)
