"""Comparing results as unordered rows, with a tolerance for floating point."""

from __future__ import annotations

import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, Row


def plain(value: object) -> object:
    """A value of either engine as nested tuples, with instants in UTC."""
    if isinstance(value, Row):
        value = value.asDict()
    if isinstance(value, dict):
        return tuple((key, plain(item)) for key, item in sorted(value.items()))
    if isinstance(value, list | tuple):
        return tuple(map(plain, value))
    return value.astimezone(UTC) if isinstance(value, datetime) else value


def collect_sorted_rows(result: DataFrame | list) -> list[tuple]:
    """The rows in a fixed order that small floating-point differences don't disturb."""
    rows = [
        tuple(map(plain, row))
        for row in (result.collect() if isinstance(result, DataFrame) else result)
    ]
    return sorted(
        rows,
        key=lambda row: (
            repr([value for value in row if not isinstance(value, float)]),
            repr(row),
        ),
    )


def assert_same_rows(actual: DataFrame | list, expected: DataFrame | list) -> None:
    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    for found, wanted in zip(actual, expected):
        assert found == wanted or _is_close(
            found, wanted
        ), f"found {found}, expected {wanted}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with a view of each table in the folder."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(
            f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def run_sql(data_dir: str, statement: str) -> list[tuple]:
    with connect(data_dir) as connection:
        return connection.execute(statement).fetchall()


def assert_matches_sql(result: DataFrame, data_dir: str, statement: str) -> None:
    with connect(data_dir) as connection:
        cursor = connection.execute(statement)
        assert result.columns == [column[0] for column in cursor.description]
        assert_same_rows(result, cursor.fetchall())


def _is_close(found: object, wanted: object) -> bool:
    if isinstance(found, tuple) and isinstance(wanted, tuple):
        return len(found) == len(wanted) and all(map(_is_close, found, wanted))
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted
