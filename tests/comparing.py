"""Helpers for comparing results, ignoring row order and small floating-point differences."""

import math
from collections.abc import Iterable, Sequence
from contextlib import closing
from datetime import datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, with timestamps as naive UTC datetimes."""
    columns = [column.to_pylist() for column in df.toArrow().columns]
    return [
        tuple(v.replace(tzinfo=None) if isinstance(v, datetime) else v for v in row)
        for row in zip(*columns)
    ]


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence],
    expected: Iterable[Sequence],
    tolerance: float = 1e-6,
) -> None:
    """Assert that both inputs contain the same rows in any order. Floats may differ by ``tolerance``."""
    actual = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual, key=_sort_key
    )
    expected = sorted(expected, key=_sort_key)
    mismatches = [
        (tuple(actual_row), tuple(expected_row))
        for actual_row, expected_row in zip(actual, expected)
        if not all(
            _values_match(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        )
    ]
    assert (
        len(actual) == len(expected) and not mismatches
    ), f"{len(actual)} rows for {len(expected)} expected; {len(mismatches)} differ, as (got, expected): {mismatches[:3]}"


def connect(data_dir: str):
    """Open an in-memory DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        connection.sql(f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{table_path}'")
    return connection


def query_duckdb(data_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query against the tables in ``data_dir`` and return its rows."""
    with closing(connect(data_dir)) as connection:
        return connection.sql(sql).fetchall()


def assert_matches_sql(actual: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that the DataFrame has the same columns and rows as the DuckDB query result."""
    with closing(connect(data_dir)) as connection:
        expected = connection.sql(sql)
        assert actual.columns == list(expected.columns)
        assert_same_rows(actual, expected.fetchall(), tolerance=1e-5)


def _values_match(a, b, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, (int, float)):
        return math.isclose(a, b, rel_tol=1e-11, abs_tol=tolerance)
    return a == b


def _sort_key(row: Sequence) -> tuple:
    def get_value_key(value) -> tuple:
        if value is None:
            return (0, 0)
        return (
            (1, round(value, 6)) if isinstance(value, (int, float)) else (2, str(value))
        )

    return tuple(map(get_value_key, row))
