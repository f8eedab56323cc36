"""Helpers for comparing results as multisets of rows, with a tolerance for floating-point sums."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from skyledger.definitions import definition

SPARK_TYPES = {
    "INTEGER": "int",
    "VARCHAR": "string",
    "TIMESTAMP": "timestamp_ntz",
    "BLOB": "binary",
}


def connect_duckdb(data_dir: str):
    """Open a DuckDB connection with a view for each input table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def fetch_reference_rows(
    data_dir: str, query_name: str, columns: str = "*"
) -> list[tuple]:
    return (
        connect_duckdb(data_dir)
        .sql(f"SELECT {columns} FROM ({definition(query_name)})")
        .fetchall()
    )


def assert_matches_reference_sql(
    result_df: DataFrame, data_dir: str, query_name: str
) -> None:
    """Assert that the result's column names, types and rows match the named reference SQL query."""
    reference_schema = (
        connect_duckdb(data_dir).sql(f"DESCRIBE {definition(query_name)}").fetchall()
    )
    assert result_df.dtypes == [
        (column, SPARK_TYPES.get(dtype, dtype.lower()))
        for column, dtype, *_ in reference_schema
    ]
    assert_same_rows(result_df, fetch_reference_rows(data_dir, query_name))


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence],
    expected: DataFrame | Iterable[Sequence],
    tolerance: float = 1e-9,
) -> None:
    actual = _sorted_rows(actual)
    expected = _sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        rows_match = actual_row == expected_row or all(
            _values_match(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert (
            rows_match
        ), f"got {actual_row}, expected {expected_row} ({len(actual)} and {len(expected)} rows)"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def _sorted_rows(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    def sort_key(value) -> tuple:
        if value is None:
            return (0, 0)
        if isinstance(value, float):
            return (1, 0) if math.isnan(value) else (2, round(value, 6))
        return (2, value)

    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return sorted(map(tuple, rows), key=lambda row: [sort_key(value) for value in row])


def _values_match(a, b, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b
