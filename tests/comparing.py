"""Helpers for comparing results regardless of row order."""

import math
from collections.abc import Iterable, Sequence

import duckdb
from pyspark.sql import DataFrame

from candlemill.sources.tables import SCHEMAS

_SPARK_TYPES = {
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
}


def collect_sorted_rows(df: DataFrame, *column_names: str) -> list[tuple]:
    """Collect a DataFrame, or only the given columns, as sorted tuples."""
    table = (df.select(*column_names) if column_names else df).toArrow()
    return sort_rows(
        zip(*[column.to_pylist() for column in table.columns], strict=True)
    )


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort rows by non-float columns first, so that floating-point error cannot reorder them. Nulls sort last."""
    rows = [tuple(row) for row in rows]
    column_indices = range(len(rows[0])) if rows else []
    sort_order = sorted(
        column_indices,
        key=lambda index: any(isinstance(row[index], float) for row in rows),
    )
    return sorted(rows, key=lambda row: [_sort_key(row[index]) for index in sort_order])


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that both inputs are the same multiset of rows, comparing floats to nine significant digits."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for left, right in zip(actual, expected, strict=False):
        assert len(left) == len(right) and all(
            map(_values_equal, left, right)
        ), f"{left} != {right}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table in the folder."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'"
        )
    return connection


def assert_matches_sql(df: DataFrame, query: str, folder: str) -> None:
    """Assert that ``df`` has the same columns, types and rows as ``query`` run in DuckDB on the folder's tables."""
    expected = connect_duckdb(folder).sql(query)
    types = [
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert df.dtypes == list(zip(expected.columns, types, strict=True))
    assert_same_rows(collect_sorted_rows(df), expected.fetchall())


def _sort_key(value: object) -> tuple:
    if value is None:
        return (2, 0)
    if isinstance(value, float):
        return (1, 0) if math.isnan(value) else (0, value)
    return (0, repr(value) if isinstance(value, list) else value)


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right
