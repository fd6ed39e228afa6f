"""Helpers for building SQL expression strings and applying them to DataFrames.

Rules are SQL strings so that they can be reused in projections, aggregates, windows and lambdas, and so that a
whole expression reaches the JVM in one call. Only column names and library constants are interpolated into these
strings; values from users or from the data go through ``F.lit``.
"""

from collections.abc import Iterable, Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def columns(**expressions: str) -> list[Column]:
    """Convert SQL expressions to aliased columns for ``select``, ``groupBy`` or ``agg``."""
    return [
        F.expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]


def with_columns(df: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace columns. Every expression is evaluated against the input DataFrame's columns."""
    return df.withColumns(
        {name: F.expr(expression) for name, expression in expressions.items()}
    )


def with_columns_evaluated_once(df: DataFrame, /, **expressions: str) -> DataFrame:
    """Add expensive columns that must be evaluated only once per row.

    Spark re-evaluates a regular column in each filter and lambda that references it, and for each row produced by a
    later explode. Emitting the columns from a generator prevents this.
    """
    fields = ", ".join(
        f"'{name}', {expression}" for name, expression in expressions.items()
    )
    return df.selectExpr("*", f"inline(array(named_struct({fields})))")


def sql_literal(value: str | int | date) -> str:
    """Format a constant as a SQL literal."""
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, int):
        return str(value)
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_literal_list(values: Iterable[str | int]) -> str:
    """Format constants as comma-separated SQL literals for ``IN (...)`` and ``array(...)``."""
    return ", ".join(sql_literal(value) for value in values)


def lookup(key_expr: str, mapping: Mapping[str, str | int], default: str) -> str:
    """Build a CASE expression that looks up ``key_expr`` in a small constant mapping."""
    cases = " ".join(
        f"WHEN {sql_literal(key)} THEN {sql_literal(value)}"
        for key, value in mapping.items()
    )
    return f"CASE {key_expr} {cases} ELSE {default} END"


def any_of(conditions: Iterable[str]) -> str:
    """Combine conditions with OR."""
    return "(" + " OR ".join(f"({condition})" for condition in conditions) + ")"


def count_true(conditions: Iterable[str]) -> str:
    """Return the number of true conditions as a bigint."""
    return (
        "(" + " + ".join(f"IF({condition}, 1L, 0L)" for condition in conditions) + ")"
    )


def matching_condition_names(conditions: Mapping[str, str]) -> str:
    """Return an array of the names whose condition is true, in input order."""
    elements = ", ".join(
        f"IF({condition}, {sql_literal(name)}, NULL)"
        for name, condition in conditions.items()
    )
    return f"array_compact(array({elements}))"
