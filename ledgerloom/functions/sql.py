"""Helpers for building Spark SQL expression strings."""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr


def aliased(**expressions: str) -> list[str]:
    """Alias each expression with its keyword and return SQL strings for ``selectExpr``."""
    return [
        f"{expression} AS {identifier(name)}"
        for name, expression in expressions.items()
    ]


def named(**expressions: str) -> list[Column]:
    """Alias each expression with its keyword and return Columns for ``agg`` and ``groupBy``."""
    return [expr(expression) for expression in aliased(**expressions)]


def identifier(name: str) -> str:
    """Quote a column name with backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Quote text as a SQL string literal, also escaping Spark's ``${...}`` variable substitution."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return "'" + escaped.replace("${", "$\\{") + "'"


def literals(values: Iterable[str]) -> str:
    """Format values as comma-separated string literals for ``array(...)`` and ``IN (...)``."""
    return ", ".join(map(literal, values))


def timestamp_literal(timestamp: datetime | None) -> str:
    """Format a naive datetime, or None, as a ``timestamp_ntz`` literal."""
    return (
        f"TIMESTAMP_NTZ'{timestamp.isoformat()}'"
        if timestamp
        else "CAST(NULL AS timestamp_ntz)"
    )


def struct(*fields: str) -> str:
    """Build a struct expression. Structs compare field by field, so ``min`` of a struct selects a group's first row."""
    return f"struct({', '.join(fields)})"


def pushdown_barrier(expression: str) -> str:
    """Wrap the expression in a single-row generator to block predicate pushdown. Use at most one per projection.

    Spark pushes a filter below a projection by inlining the projected expression into it. It cannot inline a
    generator's output, so an expensive value that is both filtered on and selected is evaluated only once.
    """
    return f"explode(array({expression}))"


def with_chained_columns(rows: DataFrame, **steps: str) -> DataFrame:
    """Add the last step as a column. Each step can reference earlier ones; the intermediate columns are dropped."""
    for step in aliased(**steps):
        rows = rows.selectExpr("*", step)
    return rows.drop(*list(steps)[:-1])
