"""Scalar functions, written as Spark SQL expressions.

Each function takes a SQL string (usually a column name) and returns a SQL string for ``selectExpr``,
``where`` or :func:`exprs`. They compose like ordinary calls, run inside whole-stage code generation
and are sent to the JVM in a single call instead of one call per operator.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def exprs(*expressions: str) -> list[Column]:
    """Convert SQL expressions to Columns, for methods such as ``agg`` that do not accept SQL strings."""
    return [F.expr(expression) for expression in expressions]


def sum_exprs(*columns: str) -> list[str]:
    """Build a sum expression for each column, aliased to the column name."""
    return [f"sum({column}) AS {column}" for column in columns]


def literal(value: str | int | bool | None) -> str:
    """Format a Python value as a SQL literal."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return str(value).lower()


def array_of(values: Iterable[str | int]) -> str:
    """Format Python values as a SQL array."""
    return f"array({', '.join(map(literal, values))})"


def struct_of(columns: Iterable[str]) -> str:
    """Combine expressions into a struct."""
    return f"struct({', '.join(columns)})"
