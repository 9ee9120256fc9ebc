"""Helpers for aliasing SQL expressions in projections and aggregations."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr


def _alias_expressions(expressions: dict[str, str]) -> list[str]:
    # A column aliased to its own name can make Spark's optimizer fail on a window over a union.
    return [
        f"`{name}`" if sql == name else f"{sql} AS `{name}`"
        for name, sql in expressions.items()
    ]


def to_named_columns(**expressions: str) -> list[Column]:
    """Convert SQL expressions to aliased columns."""
    return [expr(sql) for sql in _alias_expressions(expressions)]


def project(rows: DataFrame, /, *kept: str, **expressions: str) -> DataFrame:
    """Select the columns in ``kept``, followed by the aliased expressions."""
    return rows.selectExpr(*kept, *_alias_expressions(expressions))


def with_columns(rows: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace columns. All expressions resolve against the original columns of ``rows``."""
    return project(rows, **({name: name for name in rows.columns} | expressions))


def aggregate_by(
    rows: DataFrame, keys: Sequence[str], /, **aggregates: str
) -> DataFrame:
    """Group by ``keys`` and compute the named aggregates. With no keys, return a single row."""
    return rows.groupBy(*keys).agg(*to_named_columns(**aggregates))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def quoted(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
