"""Joins between detail rows with potentially skewed keys and per-key summaries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit


def skew_aware_join(
    df: DataFrame,
    summary: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    match_nulls: bool = False,
    where: str = "true",
) -> DataFrame:
    """Equi-join ``df`` to a summary in a way that lets Spark split skewed partitions.

    Adaptive query execution (AQE) splits a skewed join only if both inputs come directly from a
    shuffle. A summary already grouped by the join keys is not reshuffled, which silently disables
    this optimisation. Null-safe equality hashes differently from grouping, so it re-enables the
    optimisation, and adds no cost when the summary is small enough to broadcast.
    ``where`` is an additional join condition.
    """
    if not match_nulls:
        summary = summary.filter(" AND ".join(f"{key} IS NOT NULL" for key in keys))
    aliases = {key: f"_lookup_{key}" for key in keys}
    keys_match = " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    condition = expr(f"{keys_match} AND ({where})")
    joined = df.join(summary.withColumnsRenamed(aliases), condition, how)
    return joined.drop(*aliases.values())


def replicate_rows(df: DataFrame, index_column: str, count_expr: str) -> DataFrame:
    """Replicate each row ``count_expr`` times, numbering the copies from 1 in ``index_column``.

    ``count_expr`` is a SQL expression that must be positive. Spark estimates the result to be as
    small as ``df`` and might broadcast it, so a merge hint forces a shuffle in the next join.
    """
    return df.withColumn(
        index_column, expr(f"explode(sequence(1, int({count_expr})))")
    ).hint("merge")


def null_safe_semi_join(
    df: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose key exists in ``other``, treating nulls as equal."""
    return skew_aware_join(
        df, other.select(*keys).distinct(), keys, "left_semi", match_nulls=True
    )


def null_safe_anti_join(
    df: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose key does not exist in ``other``, treating nulls as equal."""
    return skew_aware_join(
        df, other.select(*keys).distinct(), keys, "left_anti", match_nulls=True
    )


def filter_by_lower_bound(
    df: DataFrame, column: str, other: DataFrame, bound_expr: str = ""
) -> DataFrame:
    """Keep the rows whose id or date ``column`` is at least its minimum in ``other``.

    If ``bound_expr`` is given, its minimum over ``other`` is used instead. The bound is a literal,
    so Parquet predicate pushdown skips older data in tables appended in arrival order. The cost of
    a micro-batch then depends on how late its rows are, not on the size of the full history.
    """
    lower_bound = other.selectExpr(f"min({bound_expr or column})").first()[0]
    return df.filter(col(column) >= lit(lower_bound))
