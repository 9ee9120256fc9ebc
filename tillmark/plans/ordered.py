"""Skew-resistant running sums, minima and maxima over ordered rows.

A plain window sends all rows of a key to one task, or the entire table if there is no key.
This module range-partitions large groups by sort order into slices of similar size and evaluates
the window per slice. Contributions from other slices are computed from per-slice aggregates and
prepended as an offset row. Slice boundaries affect only load balance, never the result.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from enum import Enum

from pyspark.sql import DataFrame

from tillmark.functions.columns import (
    with_columns,
    to_named_columns,
    union_by_name,
    aggregate_by,
)
from tillmark.session import shuffle_width, spread, stage

SLICE_COLUMN = "_slice"

# Session config: keys with fewer rows than this are not worth splitting across tasks.
HOT_KEY_ROWS_CONF = "spark.tillmark.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 100_000

Transform = Callable[[DataFrame], DataFrame]


class WindowFrame(Enum):
    """The window frame of a running aggregate, relative to the current row."""

    PRECEDING = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    # Excludes ties with the current row; requires a single integer sort column.
    SMALLER = "RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    # Includes the current row and its ties.
    THROUGH = "RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
    ALL = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


@dataclass(frozen=True)
class RunningAggregate:
    """A windowed ``sum``, ``min`` or ``max`` of a SQL expression, partitioned by ``by``.

    With no input values, the sum is 0 and the minimum and maximum are null.
    """

    fold: str
    value: str
    by: Sequence[str]
    frame: WindowFrame


@dataclass(frozen=True)
class OrderedRows:
    """Rows prepared for running aggregates over the ascending ``order`` columns.

    ``whole`` holds the keys that fit in one task. ``sliced`` holds the rest, with a
    ``SLICE_COLUMN`` that is non-decreasing in each key's sort order. No key appears in both.
    """

    order: Sequence[str]
    whole: DataFrame | None = None
    sliced: DataFrame | None = None

    def map(self, transform: Transform) -> OrderedRows:
        """Apply a projection, aggregation or other transform that handles keys independently."""
        return replace(
            self,
            whole=None if self.whole is None else transform(self.whole),
            sliced=None if self.sliced is None else transform(self.sliced),
        )

    def spread(self, *keys: str) -> OrderedRows:
        """Repartition the unsliced rows into small tasks, as the sliced rows already are."""
        return (
            self
            if self.whole is None
            else replace(self, whole=spread(self.whole, *keys))
        )

    def running(self, **aggregates: RunningAggregate) -> OrderedRows:
        """Add one column per running aggregate."""
        return replace(
            self,
            whole=None if self.whole is None else self._run_whole(aggregates),
            sliced=None if self.sliced is None else self._run_sliced(aggregates),
        )

    def rows(self) -> DataFrame:
        """Return the union of the unsliced and sliced rows."""
        return union_by_name(
            part.drop(SLICE_COLUMN)
            for part in (self.whole, self.sliced)
            if part is not None
        )

    def _run_whole(self, aggregates: dict[str, RunningAggregate]) -> DataFrame:
        return with_columns(
            self.whole,
            **{name: _window_expr(agg, self.order) for name, agg in aggregates.items()},
        )

    def _run_sliced(self, aggregates: dict[str, RunningAggregate]) -> DataFrame:
        rows = with_columns(
            self.sliced, **{name: agg.value for name, agg in aggregates.items()}
        )
        # Offset rows have nulls in the sort columns, so they sort first within their slice.
        offsets = (
            _slice_offsets(
                rows,
                by,
                {name: agg for name, agg in aggregates.items() if tuple(agg.by) == by},
            )
            for by in dict.fromkeys(tuple(agg.by) for agg in aggregates.values())
        )
        combined = union_by_name(
            [rows, *(with_columns(part, _carried="true") for part in offsets)]
        )
        if dict(rows.dtypes)[SLICE_COLUMN] == "int":
            # With as many slices as tasks, hash collisions would give some tasks several slices.
            combined = combined.repartitionById(
                shuffle_width(rows.sparkSession), SLICE_COLUMN
            )
        columns = {
            name: _window_expr(
                replace(agg, value=name, by=[*agg.by, SLICE_COLUMN]), self.order
            )
            for name, agg in aggregates.items()
        }
        return (
            with_columns(combined, **columns)
            .filter("_carried IS NULL")
            .drop("_carried")
        )


def in_order(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> OrderedRows:
    """Prepare rows for running aggregates over one or a few large groups, slicing all of them."""
    return OrderedRows(order, sliced=_assign_range_slices(rows, [*keys, *order]))


def in_order_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    hot: Sequence[int] | None = None,
    merge_ties: Transform | None = None,
    is_stored: bool = True,
) -> OrderedRows:
    """Prepare rows for running aggregates over many groups, slicing only the hot keys.

    The first key must be a non-null id. Callers can pass its hot values as ``hot`` if that is
    cheaper than detecting them from ``rows``. Rows tied in the sort order share a slice, so if
    there can be many ties, ``merge_ties`` must aggregate them.

    Hot and non-hot keys are read separately. If ``is_stored`` is false, ``rows`` is staged with
    one partition directory for each, so that it is computed only once.
    """
    hot = find_hot_keys(rows, keys[0]) if hot is None else hot
    if not hot:
        return OrderedRows(order, whole=rows)
    is_hot = f"{keys[0]} IN ({', '.join(map(str, hot))})"
    hot_rows = rows.filter(is_hot)
    other_rows = rows.filter(f"NOT {is_hot}")
    if not is_stored:
        staged = stage(with_columns(rows, _hot=f"int({is_hot})"), partition_by="_hot")
        hot_rows, other_rows = (
            staged.filter(f"_hot = {flag}").drop("_hot") for flag in (1, 0)
        )
    if merge_ties:
        hot_rows = merge_ties(hot_rows)
    return OrderedRows(
        order, other_rows, _assign_range_slices(hot_rows, [*keys, *order])
    )


def find_hot_keys(rows: DataFrame, key: str, weight: str = "1") -> list[int]:
    """Return non-null ids with over twice the average rows per task, or over a fifth of all rows.

    Each row counts as ``weight`` rows. The relative thresholds bound the result for any input size.
    """
    spark = rows.sparkSession
    min_rows = int(spark.conf.get(HOT_KEY_ROWS_CONF, str(DEFAULT_HOT_KEY_ROWS)))
    threshold_divisor = max(shuffle_width(spark) // 2, 5)
    key_counts = (
        rows.filter(f"{key} IS NOT NULL")
        .rollup(key)
        .agg(*to_named_columns(size=f"sum({weight})"))
    )
    top_counts = dict(
        key_counts.filter(f"size >= {min_rows}")
        .orderBy("size", ascending=False)
        .take(threshold_divisor)
    )
    total_rows = top_counts.pop(None, 0)
    return [
        value
        for value, count in top_counts.items()
        if count * threshold_divisor > total_rows
    ]


def _assign_range_slices(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Tag rows with their range partition id; staging pins the sampled bounds for all readers."""
    return stage(
        with_columns(
            rows.repartitionByRange(*order), **{SLICE_COLUMN: "spark_partition_id()"}
        )
    )


def _window_expr(agg: RunningAggregate, order: Sequence[str]) -> str:
    expr = (
        f"{agg.fold}({agg.value}) OVER (PARTITION BY {', '.join(agg.by)}"
        f" ORDER BY {', '.join(order)} {agg.frame.value})"
    )
    return f"coalesce({expr}, 0)" if agg.fold == "sum" else expr


def _slice_offsets(
    rows: DataFrame, by: Sequence[str], aggregates: dict[str, RunningAggregate]
) -> DataFrame:
    """For each group and slice, compute the other slices' contribution to every aggregate."""
    total_exprs = {name: f"{agg.fold}({agg.value})" for name, agg in aggregates.items()}
    # Without keys there is a single window partition, but it holds only one row per slice.
    window_spec = f"PARTITION BY {', '.join(by) or f'isnull({SLICE_COLUMN})'} ORDER BY {SLICE_COLUMN}"
    columns = {}
    for name, agg in aggregates.items():
        frame = (
            WindowFrame.ALL if agg.frame is WindowFrame.ALL else WindowFrame.PRECEDING
        )
        columns[name] = f"{agg.fold}({name}) OVER ({window_spec} {frame.value})"
        if frame is WindowFrame.ALL and agg.fold == "sum":
            columns[name] += f" - coalesce({name}, 0)"
    return with_columns(
        aggregate_by(rows, [*by, SLICE_COLUMN], **total_exprs), **columns
    )
