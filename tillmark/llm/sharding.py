"""K-d tree partitioning into size-balanced shards that each cover a narrow range of metadata.

All nodes at a tree level are split in one pass. Rows are range-sorted by node and by that node's
widest dimension, and a distributed running sum of row sizes gives each exact weighted median. Only
a narrow projection of the rows is sorted, and only two aggregates are collected to the driver.
"""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, struct, xxhash64

from tillmark.functions.columns import with_columns, project, aggregate_by
from tillmark.llm.runtime import stage_with_row_ids, materialize
from tillmark.plans.joins import skew_aware_join
from tillmark.plans.ordered import WindowFrame, RunningAggregate, in_order

# Bytes added to each row's text size to account for its id.
ROW_OVERHEAD = 8
SIZE_TOLERANCE = 0.02

_CUMULATIVE_BYTES = RunningAggregate("sum", "size", [], WindowFrame.THROUGH)


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[str | Column],
    *,
    target_bytes: int | None = None,
    shards: int | None = None,
    columns: Sequence[str | Column] = ("*",),
    tolerance: float = SIZE_TOLERANCE,
) -> DataFrame:
    """Return ``columns`` plus each row's ``size``, ``shard`` and ``slot`` (index in the shard).

    Specify either ``target_bytes`` per shard or the number of ``shards``. A row's size is the UTF-8
    length of its text plus 8 bytes. Slots are consecutive from 0, ordered by ``doc_id``. Dimensions
    may have any orderable type: values are ranked by cumulative bytes, which makes ranges
    comparable. A node with an odd number of leaves is split in proportion to each side's leaves.

    Duplicate texts map to one point, their minimum in each dimension, and share a shard unless
    their total size exceeds both the largest row and ``tolerance`` times the mean shard size, in
    which case they may be split. Each shard's size differs from the mean by at most the larger of
    those two limits, so a small input or very large rows can leave shards empty.

    - A null text counts as zero bytes. Nulls sort first in each dimension.
    - Ties are broken by the next widest dimension, then by text and id. Null ids and duplicate rows
      each get their own slot, and rows with the same id and text always share a shard.
    - Existing ``size``, ``shard`` and ``slot`` columns are overwritten.
    """
    if (shards is None) == (target_bytes is None) or (shards or target_bytes or 0) < 1:
        raise ValueError(
            "Give either a positive number of shards or their target bytes"
        )
    if not dimensions:
        raise ValueError("Give at least one dimension")
    axes = [f"axis_{i}" for i in range(len(dimensions))]
    staged = stage_with_row_ids(
        docs.select(
            struct(*columns),
            "doc_id",
            expr(f"bigint(coalesce(octet_length(text), 0)) + {ROW_OVERHEAD}"),
            xxhash64("text"),
            *dimensions,
        ).toDF("carried", "doc_id", "size", "digest", *axes)
    )
    total_bytes, max_row_bytes = staged.selectExpr(
        "nvl(sum(size), 0)", "nvl(max(size), 0)"
    ).first()
    shards = shards or max(ceil(total_bytes / target_bytes), 1)

    points = _to_weighted_points(
        staged, axes, heaviest=max(max_row_bytes, int(tolerance * total_bytes / shards))
    )
    points = with_columns(points, low="0", high=str(shards))
    for _ in range((shards - 1).bit_length()):
        points = _split_nodes(materialize(points), len(axes), total_bytes, shards)

    leaves = project(points, "row", "doc_id", "digest", shard="low")
    slots = in_order(leaves, ["shard"], ["doc_id", "digest", "row"]).running(
        slot=RunningAggregate("sum", "1L", ["shard"], WindowFrame.PRECEDING)
    )
    sharded = staged.select("row", "carried", "size").join(slots.rows(), "row")
    result = col("carried")
    for name in ("size", "shard", "slot"):
        result = result.withField(name, col(name))
    return sharded.select(result.alias("result")).select("result.*")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write Parquet partitioned by ``shard`` and sorted by ``slot``. ``path`` must not exist."""
    sorted_shards = sharded.repartition("shard").sortWithinPartitions("shard", "slot")
    sorted_shards.write.partitionBy("shard").parquet(path)


def shard_manifest(sharded: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Return each shard's row count, byte size and min/max per dimension, for data skipping."""
    ranges = {
        name: f"struct(min(`{name}`) AS low, max(`{name}`) AS high)"
        for name in dimensions
    }
    return aggregate_by(
        sharded, ["shard"], n_rows="count(*)", n_bytes="sum(size)", **ranges
    )


def _to_weighted_points(df: DataFrame, axes: Sequence[str], heaviest: int) -> DataFrame:
    """Compute each row's ``point``, and the ``weight`` and tiebreaker (``tie``) of its group.

    Rows with the same text form one group unless their total size exceeds ``heaviest`` bytes.
    """
    min_exprs = {axis: f"min({axis})" for axis in axes}
    text_groups = coordinates = materialize(
        aggregate_by(df, ["digest"], size="sum(size)", **min_exprs)
    )
    for axis in axes:
        value_sizes = with_columns(
            aggregate_by(text_groups, [axis], size="sum(size)"),
            known=f"{axis} IS NOT NULL",
        )
        cumulative = (
            in_order(value_sizes, [], ["known", axis])
            .running(through=_CUMULATIVE_BYTES)
            .rows()
        )
        ranks = project(cumulative, axis, **{f"{axis}_rank": "through - size div 2"})
        coordinates = skew_aware_join(
            coordinates, materialize(ranks), [axis], match_nulls=True
        )
    point_expr = f"array({', '.join(f'{axis}_rank' for axis in axes)})"
    coordinates = project(coordinates, "digest", point=point_expr, together="size")
    return project(
        skew_aware_join(df, coordinates, ["digest"]),
        "row",
        "doc_id",
        "size",
        "digest",
        "point",
        weight=f"IF(together > {heaviest}, size, together)",
        tie=f"IF(together > {heaviest}, xxhash64(doc_id), 0)",
    )


def _split_nodes(
    points: DataFrame, num_dimensions: int, total_bytes: int, shards: int
) -> DataFrame:
    """Split every node at the current level. A node covers the leaf range ``[low, high)``.

    The running sum spans all nodes and each split targets a fraction of the global total, so
    rounding errors do not accumulate across levels.
    """
    width_exprs = ", ".join(
        f"struct(min(point[{i}]) - max(point[{i}]) AS narrowness, {i} AS axis)"
        for i in range(num_dimensions)
    )
    nodes = materialize(
        aggregate_by(
            points, ["low"], widest_first=f"sort_array(array({width_exprs})).axis"
        )
    )
    with_sort_key = with_columns(
        skew_aware_join(points, nodes, ["low"]),
        along="transform(widest_first, axis -> point[axis])",
    ).drop("widest_first")
    cumulative = in_order(with_sort_key, [], ["low", "along", "digest", "tie"]).running(
        through=_CUMULATIVE_BYTES
    )
    with_midpoint = with_columns(
        cumulative.rows(), middle="int((low + high + 1) div 2)"
    )
    doubled_centre = "CAST(2 * through - weight AS DECIMAL(20))"
    is_left = (
        f"middle = high OR {doubled_centre} * {shards} < {2 * total_bytes}BD * middle"
    )
    return with_columns(
        with_midpoint,
        low=f"IF({is_left}, low, middle)",
        high=f"IF({is_left}, middle, high)",
    ).select(*points.columns)
