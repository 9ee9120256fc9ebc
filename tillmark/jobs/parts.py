"""Copy-on-write table updates that rewrite only the affected partitions.

No deltas accumulate: the cost of a write depends on the size of the affected partitions, not on
the number of earlier writes. Tables without range partitioning are rewritten in full.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillmark.functions.columns import with_columns, project, union_by_name
from tillmark.plans.joins import null_safe_semi_join, null_safe_anti_join
from tillmark.session import stage
from tillmark.sources.warehouse import PartitionLayout, Snapshot, Transaction

# Session config keys: the number of consecutive ids or days per partition, for new tables only.
CUSTOMERS_PER_PARTITION = "spark.tillmark.customersPerPart"
RECEIPTS_PER_PARTITION = "spark.tillmark.receiptsPerPart"
DAYS_PER_PARTITION = "spark.tillmark.daysPerPart"

# Partition ids wrap at this value, which caps a table's directory count for any key distribution.
MAX_TABLE_PARTITIONS = 4096


@dataclass(frozen=True)
class RangePartitioning:
    """Partitions by ``width``-sized ranges of a SQL integer; ``setting`` can override the width."""

    value: str
    width: int = 1
    setting: str = ""

    def layout(self, spark: SparkSession) -> PartitionLayout:
        """Return the partition layout for a table created in this session."""
        width = (
            int(spark.conf.get(self.setting, str(self.width)))
            if self.setting
            else self.width
        )
        return PartitionLayout(
            part=f"coalesce(pmod({self.value} DIV {width}, {MAX_TABLE_PARTITIONS}), 0)"
        )


BY_CUSTOMER = RangePartitioning("customer_id", 256, CUSTOMERS_PER_PARTITION)
BY_RECEIPT = RangePartitioning("transaction_id", 65_536, RECEIPTS_PER_PARTITION)


def partition_by_day(column: str) -> RangePartitioning:
    """Return a range partitioning on a date column, with 28 days per partition by default."""
    return RangePartitioning(f"unix_date({column})", 28, DAYS_PER_PARTITION)


def read_matching_partitions(
    snapshot: Snapshot, name: str, lookup_df: DataFrame
) -> DataFrame:
    """Read all rows from the partitions that ``lookup_df`` maps to."""
    return snapshot.read(name, _find_affected_partitions(snapshot, name, [lookup_df]))


def read_by_keys(
    snapshot: Snapshot, name: str, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Read the rows whose key is in ``lookup_df``. The key must determine the partition."""
    return null_safe_semi_join(
        read_matching_partitions(snapshot, name, lookup_df), lookup_df, keys
    )


def merge_partitions(
    change: Transaction,
    name: str,
    source_df: DataFrame,
    merge_fn: Callable[[DataFrame], DataFrame],
    parts: RangePartitioning,
) -> DataFrame:
    """Union ``source_df`` with the affected partitions, apply ``merge_fn`` and write the result.

    Returns the materialized ``source_df``.
    """
    if name not in change:
        return change.replace(name, source_df, parts.layout(change.spark))
    source_df = stage(source_df)
    _rewrite_partitions(
        change,
        name,
        [source_df],
        lambda target_df: merge_fn(target_df.unionByName(source_df)),
        parts,
    )
    return source_df


def merge_by_key(
    change: Transaction,
    name: str,
    source_df: DataFrame,
    merge_fn: Callable[..., DataFrame],
    parts: RangePartitioning,
    keys: Sequence[str],
) -> DataFrame:
    """Merge like ``merge_partitions``, but with one shuffle instead of two.

    ``merge_fn`` takes a DataFrame and any extra grouping columns, and must only combine rows
    with equal ``keys``.
    """
    if not (partition_expr := change.layout(name).part):
        return merge_partitions(change, name, source_df, merge_fn, parts)
    source_df = stage(source_df)
    if affected_partitions := _find_affected_partitions(change, name, [source_df]):
        combined_df = with_columns(
            change.read(name, affected_partitions).unionByName(source_df),
            part=partition_expr,
        )
        # Range repartitioning writes few files per partition but splits skewed ones across tasks.
        merged_df = merge_fn(combined_df.repartitionByRange("part", *keys), "part")
        change.replace_parts(name, merged_df, affected_partitions, gathered=True)
    return source_df


def replace_by_keys(
    change: Transaction,
    name: str,
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    parts: RangePartitioning,
) -> None:
    """Replace the rows that ``read_by_keys`` returns for ``lookup_df`` with ``rows``.

    Every key in ``rows`` must be in ``lookup_df``. Unlike in ``upsert``, the keys are known up
    front, so ``rows`` does not need to be staged.
    """

    def replace_rows(target_df: DataFrame) -> DataFrame:
        return null_safe_anti_join(target_df, lookup_df, keys).unionByName(
            rows.select(*target_df.columns)
        )

    if not lookup_df.isEmpty():
        _rewrite_partitions(change, name, [lookup_df], replace_rows, parts)


def upsert(
    change: Transaction,
    name: str,
    rows: DataFrame,
    keys: Sequence[str],
    delete: DataFrame | None = None,
    parts: RangePartitioning | None = None,
) -> DataFrame:
    """Upsert ``rows``, removing all existing rows whose key is in ``rows`` or ``delete``.

    Returns the materialized ``rows``. ``parts`` applies only if the table has no layout yet.
    """
    if name not in change:
        return change.replace(name, rows, parts and parts.layout(change.spark))
    rows = stage(rows)
    change_dfs = [rows] if delete is None else [rows, delete]
    affected_keys_df = union_by_name(df.select(*keys) for df in change_dfs)

    def replace_rows(target_df: DataFrame) -> DataFrame:
        return null_safe_anti_join(target_df, affected_keys_df, keys).unionByName(
            rows.select(*target_df.columns)
        )

    if not affected_keys_df.isEmpty():
        _rewrite_partitions(change, name, change_dfs, replace_rows, parts)
    return rows


def _rewrite_partitions(
    change: Transaction,
    name: str,
    change_dfs: Sequence[DataFrame],
    transform_fn: Callable[[DataFrame], DataFrame],
    parts: RangePartitioning | None,
) -> None:
    affected_partitions = _find_affected_partitions(change, name, change_dfs)
    if affected_partitions is None:
        layout = change.layout(name) or (parts and parts.layout(change.spark))
        change.replace(name, transform_fn(change.read(name)), layout)
    elif affected_partitions:
        change.replace_parts(
            name,
            transform_fn(change.read(name, affected_partitions)),
            affected_partitions,
        )


def _find_affected_partitions(
    snapshot: Snapshot, name: str, dfs: Sequence[DataFrame]
) -> set[int] | None:
    """Collect the partition ids that ``dfs`` map to, at most ``MAX_TABLE_PARTITIONS``.

    Returns ``None`` if the table is not range-partitioned.
    """
    if not (partition_expr := snapshot.layout(name).part):
        return None
    return {
        row.part
        for row in union_by_name(project(df, part=partition_expr) for df in dfs)
        .distinct()
        .collect()
    }
