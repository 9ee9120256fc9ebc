"""Full rebuilds of the four marts, and the monthly segment snapshots."""

from collections.abc import Callable, Collection, Mapping, Sequence
from datetime import date
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame

from tillmark.functions.columns import quoted, union_by_name, aggregate_by
from tillmark.jobs.parts import RangePartitioning, upsert
from tillmark.operators import groups, purchases, segment_trends, segments
from tillmark.schemas import BASE_TABLES, COST_TOTAL
from tillmark.session import own_scratch, run_concurrently, stage
from tillmark.sources.tables import Tables
from tillmark.sources.warehouse import PartitionLayout, Snapshot, Transaction, Warehouse
from tillmark.terms import MarginWindow

PROFILE = "customer_profile"
HISTORY = "purchase_history"
PERIODS = "periods"
GROUPS = "groups"
CORRECTED_GROUPS = "groups_corrected"
CORRECTABLE_GROUPS = "groups_correctable"
SEGMENT_HISTORY = "segment_history"

GROUP_MARTS = (HISTORY, PERIODS, GROUPS)
MARTS = (PROFILE, *GROUP_MARTS)

# Columns exposed to analysts; the stored marts also hold the exact values used to compute offers.
PUBLIC_COLUMNS = {
    PROFILE: segments.PROFILE_COLUMNS,
    HISTORY: purchases.HISTORY_COLUMNS,
    PERIODS: purchases.PERIODS_COLUMNS,
    GROUPS: groups.GROUPS_COLUMNS,
    CORRECTED_GROUPS: groups.GROUPS_COLUMNS,
    CORRECTABLE_GROUPS: groups.GROUPS_COLUMNS,
}
CONTROL_COLUMNS = {
    PROFILE: "customer_segment",
    HISTORY: "group_summ_paid",
    PERIODS: "group_purchase",
    GROUPS: "group_margin",
}


def read_mart(snapshot: Snapshot, name: str) -> DataFrame:
    """Read the public columns of a stored mart."""
    return snapshot.read(name).select(*PUBLIC_COLUMNS[name])


def rebuild_marts(
    warehouse: Warehouse,
    marts: Collection[str] = MARTS,
    margin: MarginWindow = MarginWindow(),
    tables: Tables | None = None,
    partition_by: Mapping[str, Sequence[str]] | None = None,
) -> Snapshot:
    """Rebuild marts from ``tables`` (default: the warehouse's base tables) in a single commit.

    ``partition_by``, e.g. ``{"groups": ["group_id"]}``, partitions marts in this and later writes.
    """
    layouts = {
        name: PartitionLayout(columns) for name, columns in (partition_by or {}).items()
    }
    with own_scratch(warehouse.spark), warehouse.transaction() as change:
        _write_marts(change, tables or change.base_tables(), marts, margin, layouts)
        if GROUPS in marts:
            change.notes["margin_window"] = [margin.method, margin.size]
        record_input_version(
            change, marts, None if tables else change.stamp(BASE_TABLES)
        )
    return warehouse.snapshot()


def write_stale_marts(
    change: Transaction,
    marts: Collection[str] = MARTS,
    layout: PartitionLayout = PartitionLayout(),
) -> None:
    """Rebuild the marts that are missing or older than the warehouse's base tables.

    ``layout`` applies only to marts without an existing partition layout.
    """
    if stale_marts := [name for name in marts if not is_current(change, name)]:
        layouts = {name: change.layout(name) or layout for name in stale_marts}
        _write_marts(
            change,
            change.base_tables(),
            stale_marts,
            get_stored_margin_window(change),
            layouts,
        )
        record_input_version(change, stale_marts, change.stamp(BASE_TABLES))


def record_input_version(
    change: Transaction, names: Collection[str], version: str | None
) -> None:
    """Record the version of the base tables that the given derived tables were built from."""
    change.notes.update({f"inputs_of_{name}": version for name in names})


def is_current(snapshot: Snapshot, name: str) -> bool:
    """Return whether a derived table is up to date with the warehouse's base tables."""
    return snapshot.notes.get(f"inputs_of_{name}") == snapshot.stamp(BASE_TABLES)


def get_stored_margin_window(snapshot: Snapshot) -> MarginWindow:
    """Return the margin window used to build the stored groups mart."""
    return MarginWindow(*snapshot.notes.get("margin_window", []))


def build_mart_report(snapshot: Snapshot) -> DataFrame:
    """Report the row count, distinct customer count and a control total for each stored mart."""
    return union_by_name(
        aggregate_by(
            snapshot.read(name),
            [],
            mart=quoted(name),
            row_count="count(*)",
            customers="count(DISTINCT customer_id)",
            control_total=f"CAST(coalesce(sum({column}), 0) AS {COST_TOTAL})",
        )
        for name, column in CONTROL_COLUMNS.items()
    )


def backfill_segments(
    warehouse: Warehouse, dates: Sequence[date], tables: Tables | None = None
) -> None:
    """Backfill segment snapshots as of each date, overwriting only those dates."""
    with own_scratch(warehouse.spark), warehouse.transaction() as change:
        snapshots_df = segment_trends.segment_history(
            tables or change.base_tables(), dates
        )
        dates_df = warehouse.spark.createDataFrame(pa.table({"as_of": dates})).coalesce(
            1
        )
        upsert(
            change,
            SEGMENT_HISTORY,
            snapshots_df,
            ["as_of"],
            dates_df,
            RangePartitioning("unix_date(as_of)"),
        )


def _write_marts(
    change: Transaction,
    tables: Tables,
    marts: Collection[str],
    margin: MarginWindow,
    layouts: Mapping[str, PartitionLayout],
) -> None:
    """Build and write marts, staging shared totals so that receipt lines are joined only once."""
    if unknown := set(marts) - set(PUBLIC_COLUMNS):
        raise ValueError(f"Unknown marts: {', '.join(sorted(unknown))}")
    direct_builders = {
        PROFILE: partial(segments.customer_profile, tables),
        HISTORY: partial(purchases.purchase_history, tables),
        PERIODS: partial(purchases.periods, tables),
        GROUPS: partial(groups.groups, tables, margin),
        CORRECTED_GROUPS: partial(groups.groups, tables, margin, corrected=True),
        CORRECTABLE_GROUPS: partial(groups.groups, tables, margin, correctable=True),
    }
    receipt_line_marts = [name for name in marts if name != PROFILE]
    shared_input_marts = receipt_line_marts if len(receipt_line_marts) > 1 else []

    def write_mart(name: str, build: Callable[[], DataFrame]) -> None:
        change.replace(name, build(), layouts.get(name))

    def write_from_totals() -> None:
        packed_df = purchases.pack_totals(purchases.purchase_totals(tables))
        totals_df = purchases.unpack_totals(
            stage(packed_df.drop("transaction_store_id"))
        )
        build_groups = partial(
            groups.groups_from_totals, totals_df, tables.analysis_time, margin
        )
        builders = {
            HISTORY: partial(purchases.history_of_totals, totals_df),
            PERIODS: partial(purchases.periods_of_totals, totals_df),
            GROUPS: build_groups,
            CORRECTED_GROUPS: partial(build_groups, corrected=True),
            CORRECTABLE_GROUPS: partial(build_groups, correctable=True),
        }
        run_concurrently(
            change.spark,
            *(partial(write_mart, name, builders[name]) for name in shared_input_marts),
        )

    write_tasks = [
        partial(write_mart, name, direct_builders[name])
        for name in marts
        if name not in shared_input_marts
    ]
    run_concurrently(
        change.spark, *write_tasks, *([write_from_totals] if shared_input_marts else [])
    )
