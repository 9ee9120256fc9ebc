"""Load delivered records into the base tables, atomically per delivery.

These jobs also maintain two audit tables:

- ``deliveries``: one row per validated file, with its number of ``records`` and whether its
  delivery was ``accepted``. Logged files are skipped in later runs, which makes loads
  idempotent; a corrected delivery must be resent under a new id.
- ``quarantine``: invalid records and their rejection reasons.
"""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from tillmark.functions.columns import (
    with_columns,
    to_named_columns,
    project,
    quoted,
    union_by_name,
    aggregate_by,
)
from tillmark.functions.fields import TAB, resolve_separator
from tillmark.jobs.parts import upsert
from tillmark.operators.audits import table_fingerprints
from tillmark.operators.conform import conform, select_table_rows
from tillmark.operators.validation import find_invalid_records
from tillmark.plans.joins import null_safe_semi_join, null_safe_anti_join
from tillmark.schemas import BASE_TABLES
from tillmark.session import own_scratch, run_concurrently, stage
from tillmark.sources import delimited
from tillmark.sources.tables import Tables, parquet_path
from tillmark.sources.warehouse import PartitionLayout, Snapshot, Transaction, Warehouse

DELIVERIES = "deliveries"
QUARANTINE = "quarantine"
TYPED_RECORDS = "typed_records"

_DELIVERY_KEY = ["delivery_id"]
_FILE_KEY = ["delivery_id", "table_name"]

log = logging.getLogger(__name__)


def create_tables(
    warehouse: Warehouse,
    seed_data: Tables | None = None,
    names: Sequence[str] = tuple(BASE_TABLES),
) -> None:
    """Create any missing base tables, either empty or copied from ``seed_data``."""
    spark = warehouse.spark
    seed_data = seed_data or Tables(
        lambda name: spark.createDataFrame([], BASE_TABLES[name].ddl)
    )
    with warehouse.transaction() as change:
        missing = [name for name in names if name not in change]
        run_concurrently(
            spark, *(partial(change.replace, name, seed_data[name]) for name in missing)
        )


def create_external_tables(
    warehouse: Warehouse, source_dir: str, names: Sequence[str] = tuple(BASE_TABLES)
) -> None:
    """Register any missing base tables as external Parquet tables under ``source_dir``.

    No data is copied, so the directory must not change. Later writes are stored in the warehouse.
    """
    with warehouse.transaction() as change:
        for name in names:
            if name not in change:
                change.link(
                    name, parquet_path(source_dir, name), BASE_TABLES[name].columns
                )


def import_deliveries(
    warehouse: Warehouse,
    records: DataFrame,
    separator: str = TAB,
    tables: Sequence[str] | None = None,
) -> None:
    """Append the valid deliveries in ``records`` and log the rejected ones in a single commit.

    TSV records are split on tabs and all others on ``separator``. If ``tables`` is given, only the
    files for those tables are processed, and errors in a delivery's other files are ignored.
    """
    with own_scratch(warehouse.spark), warehouse.transaction() as change:
        append_deliveries(change, screen_deliveries(change, records, separator, tables))


def import_file(
    warehouse: Warehouse, table: str, path: str, file_format: str, separator: str = TAB
) -> bool:
    """Append a delimited file with a header to one table; return whether it was accepted."""
    separator = resolve_separator(file_format, separator)
    delivery_id = _next_delivery_id(warehouse.snapshot())
    records = delimited.read_file(
        warehouse.spark, table, path, file_format, separator, delivery_id
    )
    import_deliveries(warehouse, records, separator, [table])
    return not _was_rejected(warehouse.snapshot(), delivery_id)


def import_folder(
    warehouse: Warehouse, source_dir: str, file_format: str, separator: str = TAB
) -> bool:
    """Append a backup or directory of ``<table>.<format>`` files; return True if accepted."""
    separator = resolve_separator(file_format, separator)
    delivery_id = _next_delivery_id(warehouse.snapshot())
    records = delimited.read_delivery(
        warehouse.spark, source_dir, file_format, separator, delivery_id
    )
    import_deliveries(warehouse, records, separator)
    return not _was_rejected(warehouse.snapshot(), delivery_id)


def filter_unlogged_rows(snapshot: Snapshot, df: DataFrame) -> DataFrame:
    """Return the rows whose file is not yet in the delivery log."""
    return (
        df.join(snapshot.read(DELIVERIES), _FILE_KEY, "left_anti")
        if DELIVERIES in snapshot
        else df
    )


def screen_deliveries(
    change: Transaction,
    records: DataFrame,
    separator: str = TAB,
    tables: Sequence[str] | None = None,
) -> DataFrame:
    """Reject new deliveries with any invalid record and return the typed records of the rest."""
    typed_df = stage(conform(filter_unlogged_rows(change, records), separator, tables))
    invalid_df = find_invalid_records(
        typed_df, change.base_tables(), tables or BASE_TABLES
    )
    invalid_df = upsert(change, QUARANTINE, invalid_df, _FILE_KEY)
    rejected_counts, accepted = run_concurrently(
        change.spark,
        lambda: _log_files(
            change,
            null_safe_semi_join(typed_df, invalid_df, _DELIVERY_KEY),
            accepted=False,
        ),
        lambda: stage(
            null_safe_anti_join(typed_df, invalid_df, _DELIVERY_KEY).drop("record_text")
        ),
    )
    for table, count in rejected_counts.items():
        log.warning(
            "Refused %d file(s) for %s; see the table %s", count, table, QUARANTINE
        )
    return accepted


def append_deliveries(change: Transaction, accepted: DataFrame) -> dict[str, DataFrame]:
    """Log validated deliveries and append their records; return the new rows per table."""
    tables = _log_files(change, accepted, accepted=True)
    append_tasks = (
        partial(change.append, table, select_table_rows(accepted, table))
        for table in tables
    )
    return dict(zip(tables, run_concurrently(change.spark, *append_tasks)))


def store_typed_records(warehouse: Warehouse, typed_df: DataFrame) -> DataFrame:
    """Store conformed records for inspection: a partition per table plus one for malformed rows."""
    labelled_df = with_columns(
        typed_df, typed_as="IF(status = 'ok', table_name, 'malformed')"
    )
    with warehouse.transaction() as change:
        return change.replace(TYPED_RECORDS, labelled_df, PartitionLayout(["typed_as"]))


def quarantine_invalid_records(
    warehouse: Warehouse, records: DataFrame, tables: Tables, separator: str = TAB
) -> DataFrame:
    """Dry-run a load into ``tables``: quarantine and return the records that fail validation."""
    with own_scratch(warehouse.spark), warehouse.transaction() as change:
        typed_df = stage(conform(records, separator))
        if QUARANTINE not in change:
            return change.replace(QUARANTINE, find_invalid_records(typed_df, tables))
        upsert(
            change,
            QUARANTINE,
            find_invalid_records(typed_df, tables),
            _FILE_KEY,
            delete=typed_df,
        )
        return null_safe_semi_join(change.read(QUARANTINE), records, _FILE_KEY)


def build_load_report(before: Snapshot, after: Snapshot) -> DataFrame:
    """Report rows added and rejected between two snapshots, with control totals, per base table."""
    new_files_df = filter_unlogged_rows(before, after.read(DELIVERIES))
    counts_before = [
        project(before.read(name), table_name=quoted(name), rows_before="count(*)")
        for name in BASE_TABLES
    ]
    load_metrics = {
        "rows_added": "IF(accepted, records, 0)",
        "rows_refused": "IF(accepted, 0, records)",
    }
    totals_df = aggregate_by(
        union_by_name(
            [*counts_before, project(new_files_df, "table_name", **load_metrics)]
        ),
        ["table_name"],
        **{metric: f"sum({metric})" for metric in ("rows_before", *load_metrics)},
    )
    return project(
        table_fingerprints(after.base_tables()).join(totals_df, "table_name", "left"),
        "table_name",
        **{
            metric: f"coalesce({metric}, 0)"
            for metric in ("rows_before", *load_metrics)
        },
        rows_after="row_count",
        null_cells="null_cells",
        money_total="money_total",
    )


def _log_files(
    change: Transaction, records: DataFrame, accepted: bool
) -> dict[str, int]:
    """Add the records' files to the delivery log; return the file count per base table."""
    files_df = aggregate_by(
        records, _FILE_KEY, accepted=str(accepted), records="count(*)"
    )
    count_columns = to_named_columns(
        **{name: f"count_if(table_name = '{name}')" for name in BASE_TABLES}
    )
    file_counts = change.append(DELIVERIES, files_df).agg(*count_columns).first()
    return {table: count for table, count in file_counts.asDict().items() if count}


def _next_delivery_id(snapshot: Snapshot) -> int:
    """Return the next manual load id, counting down from -1 to avoid stores' delivery ids."""
    if DELIVERIES not in snapshot:
        return -1
    return (
        snapshot.read(DELIVERIES)
        .selectExpr("least(min(delivery_id), 0) - 1")
        .first()[0]
    )


def _was_rejected(snapshot: Snapshot, delivery_id: int) -> bool:
    rejected_df = snapshot.read(DELIVERIES).filter(
        f"delivery_id = {delivery_id} AND NOT accepted"
    )
    return not rejected_df.isEmpty()
