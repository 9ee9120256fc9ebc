"""Erase lapsed customers and anonymize their receipts."""

import logging
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame

from tillmark.functions.columns import (
    with_columns,
    project,
    quoted,
    union_by_name,
    aggregate_by,
)
from tillmark.functions.times import interval_literal, timestamp_literal
from tillmark.jobs import marts
from tillmark.operators.activity import aggregate_activity
from tillmark.plans.joins import skew_aware_join, null_safe_anti_join
from tillmark.schemas import BASE_TABLES
from tillmark.session import own_scratch, run_concurrently, stage
from tillmark.sources.tables import Tables
from tillmark.sources.warehouse import Snapshot, Transaction, Warehouse

# Maps each base table that identifies a customer or card to its identifier column.
PII_TABLE_KEYS = {
    "personal_information": "customer_id",
    "cards": "customer_card_id",
    "receipts": "customer_card_id",
}

_CUSTOMER_KEY = ["customer_id"]

log = logging.getLogger(__name__)


def find_lapsed_customers(tables: Tables, days: int) -> DataFrame:
    """Find registered customers whose last dated receipt is over ``days`` days old at analysis time."""
    cutoff = f"{timestamp_literal(tables.analysis_time)} - {interval_literal(timedelta(days=days))}"
    lapsed_df = aggregate_activity(tables.receipts, tables.cards).filter(
        f"last_visit < {cutoff}"
    )
    return lapsed_df.join(
        tables.personal_information, _CUSTOMER_KEY, "left_semi"
    ).select(*_CUSTOMER_KEY)


def erase_lapsed(warehouse: Warehouse, days: int) -> list[str]:
    """Delete lapsed customers and their cards from the base tables and marts in one commit.

    An interrupted run changes nothing and is safe to retry. Returns the paths of earlier snapshots,
    which still contain the erased customers until a retention job deletes them. Other tables, such
    as ledgers and the quarantine, are untouched and follow their own retention policies.
    """
    if days < 0:
        raise ValueError("The number of days must not be negative")
    with own_scratch(warehouse.spark), warehouse.transaction() as txn:
        mart_names = [
            name for name in marts.PUBLIC_COLUMNS if name in txn or name in marts.MARTS
        ]
        lapsed_df = stage(find_lapsed_customers(txn.base_tables(), days))
        if not lapsed_df.isEmpty():
            _erase(txn, lapsed_df, mart_names)
        marts.write_stale_marts(txn, mart_names)
    unused_paths = warehouse.unused_paths()
    if unused_paths:
        log.warning(
            "%d unused paths in %s may hold erased rows",
            len(unused_paths),
            warehouse.root,
        )
    return unused_paths


def build_erasure_report(before: Snapshot, after: Snapshot) -> DataFrame:
    """Report before/after row counts and a post-erasure control total per affected table and mart."""

    def summarize_table(name: str, column: str) -> DataFrame:
        before_df = project(before.read(name), is_after="false")
        control_value = f"CAST({column} AS decimal(38,11))"
        after_df = project(after.read(name), is_after="true", value=control_value)
        return aggregate_by(
            union_by_name([before_df, after_df]),
            [],
            table_name=quoted(name),
            rows_before="count_if(NOT is_after)",
            rows_after="count_if(is_after)",
            control_total="coalesce(sum(value), 0)",
        )

    return union_by_name(
        summarize_table(*item)
        for item in (PII_TABLE_KEYS | marts.CONTROL_COLUMNS).items()
    )


def _erase(txn: Transaction, lapsed_df: DataFrame, mart_names: list[str]) -> None:
    """Delete the lapsed customers' rows and null out the card IDs on their receipts.

    Group marts are computed independently per customer, so up-to-date ones only need filtering
    rather than a rebuild.
    """
    marts_to_filter = [
        name
        for name in mart_names
        if name != marts.PROFILE and marts.is_current(txn, name)
    ]
    lapsed_cards_df = project(
        txn.read("cards").join(lapsed_df, _CUSTOMER_KEY),
        "customer_card_id",
        is_gone="true",
    )
    receipts_df = with_columns(
        skew_aware_join(
            txn.read("receipts"), stage(lapsed_cards_df), ["customer_card_id"], "left"
        ),
        customer_card_id="IF(is_gone, NULL, customer_card_id)",
    )
    updated_tables = {"receipts": receipts_df.drop("is_gone")} | {
        name: null_safe_anti_join(txn.read(name), lapsed_df, _CUSTOMER_KEY)
        for name in ("personal_information", "cards", *marts_to_filter)
    }
    run_concurrently(
        txn.spark, *(partial(txn.replace, *item) for item in updated_tables.items())
    )
    marts.record_input_version(txn, marts_to_filter, txn.stamp(BASE_TABLES))
