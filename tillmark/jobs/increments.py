"""Incrementally update stored aggregates without rescanning previously processed rows.

Shared by the refresh job and the streaming jobs.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from tillmark.jobs.marts import HISTORY, PERIODS
from tillmark.jobs.parts import (
    BY_CUSTOMER,
    RangePartitioning,
    merge_partitions,
    merge_by_key,
    read_by_keys,
)
from tillmark.operators import purchases, stores
from tillmark.operators.activity import LATEST_FIRST, merge_activity
from tillmark.plans.top import top_n
from tillmark.session import run_concurrently
from tillmark.sources.warehouse import Transaction

_CUSTOMER_KEY = ["customer_id"]
_RECEIPT_KEY = ["transaction_id"]


def merge_new_receipts(
    change: Transaction,
    table_prefix: str,
    receipts_df: DataFrame,
    cards_df: DataFrame,
    start_over: bool = False,
) -> DataFrame:
    """Merge unprocessed receipts and return the updated ``visit_summary`` for their customers.

    State is stored in two tables prefixed with ``table_prefix``: totals per customer and store, and
    each customer's most recent receipts. ``start_over`` discards the existing state first.
    """
    totals_table = f"{table_prefix}_store_totals"
    recent_table = f"{table_prefix}_recent_visits"
    is_initial_load = start_over or totals_table not in change

    def merge_state(table: str, additions: DataFrame, merge_fn: Callable) -> DataFrame:
        if is_initial_load:
            return change.replace(table, additions, BY_CUSTOMER.layout(change.spark))
        additions = merge_partitions(change, table, additions, merge_fn, BY_CUSTOMER)
        return read_by_keys(change, table, additions, _CUSTOMER_KEY)

    merge_store_totals = partial(merge_activity, by=["transaction_store_id"])
    select_recent_visits = partial(
        top_n, keys=_CUSTOMER_KEY, order=LATEST_FIRST, n=stores.RECENT_RECEIPT_COUNT
    )
    totals_df, recent_df = run_concurrently(
        change.spark,
        partial(
            merge_state,
            totals_table,
            stores.store_activity(receipts_df, cards_df),
            merge_store_totals,
        ),
        partial(
            merge_state,
            recent_table,
            stores.recent_visits(receipts_df, cards_df),
            select_recent_visits,
        ),
    )
    return stores.visit_summary(totals_df, recent_df)


def add_to_periods(change: Transaction, lines: DataFrame) -> None:
    """Merge matched receipt lines into the periods mart. They must not have been counted already."""
    additions = purchases.build_periods_from_lines(lines)
    merge_by_key(
        change,
        PERIODS,
        additions,
        purchases.merge_periods,
        BY_CUSTOMER,
        purchases.PAIR_KEY,
    )


def add_to_history(
    change: Transaction, additions: DataFrame, parts: RangePartitioning
) -> DataFrame:
    """Merge history rows for new lines or prices into the history mart and return those rows."""
    return merge_by_key(
        change, HISTORY, additions, purchases.merge_history, parts, _RECEIPT_KEY
    )
