"""Streaming jobs that update the purchase history and periods marts from receipts and lines."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillmark.functions.columns import with_columns, union_by_name
from tillmark.jobs.increments import add_to_history, add_to_periods
from tillmark.jobs.marts import HISTORY, PERIODS
from tillmark.jobs.parts import (
    BY_RECEIPT,
    read_by_keys,
    read_matching_partitions,
    upsert,
)
from tillmark.operators import purchases
from tillmark.plans.joins import filter_by_lower_bound
from tillmark.session import run_concurrently, stage
from tillmark.sources.tables import Tables
from tillmark.sources.warehouse import Transaction, Warehouse
from tillmark.streaming.runner import (
    start_transactional_stream,
    validate_table_ownership,
)

ARRIVED_RECEIPTS = "arrived_receipts"
PENDING_LINES = "waiting_lines"

_RECEIPT_KEY = ["transaction_id"]


def purchase_history(
    warehouse: Warehouse,
    receipts: DataFrame,
    lines: DataFrame,
    static: Tables,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the purchase history from separate receipt and receipt line streams.

    Without a watermark, a stream-stream join would retain every line in state forever. Instead, a
    line is buffered only until its receipt arrives, then added to the mart and evicted.
    """

    def apply_batch(txn: Transaction, batch: DataFrame) -> None:
        new_receipts = batch.filter("is_receipt").select(*receipts.columns)
        txn.append(ARRIVED_RECEIPTS, new_receipts, BY_RECEIPT.layout(txn.spark))
        candidate_lines = batch.filter("NOT is_receipt").select(*lines.columns)
        retried_lines = None
        if PENDING_LINES in txn:
            retried_lines = stage(read_by_keys(txn, PENDING_LINES, batch, _RECEIPT_KEY))
            candidate_lines = candidate_lines.unionByName(retried_lines)
        arrived_receipts = read_matching_partitions(
            txn, ARRIVED_RECEIPTS, candidate_lines
        )
        batch_tables = static.replace(
            receipts=arrived_receipts, receipt_lines=candidate_lines
        )
        new_history = purchases.purchase_history(batch_tables)
        # Late receipts are few, so once Spark knows their size it can avoid shuffling the lines.
        missing_receipt_ids = stage(
            candidate_lines.select(*_RECEIPT_KEY)
            .distinct()
            .join(arrived_receipts, _RECEIPT_KEY, "left_anti")
        )
        pending_lines = candidate_lines.join(
            missing_receipt_ids, _RECEIPT_KEY, "left_semi"
        )
        run_concurrently(
            txn.spark,
            partial(add_to_history, txn, new_history, BY_RECEIPT),
            partial(
                upsert,
                txn,
                PENDING_LINES,
                pending_lines,
                _RECEIPT_KEY,
                retried_lines,
                BY_RECEIPT,
            ),
        )

    validate_table_ownership(warehouse, HISTORY)
    combined_stream = union_by_name(
        [
            with_columns(receipts, is_receipt="true"),
            with_columns(
                lines.filter("transaction_id IS NOT NULL"), is_receipt="false"
            ),
        ]
    )
    return start_transactional_stream(
        combined_stream, warehouse, HISTORY, apply_batch, every
    )


def periods(
    warehouse: Warehouse, lines: DataFrame, static: Tables, every: str | None = None
) -> StreamingQuery:
    """Maintain the periods mart by merging each micro-batch by customer and product group."""

    def apply_batch(txn: Transaction, batch: DataFrame) -> None:
        receipts = filter_by_lower_bound(static.receipts, "transaction_id", batch)
        batch_tables = static.replace(receipts=receipts, receipt_lines=batch)
        add_to_periods(txn, purchases.matched_lines(batch_tables))

    validate_table_ownership(warehouse, PERIODS)
    return start_transactional_stream(lines, warehouse, PERIODS, apply_batch, every)
