"""Streaming jobs for receipt ingestion and daily store totals."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillmark.functions.columns import (
    with_columns,
    project,
    union_by_name,
    aggregate_by,
)
from tillmark.functions.exact import to_cents, cents_to_money, sum_money
from tillmark.functions.fields import TAB
from tillmark.functions.times import truncate_to_day
from tillmark.jobs.parts import BY_RECEIPT, partition_by_day, read_by_keys, upsert
from tillmark.operators.conform import conform
from tillmark.operators.validation import select_rejected_records
from tillmark.plans.joins import filter_by_lower_bound, skew_aware_join
from tillmark.schemas import BASE_TABLES
from tillmark.session import run_concurrently, stage
from tillmark.sources import files
from tillmark.sources.warehouse import Transaction, Warehouse
from tillmark.streaming.runner import start_transactional_stream, start

NEW_RECEIPTS = "new_receipts"
RECEIPT_QUARANTINE = "receipt_quarantine"
DAILY_TOTALS = "store_daily_totals"
DAILY_CUSTOMERS = "store_daily_customers"
UNDATED_RECEIPTS = "undated_receipts"

_STORE_DAY_KEY = ["transaction_store_id", "business_date"]
_DAILY_LAYOUT = partition_by_day("business_date")


def import_receipts(
    warehouse: Warehouse,
    records: DataFrame,
    existing_receipts: DataFrame,
    separator: str = TAB,
    every: str | None = None,
) -> list[StreamingQuery]:
    """Deduplicate incoming receipts, keeping the lowest ``record_id`` and a count of copies.

    Returns two queries. The second writes records that are malformed or have no id to Parquet files
    in the warehouse's ``receipt_quarantine`` directory. Cards are not validated because they may
    arrive later.
    """
    validated_records = with_columns(
        conform(records, separator, ["receipts"]),
        reason="""CASE
            WHEN status != 'ok' THEN status WHEN transaction_id IS NULL THEN 'missing_value'
        END""",
    )
    _, *value_columns = BASE_TABLES["receipts"].columns
    deduplicated_receipts = aggregate_by(
        validated_records.filter("reason IS NULL"),
        ["transaction_id"],
        **{column: f"min_by({column}, record_id)" for column in value_columns},
        record_id="min(record_id)",
        copies="count(*)",
    )

    def apply_batch(txn: Transaction, batch: DataFrame) -> None:
        batch = stage(batch)
        existing_in_range = filter_by_lower_bound(
            existing_receipts, "transaction_id", batch
        )
        new_receipts = batch.join(existing_in_range, "transaction_id", "left_anti")
        upsert(txn, NEW_RECEIPTS, new_receipts, ["transaction_id"], parts=BY_RECEIPT)

    quarantine_path = files.join(warehouse.root, RECEIPT_QUARANTINE)
    quarantine_writer = (
        select_rejected_records(validated_records)
        .writeStream.format("parquet")
        .option("path", quarantine_path)
    )
    return [
        start_transactional_stream(
            deduplicated_receipts, warehouse, NEW_RECEIPTS, apply_batch, every, "update"
        ),
        start(quarantine_writer, warehouse, RECEIPT_QUARANTINE, every),
    ]


def store_daily_totals(
    warehouse: Warehouse,
    receipts: DataFrame,
    cards: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain each store's daily receipt count, revenue and distinct customer count.

    Late receipts update the totals for their business date. A table of the customers already seen
    per store and day makes the distinct count additive.
    """

    def apply_batch(txn: Transaction, batch: DataFrame) -> None:
        daily_spend, _ = run_concurrently(
            txn.spark,
            lambda: stage(_aggregate_daily_spend(batch, cards)),
            partial(
                txn.append,
                UNDATED_RECEIPTS,
                batch.filter("transaction_datetime IS NULL"),
            ),
        )
        new_customers = daily_spend.filter("customer_id IS NOT NULL").select(
            *_STORE_DAY_KEY, "customer_id"
        )
        partial_totals = [
            with_columns(
                daily_spend,
                loyalty_receipts="IF(customer_id IS NULL, 0, receipt_count)",
            )
        ]
        if DAILY_TOTALS in txn:
            stored_customers, stored_totals = (
                read_by_keys(txn, table, daily_spend, _STORE_DAY_KEY)
                for table in (DAILY_CUSTOMERS, DAILY_TOTALS)
            )
            new_customers = skew_aware_join(
                new_customers,
                stored_customers,
                stored_customers.columns,
                "left_anti",
                match_nulls=True,
            )
            partial_totals.append(stored_totals)
        new_customers = txn.append(
            DAILY_CUSTOMERS, new_customers, _DAILY_LAYOUT.layout(txn.spark)
        )
        partial_totals.append(with_columns(new_customers, customers="1L"))
        totals = aggregate_by(
            union_by_name(partial_totals),
            _STORE_DAY_KEY,
            receipt_count="sum(receipt_count)",
            total_summ=sum_money("total_summ"),
            loyalty_receipts="sum(loyalty_receipts)",
            customers="coalesce(sum(customers), 0)",
        )
        upsert(txn, DAILY_TOTALS, totals, _STORE_DAY_KEY, parts=_DAILY_LAYOUT)

    return start_transactional_stream(
        receipts, warehouse, DAILY_TOTALS, apply_batch, every
    )


def _aggregate_daily_spend(receipts: DataFrame, cards: DataFrame) -> DataFrame:
    """Aggregate receipt count and spend by store, day and customer (null if anonymous)."""
    dated_receipts = project(
        receipts.filter("transaction_datetime IS NOT NULL"),
        "*",
        business_date=truncate_to_day("transaction_datetime"),
    )
    return aggregate_by(
        dated_receipts.join(cards, "customer_card_id", "left"),
        [*_STORE_DAY_KEY, "customer_id"],
        receipt_count="count(*)",
        total_summ=cents_to_money(f"sum({to_cents('transaction_summ')})"),
    )
