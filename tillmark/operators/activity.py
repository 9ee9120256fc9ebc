"""Customer receipt aggregates that can be merged across cards, batches and months.

Receipts are pre-aggregated per card before the join with the cards table. This reduces hot keys,
such as the shared card that cashiers lend at the till, to a few rows and avoids join skew.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillmark.functions.columns import aggregate_by
from tillmark.functions.exact import to_cents, safe_divide
from tillmark.functions.times import MICROS_PER_DAY, micros_between
from tillmark.plans.ordered import find_hot_keys
from tillmark.plans.top import top_n

# A receipt with a null timestamp sorts as the latest.
LATEST_FIRST = "transaction_datetime DESC NULLS FIRST, transaction_id DESC"

RECEIPT_TOTALS = {
    "receipt_count": "count(*)",
    "summed_receipts": "count(transaction_summ)",
    "total_cents": f"sum({to_cents('transaction_summ')})",
    "first_visit": "min(transaction_datetime)",
    "last_visit": "max(transaction_datetime)",
}
MERGED_TOTALS = {
    "receipt_count": "sum(receipt_count)",
    "summed_receipts": "sum(summed_receipts)",
    "total_cents": "sum(total_cents)",
    "first_visit": "min(first_visit)",
    "last_visit": "max(last_visit)",
}

# Metrics derived from a row of receipt totals.
VISIT_SPAN = micros_between("first_visit", "last_visit")
AVERAGE_CHECK = safe_divide("total_cents", "100 * summed_receipts")
DAYS_PER_VISIT = f"{safe_divide(VISIT_SPAN, 'receipt_count')} / {MICROS_PER_DAY}"


def visits(receipts: DataFrame, cards: DataFrame) -> DataFrame:
    """Inner join receipts to cards to add ``customer_id``, which is null for unowned cards."""
    return receipts.join(
        cards.select("customer_card_id", "customer_id"), "customer_card_id"
    )


def filter_owned_cards(cards: DataFrame) -> DataFrame:
    """Return the cards that belong to a customer."""
    return cards.filter("customer_id IS NOT NULL")


def filter_dated_receipts(receipts: DataFrame) -> DataFrame:
    """Return the receipts that have a timestamp."""
    return receipts.filter("transaction_datetime IS NOT NULL")


def filter_located_receipts(receipts: DataFrame) -> DataFrame:
    """Return the receipts that have both a timestamp and a store ID."""
    return filter_dated_receipts(receipts).filter("transaction_store_id IS NOT NULL")


def aggregate_activity(
    receipts: DataFrame, cards: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate receipts per customer and ``by`` columns. Unowned cards group under a null ID."""
    per_card = aggregate_by(receipts, ["customer_card_id", *by], **RECEIPT_TOTALS)
    return merge_activity(visits(per_card, cards), by)


def merge_activity(parts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Merge partial receipt aggregates per customer and ``by`` columns."""
    return aggregate_by(parts, ["customer_id", *by], **MERGED_TOTALS)


def find_hot_customers(receipts: DataFrame, cards: DataFrame) -> list[int]:
    """Return the IDs of customers with too many receipts to process in time order in one task."""
    per_card = aggregate_by(receipts, ["customer_card_id"], receipt_count="count(*)")
    return find_hot_keys(visits(per_card, cards), "customer_id", weight="receipt_count")


def get_latest_visits(receipts: DataFrame, cards: DataFrame, n: int) -> DataFrame:
    """Return each customer's latest ``n`` receipts across all their cards."""
    per_card = top_n(receipts, ["customer_card_id"], LATEST_FIRST, n)
    return top_n(
        visits(per_card, filter_owned_cards(cards)), ["customer_id"], LATEST_FIRST, n
    )
