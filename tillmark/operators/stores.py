"""Determine each customer's primary store, whose assortment is used for cross-sell offers."""

from pyspark.sql import DataFrame

from tillmark.functions.columns import with_columns, aggregate_by
from tillmark.operators.activity import (
    MERGED_TOTALS,
    aggregate_activity,
    get_latest_visits,
    filter_owned_cards,
)
from tillmark.sources.tables import Tables

RECENT_RECEIPT_COUNT = 3
NO_COMMON_STORE = 0

STORE_COLUMNS = ("customer_id", "recent_store", "top_store", "customer_primary_store")

# Select the store with the most receipts. Break ties by non-null store, then most recent visit
# (a null timestamp counts as the latest), then lowest id.
_TOP_STORE_EXPR = """max(struct(
    receipt_count, transaction_store_id IS NOT NULL, last_visit IS NULL, last_visit,
    ~transaction_store_id, transaction_store_id
)).transaction_store_id"""

# Null is treated as a distinct store, so the recent store is null if all store ids are null.
_RECENT_STORE_EXPR = f"""CASE
    WHEN count(transaction_store_id) = 0 THEN NULL
    WHEN count(transaction_store_id) = count(*)
        AND min(transaction_store_id) = max(transaction_store_id) THEN min(transaction_store_id)
    ELSE {NO_COMMON_STORE}
END"""


def store_activity(receipts: DataFrame, cards: DataFrame) -> DataFrame:
    """Aggregate receipt totals per customer and store."""
    return aggregate_activity(receipts, cards, by=["transaction_store_id"])


def recent_visits(receipts: DataFrame, cards: DataFrame) -> DataFrame:
    """Return each customer's latest receipts, which determine their recent store."""
    return get_latest_visits(receipts, cards, RECENT_RECEIPT_COUNT).select(
        "customer_id", "transaction_id", "transaction_datetime", "transaction_store_id"
    )


def recent_stores(latest_visits: DataFrame) -> DataFrame:
    """Return the store common to each customer's recent visits, or 0 if the stores differ."""
    return aggregate_by(latest_visits, ["customer_id"], recent_store=_RECENT_STORE_EXPR)


def top_stores(store_totals: DataFrame) -> DataFrame:
    """Return the store with the most receipts for each customer."""
    return aggregate_by(store_totals, ["customer_id"], top_store=_TOP_STORE_EXPR)


def visit_summary(store_totals: DataFrame, latest_visits: DataFrame) -> DataFrame:
    """Return receipt totals and the recent, top and primary store for each customer."""
    totals = aggregate_by(
        store_totals, ["customer_id"], **MERGED_TOTALS, top_store=_TOP_STORE_EXPR
    )
    return with_columns(
        totals.join(recent_stores(latest_visits), "customer_id", "left"),
        customer_primary_store=f"IF(recent_store = {NO_COMMON_STORE}, top_store, recent_store)",
    )


def summarise_visits(receipts: DataFrame, cards: DataFrame) -> DataFrame:
    """Compute ``visit_summary`` directly from receipts."""
    return visit_summary(
        store_activity(receipts, cards), recent_visits(receipts, cards)
    )


def primary_stores(tables: Tables) -> DataFrame:
    """Return each customer's primary store: their recent store, falling back to their top store."""
    return summarise_visits(tables.receipts, filter_owned_cards(tables.cards)).select(
        *STORE_COLUMNS
    )
