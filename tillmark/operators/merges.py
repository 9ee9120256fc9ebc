"""Validation and change detection for merges into the customer, price and card tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillmark.functions.columns import with_columns, project
from tillmark.plans.joins import skew_aware_join, null_safe_semi_join
from tillmark.plans.ordered import WindowFrame, RunningAggregate, in_order
from tillmark.plans.top import top_n
from tillmark.schemas import BASE_TABLES, CUSTOMER_DETAILS
from tillmark.sources.tables import Tables

PRICE_KEY = ["transaction_store_id", "sku_id"]
ASSIGNS_OWNER = "edit_kind IN ('INSERT', 'UPDATE')"


def assign_sequential_ids(
    rows: DataFrame, order: Sequence[str], **last_ids: int
) -> DataFrame:
    """Assign sequential IDs by ascending ``order``; ``last_ids`` maps columns to their last used ID."""
    numbered = in_order(rows, [], order).running(
        _before=RunningAggregate("sum", "1", [], WindowFrame.PRECEDING)
    )
    id_exprs = {
        column: f"_before + {last_id + 1}" for column, last_id in last_ids.items()
    }
    return with_columns(numbered.rows(), **id_exprs).drop("_before")


def validate_customer_records(records: DataFrame) -> DataFrame:
    """Add a rejection ``reason`` column, which is null for valid customer records."""
    return with_columns(
        records,
        reason="""CASE
            WHEN status != 'ok' THEN status
            WHEN customer_id IS NULL OR customer_name IS NULL THEN 'missing_value'
        END""",
    )


def detect_customer_changes(
    valid_records: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return each customer's latest record as ``'inserted'`` or ``'updated'``, unless unchanged."""
    columns = BASE_TABLES["personal_information"].columns
    details_struct = f"struct({', '.join(CUSTOMER_DETAILS)})"
    latest_records = top_n(valid_records, ["customer_id"], "record_id DESC", 1).select(
        *columns
    )
    joined = latest_records.join(
        project(customers, "customer_id", stored=details_struct), "customer_id", "left"
    )
    return project(
        joined.filter(f"NOT stored <=> {details_struct}"),
        *columns,
        change_kind="IF(stored IS NULL, 'inserted', 'updated')",
    )


def validate_price_records(records: DataFrame, product_grid: DataFrame) -> DataFrame:
    """Add a rejection ``reason`` column, which is null for valid price records."""
    return with_columns(
        records.join(
            project(product_grid, "sku_id", is_listed="true"), "sku_id", "left"
        ),
        reason="""CASE
            WHEN status != 'ok' THEN status
            WHEN transaction_store_id IS NULL OR sku_id IS NULL THEN 'missing_value'
            WHEN is_listed IS NULL THEN 'unknown_reference'
        END""",
    ).drop("is_listed")


def detect_price_changes(
    valid_records: DataFrame, store_prices: DataFrame
) -> DataFrame:
    """Return the latest record per store and SKU, marked as ``'replaced'`` or ``'inserted'``."""
    columns = BASE_TABLES["store_prices"].columns
    latest_records = top_n(valid_records, PRICE_KEY, "record_id DESC", 1).select(
        *columns
    )
    existing_prices = null_safe_semi_join(store_prices, valid_records, PRICE_KEY)
    existing_prices = project(existing_prices, *PRICE_KEY, was_priced="true").distinct()
    return project(
        latest_records.join(existing_prices, PRICE_KEY, "left"),
        *columns,
        change_kind="IF(was_priced, 'replaced', 'inserted')",
    )


def validate_card_edits(edits: DataFrame, tables: Tables) -> DataFrame:
    """Deduplicate edits and add a rejection ``reason`` column, which is null for valid edits.

    An edit is rejected if it would violate a foreign key or its kind is unknown.
    """
    cards_to_delete = (
        edits.filter("edit_kind = 'DELETE'").select("customer_card_id").distinct()
    )
    used_cards = tables.receipts.select("customer_card_id").distinct()
    used_cards = with_columns(
        used_cards.join(cards_to_delete, "customer_card_id", "left_semi"),
        is_used="true",
    )
    registered_customers = project(
        tables.personal_information, "customer_id", is_registered="true"
    )
    enriched_edits = edits.distinct().join(registered_customers, "customer_id", "left")
    return project(
        skew_aware_join(enriched_edits, used_cards, ["customer_card_id"], "left"),
        *edits.columns,
        reason=f"""CASE
            WHEN edit_kind = 'DELETE' THEN IF(is_used, 'card_has_receipts', NULL)
            WHEN NOT {ASSIGNS_OWNER} THEN 'unknown_kind'
            WHEN customer_id IS NOT NULL AND is_registered IS NULL THEN 'unknown_customer'
        END""",
    )


def get_latest_valid_edits(validated_edits: DataFrame) -> DataFrame:
    """Return the latest valid edit for each card, by effective time."""
    valid_edits = validated_edits.filter("reason IS NULL")
    return top_n(
        valid_edits, ["customer_card_id"], "effective_at DESC, edit_id DESC", 1
    )
