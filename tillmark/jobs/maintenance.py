"""Base table maintenance outside regular loads: enrolment, corrections and manual edits."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from tillmark.functions.columns import with_columns, project
from tillmark.functions.fields import TAB
from tillmark.functions.times import timestamp_literal
from tillmark.jobs.parts import upsert
from tillmark.operators import merges
from tillmark.operators.conform import conform
from tillmark.operators.validation import select_rejected_records
from tillmark.plans.joins import null_safe_semi_join
from tillmark.schemas import CUSTOMER_DETAILS, TableSchema, get_base_schema
from tillmark.session import run_concurrently, stage
from tillmark.sources.tables import Tables
from tillmark.sources.warehouse import Snapshot, Transaction, Warehouse

ENROLMENTS = "enrolments"
REJECTED_SIGNUPS = "rejected_signups"
INVALID_CUSTOMER_RECORDS = "unusable_customer_records"
INVALID_PRICE_RECORDS = "unusable_price_records"
REJECTED_CARD_EDITS = "refused_card_edits"
LATEST_CARD_EDITS = "deciding_card_edits"

# In tables without a primary key, the rows that share these columns are rewritten together.
_FALLBACK_REWRITE_KEYS = {
    "store_prices": merges.PRICE_KEY,
    "receipt_lines": ["transaction_id"],
    "analysis_dates": ["analysis_formation"],
}


def set_analysis_time(
    warehouse: Warehouse, analysis_time: datetime | None = None
) -> None:
    """Overwrite the analysis dates with ``analysis_time`` (default: the current local time)."""
    timestamp_df = project(
        warehouse.spark.range(1, numPartitions=1),
        analysis_formation=(
            timestamp_literal(analysis_time) if analysis_time else "localtimestamp()"
        ),
    )
    with warehouse.transaction() as change:
        change.replace("analysis_dates", timestamp_df)


def append_with_generated_keys(
    warehouse: Warehouse, table: str, df: DataFrame, order: Sequence[str]
) -> DataFrame:
    """Assign the next sequential primary keys to the rows, then append and return them.

    Ids are assigned ascending by the ``order`` columns. Raises ``ValueError`` without appending
    if a not-null or foreign key constraint is violated.
    """
    schema = get_base_schema(table)
    if not schema.primary_key:
        raise ValueError(f"Table {table} has no primary key")
    with warehouse.transaction() as change:
        max_ids = {schema.primary_key: _get_max_id(change, table)}
        keyed_df = stage(merges.assign_sequential_ids(df, order, **max_ids))
        _validate_constraints(change, schema, keyed_df)
        change.append(table, keyed_df)
    return keyed_df


def update_rows(
    warehouse: Warehouse, table: str, condition: str, **assignments: str
) -> int:
    """Set columns to SQL expressions in rows matching a SQL condition; return the row count.

    Raises ``ValueError`` without writing if a constraint is violated. Keys cannot be updated.
    """
    schema = get_base_schema(table)
    if invalid_columns := set(assignments) - (
        set(schema.columns) - set(_get_rewrite_key(schema))
    ):
        raise ValueError(f"Cannot set {', '.join(sorted(invalid_columns))} in {table}")
    cast_exprs = {
        name: f"CAST({sql} AS {schema.columns[name]})"
        for name, sql in assignments.items()
    }
    with warehouse.transaction() as change:
        updated_df = stage(
            with_columns(change.read(table).filter(condition), **cast_exprs)
        )
        _validate_constraints(change, schema, updated_df)
        _replace_matching_rows(
            change, schema, condition, old=updated_df, new=updated_df
        )
    return updated_df.count()


def delete_rows(warehouse: Warehouse, table: str, condition: str) -> int:
    """Delete the rows matching a SQL condition; return the row count.

    Raises ``ValueError`` without deleting if another table still references any of them.
    """
    schema = get_base_schema(table)
    with warehouse.transaction() as change:
        deleted_df = stage(change.read(table).filter(condition))
        for child in schema.children:
            if (
                not change.read(child)
                .join(deleted_df, schema.primary_key, "left_semi")
                .isEmpty()
            ):
                raise ValueError(f"{child} still refers to these rows of {table}")
        _replace_matching_rows(
            change, schema, condition, old=deleted_df, new=deleted_df.limit(0)
        )
    return deleted_df.count()


def enrol_customers(warehouse: Warehouse, signups_df: DataFrame) -> DataFrame:
    """Create one customer and one card per signup form; return the new customers.

    Forms without a name go to the rejected signups table, and already enrolled forms are skipped.
    """
    with warehouse.transaction() as change:
        valid_df = signups_df.filter("customer_name IS NOT NULL")
        if ENROLMENTS in change:
            valid_df = valid_df.join(change.read(ENROLMENTS), "form_id", "left_anti")
        enrolled_df = merges.assign_sequential_ids(
            valid_df,
            ["form_id"],
            customer_id=_get_max_id(change, "personal_information"),
            customer_card_id=_get_max_id(change, "cards"),
        )
        id_columns = ["customer_id", "customer_card_id", "form_id"]
        enrolled_df = stage(enrolled_df.select(*id_columns, *CUSTOMER_DETAILS))
        rejected_df = signups_df.filter("customer_name IS NULL")
        run_concurrently(
            warehouse.spark,
            partial(change.append, "personal_information", enrolled_df),
            partial(change.append, "cards", enrolled_df),
            partial(change.append, ENROLMENTS, enrolled_df.select(*id_columns)),
            partial(upsert, change, REJECTED_SIGNUPS, rejected_df, ["form_id"]),
        )
    return enrolled_df


def upsert_customers(
    warehouse: Warehouse, records: DataFrame, separator: str = TAB
) -> DataFrame:
    """Upsert customers from delivered records; return the changes.

    Each valid record is applied independently of any errors elsewhere in its delivery.
    """
    typed_df = conform(records, separator, ["personal_information"])
    validated_df = stage(merges.validate_customer_records(typed_df))
    with warehouse.transaction() as change:
        customers_df = change.read("personal_information")
        changes_df = stage(
            merges.detect_customer_changes(
                validated_df.filter("reason IS NULL"), customers_df
            )
        )
        run_concurrently(
            warehouse.spark,
            partial(
                upsert, change, "personal_information", changes_df, ["customer_id"]
            ),
            partial(
                upsert,
                change,
                INVALID_CUSTOMER_RECORDS,
                select_rejected_records(validated_df),
                ["delivery_id"],
            ),
        )
    return changes_df


def upsert_prices(
    warehouse: Warehouse, records: DataFrame, separator: str = TAB
) -> DataFrame:
    """Upsert prices, replacing all existing rows for the same store and SKU; return the changes."""
    typed_df = conform(records, separator, ["store_prices"])
    with warehouse.transaction() as change:
        validated_df = stage(
            merges.validate_price_records(typed_df, change.read("product_grid"))
        )
        prices_df = change.read("store_prices")
        changes_df = stage(
            merges.detect_price_changes(
                validated_df.filter("reason IS NULL"), prices_df
            )
        )
        run_concurrently(
            warehouse.spark,
            partial(upsert, change, "store_prices", changes_df, merges.PRICE_KEY),
            partial(
                upsert,
                change,
                INVALID_PRICE_RECORDS,
                select_rejected_records(validated_df),
                ["delivery_id"],
            ),
        )
    return changes_df


def merge_card_edits(
    warehouse: Warehouse, edits_df: DataFrame, tables: Tables | None = None
) -> None:
    """Apply inserts, updates and deletes to the cards table, rejecting foreign key violations.

    Each card's latest valid edit is stored so that a late-arriving older edit cannot override it.
    ``tables`` supplies customers and receipts that are stored outside the warehouse.
    """
    card_key = ["customer_card_id"]
    with warehouse.transaction() as change:
        validated_df = stage(
            merges.validate_card_edits(edits_df, tables or change.base_tables())
        )
        if LATEST_CARD_EDITS in change:
            previous_df = change.read(LATEST_CARD_EDITS)
            edited_keys_df = validated_df.select(*card_key).distinct()
            candidates_df = validated_df.unionByName(
                previous_df.join(edited_keys_df, card_key, "left_semi")
            )
            latest_df = merges.get_latest_valid_edits(candidates_df).join(
                previous_df, "edit_id", "left_anti"
            )
        else:
            latest_df = merges.get_latest_valid_edits(validated_df)
        latest_df = stage(latest_df)
        rejected_df = validated_df.filter("reason IS NOT NULL")
        upserts_df = latest_df.filter(merges.ASSIGNS_OWNER)
        deletes_df = latest_df.filter("edit_kind = 'DELETE'")
        run_concurrently(
            warehouse.spark,
            partial(upsert, change, "cards", upserts_df, card_key, delete=deletes_df),
            partial(upsert, change, LATEST_CARD_EDITS, latest_df, card_key),
            partial(upsert, change, REJECTED_CARD_EDITS, rejected_df, ["edit_id"]),
        )


def _get_max_id(snapshot: Snapshot, table: str) -> int:
    key = get_base_schema(table).primary_key
    return snapshot.read(table).selectExpr(f"coalesce(max({key}), 0)").first()[0]


def _validate_constraints(
    snapshot: Snapshot, schema: TableSchema, df: DataFrame
) -> None:
    for column in schema.required:
        if not df.filter(f"{column} IS NULL").isEmpty():
            raise ValueError(f"{schema.name}.{column} must not be null")
    for column, parent in schema.parents.items():
        foreign_keys_df = df.filter(f"{column} IS NOT NULL").select(column).distinct()
        if not foreign_keys_df.join(
            snapshot.read(parent), column, "left_anti"
        ).isEmpty():
            raise ValueError(f"{schema.name}.{column} must be found in {parent}")


def _get_rewrite_key(schema: TableSchema) -> list[str]:
    return (
        [schema.primary_key]
        if schema.primary_key
        else _FALLBACK_REWRITE_KEYS[schema.name]
    )


def _replace_matching_rows(
    change: Transaction,
    schema: TableSchema,
    condition: str,
    old: DataFrame,
    new: DataFrame,
) -> None:
    """Replace the rows matching ``condition`` with ``new``; ``old`` supplies their keys."""
    key = _get_rewrite_key(schema)
    unchanged_df = null_safe_semi_join(change.read(schema.name), old, key).filter(
        f"({condition}) IS NOT TRUE"
    )
    upsert(change, schema.name, new.unionByName(unchanged_df), key, delete=old)
