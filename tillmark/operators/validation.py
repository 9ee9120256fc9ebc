"""Set-based validation of primary key, not-null and foreign key constraints."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from tillmark.functions.columns import (
    with_columns,
    project,
    union_by_name,
    aggregate_by,
)
from tillmark.operators.conform import RECORD_COLUMNS, case_by_table
from tillmark.plans.joins import skew_aware_join
from tillmark.schemas import BASE_TABLES, TableSchema
from tillmark.session import stage
from tillmark.sources.tables import Tables

REJECT_COLUMNS = (
    "record_id",
    "delivery_id",
    "table_name",
    "line_no",
    "reason",
    "record_text",
)

_KEYED_SCHEMAS = [schema for schema in BASE_TABLES.values() if schema.primary_key]
# Keys from all tables are processed together as (domain, key), where domain is the table's index.
_KEY_DOMAIN_IDS = {schema.name: index for index, schema in enumerate(_KEYED_SCHEMAS)}
_KEY = ["domain", "key"]
_DELIVERED_KEY = [*_KEY, "delivery_id"]


def find_invalid_records(
    typed_records: DataFrame,
    stored_tables: Tables,
    table_names: Iterable[str] = BASE_TABLES,
) -> DataFrame:
    """Return the typed records that would fail a load, each with the first applicable ``reason``.

    Reasons in order of precedence: an error status, ``'missing_value'``, ``'duplicate_key'`` (the
    key is already stored or in an earlier well-formed record) and ``'unknown_reference'`` (the
    parent is neither stored nor in the same delivery). Rejections do not cascade: a well-formed
    record still defines its key even if it is rejected itself.
    """
    schemas = [BASE_TABLES[name] for name in table_names]
    has_missing_value = case_by_table(
        {
            s.name: " OR ".join([*(f"{c} IS NULL" for c in s.required), "false"])
            for s in schemas
        }
    )
    checked_records = with_columns(
        typed_records,
        reason=f"CASE WHEN status != 'ok' THEN status WHEN {has_missing_value} THEN 'missing_value' END",
    )
    if not any(schema.primary_key or schema.parents for schema in schemas):
        return select_rejected_records(checked_records)
    # Invalid keys are rare; staging gives Spark their size so it can avoid shuffling the records.
    invalid_keys = stage(
        _find_invalid_keys(
            _extract_key_occurrences(typed_records, schemas), stored_tables, schemas
        )
    )
    candidates = _extract_key_occurrences(
        checked_records.filter("reason IS NULL"), schemas
    ).join(invalid_keys, _DELIVERED_KEY)
    key_violations = aggregate_by(
        candidates.filter(
            "IF(defines, is_stored OR record_id > first_record, is_unknown)"
        ),
        RECORD_COLUMNS,
        reason="IF(bool_or(defines), 'duplicate_key', 'unknown_reference')",
    )
    return select_rejected_records(checked_records).unionByName(key_violations)


def select_rejected_records(checked_records: DataFrame) -> DataFrame:
    """Return records that have a ``reason``, with the columns a sender needs to fix the file."""
    return checked_records.filter("reason IS NOT NULL").select(*REJECT_COLUMNS)


def constraint_violations(tables: Tables) -> DataFrame:
    """Return the violation count for each declared constraint, including zero counts."""
    reports = [_key_violations(tables, schema) for schema in _KEYED_SCHEMAS]
    for schema in BASE_TABLES.values():
        for column in schema.required:
            if column != schema.primary_key:
                count_exprs = {
                    (schema.name, column, "not_null"): f"count_if({column} IS NULL)"
                }
                reports.append(_summarise_violations(tables[schema.name], count_exprs))
    return union_by_name(reports)


def _find_invalid_keys(
    occurrences: DataFrame, stored_tables: Tables, schemas: list[TableSchema]
) -> DataFrame:
    """Find the duplicate primary keys and orphaned foreign keys in each delivery."""
    defining_record = "IF(defines, record_id, NULL)"
    per_key = aggregate_by(occurrences, _KEY, first_record=f"min({defining_record})")
    per_delivery = aggregate_by(
        occurrences, _DELIVERED_KEY, last_record=f"max({defining_record})"
    )
    relevant_tables = {name for s in schemas for name in (s.name, *s.parents.values())}
    stored_keys = union_by_name(
        project(
            stored_tables[s.name],
            domain=str(_KEY_DOMAIN_IDS[s.name]),
            key=s.primary_key,
            found="true",
        )
        for s in _KEYED_SCHEMAS
        if s.name in relevant_tables
    )
    # Deliveries are much smaller than the tables, so filter the stored keys by the incoming keys.
    stored_keys = stored_keys.join(per_key.select(*_KEY), _KEY)
    return project(
        skew_aware_join(per_delivery, per_key.join(stored_keys, _KEY, "left"), _KEY),
        *(*_DELIVERED_KEY, "first_record", "last_record"),
        is_stored="found IS NOT NULL",
        is_unknown="found IS NULL AND last_record IS NULL",
    ).filter(
        "is_unknown OR last_record > first_record OR (is_stored AND last_record IS NOT NULL)"
    )


def _extract_key_occurrences(
    typed_records: DataFrame, schemas: list[TableSchema]
) -> DataFrame:
    """Return one row per non-null primary or foreign key value in each well-formed record."""
    key_arrays = {}
    for schema in schemas:
        primary_keys = (
            [(schema.name, schema.primary_key, True)] if schema.primary_key else []
        )
        keys = primary_keys + [
            (parent, column, False) for column, parent in schema.parents.items()
        ]
        if keys:
            structs = (
                f"struct({_KEY_DOMAIN_IDS[table]} AS domain, {column} AS key, {is_primary} AS defines)"
                for table, column, is_primary in keys
            )
            key_arrays[schema.name] = f"array({', '.join(structs)})"
    well_formed = typed_records.filter("status = 'ok'")
    occurrences = project(
        well_formed, *RECORD_COLUMNS, f"inline({case_by_table(key_arrays)})"
    )
    return occurrences.filter("key IS NOT NULL")


def _key_violations(tables: Tables, parent: TableSchema) -> DataFrame:
    """Count violations of a primary key and all foreign keys referencing it, in one shuffle."""
    key = parent.primary_key
    table_names = [parent.name, *parent.children]
    key_values = union_by_name(
        project(tables[name], key, origin=str(i)) for i, name in enumerate(table_names)
    )
    key_counts = aggregate_by(
        key_values,
        [key],
        **{
            f"in_{name}": f"count_if(origin = {i})"
            for i, name in enumerate(table_names)
        },
    )
    parent_count = f"in_{parent.name}"
    count_exprs = {
        (
            parent.name,
            key,
            "primary_key",
        ): f"sum(IF({key} IS NULL, 0, greatest({parent_count} - 1, 0)))",
        (parent.name, key, "not_null"): f"sum(IF({key} IS NULL, {parent_count}, 0))",
    }
    for child in parent.children:
        count_exprs[child, key, "foreign_key"] = (
            f"sum(IF({key} IS NULL OR {parent_count} > 0, 0, in_{child}))"
        )
    return _summarise_violations(key_counts, count_exprs)


def _summarise_violations(
    df: DataFrame, count_exprs: dict[tuple[str, str, str], str]
) -> DataFrame:
    entries = ", ".join(
        f"""struct('{table}' AS table_name, '{column}' AS column_name,
            '{kind}' AS constraint_kind, coalesce({count_expr}, 0) AS violations)"""
        for (table, column, kind), count_expr in count_exprs.items()
    )
    return aggregate_by(df, [], entries=f"array({entries})").selectExpr(
        "inline(entries)"
    )
