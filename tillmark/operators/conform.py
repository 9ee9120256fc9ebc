"""Parse raw delimited records into typed rows.

Records from all tables are parsed in a single pass into one sparse DataFrame containing the union
of the base columns. A given column name has the same type in every table.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from tillmark.functions import fields
from tillmark.functions.columns import with_columns, project
from tillmark.functions.fields import TAB
from tillmark.schemas import (
    BASE_TABLES,
    MONEY,
    MONEY_TOTAL,
    TEXT,
    TIME,
    TableSchema,
    get_base_schema,
)

RECORD_COLUMNS = ("record_id", "delivery_id", "table_name", "line_no", "record_text")


def conform(
    records: DataFrame, separator: str = TAB, tables: Iterable[str] | None = None
) -> DataFrame:
    """Parse and validate the data records of a batch or streaming ``import_records`` DataFrame.

    TSV records are split on tabs and all others on ``separator``. ``status`` is ``'bad_shape'`` for
    an unknown table, malformed quoting or a wrong field count, ``'bad_value'`` if a field cannot be
    parsed as its type (``bad_column`` names the first), and otherwise ``'ok'``.
    ``tables`` limits the result to the records and columns of the given tables.
    """
    schemas = [get_base_schema(name) for name in tables or BASE_TABLES]
    data = records.filter("line_no > 1")
    if tables:
        data = data.filter(data.table_name.isin([schema.name for schema in schemas]))
    column_types = {
        column: dtype for schema in schemas for column, dtype in schema.columns.items()
    }
    tsv_split = fields.split_record("record_text", TAB)
    csv_split = fields.split_record(
        "record_text", fields.resolve_separator("CSV", separator)
    )
    # Emit fields and values through generators (explode, inline) so later filters don't re-parse.
    split = project(
        data,
        *RECORD_COLUMNS,
        raw=f"explode(array(IF(file_format = 'TSV', {tsv_split}, {csv_split})))",
    )
    expected_field_count = case_by_table(
        {schema.name: len(schema.columns) for schema in schemas}
    )
    raw_fields = project(
        split,
        *RECORD_COLUMNS,
        well_shaped=f"coalesce(array_size(raw) = {expected_field_count}, false)",
        **{
            f"text_{index}": fields.unquote_field(f"get(raw, {index})")
            for index in range(max(len(schema.columns) for schema in schemas))
        },
    )
    raw_fields = with_columns(
        raw_fields,
        **{
            f"{column}_text": _raw_field_expr(column, schemas)
            for column in column_types
        },
    )
    parse_exprs = ", ".join(
        f"{fields.parse_value(f'{name}_text', dtype)} AS {name}"
        for name, dtype in column_types.items()
    )
    typed = project(raw_fields, "*", f"inline(array(struct({parse_exprs})))")
    first_invalid = case_by_table(
        {schema.name: _first_invalid_column(schema) for schema in schemas}
    )
    return project(
        with_columns(typed, bad_column=f"IF(well_shaped, {first_invalid}, NULL)"),
        *RECORD_COLUMNS,
        *column_types,
        "bad_column",
        status="""CASE
            WHEN NOT well_shaped THEN 'bad_shape'
            WHEN bad_column IS NOT NULL THEN 'bad_value'
            ELSE 'ok'
        END""",
    )


def select_table_rows(typed: DataFrame, table: str, *extra_columns: str) -> DataFrame:
    """Return one table's valid records, with its columns followed by any ``extra_columns``."""
    columns = get_base_schema(table).columns
    return typed.filter(f"table_name = '{table}' AND status = 'ok'").select(
        *columns, *extra_columns
    )


def conformance_report(typed: DataFrame) -> DataFrame:
    """Report each record's status, plus the money total and event time of valid records."""
    money_columns, time_columns = (
        sorted(
            {
                column
                for schema in BASE_TABLES.values()
                for column in schema.columns_of(dtype)
            }
        )
        for dtype in (MONEY, TIME)
    )
    total = " + ".join(f"coalesce({column}, 0)" for column in money_columns)
    has_money = f"coalesce({', '.join(money_columns)}) IS NOT NULL"
    return project(
        typed,
        "record_id",
        "table_name",
        "status",
        "bad_column",
        money_total=f"IF(status = 'ok' AND {has_money}, CAST({total} AS {MONEY_TOTAL}), NULL)",
        event_time=f"IF(status = 'ok', coalesce({', '.join(time_columns)}), NULL)",
    )


def case_by_table(exprs_by_table: dict[str, object]) -> str:
    """Build a SQL CASE expression on ``table_name`` that is null for unlisted tables."""
    branches = " ".join(
        f"WHEN '{table}' THEN {expr}" for table, expr in exprs_by_table.items()
    )
    return f"CASE table_name {branches} END"


def _raw_field_expr(column: str, schemas: list[TableSchema]) -> str:
    """Build SQL for a column's raw text; null if the record's table has no such column."""
    positions = {
        s.name: list(s.columns).index(column) for s in schemas if column in s.columns
    }
    return case_by_table({table: f"text_{index}" for table, index in positions.items()})


def _first_invalid_column(schema: TableSchema) -> str:
    branches = " ".join(
        f"WHEN {column}_text IS NOT NULL AND {column} IS NULL THEN '{column}'"
        for column, dtype in schema.columns.items()
        if dtype != TEXT
    )
    return f"CASE {branches} END"
