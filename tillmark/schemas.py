"""Schemas and constraints for the loyalty programme's tables."""

from dataclasses import dataclass, field

ID = "bigint"
TEXT = "string"
MONEY = "decimal(12,2)"
QUANTITY = "decimal(18,9)"
TIME = "timestamp_ntz"

# Aggregate result types: monetary sums, and unrounded sums of price times quantity.
MONEY_TOTAL = "decimal(18,2)"
COST_TOTAL = "decimal(27,11)"


@dataclass(frozen=True)
class TableSchema:
    """A table's columns in file order, with its constraints.

    ``parents`` maps each foreign key to the referenced table, whose primary key has the same name.
    """

    name: str
    columns: dict[str, str]
    primary_key: str | None = None
    required: tuple[str, ...] = ()
    parents: dict[str, str] = field(default_factory=dict)

    @property
    def ddl(self) -> str:
        """The schema as a Spark DDL string."""
        return ", ".join(
            f"{column} {data_type}" for column, data_type in self.columns.items()
        )

    @property
    def children(self) -> list[str]:
        """Names of the base tables with a foreign key to this table."""
        return [
            name
            for name, schema in BASE_TABLES.items()
            if self.name in schema.parents.values()
        ]

    def columns_of(self, data_type: str) -> list[str]:
        """Return the names of the columns with the given data type."""
        return [
            column
            for column, column_type in self.columns.items()
            if column_type == data_type
        ]


def _index_by_name(*schemas: TableSchema) -> dict[str, TableSchema]:
    return {schema.name: schema for schema in schemas}


CUSTOMER_DETAILS = {
    "customer_name": TEXT,
    "customer_surname": TEXT,
    "customer_primary_email": TEXT,
    "customer_primary_phone": TEXT,
}

BASE_TABLES = _index_by_name(
    TableSchema(
        "personal_information",
        {"customer_id": ID, **CUSTOMER_DETAILS},
        primary_key="customer_id",
        required=("customer_id", "customer_name"),
    ),
    TableSchema(
        "sku_groups",
        {"group_id": ID, "group_name": TEXT},
        primary_key="group_id",
        required=("group_id",),
    ),
    TableSchema(
        "cards",
        {"customer_card_id": ID, "customer_id": ID},
        primary_key="customer_card_id",
        required=("customer_card_id",),
        parents={"customer_id": "personal_information"},
    ),
    TableSchema(
        "product_grid",
        {"sku_id": ID, "sku_name": TEXT, "group_id": ID},
        primary_key="sku_id",
        required=("sku_id",),
        parents={"group_id": "sku_groups"},
    ),
    TableSchema(
        "store_prices",
        {
            "transaction_store_id": ID,
            "sku_id": ID,
            "sku_purchase_price": MONEY,
            "sku_retail_price": MONEY,
        },
        required=("transaction_store_id",),
        parents={"sku_id": "product_grid"},
    ),
    TableSchema(
        "receipts",
        {
            "transaction_id": ID,
            "customer_card_id": ID,
            "transaction_summ": MONEY,
            "transaction_datetime": TIME,
            "transaction_store_id": ID,
        },
        primary_key="transaction_id",
        required=("transaction_id",),
        parents={"customer_card_id": "cards"},
    ),
    TableSchema(
        "receipt_lines",
        {
            "transaction_id": ID,
            "sku_id": ID,
            "sku_amount": QUANTITY,
            "sku_summ": MONEY,
            "sku_summ_paid": MONEY,
            "sku_discount": MONEY,
        },
        parents={"transaction_id": "receipts", "sku_id": "product_grid"},
    ),
    TableSchema("analysis_dates", {"analysis_formation": TIME}),
)

# Raw inputs that jobs transform into base table rows, plus the campaign history.
RAW_INPUTS = _index_by_name(
    TableSchema(
        "import_records",
        {
            "record_id": ID,
            "delivery_id": ID,
            "table_name": TEXT,
            "file_format": TEXT,
            "line_no": ID,
            "record_text": TEXT,
        },
    ),
    TableSchema("signups", {"form_id": ID, **CUSTOMER_DETAILS}),
    TableSchema(
        "card_edits",
        {
            "edit_id": ID,
            "effective_at": TIME,
            "edit_kind": TEXT,
            "customer_card_id": ID,
            "customer_id": ID,
        },
    ),
    TableSchema(
        "campaign_offers",
        {
            "offer_id": ID,
            "campaign_id": ID,
            "customer_id": ID,
            "arm": TEXT,
            "offer_type": TEXT,
            "group_id": ID,
            "sku_id": ID,
            "target": MONEY,
            "offer_discount_depth": MONEY,
            "start_date": TIME,
            "end_date": TIME,
        },
    ),
)

ALL_TABLES = BASE_TABLES | RAW_INPUTS


def get_base_schema(name: str) -> TableSchema:
    """Return a base table's schema, or raise ``ValueError`` if ``name`` is not a base table."""
    if name not in BASE_TABLES:
        raise ValueError(
            f"Unknown table {name!r}; expected one of {', '.join(BASE_TABLES)}"
        )
    return BASE_TABLES[name]
