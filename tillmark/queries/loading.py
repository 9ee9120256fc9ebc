"""Imports, exports, corrections and audits of the base tables."""

from pyspark.sql import DataFrame, SparkSession

from tillmark.functions.columns import project
from tillmark.jobs import backup, loading, maintenance
from tillmark.operators import audits, identity, validation
from tillmark.operators.conform import conform, conformance_report, select_table_rows
from tillmark.operators.merges import PRICE_KEY
from tillmark.queries.standard import (
    CSV_SEPARATOR,
    read_raw_input,
    open_tables,
    run_folder,
    run_warehouse,
    prepare_warehouse,
)
from tillmark.schemas import BASE_TABLES
from tillmark.session import stage
from tillmark.sources.delimited import read_export
from tillmark.sources.tables import Tables

MAX_PRICE_DEVIATION_PERCENT = 25


def analysis_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the analysis time and the counts of receipts that are later than it or undated."""
    return audits.analysis_coverage(open_tables(spark, data_dir))


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write import records as typed rows, one folder per table, and return a per-record report."""
    typed_records = conform(
        read_raw_input(spark, data_dir, "import_records"), CSV_SEPARATOR
    )
    return conformance_report(
        loading.store_typed_records(run_warehouse(spark), typed_records)
    )


def import_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine import records that would fail a load and return them with rejection reasons."""
    records = read_raw_input(spark, data_dir, "import_records")
    tables = open_tables(spark, data_dir)
    return loading.quarantine_invalid_records(
        run_warehouse(spark), records, tables, CSV_SEPARATOR
    )


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report violations of each constraint as if all well-formed import records were appended."""
    tables = open_tables(spark, data_dir)
    typed_records = conform(
        read_raw_input(spark, data_dir, "import_records"), CSV_SEPARATOR
    )
    typed_records = stage(typed_records.drop("record_text"))
    return validation.constraint_violations(
        Tables(
            lambda name: tables[name].unionByName(
                select_table_rows(typed_records, name)
            )
        )
    )


def import_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all fully valid incoming receipts files and return the receipts table."""
    warehouse = prepare_warehouse(spark, data_dir, copied=["receipts"])
    records = read_raw_input(spark, data_dir, "import_records")
    loading.import_deliveries(warehouse, records, CSV_SEPARATOR, ["receipts"])
    return warehouse.read("receipts")


def import_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all fully valid deliveries into the base tables and return control totals per table."""
    warehouse = prepare_warehouse(spark, data_dir, copied=list(BASE_TABLES))
    snapshot_before = warehouse.snapshot()
    records = read_raw_input(spark, data_dir, "import_records")
    loading.import_deliveries(warehouse, records, CSV_SEPARATOR)
    return loading.build_load_report(snapshot_before, warehouse.snapshot())


def export_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the customers as CSV and read the exported files back."""
    table = "personal_information"
    folder = run_folder(spark, "export")
    backup.export_table(
        open_tables(spark, data_dir), table, folder, "CSV", CSV_SEPARATOR
    )
    return read_export(spark, table, folder, "CSV", CSV_SEPARATOR)


def export_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back up all base tables as TSV and return control totals for the restored tables."""
    backup_dir = run_folder(spark, "backup")
    backup.export_tables(open_tables(spark, data_dir), backup_dir, "TSV")
    restored = backup.read_backup(spark, backup_dir, "TSV")
    return audits.table_fingerprints(restored, count_distinct=True)


def append_with_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrol signups with new sequential customer IDs and one new card each."""
    warehouse = prepare_warehouse(
        spark, data_dir, copied=["personal_information", "cards"]
    )
    return maintenance.enrol_customers(
        warehouse, read_raw_input(spark, data_dir, "signups")
    )


def repeated_signups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find signups that duplicate the email or phone number of a customer or an earlier signup."""
    customers = open_tables(spark, data_dir).personal_information
    return identity.repeated_signups(
        read_raw_input(spark, data_dir, "signups"), customers
    )


def customer_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert incoming customer records and return all customers with their ``change_kind``."""
    warehouse = prepare_warehouse(spark, data_dir, copied=["personal_information"])
    records = read_raw_input(spark, data_dir, "import_records")
    changes = maintenance.upsert_customers(warehouse, records, CSV_SEPARATOR)
    merged = warehouse.read("personal_information")
    return _with_change_kind(merged, changes, ["customer_id"], otherwise="unchanged")


def price_list_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert incoming price lists and return all store prices with their ``change_kind``."""
    warehouse = prepare_warehouse(spark, data_dir, copied=["store_prices"])
    records = read_raw_input(spark, data_dir, "import_records")
    changes = maintenance.upsert_prices(warehouse, records, CSV_SEPARATOR)
    return _with_change_kind(
        warehouse.read("store_prices"), changes, PRICE_KEY, otherwise="kept"
    )


def card_edits_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge administrator card edits and return all cards with their last applied edit ID."""
    warehouse = prepare_warehouse(spark, data_dir, copied=["cards"])
    edits = read_raw_input(spark, data_dir, "card_edits")
    maintenance.merge_card_edits(warehouse, edits, open_tables(spark, data_dir))
    latest_edits = warehouse.read(maintenance.LATEST_CARD_EDITS)
    last_edit_ids = project(latest_edits, "customer_card_id", last_edit_id="edit_id")
    return warehouse.read("cards").join(last_edit_ids, "customer_card_id", "left")


def receipt_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find receipts whose total does not match their line items."""
    return audits.find_receipt_mismatches(open_tables(spark, data_dir))


def price_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per store how missing or duplicate prices under- or overstate historical paid value."""
    return audits.price_coverage(open_tables(spark, data_dir))


def price_list_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find store prices that are missing, conflicting, below cost or outliers within the chain."""
    prices = open_tables(spark, data_dir).store_prices
    return audits.find_price_anomalies(prices, MAX_PRICE_DEVIATION_PERCENT)


def _with_change_kind(
    table: DataFrame, changes: DataFrame, keys: list[str], otherwise: str
) -> DataFrame:
    joined = table.join(changes.select(*keys, "change_kind"), keys, "left")
    return joined.fillna({"change_kind": otherwise})
