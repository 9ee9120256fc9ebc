"""Build, maintenance and metric queries for the purchase history, periods and groups marts."""

from pyspark.sql import DataFrame, SparkSession

from tillmark.functions.columns import project
from tillmark.functions.exact import safe_divide
from tillmark.jobs import erasure, marts, refresh
from tillmark.operators import groups as group_measures
from tillmark.operators import purchases
from tillmark.operators.margins import group_margins
from tillmark.operators.purchases import PAIR_KEY
from tillmark.queries.standard import (
    CSV_SEPARATOR,
    read_raw_input,
    open_tables,
    materialise_marts,
    prepare_warehouse,
)
from tillmark.session import own_scratch
from tillmark.terms import MarginWindow

LAST_DAYS = MarginWindow("last_days", 90)
LAST_PURCHASES = MarginWindow("last_n", 3)
DAYS_UNTIL_ERASURE = 365


def purchase_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialise cost, list value and paid value per receipt and product group."""
    return _build_and_read_mart(spark, data_dir, marts.HISTORY)


def periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialise the purchase period and frequency per customer and product group."""
    return _build_and_read_mart(spark, data_dir, marts.PERIODS)


def groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialise affinity, churn, stability, margin and discounts per customer and group."""
    return _build_and_read_mart(spark, data_dir, marts.GROUPS)


def groups_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the groups mart counting receipts instead of lines, with a true average discount."""
    mart = group_measures.groups(open_tables(spark, data_dir), corrected=True)
    return mart.select(*group_measures.GROUPS_COLUMNS)


def materialize_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialise all four marts in one snapshot and return control totals for each."""
    _, snapshot = materialise_marts(spark, data_dir, *marts.MARTS)
    return marts.build_mart_report(snapshot)


def refresh_group_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge deliveries into the three group marts in two batches and return the groups mart."""
    warehouse = prepare_warehouse(spark, data_dir)
    records = read_raw_input(spark, data_dir, "import_records")
    refresh.refresh_marts(
        warehouse, records, CSV_SEPARATOR, marts.GROUP_MARTS, batches=2
    )
    return marts.read_mart(warehouse.snapshot(), marts.GROUPS)


def refresh_customer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge deliveries and return customers who are new or whose segment or store changed."""
    warehouse = prepare_warehouse(spark, data_dir)
    records = read_raw_input(spark, data_dir, "import_records")
    refresh.refresh_marts(warehouse, records, CSV_SEPARATOR, [marts.PROFILE])
    return warehouse.read(refresh.PROFILE_CHANGES)


def erase_lapsed_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase customers who have been inactive for over a year and return control totals."""
    warehouse = prepare_warehouse(spark, data_dir, copied=erasure.PII_TABLE_KEYS)
    with own_scratch(spark), warehouse.transaction() as txn:
        marts.write_stale_marts(txn)
    snapshot_before = warehouse.snapshot()
    erasure.erase_lapsed(warehouse, DAYS_UNTIL_ERASURE)
    return erasure.build_erasure_report(snapshot_before, warehouse.snapshot())


def group_min_discount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum non-zero discount per customer and group, or 0 if there is none."""
    return purchases.periods(open_tables(spark, data_dir)).select(
        *PAIR_KEY, "group_min_discount"
    )


def group_span_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count a customer's history rows, across all groups, within each group's purchase period."""
    return group_measures.pair_totals(open_tables(spark, data_dir)).select(
        *PAIR_KEY, "span_purchases"
    )


def group_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each group's share of a customer's purchases between its first and last purchase."""
    return project(
        group_measures.pair_totals(open_tables(spark, data_dir)),
        *PAIR_KEY,
        group_purchase="purchases",
        span_purchases="span_purchases",
        group_affinity_index=safe_divide(*group_measures.AFFINITY),
    )


def group_churn_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recency divided by the mean purchase interval, per customer and group."""
    return _select_group_measures(spark, data_dir, "group_churn_rate")


def group_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the deviation of purchase intervals from the mean interval per customer and group."""
    return _select_group_measures(spark, data_dir, "group_stability_index")


def group_discounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of discounted purchases, minimum discount and paid-to-list value ratio."""
    return _select_group_measures(
        spark,
        data_dir,
        "group_discount_share",
        "group_minimum_discount",
        "group_average_discount",
    )


def group_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the all-time margin per customer and group."""
    return group_margins(purchases.purchase_history(open_tables(spark, data_dir)))


def group_margin_last_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the margin per customer and group, starting 90 days before the analysis time."""
    tables = open_tables(spark, data_dir)
    recent_tables = tables.since(LAST_DAYS.first_day(tables.analysis_time))
    return group_margins(
        purchases.purchase_history(recent_tables), LAST_DAYS, tables.analysis_time
    )


def group_margin_last_n(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the margin on the latest three purchases per customer and group."""
    return group_margins(
        purchases.purchase_history(open_tables(spark, data_dir)), LAST_PURCHASES
    )


def _build_and_read_mart(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    _, snapshot = materialise_marts(spark, data_dir, name)
    return marts.read_mart(snapshot, name)


def _select_group_measures(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return group_measures.groups(open_tables(spark, data_dir)).select(
        *PAIR_KEY, *columns
    )
