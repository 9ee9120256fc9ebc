"""Reports on segments, stores, products and baskets."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from tillmark.operators import baskets, habits, purchases, reports, segments, sketches
from tillmark.queries.standard import open_tables, run_warehouse

MIN_BASKETS = 5
MIN_PAIR_SUPPORT = Fraction(1, 10_000)
MIN_SET_SUPPORT = Fraction(1, 200)


def segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate customers, spend and margin for every class combination, with all subtotals."""
    tables = open_tables(spark, data_dir)
    history = purchases.purchase_history(tables)
    return reports.segment_summary(segments.customer_segments(tables), history)


def rolling_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct loyalty customers per store, daily and over rolling 7- and 30-day windows."""
    return reports.rolling_active_customers(open_tables(spark, data_dir))


def store_margin_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up loyalty revenue and margin by store, month and group, up to the chain total."""
    return reports.store_margin_report(open_tables(spark, data_dir))


def sku_revenue_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign ABC classes to each store's SKUs by their share of store revenue."""
    return reports.sku_revenue_classes(open_tables(spark, data_dir))


def sku_pair_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules for SKU pairs, with confidence and lift."""
    lines = open_tables(spark, data_dir).receipt_lines
    return baskets.sku_pair_rules(lines, MIN_BASKETS, MIN_PAIR_SUPPORT)


def frequent_group_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent itemsets of product groups from receipts, as candidates for bundles."""
    return baskets.frequent_group_sets(
        open_tables(spark, data_dir), MIN_BASKETS, MIN_SET_SUPPORT
    )


def sku_switches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count SKU-to-SKU purchase transitions within a group to measure loyalty and substitution."""
    return habits.sku_switches(open_tables(spark, data_dir))


def approx_store_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a customer sketch per store and month, then estimate reach at each aggregation level."""
    monthly_sketches = sketches.store_month_sketches(open_tables(spark, data_dir))
    with run_warehouse(spark).transaction() as txn:
        stored_sketches = txn.replace("store_month_sketches", monthly_sketches)
    return sketches.store_reach(stored_sketches)


def approx_group_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the customer overlap for each pair of product groups."""
    return sketches.group_overlap(open_tables(spark, data_dir))


def approx_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find SKUs that account for approximately 1% or more of a store's receipt lines."""
    return sketches.best_sellers(open_tables(spark, data_dir))
