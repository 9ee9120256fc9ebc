"""Queries for the three personalised offers, their intermediate steps and corrected variants."""

from pyspark.sql import DataFrame, SparkSession

from tillmark import sql_api
from tillmark.jobs.marts import CORRECTED_GROUPS, GROUPS, MARTS, PROFILE
from tillmark.jobs.offers import run_offer_pipeline
from tillmark.operators import cross_sell, group_offers, targets
from tillmark.operators.activity import aggregate_activity
from tillmark.operators.groups import groups_without_stability
from tillmark.queries.standard import (
    CAMPAIGN,
    CORRECTED_CROSS_SELL_THRESHOLDS,
    CROSS_SELL_THRESHOLDS,
    CSV_SEPARATOR,
    GROUP_THRESHOLDS,
    LATEST_TARGET,
    PERIOD_TARGET,
    VISIT_TARGET,
    groups_for_offers,
    read_raw_input,
    open_tables,
    run_warehouse,
    materialise_marts,
)

STORES_AND_SHARES_SQL = """
    SELECT customer_id, sku_id, group_id, catalogue_share, purchase_share, recent_store, top_store
    FROM customer_top_store
    JOIN customer_recent_store USING (customer_id)
    LEFT JOIN sku_share USING (customer_id)
"""

OFFERS_BY_SEGMENT_SQL = """
    WITH offers AS (
        SELECT
            'average_check' AS offer_type, customer_id, group_name AS item_name,
            required_check_measure AS target, offer_discount_depth
        FROM offer_average_check(
            method => 2, first_date => NULL, last_date => NULL, n => 3, k => 1.3,
            max_churn => 5, max_discount_share => 50, margin_share => 40)
        UNION ALL
        SELECT
            'visit_frequency', customer_id, group_name,
            CAST(required_transaction_count AS double), offer_discount_depth
        FROM offer_visit_frequency(
            first_date => TIMESTAMP_NTZ '2025-01-06', last_date => TIMESTAMP_NTZ '2025-02-03',
            added_visits => 1, max_churn => 5, max_discount_share => 50, margin_share => 40)
        UNION ALL
        SELECT 'cross_sell', customer_id, sku_name, NULL, offer_discount_depth
        FROM offer_cross_sell(
            n_groups => 5, max_churn => 5, max_stability => 1.2, max_sku_share => 2.5,
            margin_share => 40)
    )
    SELECT offer_type, customer_id, customer_segment, item_name, target, offer_discount_depth
    FROM offers JOIN customer_profile USING (customer_id)
"""


def target_check_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute spend targets from each customer's average receipt over a period."""
    return targets.spend_targets(open_tables(spark, data_dir), PERIOD_TARGET)


def target_check_last_n(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute spend targets from each cardholder's latest receipts."""
    return targets.spend_targets(open_tables(spark, data_dir), LATEST_TARGET)


def target_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the spend targets from both methods for comparison."""
    tables = open_tables(spark, data_dir)
    period_targets, latest_targets = (
        targets.spend_targets(tables, target).selectExpr(
            f"{target.method} AS method", "*"
        )
        for target in (PERIOD_TARGET, LATEST_TARGET)
    )
    return period_targets.unionByName(latest_targets)


def target_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute visit targets with the programme's formula, which divides period seconds by days."""
    tables = open_tables(spark, data_dir)
    return targets.visit_targets(
        aggregate_activity(tables.receipts, tables.cards), VISIT_TARGET
    )


def offer_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's highest-affinity group with an affordable discount, and its depth."""
    offer_groups = group_offers.select_offer_groups(
        groups_for_offers(open_tables(spark, data_dir)), GROUP_THRESHOLDS
    )
    return offer_groups.select("customer_id", "group_id", "offer_discount_depth")


def offer_average_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build offers to raise the average receipt, using a past period as the baseline."""
    tables, marts = materialise_marts(spark, data_dir, GROUPS)
    groups = marts.read(GROUPS)
    return group_offers.average_check_offers(
        tables, groups, PERIOD_TARGET, GROUP_THRESHOLDS
    )


def offer_average_check_last_n(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build offers to raise the average receipt, using the latest receipts as the baseline."""
    tables, marts = materialise_marts(spark, data_dir, GROUPS)
    groups = marts.read(GROUPS)
    return group_offers.average_check_offers(
        tables, groups, LATEST_TARGET, GROUP_THRESHOLDS
    )


def offer_average_check_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build average-receipt offers with an inclusive end date and receipt-based group metrics."""
    tables = open_tables(spark, data_dir)
    groups = groups_without_stability(tables, corrected=True)
    return group_offers.average_check_offers(
        tables, groups, PERIOD_TARGET, GROUP_THRESHOLDS, corrected=True
    )


def offer_visit_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build visit-frequency offers with the dates and target from the programme's formula."""
    tables, marts = materialise_marts(spark, data_dir, PROFILE, GROUPS)
    return group_offers.visit_frequency_offers(
        tables, marts.read(PROFILE), marts.read(GROUPS), VISIT_TARGET, GROUP_THRESHOLDS
    )


def offer_visit_frequency_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build visit-frequency offers with correctly ordered dates and an achievable target."""
    tables = open_tables(spark, data_dir)
    groups = groups_without_stability(tables, corrected=True)
    activity = aggregate_activity(tables.receipts, tables.cards)
    return group_offers.visit_frequency_offers(
        tables, activity, groups, VISIT_TARGET, GROUP_THRESHOLDS, corrected=True
    )


def sku_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each SKU's catalogue share and purchase share within its group, per buyer."""
    return cross_sell.sku_shares(open_tables(spark, data_dir))


def cross_sell_sku(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each customer's highest-margin SKU among their stable groups at their primary store."""
    tables, marts = materialise_marts(spark, data_dir, PROFILE, GROUPS)
    profile = marts.read(PROFILE)
    groups = marts.read(GROUPS)
    return cross_sell.select_cross_sell_skus(
        tables, profile, groups, CROSS_SELL_THRESHOLDS
    ).drop("discount_steps")


def offer_cross_sell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build offers for high-margin SKUs, one per price row whose margin covers the discount."""
    tables, marts = materialise_marts(spark, data_dir, PROFILE, GROUPS)
    profile = marts.read(PROFILE)
    groups = marts.read(GROUPS)
    return cross_sell.cross_sell_offers(
        tables, profile, groups, CROSS_SELL_THRESHOLDS
    ).drop("sku_id")


def offer_cross_sell_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build cross-sell offers, excluding SKUs that the customer already buys frequently."""
    tables, marts = materialise_marts(spark, data_dir, PROFILE, CORRECTED_GROUPS)
    profile = marts.read(PROFILE)
    groups = marts.read(CORRECTED_GROUPS)
    return cross_sell.cross_sell_offers(
        tables, profile, groups, CORRECTED_CROSS_SELL_THRESHOLDS, corrected=True
    )


def sql_surface(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the SQL API for all three offers with relaxed thresholds, joined to customer segments."""
    tables, marts = materialise_marts(spark, data_dir, *MARTS)
    sql_api.register_sql_api(marts, tables)
    return spark.sql(OFFERS_BY_SEGMENT_SQL)


def sql_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the SQL lookup views for each customer's recent store, top store and SKU shares."""
    sql_api.register_lookup_views(open_tables(spark, data_dir))
    return spark.sql(STORES_AND_SHARES_SQL)


def files_to_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline: load deliveries, rebuild the marts and publish all three offers."""
    return run_offer_pipeline(
        run_warehouse(spark),
        CAMPAIGN,
        read_raw_input(spark, data_dir, "import_records"),
        CSV_SEPARATOR,
        initial=open_tables(spark, data_dir),
    )
