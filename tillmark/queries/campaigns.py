"""Queries for planning, sending and evaluating the standard campaign."""

from datetime import timedelta
from itertools import product

from pyspark.sql import DataFrame, SparkSession

from tillmark.jobs.marts import CORRECTABLE_GROUPS, PROFILE
from tillmark.jobs.offers import assign_arms, settle_campaigns, write_contact_list
from tillmark.operators import campaigns, experiments, group_offers, habits
from tillmark.operators.allocation import allocate_coupons
from tillmark.operators.cross_sell import cross_sell_offers
from tillmark.operators.groups import to_corrected_mart
from tillmark.operators.groups import groups as build_groups
from tillmark.operators.segments import customer_segments
from tillmark.operators.sweep import parameter_sweep
from tillmark.queries.standard import (
    CROSS_SELL_THRESHOLDS,
    GROUP_THRESHOLDS,
    LATEST_TARGET,
    PERIOD_TARGET,
    QUARTER_END,
    QUARTER_START,
    VISIT_TARGET,
    groups_for_offers,
    read_raw_input,
    open_tables,
    run_folder,
    run_warehouse,
    materialise_marts,
)
from tillmark.session import run_concurrently, stage
from tillmark.sources.tables import Tables
from tillmark.terms import GroupLimits

SWEEP_CHURN_VALUES = (1, 2, 3, 5)
SWEEP_DISCOUNT_SHARE_VALUES = (30, 70, 100)
SWEEP_MARGIN_SHARE_VALUES = (10, 30, 50)
BUDGET_PERCENT = 25
CONTROL_PERCENT = 10
CONTROL_SEED = 2025
COUPON_PERCENT = 3
REMINDER_HORIZON = timedelta(days=14)


def offer_parameter_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute group offer reach and mean discount depth for 36 threshold combinations."""
    groups = groups_for_offers(open_tables(spark, data_dir))
    combinations = product(
        SWEEP_CHURN_VALUES, SWEEP_DISCOUNT_SHARE_VALUES, SWEEP_MARGIN_SHARE_VALUES
    )
    return parameter_sweep(
        groups, [GroupLimits(*thresholds) for thresholds in combinations]
    )


def offer_formula_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers whose group offer the corrected formulas would add, remove or change."""
    groups = stage(build_groups(open_tables(spark, data_dir), correctable=True))
    marts = groups, to_corrected_mart(groups)
    return campaigns.diff_group_offers(
        *(group_offers.select_offer_groups(mart, GROUP_THRESHOLDS) for mart in marts)
    )


def offer_exclusion_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why each registered customer does or does not qualify for a group offer."""
    tables = open_tables(spark, data_dir)
    return campaigns.exclusion_reasons(
        tables, groups_for_offers(tables), GROUP_THRESHOLDS
    )


def offer_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest average-receipt offers to see who met the target last quarter without an offer."""
    tables = open_tables(spark, data_dir)
    return campaigns.backtest(
        tables, LATEST_TARGET, GROUP_THRESHOLDS, QUARTER_START, QUARTER_END
    )


def campaign_contact_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the contact list: one offer per customer, with their contact channel and address."""
    tables, marts = materialise_marts(spark, data_dir, PROFILE, CORRECTABLE_GROUPS)
    profile, groups = map(marts.read, (PROFILE, CORRECTABLE_GROUPS))
    corrected_groups = to_corrected_mart(groups)
    offers = {
        "cross_sell": cross_sell_offers(tables, profile, groups, CROSS_SELL_THRESHOLDS),
        "average_check": group_offers.average_check_offers(
            tables, groups, PERIOD_TARGET, GROUP_THRESHOLDS
        ),
        "visit_frequency": group_offers.visit_frequency_offers(
            tables,
            profile,
            corrected_groups,
            VISIT_TARGET,
            GROUP_THRESHOLDS,
            corrected=True,
        ),
    }
    return write_contact_list(
        offers, tables.personal_information, run_folder(spark, "contacts")
    )


def campaign_budget_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the most profitable group offers within a budget of 25% of the total offer cost."""
    groups = groups_for_offers(open_tables(spark, data_dir))
    offer_groups = group_offers.select_offer_groups(groups, GROUP_THRESHOLDS)
    return campaigns.select_within_budget(offer_groups, BUDGET_PERCENT)


def campaign_control_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out a random 10% of targeted customers per segment and write the arm assignments."""
    return _assign_campaign_arms(spark, open_tables(spark, data_dir))


def campaign_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign arms as of the start of the last quarter and compare their spend in that quarter.

    No offer was sent, so this is an A/A test that shows how large an effect must be to be
    distinguishable from noise.
    """
    tables = open_tables(spark, data_dir)
    arms = _assign_campaign_arms(spark, tables.as_of(QUARTER_START))
    return experiments.estimate_campaign_effect(
        arms, tables, QUARTER_START, QUARTER_END
    )


def capped_offer_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate group offers with each group's coupons capped at 3% of customers."""
    groups = groups_for_offers(open_tables(spark, data_dir))
    candidates = group_offers.filter_eligible_groups(groups, GROUP_THRESHOLDS)
    return allocate_coupons(candidates, COUPON_PERCENT)


def purchase_reminders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each customer's regularly purchased groups that are due for repurchase within 14 days."""
    tables = open_tables(spark, data_dir)
    return habits.find_due_purchases(
        tables, REMINDER_HORIZON, CROSS_SELL_THRESHOLDS.max_stability
    )


def campaign_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the qualifying receipt and the reward owed for each issued offer."""
    issued_offers = read_raw_input(spark, data_dir, "campaign_offers")
    return settle_campaigns(
        run_warehouse(spark), issued_offers, open_tables(spark, data_dir)
    )


def _assign_campaign_arms(spark: SparkSession, tables: Tables) -> DataFrame:
    groups, segments = run_concurrently(
        spark, lambda: groups_for_offers(tables), lambda: customer_segments(tables)
    )
    offer_groups = group_offers.select_offer_groups(groups, GROUP_THRESHOLDS)
    return assign_arms(
        run_warehouse(spark), offer_groups, segments, CONTROL_PERCENT, CONTROL_SEED
    )
