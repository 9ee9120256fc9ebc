"""Offers that reward a spending or visit target with a discount on a favourite product group.

The discount is the smallest one the customer has received on the group, rounded down to a step.
"""

from dataclasses import replace

from pyspark.sql import DataFrame

from tillmark.functions.columns import with_columns, project
from tillmark.functions.exact import (
    COST_UNITS_PER_CENT,
    Number,
    Rational,
    to_cost_units,
    exact_product,
    compare_ratio,
    ratio_sort_key,
    to_rational,
)
from tillmark.operators.groups import AFFINITY, CHURN_RATE, DISCOUNT_SHARE
from tillmark.operators.purchases import STEPS_PER_PERCENT, steps_to_percent
from tillmark.operators.targets import (
    required_check_expr,
    baseline_spend_totals,
    visit_targets,
)
from tillmark.plans.joins import skew_aware_join
from tillmark.plans.top import top_n
from tillmark.sources.tables import Tables
from tillmark.terms import GroupLimits, SpendTarget, VisitTarget

DISCOUNT_DEPTH = steps_to_percent("discount_steps")
HIGHEST_AFFINITY_FIRST = f"{ratio_sort_key(*AFFINITY)} DESC, group_id"


def churn_passes(max_churn: Number) -> str:
    """SQL predicate: the customer's churn rate for the group is at most ``max_churn``."""
    return compare_ratio(*CHURN_RATE, "<=", max_churn)


def discount_share_passes(max_discount_share: Number) -> str:
    """SQL predicate: the percentage of discounted purchases is below ``max_discount_share``."""
    discounted, purchases = DISCOUNT_SHARE
    return compare_ratio(f"100 * {discounted}", purchases, "<", max_discount_share)


def depth_is_affordable(margin: str, value: str, margin_share: Number) -> str:
    """SQL predicate: depth is at most ``margin_share``% of ``margin / value`` (both integers)."""
    share = to_rational(margin_share)
    depth = Rational("discount_steps", str(STEPS_PER_PERCENT))
    return compare_ratio(
        exact_product(share.numerator, margin),
        exact_product(share.denominator, value),
        ">=",
        depth,
    )


def margin_passes(margin_share: Number) -> str:
    """SQL predicate: the allowed share of the group's pre-discount margin covers the discount."""
    list_value = exact_product("list_cents", COST_UNITS_PER_CENT)
    return depth_is_affordable(to_cost_units("list_margin"), list_value, margin_share)


def eligibility_conditions(limits: GroupLimits) -> tuple[str, str, str]:
    """Return the churn, discount share and margin predicates for a row of the groups mart."""
    return (
        churn_passes(limits.max_churn),
        discount_share_passes(limits.max_discount_share),
        margin_passes(limits.margin_share),
    )


def is_eligible(limits: GroupLimits) -> str:
    """SQL predicate: all three eligibility conditions hold. A null metric fails its condition."""
    return " AND ".join(eligibility_conditions(limits))


def filter_eligible_groups(groups: DataFrame, limits: GroupLimits) -> DataFrame:
    """The rows of the groups mart that may be offered, with their ``offer_discount_depth``."""
    return with_columns(
        groups.filter(is_eligible(limits)), offer_discount_depth=DISCOUNT_DEPTH
    )


def select_offer_groups(groups: DataFrame, limits: GroupLimits) -> DataFrame:
    """Select the eligible group with the highest affinity for each customer."""
    return top_n(
        filter_eligible_groups(groups, limits),
        ["customer_id"],
        HIGHEST_AFFINITY_FIRST,
        1,
    )


def select_named_offer_groups(
    groups: DataFrame, sku_groups: DataFrame, limits: GroupLimits
) -> DataFrame:
    """Add ``group_name`` to the selected groups; any missing from ``sku_groups`` yield no offer."""
    return skew_aware_join(
        select_offer_groups(groups, limits), sku_groups, ["group_id"]
    )


def average_check_offers(
    tables: Tables,
    groups: DataFrame,
    target: SpendTarget,
    limits: GroupLimits,
    corrected: bool = False,
) -> DataFrame:
    """Offer a discount on a group for a receipt that meets the spending target."""
    offer_groups = select_named_offer_groups(groups, tables.sku_groups, limits)
    return project(
        offer_groups.join(
            baseline_spend_totals(tables, target, corrected), "customer_id"
        ),
        "customer_id",
        required_check_measure=required_check_expr(target.k),
        group_name="group_name",
        offer_discount_depth="offer_discount_depth",
    )


def visit_frequency_offers(
    tables: Tables,
    profile: DataFrame,
    groups: DataFrame,
    target: VisitTarget,
    limits: GroupLimits,
    corrected: bool = False,
) -> DataFrame:
    """Offer a discount on a group for reaching a target number of visits during a period.

    The programme's formula swaps the two dates and divides seconds by days, so the start is after
    the end and the visit count is a large negative number. ``corrected`` gives a reachable target.
    """
    if not corrected:
        target = replace(target, first=target.last, last=target.first)
    customer_targets = visit_targets(profile, target, corrected)
    offers = customer_targets.join(
        select_named_offer_groups(groups, tables.sku_groups, limits), "customer_id"
    )
    return offers.select(
        *customer_targets.columns, "group_name", "offer_discount_depth"
    )
