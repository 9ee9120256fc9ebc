"""Offer the highest-margin SKU from a customer's regularly purchased groups at their primary store.

SKUs are ranked once per store and group. Customers are then joined to that ranking by rank rather
than to every SKU, which avoids a cross join of customers and products.
"""

from pyspark.sql import DataFrame

from tillmark.functions.columns import with_columns, project, aggregate_by
from tillmark.functions.exact import Number, to_cents, compare_ratio
from tillmark.operators.group_offers import (
    HIGHEST_AFFINITY_FIRST,
    DISCOUNT_DEPTH,
    churn_passes,
    depth_is_affordable,
)
from tillmark.operators.groups import STABILITY
from tillmark.operators.purchases import (
    IS_KNOWN_PAIR,
    PAIR_KEY,
    partition_lines_by_receipt,
    with_groups,
)
from tillmark.plans.joins import skew_aware_join, replicate_rows
from tillmark.plans.top import top_n
from tillmark.schemas import MONEY_TOTAL
from tillmark.session import stage
from tillmark.sources.tables import Tables
from tillmark.terms import CrossSellLimits

UNIT_MARGIN = f"CAST(sku_retail_price - sku_purchase_price AS {MONEY_TOTAL})"
# A SKU with a null margin ranks first, so it is selected and then fails the margin check.
BEST_MARGIN_FIRST = "unit_margin DESC NULLS FIRST, sku_id"

_STORE_GROUP_KEY = ("customer_primary_store", "group_id")


def is_regular_buyer(max_churn: Number, max_stability: Number) -> str:
    """SQL predicate: the customer still buys from the group, and at regular intervals."""
    return (
        f"{churn_passes(max_churn)} AND {compare_ratio(*STABILITY, '<', max_stability)}"
    )


def catalogue_share_passes(max_sku_share: Number) -> str:
    """SQL predicate: one SKU is at most ``max_sku_share`` percent of the group's SKU count."""
    return compare_ratio("100", "group_skus", "<=", max_sku_share)


def price_margin_covers_depth(margin_share: Number) -> str:
    """SQL predicate: the allowed share of a price row's margin covers the discount depth."""
    return depth_is_affordable(
        to_cents(UNIT_MARGIN), to_cents("sku_retail_price"), margin_share
    )


def group_sizes(product_grid: DataFrame) -> DataFrame:
    """Count the SKUs in each group, including those with no sales."""
    return aggregate_by(product_grid, ["group_id"], group_skus="count(*)")


def sku_receipt_counts(tables: Tables) -> DataFrame:
    """Count, per customer and SKU, the receipts with that SKU and with any SKU in its group."""
    # The next two steps reuse this partitioning by receipt.
    lines = partition_lines_by_receipt(tables).filter(IS_KNOWN_PAIR)
    # Flag one SKU per receipt and group, so one aggregation serves both SKU and group counts.
    receipt_skus = with_columns(
        lines.select("transaction_id", *PAIR_KEY, "sku_id").distinct(),
        leads_group="sku_id = min(sku_id) OVER (PARTITION BY transaction_id, group_id)",
    )
    counts = aggregate_by(
        receipt_skus,
        [*PAIR_KEY, "sku_id"],
        sku_receipts="count(*)",
        led_receipts="count_if(leads_group)",
    )
    return with_columns(
        counts,
        group_receipts="sum(led_receipts) OVER (PARTITION BY customer_id, group_id)",
    ).drop("led_receipts")


def sku_shares(tables: Tables) -> DataFrame:
    """Compute each SKU's catalogue share and receipt share of its group, per buyer."""
    return project(
        skew_aware_join(
            sku_receipt_counts(tables), group_sizes(tables.product_grid), ["group_id"]
        ),
        "customer_id",
        "sku_id",
        "group_id",
        catalogue_share="1 / group_skus",
        purchase_share="sku_receipts / group_receipts",
    )


def select_cross_sell_skus(
    tables: Tables,
    profile: DataFrame,
    groups: DataFrame,
    limits: CrossSellLimits,
    corrected: bool = False,
) -> DataFrame:
    """Select each customer's eligible SKU with the highest unit margin, with its discount steps.

    The programme's formula defines a SKU's share as one divided by the size of its group. With
    ``corrected`` it is the fraction of the customer's receipts for the group that contain the SKU.
    """
    regular_groups = groups.filter(
        is_regular_buyer(limits.max_churn, limits.max_stability)
    )
    favourites = top_n(
        regular_groups, ["customer_id"], HIGHEST_AFFINITY_FIRST, limits.n_groups
    )
    favourites = favourites.select(*PAIR_KEY, "discount_steps").join(
        profile.select("customer_id", "customer_primary_store"), "customer_id"
    )
    find_candidates = (
        _best_non_habitual_skus if corrected else _best_skus_in_large_groups
    )
    candidates = find_candidates(tables, favourites, limits.max_sku_share)
    return top_n(candidates, ["customer_id"], BEST_MARGIN_FIRST, 1).select(
        *("customer_id", "sku_id", "group_id", "customer_primary_store"),
        *("unit_margin", "discount_steps"),
    )


def cross_sell_offers(
    tables: Tables,
    profile: DataFrame,
    groups: DataFrame,
    limits: CrossSellLimits,
    corrected: bool = False,
) -> DataFrame:
    """Offer the selected SKU if its margin covers the discount, with no fallback to another SKU.

    Returns one offer per qualifying price row. With ``corrected`` the offers are deduplicated.
    """
    selected_skus = select_cross_sell_skus(tables, profile, groups, limits, corrected)
    prices = (
        _primary_store_prices(tables).distinct()
        if corrected
        else _primary_store_prices(tables)
    )
    priced = skew_aware_join(
        selected_skus, prices, ["customer_primary_store", "sku_id"]
    )
    offers = priced.filter(price_margin_covers_depth(limits.margin_share))
    if corrected:
        offers = offers.select("customer_id", "sku_id", "discount_steps").distinct()
    return project(
        offers.join(tables.product_grid.select("sku_id", "sku_name"), "sku_id"),
        "customer_id",
        "sku_id",
        "sku_name",
        offer_discount_depth=DISCOUNT_DEPTH,
    )


def _primary_store_prices(tables: Tables) -> DataFrame:
    return tables.store_prices.withColumnRenamed(
        "transaction_store_id", "customer_primary_store"
    )


def _unit_margins_by_store_group(tables: Tables) -> DataFrame:
    grouped = with_groups(_primary_store_prices(tables), tables.product_grid).filter(
        "group_id IS NOT NULL"
    )
    return project(grouped, *_STORE_GROUP_KEY, "sku_id", unit_margin=UNIT_MARGIN)


def _best_skus_in_large_groups(
    tables: Tables, favourites: DataFrame, max_sku_share: Number
) -> DataFrame:
    """Return the top-margin SKU of each favourite group that passes the catalogue share check."""
    large_groups = group_sizes(tables.product_grid).filter(
        catalogue_share_passes(max_sku_share)
    )
    eligible = skew_aware_join(
        _unit_margins_by_store_group(tables), large_groups, ["group_id"], "left_semi"
    )
    return skew_aware_join(
        favourites,
        top_n(eligible, _STORE_GROUP_KEY, BEST_MARGIN_FIRST, 1),
        _STORE_GROUP_KEY,
    )


def _best_non_habitual_skus(
    tables: Tables, favourites: DataFrame, max_sku_share: Number
) -> DataFrame:
    """Return the top-margin SKUs of each favourite group, excluding the customer's habitual SKUs.

    If a customer has e habitual SKUs in a group, only the top e + 1 ranks need to be checked.
    """
    is_habitual = compare_ratio(
        "100 * sku_receipts", "group_receipts", ">", max_sku_share
    )
    habitual = (
        sku_receipt_counts(tables).filter(is_habitual).select(*PAIR_KEY, "sku_id")
    )
    habitual = stage(habitual.join(favourites, list(PAIR_KEY), "left_semi"))
    best_margins = top_n(
        _unit_margins_by_store_group(tables),
        [*_STORE_GROUP_KEY, "sku_id"],
        BEST_MARGIN_FIRST,
        1,
    )
    ranked_skus = with_columns(
        best_margins,
        place=f"row_number() OVER (PARTITION BY {', '.join(_STORE_GROUP_KEY)} ORDER BY {BEST_MARGIN_FIRST})",
    )
    habitual_counts = favourites.join(
        habitual.groupBy(*PAIR_KEY).count(), list(PAIR_KEY), "left"
    )
    candidate_ranks = replicate_rows(habitual_counts, "place", "coalesce(count, 0) + 1")
    zero_share_passes = compare_ratio("0", "1", "<=", max_sku_share)
    candidates = skew_aware_join(
        candidate_ranks, ranked_skus, [*_STORE_GROUP_KEY, "place"]
    ).filter(zero_share_passes)
    return candidates.join(habitual, [*PAIR_KEY, "sku_id"], "left_anti")
