"""Offer settlement: find each issued offer's qualifying receipt and compute the reward owed."""

from pyspark.sql import DataFrame

from tillmark.functions.columns import with_columns, project, aggregate_by
from tillmark.functions.exact import (
    to_cents,
    cents_to_money,
    exact_product,
    rounded_quotient,
)
from tillmark.operators.activity import filter_owned_cards, visits
from tillmark.plans.joins import skew_aware_join
from tillmark.plans.ordered import WindowFrame, RunningAggregate, in_order_per_key
from tillmark.session import stage
from tillmark.sources.tables import Tables

_OFFER_KEY = ["offer_id"]
_VISIT_ORDER = ["transaction_datetime", "transaction_id"]


def settle_offers(issued_offers: DataFrame, tables: Tables) -> DataFrame:
    """Compute ``met_transaction_id``, ``rewarded_summ`` and ``reward`` for each sent offer.

    The qualifying receipt is the customer's first in the campaign that reaches the target total,
    reaches the target visit count, or contains the offered product. The list value of the offered
    group or product is summed from that receipt onwards, net of returns. If both are positive, the
    reward is that value times the discount depth, rounded half up to cents. Nulls never satisfy a
    condition, and overlapping offers are settled independently.
    """
    sent_offers = stage(issued_offers.filter("arm = 'offer'").distinct())
    tables = tables.since(sent_offers.selectExpr("min(start_date)").first()[0])
    campaign_visits = stage(_campaign_visits(sent_offers, tables))
    offer_progress = in_order_per_key(
        campaign_visits, _OFFER_KEY, _VISIT_ORDER
    ).running(
        place=RunningAggregate("sum", "1", _OFFER_KEY, WindowFrame.THROUGH),
        has_met=RunningAggregate("max", "meets", _OFFER_KEY, WindowFrame.THROUGH),
    )
    outcomes = aggregate_by(
        offer_progress.rows().filter("has_met OR place >= visits_needed"),
        _OFFER_KEY,
        met_transaction_id=f"min(struct({', '.join(_VISIT_ORDER)})).transaction_id",
        value="sum(offered_cents)",
    )
    settled = with_columns(
        sent_offers.join(outcomes, _OFFER_KEY, "left"),
        depth=to_cents("offer_discount_depth"),
    )
    reward_cents = rounded_quotient(exact_product("value", "depth"), "10000")
    return project(
        settled,
        *("offer_id", "campaign_id", "customer_id", "met_transaction_id"),
        rewarded_summ=cents_to_money("coalesce(value, 0)"),
        reward=cents_to_money(f"IF(value > 0 AND depth > 0, {reward_cents}, 0)"),
    )


def _campaign_visits(sent_offers: DataFrame, tables: Tables) -> DataFrame:
    """Return each offer's campaign receipts with the value of the offered items.

    ``meets`` flags receipts that satisfy the offer condition on their own.
    """
    in_campaign = (
        "transaction_datetime >= start_date AND transaction_datetime < end_date"
    )
    offer_visits = skew_aware_join(
        visits(tables.receipts, filter_owned_cards(tables.cards)),
        sent_offers,
        ["customer_id"],
        where=in_campaign,
    )
    lines = project(
        skew_aware_join(tables.receipt_lines, tables.product_grid, ["sku_id"], "left"),
        "transaction_id",
        line_sku="sku_id",
        line_group="group_id",
        line_cents=to_cents("sku_summ"),
    )
    is_offered = (
        "IF(offer_type = 'cross_sell', line_sku = sku_id, line_group = group_id)"
    )
    visit_totals = aggregate_by(
        skew_aware_join(
            offer_visits, lines, ["transaction_id"], "left", where=is_offered
        ),
        [*_OFFER_KEY, *_VISIT_ORDER, "offer_type", "target", "transaction_summ"],
        offered_lines="count(line_sku)",
        offered_cents="sum(line_cents)",
    )
    return project(
        visit_totals,
        *(*_OFFER_KEY, *_VISIT_ORDER, "offered_cents"),
        visits_needed="IF(offer_type = 'visit_frequency', target, NULL)",
        meets="""CASE offer_type
            WHEN 'average_check' THEN transaction_summ >= target
            WHEN 'cross_sell' THEN offered_lines > 0
        END""",
    )
