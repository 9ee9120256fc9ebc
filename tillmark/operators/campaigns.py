"""Campaign planning: exclusion reasons, backtesting, offer comparison and recipient selection."""

from datetime import datetime

from pyspark.sql import DataFrame

from tillmark.functions.columns import (
    with_columns,
    project,
    quoted,
    union_by_name,
    aggregate_by,
)
from tillmark.functions.contacts import normalize_email, normalize_phone
from tillmark.functions.exact import (
    COST_UNITS_PER_CENT,
    Number,
    to_cents,
    to_cost_units,
    cents_to_money,
    exact_product,
    compare_ratio,
    to_rational,
    rounded_quotient,
)
from tillmark.functions.times import in_time_range
from tillmark.operators import group_offers
from tillmark.operators.activity import aggregate_activity, filter_owned_cards, visits
from tillmark.operators.groups import groups as build_groups
from tillmark.operators.purchases import STEPS_PER_PERCENT, with_groups
from tillmark.operators.targets import required_check_expr, baseline_spend_totals
from tillmark.plans.ordered import WindowFrame, RunningAggregate, in_order
from tillmark.plans.top import top_n
from tillmark.session import stage
from tillmark.sources.tables import Tables
from tillmark.terms import GroupLimits, SpendTarget

_SCORE_UNITS = 10_000


def exclusion_reasons(
    tables: Tables, groups: DataFrame, thresholds: GroupLimits
) -> DataFrame:
    """Return the group offer eligibility funnel and outcome for every registered customer."""
    active, full_price, affordable = group_offers.eligibility_conditions(thresholds)
    eligibility = project(
        groups,
        "customer_id",
        active=active,
        full_price=full_price,
        affordable=affordable,
        has_depth="discount_steps IS NOT NULL",
    )
    count_exprs = {
        "groups_bought": "count(*)",
        "passed_churn": "count_if(active)",
        "passed_share": "count_if(active AND full_price)",
        "qualifying": "count_if(active AND full_price AND affordable)",
    }
    funnel = aggregate_by(
        eligibility,
        ["customer_id"],
        **count_exprs,
        with_depth="count_if(active AND full_price AND has_depth)",
    )
    used_cards = project(tables.receipts, "customer_card_id", used="true").distinct()
    cardholders = aggregate_by(
        filter_owned_cards(tables.cards).join(used_cards, "customer_card_id", "left"),
        ["customer_id"],
        used_cards="count(used)",
    )
    customers = tables.personal_information.select("customer_id")
    return project(
        customers.join(cardholders, "customer_id", "left").join(
            funnel, "customer_id", "left"
        ),
        "customer_id",
        **{name: f"coalesce({name}, 0)" for name in count_exprs},
        outcome="""CASE
            WHEN used_cards IS NULL THEN 'no_card'
            WHEN used_cards = 0 THEN 'no_receipt'
            WHEN groups_bought IS NULL THEN 'no_group'
            WHEN passed_churn = 0 THEN 'churn'
            WHEN passed_share = 0 THEN 'discount_share'
            WHEN with_depth = 0 THEN 'never_discounted'
            WHEN qualifying = 0 THEN 'margin'
            ELSE 'offered'
        END""",
    )


def backtest(
    tables: Tables,
    target: SpendTarget,
    thresholds: GroupLimits,
    start: datetime,
    end: datetime,
) -> DataFrame:
    """Simulate average-receipt offers as of ``start`` and count qualifying receipts until ``end``.

    The offers were never sent, so this measures how often customers qualify without an incentive.
    """
    snapshot = tables.as_of(start)
    offer_groups = group_offers.select_named_offer_groups(
        build_groups(snapshot), tables.sku_groups, thresholds
    )
    offers = stage(
        offer_groups.join(
            baseline_spend_totals(snapshot, target), "customer_id"
        ).select(
            "customer_id",
            "group_id",
            "offer_discount_depth",
            "total_cents",
            "summed_receipts",
        )
    )
    period_receipts = tables.receipts.filter(
        in_time_range("transaction_datetime", start, end)
    )
    multiplier = to_rational(target.k)
    reaches_target = (
        f"{exact_product(to_cents('transaction_summ'), 'summed_receipts', multiplier.denominator)}"
        f" >= {exact_product('total_cents', multiplier.numerator)}"
    )
    meeting_target = (
        visits(period_receipts, tables.cards)
        .join(offers, "customer_id")
        .filter(reaches_target)
    )
    lines = with_groups(tables.since(start).receipt_lines, tables.product_grid)
    qualified = aggregate_by(
        meeting_target.join(lines, ["transaction_id", "group_id"]),
        ["customer_id"],
        qualifying="count(DISTINCT transaction_id)",
        first_qualified_at="min(transaction_datetime)",
    )
    receipt_counts = aggregate_activity(period_receipts, tables.cards).select(
        "customer_id", "receipt_count"
    )
    return project(
        offers.join(receipt_counts, "customer_id", "left").join(
            qualified, "customer_id", "left"
        ),
        "customer_id",
        "group_id",
        required_check_measure=required_check_expr(target.k),
        offer_discount_depth="offer_discount_depth",
        later_receipts="coalesce(receipt_count, 0)",
        qualifying_receipts="coalesce(qualifying, 0)",
        first_qualified_at="first_qualified_at",
    )


def diff_group_offers(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return customers whose group offer changed from ``old`` to ``new``, with the change type."""
    old, new = (
        offers.selectExpr(
            "customer_id",
            f"group_id AS {side}_group_id",
            f"offer_discount_depth AS {side}_depth",
        )
        for side, offers in (("old", old), ("new", new))
    )
    return with_columns(
        old.join(new, "customer_id", "full"),
        change_kind="""CASE
            WHEN old_group_id IS NULL THEN 'gained'
            WHEN new_group_id IS NULL THEN 'lost'
            WHEN old_group_id != new_group_id THEN 'other_group'
            WHEN old_depth != new_depth THEN 'other_depth'
        END""",
    ).filter("change_kind IS NOT NULL")


def build_contact_list(offers: dict[str, DataFrame], customers: DataFrame) -> DataFrame:
    """Return one offer with a positive discount per customer, with a contact channel and address.

    The key order of ``offers`` sets the priority of the offer types, highest first.
    """
    discounts = union_by_name(
        project(
            df.filter("offer_discount_depth > 0"),
            *("customer_id", "item_name", "offer_discount_depth"),
            offer_type=quoted(offer_type),
            preference=str(preference),
        )
        for preference, (offer_type, df) in enumerate(offers.items())
    )
    email = "customer_primary_email"
    phone = normalize_phone("customer_primary_phone")
    contacts = project(
        customers,
        "customer_id",
        email=f"IF(contains({email}, '@'), {normalize_email(email)}, NULL)",
        phone=f"nullif({phone}, '')",
    )
    return project(
        top_n(discounts, ["customer_id"], "preference", 1).join(
            contacts, "customer_id"
        ),
        *("customer_id", "offer_type", "item_name", "offer_discount_depth"),
        channel="""CASE
            WHEN email IS NOT NULL THEN 'email' WHEN phone IS NOT NULL THEN 'phone' ELSE 'till'
        END""",
        address="coalesce(email, phone)",
    )


def select_within_budget(offers: DataFrame, budget_percent: Number) -> DataFrame:
    """Greedily select offers by margin per unit of discount, until one would exceed the budget.

    The budget is a percentage of the total cost of all profitable offers.
    """
    cost = rounded_quotient(
        exact_product("discount_steps", "list_cents"), str(100 * STEPS_PER_PERCENT)
    )
    profitable = with_columns(offers, cost_cents=cost).filter(
        "cost_cents > 0 AND group_margin > 0"
    )
    score = rounded_quotient(
        to_cost_units("group_margin"),
        exact_product("cost_cents", COST_UNITS_PER_CENT // _SCORE_UNITS),
    )
    scored = project(
        profitable, "customer_id", "group_id", "cost_cents", negated_score=f"-{score}"
    )
    ranked = in_order(scored, [], ["negated_score", "customer_id"]).running(
        selection_rank=RunningAggregate("sum", "1", [], WindowFrame.THROUGH),
        running_cents=RunningAggregate("sum", "cost_cents", [], WindowFrame.THROUGH),
        all_cents=RunningAggregate("sum", "cost_cents", [], WindowFrame.ALL),
    )
    within_budget = compare_ratio(
        exact_product(100, "running_cents"), "all_cents", "<=", budget_percent
    )
    return project(
        ranked.rows().filter(within_budget),
        "customer_id",
        "group_id",
        offer_cost=cents_to_money("cost_cents"),
        score=f"CAST(CAST(-negated_score AS decimal(18,0)) / {_SCORE_UNITS} AS decimal(18,4))",
        selection_rank="selection_rank",
        running_cost=cents_to_money("running_cents"),
    )
