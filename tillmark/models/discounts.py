"""Model how purchase quantity responds to discounts and find the highest-margin discount."""

from pyspark.sql import DataFrame

from tillmark.functions.columns import with_columns, project, aggregate_by
from tillmark.functions.exact import to_cents
from tillmark.operators.purchases import (
    IS_KNOWN_PAIR,
    PAIR_KEY,
    STEPS_PER_PERCENT,
    steps_to_percent,
    matched_lines,
    with_groups,
)
from tillmark.plans.joins import skew_aware_join
from tillmark.sources.tables import Tables

# Weight of the group-level prior relative to a customer's own data. Measured in lines for the
# intercept (quantity at full price), and as a sum of squared deviations of the discount rate
# (equivalent to about 100 lines) for the slope.
_PRIOR_LINES = 5
_PRIOR_SPREAD = 1.0

_STEPS = 100 * STEPS_PER_PERCENT


def filter_regular_sales(lines: DataFrame) -> DataFrame:
    """Filter out returns, gifts and surcharges, and add the discount ``rate`` and ``quantity``."""
    return with_columns(
        lines.filter(
            "sku_amount > 0 AND sku_summ > 0 AND sku_discount BETWEEN 0 AND sku_summ"
        ),
        rate=f"{to_cents('sku_discount')} / {to_cents('sku_summ')}",
        quantity="double(sku_amount)",
    )


def fit_discount_response(tables: Tables) -> DataFrame:
    """Return each group's least-squares fit of quantity on discount rate, and its maximum rate."""
    sales = with_groups(filter_regular_sales(tables.receipt_lines), tables.product_grid)
    rate_varies = "min(rate) < max(rate)"
    return aggregate_by(
        sales.filter("group_id IS NOT NULL"),
        ["group_id"],
        line_count="count(*)",
        mean_rate="avg(rate)",
        slope=f"IF({rate_varies}, regr_slope(quantity, rate), NULL)",
        intercept=f"IF({rate_varies}, regr_intercept(quantity, rate), NULL)",
        max_rate="max(rate)",
    )


def optimize_discount_depths(tables: Tables) -> DataFrame:
    """Find the discount depth with the highest expected margin per purchase, by customer and group.

    At discount rate r, demand is a + b * r units and the unit margin is price * (1 - r) - cost.
    Both a and b are fitted on the customer's own lines and shrunk toward the group estimates. The
    total margin has a single optimum, which is clamped between zero and the group's maximum
    observed rate. For comparison, the result includes the margin with no discount and at the
    smallest past discount, which the rule-based offers reuse.
    """
    group_fits = project(
        fit_discount_response(tables),
        "group_id",
        "max_rate",
        group_slope="coalesce(slope, 0D)",
        group_base="intercept",
    )
    pair_slopes = with_columns(
        skew_aware_join(_pair_moments(tables), group_fits, ["group_id"]),
        b=f"greatest((co_spread + {_PRIOR_SPREAD} * group_slope) / (spread + {_PRIOR_SPREAD}), 0D)",
    )
    pair_intercept = "(mean_quantity - b * mean_rate)"
    weighted_intercept_sum = f"lines * {pair_intercept} + {_PRIOR_LINES} * coalesce(group_base, {pair_intercept})"
    demand_curves = with_columns(
        pair_slopes,
        a=f"greatest(({weighted_intercept_sum}) / (lines + {_PRIOR_LINES}), 0D)",
    )
    optimal_rate = "IF(b > 0, (1 - cost / price - a / b) / 2, 0D)"
    optimal_discounts = with_columns(
        demand_curves,
        best_steps=f"floor({_STEPS} * least(greatest({optimal_rate}, 0D), max_rate))",
    )

    def build_margin_expr(steps: str) -> str:
        return f"round((a + b * {steps} / {_STEPS}) * (price * (1 - {steps} / {_STEPS}) - cost), 4)"

    return project(
        optimal_discounts,
        *PAIR_KEY,
        best_depth=steps_to_percent("best_steps"),
        margin_at_best_depth=build_margin_expr("best_steps"),
        margin_without_discount=build_margin_expr("0"),
        smallest_past_depth=steps_to_percent("past_steps"),
        margin_at_past_depth=build_margin_expr("past_steps"),
    )


def _pair_moments(tables: Tables) -> DataFrame:
    """Compute mean unit price and cost, and rate and quantity moments, per customer and group."""
    store_sku_key = ["transaction_store_id", "sku_id"]
    unit_costs = aggregate_by(
        tables.store_prices, store_sku_key, unit_cost="avg(double(sku_purchase_price))"
    )
    sales = matched_lines(
        tables.replace(receipt_lines=filter_regular_sales(tables.receipt_lines))
    )
    discount_steps = (
        f"floor({_STEPS} * {to_cents('sku_discount')} / {to_cents('sku_summ')})"
    )
    return aggregate_by(
        skew_aware_join(
            sales.filter(IS_KNOWN_PAIR),
            unit_costs.filter("unit_cost IS NOT NULL"),
            store_sku_key,
        ),
        PAIR_KEY,
        lines="count(*)",
        price="sum(double(sku_summ)) / sum(quantity)",
        cost="sum(unit_cost * quantity) / sum(quantity)",
        mean_rate="avg(rate)",
        mean_quantity="avg(quantity)",
        spread="regr_sxx(quantity, rate)",
        co_spread="regr_sxy(quantity, rate)",
        past_steps=f"min(IF(rate > 0, {discount_steps}, NULL))",
    )
