"""Margin calculations per customer and product group."""

from datetime import datetime

from pyspark.sql import DataFrame

from tillmark.functions.columns import aggregate_by
from tillmark.functions.exact import sum_costs
from tillmark.functions.times import timestamp_literal
from tillmark.operators.activity import LATEST_FIRST
from tillmark.operators.purchases import IS_KNOWN_PAIR, PAIR_KEY
from tillmark.plans.top import top_n
from tillmark.terms import MarginWindow

MARGIN = "group_summ_paid - group_cost"


def group_margins(
    history: DataFrame,
    window: MarginWindow = MarginWindow(),
    analysis_time: datetime | None = None,
) -> DataFrame:
    """Sum paid amount minus cost per customer and group over a window of the purchase history.

    Pairs with no rows in the window are omitted. A ``last_days`` window starts at midnight and has
    no upper bound, so receipts after ``analysis_time`` are included.
    """
    if window.method == "last_days":
        history = history.filter(
            f"transaction_datetime >= {timestamp_literal(window.first_day(analysis_time))}"
        )
    elif window.method == "last_n":
        history = history.filter(IS_KNOWN_PAIR)
        if window.size is not None:
            history = top_n(history, PAIR_KEY, LATEST_FIRST, window.size)
    return aggregate_by(history, PAIR_KEY, group_margin=sum_costs(MARGIN))


def with_margin_window(
    groups: DataFrame,
    history: DataFrame,
    window: MarginWindow,
    analysis_time: datetime | None,
) -> DataFrame:
    """Replace the all-time margin in the groups mart with the margin over ``window``."""
    if window.method == "all":
        return groups
    margins = group_margins(history, window, analysis_time)
    return (
        groups.drop("group_margin")
        .join(margins, list(PAIR_KEY))
        .select(*groups.columns)
    )
