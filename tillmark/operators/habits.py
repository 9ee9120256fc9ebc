"""Purchase patterns within a product group: next-purchase prediction and SKU substitution."""

from datetime import timedelta

from pyspark.sql import DataFrame

from tillmark.functions.columns import with_columns, project, aggregate_by
from tillmark.functions.exact import Number, exact_product, safe_divide, compare_ratio
from tillmark.functions.times import (
    MICROS_PER_DAY,
    truncate_to_day,
    duration_micros,
    to_epoch_micros,
    timestamp_literal,
)
from tillmark.operators.activity import filter_dated_receipts, find_hot_customers
from tillmark.operators.purchases import (
    IS_KNOWN_PAIR,
    PAIR_KEY,
    partition_lines_by_receipt,
)
from tillmark.plans.ordered import WindowFrame, RunningAggregate, in_order_per_key
from tillmark.sources.tables import Tables

# Minimum number of gaps between purchases needed to establish a regular pattern.
MIN_GAPS = 3

_TIME = "transaction_datetime"


def find_due_purchases(
    tables: Tables, horizon: timedelta, max_deviation: Number
) -> DataFrame:
    """Find each customer's regularly purchased groups due within ``horizon`` of the analysis time.

    A reminder sent when a purchase is due needs no discount. A purchase is a dated receipt with
    the group, priced or not, and the next is due one mean gap after the last. A group is regular
    if the mean absolute deviation of its gaps is less than ``max_deviation`` times the mean gap.
    """
    lines = partition_lines_by_receipt(
        tables.replace(receipts=filter_dated_receipts(tables.receipts))
    ).filter(IS_KNOWN_PAIR)
    purchases = in_order_per_key(
        project(lines, "transaction_id", *PAIR_KEY, at=to_epoch_micros(_TIME))
        .distinct()
        .drop("transaction_id"),
        PAIR_KEY,
        ["at"],
        hot=find_hot_customers(tables.receipts, tables.cards),
        is_stored=False,
    )
    windowed = purchases.spread(*PAIR_KEY).running(
        previous_at=RunningAggregate("max", "at", PAIR_KEY, WindowFrame.PRECEDING),
        first_at=RunningAggregate("min", "at", PAIR_KEY, WindowFrame.ALL),
        last_at=RunningAggregate("max", "at", PAIR_KEY, WindowFrame.ALL),
        purchases=RunningAggregate("sum", "1", PAIR_KEY, WindowFrame.ALL),
    )
    with_gaps = with_columns(
        windowed.rows(), span="last_at - first_at", gaps="purchases - 1"
    )
    gap_stats = aggregate_by(
        with_gaps.filter(f"gaps >= {MIN_GAPS}"),
        [*PAIR_KEY, "last_at", "span", "gaps"],
        deviation=f"sum(abs({exact_product('at - previous_at', 'gaps')} - span))",
    )
    regular_groups = gap_stats.filter(
        compare_ratio("deviation", exact_product("span", "gaps"), "<", max_deviation)
    )
    now = timestamp_literal(tables.analysis_time)
    forecasts = with_columns(
        regular_groups,
        wait=f"last_at + span DIV nullif(gaps, 0) - {to_epoch_micros(now)}",
    )
    return project(
        forecasts.filter(f"wait >= 0 AND wait < {duration_micros(horizon)}"),
        *PAIR_KEY,
        usual_gap_days=safe_divide("span", f"{MICROS_PER_DAY}D * gaps"),
        due_date=truncate_to_day(f"{now} + wait * INTERVAL 1 MICROSECOND"),
    )


def sku_switches(tables: Tables) -> DataFrame:
    """Count SKU-to-SKU transitions within each group, including repeat purchases of the same SKU.

    Cross-selling a SKU that customers readily switch to cannibalizes sales instead of adding them.
    Only purchases with a single SKU from the group are compared, each with the customer's previous
    such purchase. ``share`` sums to 1 over all transitions from a given ``sku_id``.
    """
    lines = partition_lines_by_receipt(
        tables.replace(receipts=filter_dated_receipts(tables.receipts))
    )
    purchases = in_order_per_key(
        _single_sku_purchases(lines.filter(f"{IS_KNOWN_PAIR} AND sku_amount > 0")),
        PAIR_KEY,
        [_TIME],
        hot=find_hot_customers(tables.receipts, tables.cards),
        is_stored=False,
    )
    previous = RunningAggregate(
        "max", f"struct({_TIME}, choice)", PAIR_KEY, WindowFrame.PRECEDING
    )
    transitions = project(
        purchases.spread(*PAIR_KEY)
        .running(previous=previous)
        .rows()
        .filter("previous IS NOT NULL"),
        "group_id",
        sku_id="previous.choice",
        next_sku_id="choice",
    )
    return with_columns(
        aggregate_by(transitions, transitions.columns, purchases="count(*)"),
        share="purchases / sum(purchases) OVER (PARTITION BY sku_id)",
    )


def _single_sku_purchases(lines: DataFrame) -> DataFrame:
    purchases = aggregate_by(
        lines, [*PAIR_KEY, _TIME], choice="min(sku_id)", highest="max(sku_id)"
    )
    return purchases.filter("choice = highest").drop("highest")
