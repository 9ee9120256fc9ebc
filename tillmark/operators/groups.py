"""The groups mart: each customer's affinity, churn, stability, margin and discounts per group.

Two metrics depend on purchase order: affinity needs the history rows between a group's first and
last purchase, and stability needs the gaps between purchases. Both are computed with running
aggregates over one timeline per customer, which avoids joining each purchase to every group.

A timeline entry is an event for one customer-group pair at one timestamp (``at``):

- ``purchases``, ``discounted_purchases``, ``min_discount``, ``discount_steps``: inputs to periods
- ``history_rows``, ``group_cost``, ``list_cents``, ``paid_cents``: inputs to the purchase history
- ``span_weight``: its contribution to the affinity denominator of any group whose span covers it

In addition to ``GROUPS_COLUMNS``, the mart keeps the integer components of each ratio so that
offers can compare them with thresholds exactly:

- ``span_micros``: the time span of the pair's ``purchases``
- ``span_purchases``: the customer's purchases across all groups during that span
- ``latest_micros``, ``idle_micros``: the time of the latest priced purchase, and the time since
- ``gaps``, ``gap_deviation``: the number of purchase gaps, and their deviation from the average gap
- ``list_cents``, ``list_margin``: the value and the margin before discounts

The corrected mart uses the same timelines but counts receipts. Each count-dependent column has a
counterpart prefixed with ``receipt_``, and Spark prunes whichever one a result does not use.
"""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame

from tillmark.functions.columns import (
    with_columns,
    project,
    union_by_name,
    aggregate_by,
)
from tillmark.functions.exact import (
    COST_UNITS_PER_CENT,
    to_cents,
    sum_costs,
    cents_to_money,
    exact_product,
    safe_divide,
)
from tillmark.functions.packing import Word, pack_columns, unpack_columns
from tillmark.functions.times import (
    MICROS_PER_SECOND,
    to_epoch_micros,
    timestamp_literal,
)
from tillmark.operators.activity import find_hot_customers, filter_owned_cards
from tillmark.operators.margins import with_margin_window
from tillmark.operators.purchases import (
    MERGED_LINE_TOTALS,
    PAIR_KEY,
    history_of_totals,
    pack_totals,
    purchase_span,
    purchase_totals,
    unpack_totals,
)
from tillmark.plans.ordered import (
    WindowFrame,
    OrderedRows,
    RunningAggregate,
    find_hot_keys,
    in_order_per_key,
)
from tillmark.schemas import COST_TOTAL
from tillmark.session import spread, stage
from tillmark.sources.tables import Tables
from tillmark.terms import MarginWindow

GROUPS_COLUMNS = (
    *PAIR_KEY,
    "group_affinity_index",
    "group_churn_rate",
    "group_stability_index",
    "group_margin",
    "group_discount_share",
    "group_minimum_discount",
    "group_average_discount",
)

# Mart metrics as (numerator, denominator) SQL expressions.
AFFINITY = ("purchases", "span_purchases")
CHURN_RATE = (exact_product("idle_micros", "purchases"), "span_micros")
STABILITY = (
    "IF(gaps = 0, 1, gap_deviation)",
    f"IF(gaps = 0, 1, {exact_product('span_micros', 'gaps')})",
)
DISCOUNT_SHARE = ("discounted_purchases", "purchases")

_CUSTOMER_KEY = ("customer_id",)

_COUNT_PREFIXES = ("", "receipt_")
_RECEIPT_COLUMN_MAP = {
    name: f"receipt_{name}"
    for name in (*AFFINITY, "discounted_purchases", "span_micros", "gap_deviation")
}
_RECEIPT_ENTRY_EXPRS = {
    "receipt_purchases": "1L",
    "receipt_span_weight": "IF(leads_receipt, 1L, 0L)",
    "receipt_discounted_purchases": "least(discounted_purchases, 1L)",
}

_ENTRY_MERGE_AGGS = {
    "history_rows": "sum(history_rows)",
    "span_weight": "sum(span_weight)",
    **{name: f"sum({name})" for name in _RECEIPT_ENTRY_EXPRS},
    **MERGED_LINE_TOTALS,
    "list_cents": "sum(list_cents)",
    "paid_cents": "sum(paid_cents)",
    "group_cost": sum_costs("group_cost"),
}

# Bit-packing layouts used to shuffle an entry's numeric columns.
_PACKED_AMOUNTS = Word(
    "amounts",
    bits={"cost_rest": 10, "unpaid_cents": 16, "cost_cents": 19, "list_cents": 19},
    units={"cost_rest": COST_UNITS_PER_CENT // 1000},
)
_PACKED_EVENT = Word(
    "occasion",
    bits={
        "receipt_span_weight": 1,
        "receipt_discounted_purchases": 1,
        "discounted_purchases": 3,
        "purchases": 3,
        "group_id": 24,
        "at": 32,
    },
    units={"at": MICROS_PER_SECOND},
)


def groups(
    tables: Tables,
    margin: MarginWindow = MarginWindow(),
    corrected: bool = False,
    correctable: bool = False,
) -> DataFrame:
    """Build the groups mart directly from the receipt lines.

    The programme's formulas count lines as purchases and report the share paid as the "average
    discount". With ``corrected`` they count receipts and report the share not paid.
    ``correctable`` adds the columns ``to_corrected_mart`` needs, for callers that want both marts.
    """
    if margin == MarginWindow():
        return _build_mart(
            pair_totals(tables), tables.analysis_time, corrected, correctable
        )
    totals = stage(purchase_totals(tables))
    return groups_from_totals(
        totals, tables.analysis_time, margin, corrected, correctable
    )


def groups_from_totals(
    totals: DataFrame,
    now: datetime | None,
    margin: MarginWindow,
    corrected: bool = False,
    correctable: bool = False,
) -> DataFrame:
    """Build the same mart as ``groups`` from materialized ``purchase_totals``."""
    entries = _build_timeline_entries(totals.filter("customer_id IS NOT NULL"))
    timelines = in_order_per_key(
        entries, _CUSTOMER_KEY, ["at"], merge_ties=_merge_simultaneous
    )
    mart = _build_mart(_aggregate_timelines(timelines), now, corrected, correctable)
    return with_margin_window(mart, history_of_totals(totals), margin, now)


def to_corrected_mart(mart: DataFrame) -> DataFrame:
    """Derive the corrected mart from a ``correctable`` one without rescanning the receipt lines."""
    return _with_metrics(mart, corrected=True)


def groups_without_stability(tables: Tables, corrected: bool = False) -> DataFrame:
    """Build the mart for group offers, omitting stability to avoid one of the two sorts."""
    return groups(tables, corrected=corrected).drop(
        "group_stability_index", "gap_deviation"
    )


def groups_from_marts(
    history: DataFrame,
    periods: DataFrame,
    now: datetime | None,
    margin: MarginWindow = MarginWindow(),
) -> DataFrame:
    """Build the same mart as ``groups`` from materialized purchase history and periods marts."""
    history_entries = project(
        history.filter("customer_id IS NOT NULL"),
        *PAIR_KEY,
        at=to_epoch_micros("transaction_datetime"),
        history_rows="1L",
        span_weight="1L",
        group_cost="group_cost",
        list_cents=to_cents("group_summ"),
        paid_cents=to_cents("group_summ_paid"),
    )
    # Add period boundaries as marker rows: they may be unpriced purchases, which the history omits.
    boundary_entries = project(
        periods,
        *PAIR_KEY,
        f"""stack(2,
            {to_epoch_micros("first_group_purchase_date")}, group_purchase, discounted_purchases,
            {to_epoch_micros("last_group_purchase_date")}, 0L, 0L
        ) AS (at, purchases, discounted_purchases)""",
        "discount_steps",
        min_discount="IF(group_min_discount != 0, group_min_discount, NULL)",
        history_rows="0L",
        span_weight="0L",
        **dict.fromkeys(_RECEIPT_ENTRY_EXPRS, "bigint(NULL)"),
    )
    timelines = in_order_per_key(
        pack_totals(union_by_name([history_entries, boundary_entries])),
        _CUSTOMER_KEY,
        ["at"],
        hot=find_hot_keys(history, "customer_id"),
        merge_ties=_merge_simultaneous,
    )
    mart = _build_mart(_aggregate_timelines(timelines), now, corrected=False)
    return with_margin_window(mart, history, margin, now)


def pair_totals(tables: Tables) -> DataFrame:
    """Compute the metrics' integer components for each customer-group pair in the periods mart."""
    timelines = in_order_per_key(
        _build_timeline_entries(
            purchase_totals(tables.replace(cards=filter_owned_cards(tables.cards)))
        ),
        _CUSTOMER_KEY,
        ["at"],
        hot=find_hot_customers(tables.receipts, tables.cards),
        merge_ties=_merge_simultaneous,
        is_stored=False,
    )
    return _aggregate_timelines(timelines)


def with_churn(mart: DataFrame, now: datetime | None) -> DataFrame:
    """Set the churn rate, the only metric that depends on the analysis time."""
    with_idle_time = with_columns(
        mart, idle_micros=f"{to_epoch_micros(timestamp_literal(now))} - latest_micros"
    )
    return with_columns(with_idle_time, group_churn_rate=safe_divide(*CHURN_RATE))


def _build_timeline_entries(totals: DataFrame) -> DataFrame:
    """Build one timeline entry per receipt and group. Entries stay packed until aggregation."""
    counts = dict.fromkeys(["history_rows", "span_weight"], "IF(in_history, 1L, 0L)")
    entries = with_columns(
        totals,
        at=to_epoch_micros("transaction_datetime"),
        **counts,
        **_RECEIPT_ENTRY_EXPRS,
    )
    return pack_totals(
        entries.select("customer_id", "at", "group_id", *_ENTRY_MERGE_AGGS)
    )


def _merge_simultaneous(entries: DataFrame) -> DataFrame:
    """Merge a hot customer's entries by group and timestamp for slicing, and bit-pack the amounts.

    Entries with nulls in different amount columns are not merged, because margins skip entries
    with a null amount.
    """
    null_mask = "struct(group_cost IS NULL, list_cents IS NULL, paid_cents IS NULL)"
    entries = with_columns(unpack_totals(entries), lacks=null_mask)
    merged = aggregate_by(
        entries, ["group_id", "at", *_CUSTOMER_KEY, "lacks"], **_ENTRY_MERGE_AGGS
    )
    return pack_columns(pack_totals(merged.drop("lacks")), _PACKED_AMOUNTS)


def _margin_agg(value_cents: str) -> str:
    """Build a SQL aggregate for value minus cost, over entries where both are non-null."""
    value = cents_to_money(f"sum(IF(group_cost IS NULL, NULL, {value_cents}))")
    cost = sum_costs(f"IF({value_cents} IS NULL, NULL, group_cost)")
    return f"CAST({value} - {cost} AS {COST_TOTAL})"


def _aggregate_timelines(timelines: OrderedRows) -> DataFrame:
    """Add window aggregates to each timeline entry, then aggregate by customer-group pair."""
    weight_aggs, count_aggs = {}, {}
    for prefix in _COUNT_PREFIXES:
        dated_weight = f"IF(at IS NULL, 0, {prefix}span_weight)"
        weight_aggs[f"{prefix}weight_before"] = RunningAggregate(
            "sum", dated_weight, _CUSTOMER_KEY, WindowFrame.SMALLER
        )
        weight_aggs[f"{prefix}weight_through"] = RunningAggregate(
            "sum", dated_weight, _CUSTOMER_KEY, WindowFrame.THROUGH
        )
        count_aggs[f"{prefix}all_purchases"] = RunningAggregate(
            "sum", f"{prefix}purchases", PAIR_KEY, WindowFrame.ALL
        )
    # Repartition explicitly, or Spark would evaluate the window arguments and shuffle them too.
    repartitioned = spread(
        pack_columns(timelines.whole, _PACKED_AMOUNTS, _PACKED_EVENT), *_CUSTOMER_KEY
    )
    windowed = replace(
        timelines, whole=unpack_columns(repartitioned, _PACKED_EVENT)
    ).running(
        **weight_aggs,
        previous_at=RunningAggregate(
            "max", "IF(history_rows > 0, at, NULL)", PAIR_KEY, WindowFrame.PRECEDING
        ),
        first_at=RunningAggregate("min", "at", PAIR_KEY, WindowFrame.ALL),
        last_at=RunningAggregate("max", "at", PAIR_KEY, WindowFrame.ALL),
        **count_aggs,
    )
    return windowed.map(_aggregate_by_pair).rows()


def _aggregate_by_pair(entries: DataFrame) -> DataFrame:
    """Aggregate windowed timeline entries to one row per customer-group pair.

    With n purchases over a span D, a gap g deviates from the average gap by |g * n - D| / D.
    Gaps are classified as long (g * n >= D) or short and then summed, which gives the exact total
    deviation while computing the large products only once per pair.
    """
    with_gaps = with_columns(
        unpack_totals(
            unpack_columns(entries.filter("group_id IS NOT NULL"), _PACKED_AMOUNTS)
        ),
        gap="IF(history_rows > 0, at - previous_at, NULL)",
    )
    span_aggs, deviations = {}, {}
    for prefix in _COUNT_PREFIXES:
        span = purchase_span("last_at - first_at", f"{prefix}all_purchases")
        is_long = f"gap > ({span} - 1) DIV {prefix}all_purchases"
        span_aggs |= {
            f"{prefix}span_purchases": f"""coalesce(
                max({prefix}weight_through) - min(IF(at IS NULL, NULL, {prefix}weight_before)), 0)""",
            f"{prefix}span_micros": purchase_span(
                "max(at) - min(at)", f"sum({prefix}purchases)"
            ),
            f"{prefix}long_gaps": f"count_if({is_long})",
            f"{prefix}long_less_short": f"coalesce(sum(IF({is_long}, gap, -gap)), 0)",
        }
        actual = exact_product(f"{prefix}purchases", f"{prefix}long_less_short")
        expected = exact_product(
            f"{prefix}span_micros", f"2 * {prefix}long_gaps - gaps"
        )
        deviations[f"{prefix}gap_deviation"] = f"{actual} - {expected}"
    totals = aggregate_by(
        with_gaps,
        PAIR_KEY,
        **_ENTRY_MERGE_AGGS,
        **span_aggs,
        group_margin=_margin_agg("paid_cents"),
        list_margin=_margin_agg("list_cents"),
        latest_micros="max(IF(history_rows > 0, at, NULL))",
        gaps="greatest(sum(IF(at IS NULL, 0, history_rows)) - 1, 0)",
    )
    return with_columns(totals, **deviations)


def _build_mart(
    totals: DataFrame, now: datetime | None, corrected: bool, correctable: bool = False
) -> DataFrame:
    priced = with_columns(
        totals.filter("history_rows > 0"), group_minimum_discount="min_discount"
    )
    extra_columns = ["paid_cents", *_RECEIPT_COLUMN_MAP.values()] if correctable else []
    return _with_metrics(with_churn(priced, now), *extra_columns, corrected=corrected)


def _with_metrics(pairs: DataFrame, *extra_columns: str, corrected: bool) -> DataFrame:
    metrics = with_columns(
        with_columns(pairs, **_RECEIPT_COLUMN_MAP) if corrected else pairs,
        group_affinity_index=safe_divide(*AFFINITY),
        group_churn_rate=safe_divide(*CHURN_RATE),
        group_stability_index=safe_divide(*STABILITY),
        group_discount_share=safe_divide(*DISCOUNT_SHARE),
        group_average_discount=safe_divide(
            "list_cents - paid_cents" if corrected else "paid_cents", "list_cents"
        ),
    )
    return metrics.select(
        *GROUPS_COLUMNS,
        "purchases",
        "discounted_purchases",
        "span_purchases",
        "span_micros",
        "latest_micros",
        "idle_micros",
        "gaps",
        "gap_deviation",
        "discount_steps",
        "list_cents",
        "list_margin",
        *extra_columns,
    )
