"""Management reports on segments, stores and products."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillmark.functions.columns import (
    with_columns,
    to_named_columns,
    project,
    quoted,
    union_by_name,
    aggregate_by,
)
from tillmark.functions.exact import (
    to_cents,
    sum_costs,
    cents_to_money,
    exact_product,
    compare_ratio,
)
from tillmark.functions.times import truncate_to_day, truncate_to_month
from tillmark.operators.activity import (
    filter_located_receipts,
    filter_owned_cards,
    visits,
)
from tillmark.operators.margins import MARGIN
from tillmark.operators.purchases import (
    IS_KNOWN_PAIR,
    history_of_totals,
    purchase_totals,
)
from tillmark.schemas import COST_TOTAL
from tillmark.session import stage
from tillmark.sources.tables import Tables

# A product is in class A, or B, if higher-ranked products make up less than this percent of revenue.
CLASS_A_THRESHOLD = 80
CLASS_B_THRESHOLD = 95

_STORE_COLUMN = "transaction_store_id"


def segment_summary(profile: DataFrame, history: DataFrame) -> DataFrame:
    """Aggregate customers, receipts, spend and margin over a cube of the segment dimensions.

    As in the groups mart, the margin excludes products without a group.
    """
    margins = aggregate_by(
        history.filter(IS_KNOWN_PAIR), ["customer_id"], margin=sum_costs(MARGIN)
    )
    dimensions = {
        "check_segment": "customer_average_check_segment",
        "frequency_segment": "customer_frequency_segment",
        "churn_segment": "coalesce(customer_churn_rate_segment, 'Unknown')",
    }
    customers = with_columns(profile.join(margins, "customer_id", "left"), **dimensions)
    totals = customers.cube(*dimensions).agg(
        *to_named_columns(
            customers="count(*)",
            receipt_count="sum(receipt_count)",
            total_summ=cents_to_money("coalesce(sum(total_cents), 0)"),
            total_margin=f"CAST(coalesce(sum(margin), 0) AS {COST_TOTAL})",
        )
    )
    return with_columns(
        totals, **{name: f"coalesce({name}, 'All')" for name in dimensions}
    )


def rolling_active_customers(
    tables: Tables, window_days: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Count distinct customers over trailing windows, per store and day with a loyalty receipt.

    A customer is active from a visit until their next visit or the end of the window, whichever is
    first. These intervals never overlap, so a running sum of their start and end events gives an
    exact distinct count without exploding each visit into one row per day.
    """
    dated_visits = visits(
        filter_located_receipts(tables.receipts), filter_owned_cards(tables.cards)
    )
    visit_days = project(
        dated_visits,
        _STORE_COLUMN,
        "customer_id",
        day=truncate_to_day("transaction_datetime"),
    )
    visit_days = with_columns(
        visit_days.distinct(),
        next_day=f"lead(day) OVER (PARTITION BY {_STORE_COLUMN}, customer_id ORDER BY day)",
    )
    end_dates = ", ".join(
        f"least(date_add(day, {days:d}), next_day)" for days in window_days
    )
    events = project(
        visit_days,
        _STORE_COLUMN,
        f"posexplode(array(day, {end_dates})) AS (event, business_date)",
    )
    daily_changes = aggregate_by(
        events,
        [_STORE_COLUMN, "business_date"],
        arrived="count_if(event = 0)",
        **{
            f"lapsed_{days}": f"count_if(event = {i})"
            for i, days in enumerate(window_days, start=1)
        },
    )
    running_window = f"OVER (PARTITION BY {_STORE_COLUMN} ORDER BY business_date)"
    active_counts = {
        f"active_{days}d": f"sum(arrived - lapsed_{days}) {running_window}"
        for days in window_days
    }
    return (
        with_columns(daily_changes, **active_counts)
        .filter("arrived > 0")
        .select(_STORE_COLUMN, "business_date", *active_counts)
    )


def store_margin_report(tables: Tables) -> DataFrame:
    """Report loyalty revenue and margin by store, month and group, rolled up to chain level.

    Month and group totals reuse the store partitioning of the price lookup. Customer-level rows are
    shuffled only where they need deduplicating: across stores and a skewed store's salt buckets.
    """
    group_cols = ["report_level", _STORE_COLUMN, "month_start", "group_id"]
    sum_exprs = {
        "receipts": "sum(receipts)",
        "paid": "sum(paid)",
        "margin": sum_costs("margin"),
    }
    history = with_columns(
        history_of_totals(
            purchase_totals(tables, with_lane=True),
            _STORE_COLUMN,
            "lane",
            "leads_receipt",
        ),
        month_start=truncate_to_month("transaction_datetime"),
        paid=to_cents("group_summ_paid"),
        margin=MARGIN,
    )
    # A receipt has one store and month, so levels above product group count one row per receipt.
    rollup_rows = with_columns(
        with_columns(
            history,
            report_level="explode(array('store', 'store_month', 'store_month_group'))",
        ),
        month_start="IF(report_level = 'store', NULL, month_start)",
        group_id="IF(report_level = 'store_month_group', group_id, NULL)",
        receipts="IF(report_level = 'store_month_group' OR leads_receipt, 1, 0)",
    )
    needs_dedup = "lane != 0 OR report_level = 'store'"
    customer_totals = with_columns(
        aggregate_by(rollup_rows, [*group_cols, "lane", "customer_id"], **sum_exprs),
        buyer=f"IF({needs_dedup}, customer_id, NULL)",
    )
    bucket_totals = stage(
        aggregate_by(
            customer_totals,
            [*group_cols, "lane", "buyer"],
            **sum_exprs,
            customers="count(customer_id)",
        )
    )
    chain_rows = with_columns(
        bucket_totals.filter("report_level = 'store'").drop(_STORE_COLUMN),
        report_level=quoted("chain"),
    )
    buyer_totals = aggregate_by(
        union_by_name([bucket_totals.filter(needs_dedup), chain_rows]),
        [*group_cols, "buyer"],
        **sum_exprs,
    )
    merged_totals = aggregate_by(
        buyer_totals, group_cols, **sum_exprs, customers="count(buyer)"
    )
    return project(
        union_by_name([bucket_totals.filter(f"NOT ({needs_dedup})"), merged_totals]),
        *group_cols,
        receipt_count="receipts",
        customers="customers",
        total_paid=cents_to_money("coalesce(paid, 0)"),
        total_margin=f"CAST(coalesce(margin, 0) AS {COST_TOTAL})",
    )


def store_lines(tables: Tables) -> DataFrame:
    """Join lines to their receipt's store, dropping those with a null SKU or store."""
    receipt_stores = tables.receipts.filter(f"{_STORE_COLUMN} IS NOT NULL").select(
        "transaction_id", _STORE_COLUMN
    )
    return tables.receipt_lines.filter("sku_id IS NOT NULL").join(
        receipt_stores, "transaction_id"
    )


def sku_revenue_classes(tables: Tables) -> DataFrame:
    """Rank each store's SKUs with positive revenue and assign ABC classes."""
    revenue = aggregate_by(
        store_lines(tables),
        [_STORE_COLUMN, "sku_id"],
        paid=f"sum({to_cents('sku_summ_paid')})",
    ).filter("paid > 0")
    rank_window = f"PARTITION BY {_STORE_COLUMN} ORDER BY paid DESC, sku_id"
    ranked = with_columns(
        revenue,
        sku_rank=f"CAST(row_number() OVER ({rank_window}) AS bigint)",
        ahead=f"sum(paid) OVER ({rank_window}) - paid",
        overall=f"sum(paid) OVER (PARTITION BY {_STORE_COLUMN})",
    )
    preceding_percent = exact_product(100, "ahead"), "overall"
    return project(
        ranked,
        _STORE_COLUMN,
        "sku_id",
        total_paid=cents_to_money("paid"),
        sku_rank="sku_rank",
        share_before="ahead / overall",
        revenue_class=f"""CASE
            WHEN {compare_ratio(*preceding_percent, "<", CLASS_A_THRESHOLD)} THEN 'A'
            WHEN {compare_ratio(*preceding_percent, "<", CLASS_B_THRESHOLD)} THEN 'B'
            ELSE 'C'
        END""",
    )
