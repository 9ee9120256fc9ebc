"""Customer lifecycle analysis: cohort retention, reactivation and card ownership changes."""

from pyspark.sql import DataFrame

from tillmark.functions.columns import (
    with_columns,
    project,
    union_by_name,
    aggregate_by,
)
from tillmark.functions.exact import (
    to_cents,
    cents_to_money,
    exact_product,
    safe_divide,
    compare_ratio,
)
from tillmark.functions.times import (
    MICROS_PER_DAY,
    micros_between,
    timestamp_literal,
    truncate_to_month,
)
from tillmark.operators.activity import (
    VISIT_SPAN,
    aggregate_activity,
    filter_dated_receipts,
    find_hot_customers,
    filter_owned_cards,
    visits,
)
from tillmark.operators.merges import ASSIGNS_OWNER
from tillmark.operators.segments import MEDIUM_CHURN_MAX
from tillmark.plans.joins import skew_aware_join
from tillmark.plans.ordered import WindowFrame, RunningAggregate, in_order_per_key
from tillmark.session import stage
from tillmark.sources.tables import Tables

_CUSTOMER_KEY = ["customer_id"]
_CARD_KEY = ["customer_card_id"]

# Churn rate reached during an inactivity gap, as (numerator, denominator).
_ABSENCE_CHURN_RATE = (exact_product("away", "earlier_receipts"), "span")


def cohort_retention(tables: Tables) -> DataFrame:
    """Compute monthly active customers, retention and spend for each first-purchase cohort."""
    receipts = with_columns(
        filter_dated_receipts(tables.receipts),
        month=truncate_to_month("transaction_datetime"),
    )
    monthly_activity = with_columns(
        aggregate_activity(receipts, filter_owned_cards(tables.cards), by=["month"]),
        cohort_month="min(month) OVER (PARTITION BY customer_id)",
    )
    cohort_totals = aggregate_by(
        with_columns(
            monthly_activity, months_since="int(months_between(month, cohort_month))"
        ),
        ["cohort_month", "months_since"],
        active_customers="count(*)",
        total_summ=cents_to_money("coalesce(sum(total_cents), 0)"),
    )
    # Every customer is active in their first month, so the maximum count is the cohort size.
    with_cohort_size = with_columns(
        cohort_totals,
        cohort_size="max(active_customers) OVER (PARTITION BY cohort_month)",
    )
    return project(
        with_cohort_size,
        *("cohort_month", "months_since", "active_customers", "cohort_size"),
        retention="active_customers / cohort_size",
        total_summ="total_summ",
    )


def churn_comebacks(tables: Tables) -> DataFrame:
    """Return receipts that ended an inactivity gap long enough to reach the high churn segment."""
    return project(
        _inactivity_gaps(tables).filter(
            compare_ratio(*_ABSENCE_CHURN_RATE, ">", MEDIUM_CHURN_MAX)
        ),
        *("transaction_id", "customer_id", "transaction_datetime", "earlier_receipts"),
        days_away=safe_divide("away", MICROS_PER_DAY),
        churn_rate=safe_divide(*_ABSENCE_CHURN_RATE),
    )


def reactivation_curve(tables: Tables, max_churn_rate: int) -> DataFrame:
    """Count the inactivity gaps that reached each integer churn rate, and how many later ended.

    Churn segment thresholds belong at the rate where ``return_share`` drops off. The share is a
    lower bound, since gaps still open at the analysis time may yet end (right censoring).
    """
    analysis_time = timestamp_literal(tables.analysis_time)
    past_tables = tables.replace(
        receipts=tables.receipts.filter(f"transaction_datetime < {analysis_time}")
    )
    open_gaps = project(
        aggregate_activity(past_tables.receipts, filter_owned_cards(tables.cards)),
        earlier_receipts="receipt_count",
        away=micros_between("last_visit", analysis_time),
        span=VISIT_SPAN,
    )
    gaps = union_by_name(
        [with_columns(_inactivity_gaps(past_tables), has_ended="true"), open_gaps]
    ).filter("span > 0")
    numerator, denominator = _ABSENCE_CHURN_RATE
    rate_expr = f"int(least({numerator}, {exact_product(denominator, max_churn_rate)}) DIV nullif({denominator}, 0))"
    counts_by_rate = aggregate_by(
        with_columns(gaps, rate=rate_expr),
        ["rate"],
        absences="count(*)",
        ended="count(has_ended)",
    )
    return aggregate_by(
        with_columns(counts_by_rate, churn_rate="explode(sequence(0, rate))"),
        ["churn_rate"],
        absences="sum(absences)",
        returns="sum(ended)",
        return_share="sum(ended) / sum(absences)",
    )


def spend_by_owner_at_time(tables: Tables, card_edits: DataFrame) -> DataFrame:
    """Total receipts and spend per customer, by both listed and point-in-time card owner.

    The as-of join unions edits and receipts into one timeline per card and forward-fills the
    latest edit.
    """
    owner_changes = aggregate_by(
        project(card_edits.filter(ASSIGNS_OWNER), "*", at="effective_at"),
        [*_CARD_KEY, "at"],
        edit="max(struct(effective_at, edit_id, customer_id))",
    )
    edited_cards = project(
        card_edits.filter(ASSIGNS_OWNER), *_CARD_KEY, was_edited="true"
    ).distinct()
    # Only edited cards need timestamps; all other cards aggregate to one row each.
    receipts = with_columns(
        skew_aware_join(tables.receipts, edited_cards, _CARD_KEY, "left"),
        at="IF(was_edited, transaction_datetime, NULL)",
    )
    spending = aggregate_by(
        receipts,
        [*_CARD_KEY, "at"],
        receipts="count(*)",
        spent=f"sum({to_cents('transaction_summ')})",
    )
    timeline = in_order_per_key(
        stage(union_by_name([spending, owner_changes])), _CARD_KEY, ["at"]
    ).running(in_force=RunningAggregate("max", "edit", _CARD_KEY, WindowFrame.THROUGH))
    attributed_spend = project(
        visits(timeline.rows().filter("receipts IS NOT NULL"), tables.cards),
        "receipts",
        "spent",
        """stack(2,
            true, customer_id,
            false, IF(in_force IS NULL, customer_id, in_force.customer_id)
        ) AS (is_listed, owner)""",
    )
    return aggregate_by(
        with_columns(attributed_spend.filter("owner IS NOT NULL"), customer_id="owner"),
        _CUSTOMER_KEY,
        listed_receipts="sum(IF(is_listed, receipts, 0))",
        listed_summ=cents_to_money("coalesce(sum(IF(is_listed, spent, 0)), 0)"),
        owned_receipts="sum(IF(is_listed, 0, receipts))",
        owned_summ=cents_to_money("coalesce(sum(IF(is_listed, 0, spent)), 0)"),
    )


def _inactivity_gaps(tables: Tables) -> DataFrame:
    """Return dated receipts with the preceding gap (``away``) and the ``span`` of earlier visits."""
    time_col = "transaction_datetime"
    dated_visits = visits(
        filter_dated_receipts(tables.receipts), filter_owned_cards(tables.cards)
    )
    timelines = in_order_per_key(
        dated_visits.select("customer_id", time_col, "transaction_id"),
        _CUSTOMER_KEY,
        [time_col, "transaction_id"],
        hot=find_hot_customers(tables.receipts, tables.cards),
    )
    with_prior_activity = timelines.running(
        earlier_receipts=RunningAggregate(
            "sum", "1", _CUSTOMER_KEY, WindowFrame.PRECEDING
        ),
        first_visit=RunningAggregate(
            "min", time_col, _CUSTOMER_KEY, WindowFrame.PRECEDING
        ),
        last_visit=RunningAggregate(
            "max", time_col, _CUSTOMER_KEY, WindowFrame.PRECEDING
        ),
    )
    return with_columns(
        with_prior_activity.rows(),
        away=micros_between("last_visit", time_col),
        span=VISIT_SPAN,
    )
