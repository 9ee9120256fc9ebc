"""Spend and visit targets that a customer must reach to qualify for an offer."""

from pyspark.sql import DataFrame

from tillmark.functions.columns import project, aggregate_by
from tillmark.functions.exact import (
    Number,
    exact_product,
    safe_divide,
    to_rational,
    rounded_quotient,
)
from tillmark.functions.times import (
    SECONDS_PER_DAY,
    to_datetime,
    duration_micros,
    timestamp_literal,
)
from tillmark.operators.activity import (
    RECEIPT_TOTALS,
    VISIT_SPAN,
    aggregate_activity,
    get_latest_visits,
)
from tillmark.sources.tables import Tables
from tillmark.terms import BY_PERIOD, SpendTarget, VisitTarget


def required_check_expr(multiplier: Number) -> str:
    """Build SQL for ``multiplier`` times the average receipt amount, based on receipt totals."""
    factor = to_rational(multiplier)
    return safe_divide(
        exact_product(factor.numerator, "total_cents"),
        exact_product(factor.denominator, "100 * summed_receipts"),
    )


def expected_visits_expr(period_micros: str | int, corrected: bool) -> str:
    """Build SQL for the period length divided by days per visit, rounded, based on receipt totals.

    The programme's formula measures the period in seconds; with ``corrected`` it uses days.
    """
    unit_factor = 1 if corrected else SECONDS_PER_DAY
    return rounded_quotient(
        exact_product(period_micros, unit_factor, "receipt_count"), VISIT_SPAN
    )


def validate_period_overlap(tables: Tables, target: SpendTarget) -> None:
    """Raise ``ValueError`` if the target's period does not overlap the receipt date range."""
    if target.method != BY_PERIOD:
        return
    earliest, latest = tables.receipt_days
    start_date = to_datetime(target.first).date()
    end_date = to_datetime(target.last).date()
    if earliest is not None and (end_date < earliest or start_date > latest):
        raise ValueError(
            f"Incorrect date interval: receipts run from {earliest} to {latest}"
        )


def baseline_spend_totals(
    tables: Tables, target: SpendTarget, corrected: bool = False
) -> DataFrame:
    """Aggregate the baseline receipts used to compute each customer's spend target.

    A period ends at 00:00 on its last day; with ``corrected`` it includes that whole day.
    """
    if target.method != BY_PERIOD:
        latest_visits = get_latest_visits(tables.receipts, tables.cards, target.n)
        return aggregate_by(latest_visits, ["customer_id"], **RECEIPT_TOTALS)
    validate_period_overlap(tables, target)
    end_literal = timestamp_literal(target.last)
    upper_bound = (
        f"< {end_literal} + INTERVAL 24 HOURS" if corrected else f"<= {end_literal}"
    )
    in_period = f"transaction_datetime >= {timestamp_literal(target.first)} AND transaction_datetime {upper_bound}"
    return aggregate_activity(tables.receipts.filter(in_period), tables.cards)


def spend_targets(
    tables: Tables, target: SpendTarget, corrected: bool = False
) -> DataFrame:
    """Compute spend targets for customers active in the period, or for every card holder."""
    baseline = baseline_spend_totals(tables, target, corrected)
    if target.method != BY_PERIOD:
        baseline = (
            tables.cards.select("customer_id")
            .distinct()
            .join(baseline, "customer_id", "left")
        )
    return project(
        baseline, "customer_id", required_check_measure=required_check_expr(target.k)
    )


def visit_targets(
    totals: DataFrame, target: VisitTarget, corrected: bool = False
) -> DataFrame:
    """Compute visit targets from receipt totals; null where visit frequency cannot be measured."""
    period_micros = duration_micros(
        to_datetime(target.last) - to_datetime(target.first)
    )
    return project(
        totals.filter("customer_id IS NOT NULL"),
        "customer_id",
        start_date=timestamp_literal(target.first),
        end_date=timestamp_literal(target.last),
        required_transaction_count=f"{expected_visits_expr(period_micros, corrected)} + {target.add:d}",
    )
