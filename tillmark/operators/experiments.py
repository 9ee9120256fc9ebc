"""Campaign A/B testing: assign a control group and estimate the treatment effect."""

from datetime import datetime

from pyspark.sql import DataFrame

from tillmark.functions.columns import (
    with_columns,
    to_named_columns,
    project,
    aggregate_by,
)
from tillmark.functions.times import timestamp_literal, in_time_range
from tillmark.operators.activity import aggregate_activity
from tillmark.plans.ordered import WindowFrame, RunningAggregate, in_order
from tillmark.sources.tables import Tables

ARMS = ("offer", "control")


def assign_control_group(
    offers: DataFrame, profile: DataFrame, percent: int, seed: int
) -> DataFrame:
    """Assign exactly ``percent`` of each segment's offers to the control arm, rounded half up.

    Sampling uses a hash of the seed and customer ID, so it is deterministic for any row order.
    """
    stratum = ["customer_segment"]
    hashed = project(
        offers.join(profile, "customer_id"),
        *("customer_id", "group_id", "customer_segment"),
        draw=f"xxhash64({seed:d}, customer_id)",
    )
    ranked = in_order(hashed, stratum, ["draw", "customer_id"]).running(
        place=RunningAggregate("sum", "1", stratum, WindowFrame.THROUGH),
        size=RunningAggregate("sum", "1", stratum, WindowFrame.ALL),
    )
    return project(
        ranked.rows(),
        *("customer_id", "group_id", "customer_segment"),
        arm=f"IF(place <= (size * {percent:d} + 50) DIV 100, 'control', 'offer')",
    )


def estimate_campaign_effect(
    assignments: DataFrame, tables: Tables, start: datetime, end: datetime
) -> DataFrame:
    """Estimate the spend uplift per customer from ``start`` to ``end``, by segment and overall.

    Uses difference-in-differences: each customer's baseline is their own spend in the preceding
    period of equal length, which removes most between-customer variation. ``effect`` is the offer
    arm's mean change minus the control arm's, with Welch's ``standard_error``; an effect within two
    standard errors of zero may be due to chance. Both are null where an arm is too small.
    """
    receipts = with_columns(
        tables.receipts.filter(
            in_time_range("transaction_datetime", start - (end - start), end)
        ),
        direction=f"IF(transaction_datetime < {timestamp_literal(start)}, -1, 1)",
    )
    spend_changes = aggregate_by(
        aggregate_activity(receipts, tables.cards, by=["direction"]),
        ["customer_id"],
        change="sum(direction * total_cents) / 100",
    )
    offer, control = (f"IF(arm = '{arm}', coalesce(change, 0), NULL)" for arm in ARMS)
    effect_variance = " + ".join(
        f"try_divide(var_samp({x}), count({x}))" for x in (offer, control)
    )
    metrics = to_named_columns(
        report_level="IF(grouping(customer_segment) = 1, 'campaign', 'segment')",
        offer_customers=f"count({offer})",
        control_customers=f"count({control})",
        offer_change=f"avg({offer})",
        control_change=f"avg({control})",
        effect=f"avg({offer}) - avg({control})",
        standard_error=f"sqrt({effect_variance})",
    )
    return (
        assignments.join(spend_changes, "customer_id", "left")
        .rollup("customer_segment")
        .agg(*metrics)
    )
