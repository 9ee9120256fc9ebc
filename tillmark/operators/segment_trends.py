"""Segment trends: historical snapshots, transitions between segments, and forecasts."""

from collections.abc import Sequence
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillmark.functions.columns import with_columns, project, aggregate_by
from tillmark.functions.times import truncate_to_day, timestamp_literal
from tillmark.operators.activity import aggregate_activity, merge_activity
from tillmark.operators.segments import SEGMENT_COUNT, with_segments
from tillmark.sources.tables import Tables

NO_SEGMENT = 0
NOT_YET_A_CUSTOMER = -1


def month_starts(start_date: date, num_months: int) -> list[date]:
    """Return the first day of each of ``num_months`` consecutive months."""
    months = (
        start_date.year * 12 + start_date.month - 1 + offset
        for offset in range(num_months)
    )
    return [date(month // 12, month % 12 + 1, 1) for month in months]


def segment_history(tables: Tables, snapshot_dates: Sequence[date]) -> DataFrame:
    """Compute each customer's segment as of the start of each date, using only earlier receipts.

    Receipts are scanned once and pre-aggregated per interval between dates; each snapshot then
    merges the partial aggregates that precede it.
    """
    cutoffs = [timestamp_literal(day) for day in sorted(set(snapshot_dates))]
    if not cutoffs:
        raise ValueError("At least one date is needed")
    when_clauses = " ".join(
        f"WHEN transaction_datetime < {cutoff} THEN {i}"
        for i, cutoff in enumerate(cutoffs)
    )
    receipts = with_columns(
        tables.receipts.filter(f"transaction_datetime < {cutoffs[-1]}"),
        first_snapshot=f"CASE {when_clauses} END",
    )
    interval_activity = with_columns(
        aggregate_activity(receipts, tables.cards, by=["first_snapshot"]),
        snapshot=f"explode(sequence(first_snapshot, {len(cutoffs) - 1}))",
    )
    as_of = f"array({', '.join(cutoffs)})[snapshot]"
    segmented = with_segments(
        merge_activity(interval_activity, ["snapshot"]), as_of, "snapshot"
    )
    return project(
        segmented.filter("customer_id IS NOT NULL"),
        f"{truncate_to_day(as_of)} AS as_of",
        "customer_id",
        "customer_average_check",
        "customer_frequency",
        "customer_churn_rate",
        "customer_segment",
    )


def segment_migration(history: DataFrame, start_date: date) -> DataFrame:
    """Count customers per segment transition into each snapshot after ``start_date``."""
    segment_expr = f"coalesce(customer_segment, {NO_SEGMENT})"
    transitions = project(
        history,
        "as_of",
        from_segment=(
            f"lag({segment_expr}, 1, {NOT_YET_A_CUSTOMER})"
            " OVER (PARTITION BY customer_id ORDER BY as_of)"
        ),
        to_segment=segment_expr,
    )
    counts = aggregate_by(
        transitions.filter(f"as_of > DATE '{start_date}'"),
        transitions.columns,
        customers="count(*)",
    )
    return with_columns(
        counts,
        share="customers / sum(customers) OVER (PARTITION BY as_of, from_segment)",
    )


def segment_forecast(
    migration: DataFrame, start_date: date, num_months: int
) -> DataFrame:
    """Forecast segment sizes from ``start_date`` with a Markov chain of pooled monthly transitions."""
    pooled_transitions = aggregate_by(
        migration,
        ["from_segment", "to_segment"],
        moved="sum(customers)",
        present=f"sum(IF(as_of = DATE '{start_date}', customers, 0))",
    )
    num_states = SEGMENT_COUNT + 1
    transition_counts = np.zeros((num_states, num_states))
    initial_counts = np.zeros(num_states)
    # Safe to collect: at most one row per segment pair, regardless of the number of customers.
    for (
        from_segment,
        to_segment,
        transition_count,
        initial_count,
    ) in pooled_transitions.collect():
        initial_counts[to_segment] += initial_count
        if from_segment != NOT_YET_A_CUSTOMER:
            transition_counts[from_segment, to_segment] = transition_count
    transition_counts += np.diag(transition_counts.sum(axis=1) == 0)
    transition_matrix = transition_counts / transition_counts.sum(axis=1, keepdims=True)
    horizons = np.arange(1, num_months + 1, dtype=np.int32)
    forecast = {
        "months_ahead": np.repeat(horizons, num_states),
        "customer_segment": np.tile(np.arange(num_states, dtype=np.int32), num_months),
        "expected_customers": np.concatenate(
            [
                initial_counts @ np.linalg.matrix_power(transition_matrix, horizon)
                for horizon in horizons
            ]
        ),
    }
    return migration.sparkSession.createDataFrame(pa.table(forecast))
