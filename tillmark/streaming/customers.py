"""Streaming jobs for customer activity, primary stores and campaign progress."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillmark.functions.columns import with_columns, union_by_name, aggregate_by
from tillmark.functions.times import timestamp_literal, in_time_range
from tillmark.jobs.increments import merge_new_receipts
from tillmark.jobs.parts import (
    BY_CUSTOMER,
    merge_partitions,
    read_by_keys,
    read_matching_partitions,
    upsert,
)
from tillmark.operators.activity import (
    AVERAGE_CHECK,
    DAYS_PER_VISIT,
    aggregate_activity,
    merge_activity,
    filter_owned_cards,
    visits,
)
from tillmark.operators.segments import with_churn
from tillmark.operators.stores import STORE_COLUMNS
from tillmark.operators.targets import visit_targets
from tillmark.plans.joins import skew_aware_join
from tillmark.plans.ordered import WindowFrame, RunningAggregate, in_order_per_key
from tillmark.session import stage
from tillmark.sources.tables import Tables
from tillmark.sources.warehouse import Transaction, Warehouse
from tillmark.streaming.runner import start_transactional_stream
from tillmark.terms import VisitTarget

ACTIVITY = "customer_activity"
PRIMARY_STORES = "primary_stores"
VISIT_GOALS = "visit_goals"
CAMPAIGN_VISITS = "campaign_visits"
GOAL_PROGRESS = "visit_goal_progress"

ACTIVITY_COLUMNS = (
    "customer_id",
    "receipt_count",
    "last_visit",
    "customer_average_check",
    "customer_frequency",
    "customer_churn_rate",
)

_CUSTOMER_KEY = ["customer_id"]
_TERMS_METADATA_KEY = "visit_goal_terms"
_GOAL_COLUMN = "required_transaction_count"
_VISIT_ORDER = ["transaction_datetime", "transaction_id"]


def customer_activity(
    warehouse: Warehouse, receipts: DataFrame, static: Tables, every: str | None = None
) -> StreamingQuery:
    """Maintain each customer's average receipt amount, visit frequency and churn rate.

    Stored rows include the exact totals used to derive ``ACTIVITY_COLUMNS``; each micro-batch is
    merged into those totals.
    """

    def with_metrics(totals: DataFrame) -> DataFrame:
        metrics = with_columns(
            totals,
            customer_average_check=AVERAGE_CHECK,
            customer_frequency=DAYS_PER_VISIT,
        )
        return with_churn(metrics, timestamp_literal(static.analysis_time))

    def apply_batch(txn: Transaction, batch: DataFrame) -> None:
        new_activity = with_metrics(
            aggregate_activity(batch, filter_owned_cards(static.cards))
        )
        merge_partitions(
            txn,
            ACTIVITY,
            new_activity,
            lambda df: with_metrics(merge_activity(df)),
            BY_CUSTOMER,
        )

    return start_transactional_stream(receipts, warehouse, ACTIVITY, apply_batch, every)


def primary_stores(
    warehouse: Warehouse,
    receipts: DataFrame,
    cards: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain each customer's recent, top and primary store."""

    def apply_batch(txn: Transaction, batch: DataFrame) -> None:
        summary = merge_new_receipts(
            txn, PRIMARY_STORES, batch, filter_owned_cards(cards)
        )
        upsert(
            txn,
            PRIMARY_STORES,
            summary.select(*STORE_COLUMNS),
            _CUSTOMER_KEY,
            parts=BY_CUSTOMER,
        )

    return start_transactional_stream(
        receipts, warehouse, PRIMARY_STORES, apply_batch, every
    )


def set_visit_goals(warehouse: Warehouse, tables: Tables, target: VisitTarget) -> None:
    """Compute and store visit goals from pre-campaign receipts. Repeating the call is a no-op.

    A warehouse tracks one campaign; raises ``ValueError`` if it has goals for a different target.
    """
    campaign_params = [target.first.isoformat(), target.last.isoformat(), target.add]
    with warehouse.transaction() as txn:
        if VISIT_GOALS in txn:
            if txn.notes[_TERMS_METADATA_KEY] != campaign_params:
                raise ValueError(
                    f"{warehouse.root} tracks the campaign {txn.notes[_TERMS_METADATA_KEY]}"
                )
            return
        prior_receipts = tables.receipts.filter(
            f"transaction_datetime < {timestamp_literal(target.first)}"
        )
        goals = visit_targets(
            aggregate_activity(prior_receipts, tables.cards), target, corrected=True
        )
        goals = goals.select("customer_id", _GOAL_COLUMN).dropna()
        initial_progress = with_columns(
            txn.replace(VISIT_GOALS, goals),
            visits="0L",
            reached_transaction_id="CAST(NULL AS bigint)",
            reached_at=timestamp_literal(None),
        )
        txn.replace(GOAL_PROGRESS, initial_progress, BY_CUSTOMER.layout(txn.spark))
        txn.notes[_TERMS_METADATA_KEY] = campaign_params


def visit_goal_progress(
    warehouse: Warehouse,
    receipts: DataFrame,
    cards: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Count visits toward the stored goals and record the receipt that reaches each goal.

    A late receipt can move the completion earlier, so visits up to that point are retained. They
    are sorted only for customers who have just reached their goal or have such a late receipt.
    """
    campaign_params = warehouse.snapshot().notes.get(_TERMS_METADATA_KEY)
    if campaign_params is None:
        raise ValueError(f"No visit goals have been set in {warehouse.root}")
    start, end = map(datetime.fromisoformat, campaign_params[:2])

    def apply_batch(txn: Transaction, batch: DataFrame) -> None:
        new_visits = stage(
            visits(batch, filter_owned_cards(cards)).select(
                "customer_id", *_VISIT_ORDER
            )
        )
        progress = stage(
            _with_new_visits(
                read_by_keys(txn, GOAL_PROGRESS, new_visits, _CUSTOMER_KEY), new_visits
            )
        )
        is_candidate = "(transaction_datetime > reached_at) IS NOT TRUE"
        new_candidates = skew_aware_join(
            new_visits, progress, _CUSTOMER_KEY, "left_semi", where=is_candidate
        )
        merge_partitions(
            txn, CAMPAIGN_VISITS, new_candidates, lambda df: df, BY_CUSTOMER
        )
        to_recompute = progress.filter("is_unsettled").select(
            "customer_id", _GOAL_COLUMN, "visits"
        )
        candidate_visits = stage(
            read_matching_partitions(txn, CAMPAIGN_VISITS, to_recompute).join(
                to_recompute, "customer_id"
            )
        )
        updated_progress = union_by_name(
            [
                progress.filter("NOT is_unsettled"),
                _compute_goal_progress(candidate_visits),
            ]
        )
        upsert(txn, GOAL_PROGRESS, updated_progress, _CUSTOMER_KEY)

    campaign_receipts = receipts.filter(
        in_time_range("transaction_datetime", start, end)
    )
    return start_transactional_stream(
        campaign_receipts, warehouse, GOAL_PROGRESS, apply_batch, every
    )


def _with_new_visits(progress: DataFrame, new_visits: DataFrame) -> DataFrame:
    """Update visit counts and set ``is_unsettled`` where the goal-reaching receipt may change."""
    increments = aggregate_by(
        new_visits,
        _CUSTOMER_KEY,
        added="count(*)",
        earliest="min(transaction_datetime)",
    )
    return with_columns(
        progress.join(increments, "customer_id"),
        visits="visits + added",
        is_unsettled=f"visits + added >= {_GOAL_COLUMN} AND (earliest > reached_at) IS NOT TRUE",
    )


def _compute_goal_progress(candidate_visits: DataFrame) -> DataFrame:
    """Find each customer's goal-reaching receipt, given all visits that can affect it."""
    reaches_goal = f"number = {_GOAL_COLUMN}"
    numbered_visits = in_order_per_key(
        candidate_visits, _CUSTOMER_KEY, _VISIT_ORDER
    ).running(number=RunningAggregate("sum", "1", _CUSTOMER_KEY, WindowFrame.THROUGH))
    return aggregate_by(
        numbered_visits.rows(),
        ["customer_id", _GOAL_COLUMN, "visits"],
        reached_transaction_id=f"max(IF({reaches_goal}, transaction_id, NULL))",
        reached_at=f"max(IF({reaches_goal}, transaction_datetime, NULL))",
    )
