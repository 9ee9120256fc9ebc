"""Sessionize receipts into trips and detect near-simultaneous card use at different stores."""

from datetime import timedelta

from pyspark.sql import DataFrame

from tillmark.functions.columns import with_columns, project, aggregate_by
from tillmark.functions.exact import sum_money
from tillmark.functions.times import interval_literal
from tillmark.plans.joins import skew_aware_join
from tillmark.plans.ordered import (
    WindowFrame,
    RunningAggregate,
    find_hot_keys,
    in_order_per_key,
)
from tillmark.schemas import MONEY_TOTAL

CUSTOMER_STORE_KEY = ["customer_id", "transaction_store_id"]
TRIP_KEY = [*CUSTOMER_STORE_KEY, "trip_start"]
SWIPE_COLUMNS = (
    "transaction_id",
    "customer_card_id",
    "transaction_datetime",
    "transaction_store_id",
)

_CARD_KEY = ["customer_card_id"]
_TIME = "transaction_datetime"
_CARD_TIME_KEY = [*_CARD_KEY, _TIME]


def receipts_to_trips(store_visits: DataFrame) -> DataFrame:
    """Convert each receipt to a single-receipt trip."""
    return project(
        store_visits,
        *CUSTOMER_STORE_KEY,
        trip_start="transaction_datetime",
        trip_end="transaction_datetime",
        receipt_count="1L",
        total_summ=f"CAST(coalesce(transaction_summ, 0) AS {MONEY_TOTAL})",
    )


def merge_trips(trips: DataFrame, max_gap: timedelta) -> DataFrame:
    """Merge trips per customer and store that overlap or are at most ``max_gap`` apart."""
    ordered_trips = in_order_per_key(
        trips, CUSTOMER_STORE_KEY, ["trip_start"], merge_ties=_aggregate_by_trip_start
    )
    new_trip_start = (
        f"IF(trip_start <= reached + {interval_literal(max_gap)}, NULL, trip_start)"
    )
    merged_trips = (
        ordered_trips.running(
            reached=RunningAggregate(
                "max", "trip_end", CUSTOMER_STORE_KEY, WindowFrame.PRECEDING
            )
        )
        .running(
            opened_at=RunningAggregate(
                "max", new_trip_start, CUSTOMER_STORE_KEY, WindowFrame.THROUGH
            )
        )
        .map(
            lambda df: _aggregate_by_trip_start(
                with_columns(df, trip_start="opened_at")
            )
        )
    )
    return merged_trips.rows()


def find_card_conflicts(swipes: DataFrame, max_gap: timedelta) -> DataFrame:
    """Return receipts whose card was used at another store simultaneously or up to ``max_gap`` earlier.

    ``conflict_at`` is the latest such use. To avoid a self-join, a card's timestamps are treated as
    consecutive same-store runs (gaps and islands): its last use at another store is the timestamp
    just before the current run.
    """
    previous_swipe = RunningAggregate(
        "max", f"struct({_TIME}, store)", _CARD_KEY, WindowFrame.PRECEDING
    )
    other_store_time = f"IF(previous.store = store, NULL, previous.{_TIME})"
    timeline = (
        in_order_per_key(
            _store_per_timestamp(swipes),
            _CARD_KEY,
            [_TIME],
            find_hot_keys(swipes, *_CARD_KEY),
        )
        .running(previous=previous_swipe)
        .running(
            last_elsewhere=RunningAggregate(
                "max", other_store_time, _CARD_KEY, WindowFrame.THROUGH
            )
        )
    )
    conflicts = project(
        timeline.rows(),
        *_CARD_TIME_KEY,
        conflict_at=f"IF(store IS NULL, {_TIME}, last_elsewhere)",
    ).filter(f"conflict_at >= {_TIME} - {interval_literal(max_gap)}")
    return skew_aware_join(swipes, conflicts, _CARD_TIME_KEY).select(
        *SWIPE_COLUMNS, "conflict_at"
    )


def _store_per_timestamp(swipes: DataFrame) -> DataFrame:
    """Return the store for each card and timestamp, or null if there are multiple stores."""
    min_store = "min(transaction_store_id)"
    max_store = "max(transaction_store_id)"
    return aggregate_by(
        swipes,
        _CARD_TIME_KEY,
        store=f"IF({min_store} = {max_store}, {min_store}, NULL)",
    )


def _aggregate_by_trip_start(trips: DataFrame) -> DataFrame:
    return aggregate_by(
        trips,
        TRIP_KEY,
        trip_end="max(trip_end)",
        receipt_count="sum(receipt_count)",
        total_summ=sum_money("total_summ"),
    )
