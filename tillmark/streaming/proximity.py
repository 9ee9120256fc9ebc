"""Streaming jobs for card misuse alerts and shopping trips that handle arbitrarily late data."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillmark.functions.columns import with_columns, aggregate_by
from tillmark.functions.times import truncate_to_day, interval_literal
from tillmark.jobs.parts import (
    BY_RECEIPT,
    partition_by_day,
    read_matching_partitions,
    upsert,
)
from tillmark.operators.activity import (
    filter_located_receipts,
    filter_owned_cards,
    visits,
)
from tillmark.operators.proximity import (
    CUSTOMER_STORE_KEY,
    SWIPE_COLUMNS,
    TRIP_KEY,
    receipts_to_trips,
    find_card_conflicts,
    merge_trips,
)
from tillmark.plans.joins import filter_by_lower_bound, skew_aware_join
from tillmark.session import stage
from tillmark.sources.warehouse import Transaction, Warehouse
from tillmark.streaming.runner import start_transactional_stream

CARD_SWIPES = "card_swipes"
MISUSE_ALERTS = "card_misuse_alerts"
SHOPPING_TRIPS = "shopping_trips"

# Stored swipes and trips are partitioned by their end date.
LAST_DAY_COLUMN = "last_day"

_MAX_TRIP_DAYS_METADATA_KEY = "days_of_longest_trip"
_DAILY_LAYOUT = partition_by_day(LAST_DAY_COLUMN)
_CARD_KEY = ["customer_card_id"]
_EVENT_TIME_COLUMN = "transaction_datetime"


def card_misuse_alerts(
    warehouse: Warehouse,
    receipts: DataFrame,
    max_apart: timedelta = timedelta(minutes=15),
    every: str | None = None,
) -> StreamingQuery:
    """Maintain one alert per receipt whose card was recently used at another store.

    Each micro-batch reprocesses the time range around its receipts, so a late receipt can trigger
    an alert on one that was ingested much earlier.
    """

    def apply_batch(txn: Transaction, batch: DataFrame) -> None:
        is_first_batch = CARD_SWIPES not in txn
        new_swipes = with_columns(
            batch, **{LAST_DAY_COLUMN: truncate_to_day(_EVENT_TIME_COLUMN)}
        )
        new_swipes = txn.append(
            CARD_SWIPES, new_swipes, _DAILY_LAYOUT.layout(txn.spark)
        )
        if is_first_batch:
            alerts = find_card_conflicts(new_swipes, max_apart)
        else:
            stored_swipes = read_matching_partitions(
                txn,
                CARD_SWIPES,
                _days_in_time_range(new_swipes, _EVENT_TIME_COLUMN, max_apart),
            )
            nearby_swipes = _filter_by_time_proximity(
                stored_swipes,
                new_swipes,
                _CARD_KEY,
                _EVENT_TIME_COLUMN,
                _EVENT_TIME_COLUMN,
                max_apart,
            )
            # Swipes before a card's earliest new swipe are only context; their alerts cannot change.
            first_swipe_times = aggregate_by(
                new_swipes, _CARD_KEY, first_new=f"min({_EVENT_TIME_COLUMN})"
            )
            alerts = find_card_conflicts(stage(nearby_swipes), max_apart)
            alerts = skew_aware_join(
                alerts,
                first_swipe_times,
                _CARD_KEY,
                "left_semi",
                where=f"{_EVENT_TIME_COLUMN} >= first_new",
            )
        upsert(txn, MISUSE_ALERTS, alerts, ["transaction_id"], parts=BY_RECEIPT)

    swipes = (
        filter_located_receipts(receipts)
        .filter("customer_card_id IS NOT NULL")
        .select(*SWIPE_COLUMNS)
    )
    return start_transactional_stream(
        swipes, warehouse, MISUSE_ALERTS, apply_batch, every
    )


def shopping_trips(
    warehouse: Warehouse,
    receipts: DataFrame,
    cards: DataFrame,
    max_gap: timedelta = timedelta(minutes=30),
    every: str | None = None,
) -> StreamingQuery:
    """Sessionize receipts into trips, replacing stored trips that a batch extends or merges."""

    def apply_batch(txn: Transaction, batch: DataFrame) -> None:
        trips = receipts_to_trips(visits(batch, filter_owned_cards(cards)))
        affected_trips = None
        if SHOPPING_TRIPS in txn:
            trips = stage(trips)
            days = _days_in_time_range(
                trips, "trip_start", max_gap, txn.notes[_MAX_TRIP_DAYS_METADATA_KEY]
            )
            stored_trips = read_matching_partitions(txn, SHOPPING_TRIPS, days)
            affected_trips = stage(
                _filter_by_time_proximity(
                    stored_trips,
                    trips,
                    CUSTOMER_STORE_KEY,
                    "trip_start",
                    "trip_end",
                    max_gap,
                )
            )
            trips = trips.unionByName(affected_trips.drop(LAST_DAY_COLUMN))
        merged_trips = with_columns(
            merge_trips(trips, max_gap),
            **{LAST_DAY_COLUMN: truncate_to_day("trip_end")},
        )
        merged_trips = upsert(
            txn, SHOPPING_TRIPS, merged_trips, TRIP_KEY, affected_trips, _DAILY_LAYOUT
        )
        max_trip_days = merged_trips.selectExpr(
            f"max(datediff({LAST_DAY_COLUMN}, {truncate_to_day('trip_start')}))"
        ).first()[0]
        txn.notes[_MAX_TRIP_DAYS_METADATA_KEY] = max(
            max_trip_days or 0, txn.notes.get(_MAX_TRIP_DAYS_METADATA_KEY, 0)
        )

    return start_transactional_stream(
        filter_located_receipts(receipts), warehouse, SHOPPING_TRIPS, apply_batch, every
    )


def _days_in_time_range(
    df: DataFrame, time_col: str, tolerance: timedelta, extra_days: int = 0
) -> DataFrame:
    """Return each day within ``tolerance`` of the input's time range, plus ``extra_days`` after."""
    interval = interval_literal(tolerance)
    first_day = truncate_to_day(f"min({time_col}) - {interval}")
    last_day = truncate_to_day(f"max({time_col}) + {interval}")
    bounds = aggregate_by(
        df,
        [],
        low=f"unix_date({first_day})",
        high=f"unix_date({last_day}) + {extra_days}",
    )
    days = bounds.selectExpr("explode(sequence(low, high)) AS day")
    return with_columns(days, **{LAST_DAY_COLUMN: "date_from_unix_date(day)"})


def _filter_by_time_proximity(
    stored_rows: DataFrame,
    new_rows: DataFrame,
    keys: list[str],
    start_col: str,
    end_col: str,
    tolerance: timedelta,
) -> DataFrame:
    """Return stored rows within ``tolerance`` of the time range of new rows with the same key."""
    time_ranges = aggregate_by(
        new_rows, keys, new_from=f"min({start_col})", new_to=f"max({end_col})"
    )
    interval = interval_literal(tolerance)
    overlaps = (
        f"{end_col} >= new_from - {interval} AND {start_col} <= new_to + {interval}"
    )
    recent_rows = filter_by_lower_bound(
        stored_rows,
        LAST_DAY_COLUMN,
        new_rows,
        truncate_to_day(f"{start_col} - {interval}"),
    )
    return skew_aware_join(recent_rows, time_ranges, keys, "left_semi", where=overlaps)
