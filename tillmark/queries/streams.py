"""Queries that run each streaming job until all available input is processed."""

from pyspark.sql import DataFrame, SparkSession

from tillmark.operators.purchases import PERIODS_COLUMNS
from tillmark.queries.standard import (
    CSV_SEPARATOR,
    QUARTER_END,
    QUARTER_START,
    open_tables,
    run_warehouse,
)
from tillmark.sources.warehouse import Warehouse
from tillmark.streaming import customers, marts, proximity, receipts
from tillmark.streaming.catalog import start_stream
from tillmark.streaming.runner import await_all
from tillmark.terms import VisitTarget

QUARTER_GOAL = VisitTarget(QUARTER_START, QUARTER_END, add=1)


def stream_import_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated new receipts, with the number of times each was delivered."""
    return _run_stream_to_completion(
        receipts.NEW_RECEIPTS, run_warehouse(spark), data_dir
    )


def stream_store_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily receipt, revenue and loyalty customer totals for each store."""
    return _run_stream_to_completion(
        receipts.DAILY_TOTALS, run_warehouse(spark), data_dir
    )


def stream_customer_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's average receipt amount, visit frequency and churn rate."""
    activity = _run_stream_to_completion(
        customers.ACTIVITY, run_warehouse(spark), data_dir
    )
    return activity.select(*customers.ACTIVITY_COLUMNS)


def stream_primary_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's recent, top and primary store."""
    return _run_stream_to_completion(
        customers.PRIMARY_STORES, run_warehouse(spark), data_dir
    )


def stream_visit_goal_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's progress toward one visit above their baseline in the last quarter."""
    warehouse = run_warehouse(spark)
    customers.set_visit_goals(warehouse, open_tables(spark, data_dir), QUARTER_GOAL)
    return _run_stream_to_completion(customers.GOAL_PROGRESS, warehouse, data_dir)


def stream_purchase_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the purchase history mart from separate streams of receipts and receipt lines."""
    return _run_stream_to_completion(marts.HISTORY, run_warehouse(spark), data_dir)


def stream_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the periods mart from a stream of receipt lines."""
    return _run_stream_to_completion(
        marts.PERIODS, run_warehouse(spark), data_dir
    ).select(*PERIODS_COLUMNS)


def stream_card_misuse_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return receipts whose card was used at another store in the preceding 15 minutes."""
    return _run_stream_to_completion(
        proximity.MISUSE_ALERTS, run_warehouse(spark), data_dir
    )


def stream_shopping_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize receipts into trips by customer and store, with gaps of at most 30 minutes."""
    trips = _run_stream_to_completion(
        proximity.SHOPPING_TRIPS, run_warehouse(spark), data_dir
    )
    return trips.drop(proximity.LAST_DAY_COLUMN)


def _run_stream_to_completion(
    job: str, warehouse: Warehouse, data_dir: str
) -> DataFrame:
    """Run a streaming job over all input in ``data_dir`` and return its output table."""
    static_tables = open_tables(warehouse.spark, data_dir)
    await_all(
        start_stream(job, warehouse, data_dir, static_tables, separator=CSV_SEPARATOR)
    )
    return warehouse.read(job)
