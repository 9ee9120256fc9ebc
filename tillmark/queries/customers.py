"""Queries for customer segmentation, store preference, identity resolution and lifecycle."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillmark.functions.times import timestamp_literal
from tillmark.jobs import marts
from tillmark.operators import identity, lifecycle, segment_trends, segments, stores
from tillmark.operators.activity import aggregate_activity, filter_owned_cards
from tillmark.queries.standard import (
    read_raw_input,
    open_tables,
    run_warehouse,
    materialise_marts,
)

SNAPSHOT_DATES = segment_trends.month_starts(date(2024, 1, 1), 13)
FORECAST_MONTHS = 12
MAX_CHURN_RATE = 20


def customer_check_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customers by average receipt and classify them as high, medium or low spenders."""
    tables = open_tables(spark, data_dir)
    return segments.rank_customers(
        aggregate_activity(tables.receipts, tables.cards), segments.SPEND
    )


def customer_frequency_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customers by days per visit and classify them as frequent, occasional or rare."""
    tables = open_tables(spark, data_dir)
    return segments.rank_customers(
        aggregate_activity(tables.receipts, tables.cards), segments.FREQUENCY
    )


def customer_churn_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify customer churn as low, medium or high by recency relative to mean visit interval."""
    tables = open_tables(spark, data_dir)
    activity = aggregate_activity(tables.receipts, filter_owned_cards(tables.cards))
    churn = segments.with_churn(activity, timestamp_literal(tables.analysis_time))
    return churn.select("customer_id", *segments.CHURN_COLUMNS)


def customer_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's spend, frequency and churn classes and combined segment (1-27)."""
    segmented = segments.customer_segments(open_tables(spark, data_dir))
    return segmented.select(*segments.SEGMENT_COLUMNS)


def approx_customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign spend and frequency classes from approximate ranks, for speed on large datasets."""
    tables = open_tables(spark, data_dir)
    return segments.approximate_segments(
        aggregate_activity(tables.receipts, tables.cards)
    )


def customer_recent_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the store of each customer's latest three receipts, or 0 if the stores differ."""
    tables = open_tables(spark, data_dir)
    return stores.recent_stores(stores.recent_visits(tables.receipts, tables.cards))


def customer_top_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's top store by receipt count."""
    tables = open_tables(spark, data_dir)
    return stores.top_stores(
        stores.store_activity(tables.receipts, filter_owned_cards(tables.cards))
    )


def customer_primary_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's recent store, top store and the primary store derived from them."""
    return stores.primary_stores(open_tables(spark, data_dir))


def customer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialise the customer mart."""
    _, snapshot = materialise_marts(spark, data_dir, marts.PROFILE)
    return marts.read_mart(snapshot, marts.PROFILE)


def segment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill each customer's segment for 13 month-start snapshots."""
    warehouse = run_warehouse(spark)
    marts.backfill_segments(warehouse, SNAPSHOT_DATES, open_tables(spark, data_dir))
    return warehouse.read(marts.SEGMENT_HISTORY)


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count month-over-month customer transitions between each pair of segments."""
    history = segment_trends.segment_history(
        open_tables(spark, data_dir), SNAPSHOT_DATES
    )
    return segment_trends.segment_migration(history, SNAPSHOT_DATES[0])


def segment_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the customer count per segment for each of the next 12 months."""
    migration = segment_migration(spark, data_dir)
    return segment_trends.segment_forecast(
        migration, SNAPSHOT_DATES[-1], FORECAST_MONTHS
    )


def churn_comebacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the receipts that mark a customer's reactivation after reaching high churn."""
    return lifecycle.churn_comebacks(open_tables(spark, data_dir))


def churn_return_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of inactive periods ending in reactivation for each churn rate (0-20)."""
    return lifecycle.reactivation_curve(open_tables(spark, data_dir), MAX_CHURN_RATE)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for cohorts defined by first purchase month."""
    return lifecycle.cohort_retention(open_tables(spark, data_dir))


def spend_by_owner_at_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate receipts and spend per customer using point-in-time card ownership."""
    edits = read_raw_input(spark, data_dir, "card_edits")
    return lifecycle.spend_by_owner_at_time(open_tables(spark, data_dir), edits)


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster registrations linked directly or transitively by email address or phone number."""
    return identity.resolve_identities(
        open_tables(spark, data_dir).personal_information
    )


def merged_customer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute segments per resolved identity rather than per registration."""
    return identity.build_merged_profile(open_tables(spark, data_dir))
