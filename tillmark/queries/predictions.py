"""Machine learning queries. Models with observed outcomes are evaluated on the last full quarter."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from tillmark.models import (
    catalogue,
    demand,
    discounts,
    propensity,
    recommendations,
    tastes,
    uplift,
)
from tillmark.queries.standard import (
    QUARTER_END,
    QUARTER_START,
    read_raw_input,
    open_tables,
    run_warehouse,
)

QUARTER_LENGTH = QUARTER_END - QUARTER_START
CAMPAIGN_LENGTH = timedelta(days=28)
FORECAST_START = date(2024, 12, 1)
FORECAST_DAYS = 28
TASTE_CLUSTER_COUNT = 8
LOOKALIKE_COUNT = 5
RECOMMENDATION_COUNT = 10


def churn_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's probability of no purchase in the quarter and the actual outcome."""
    model_args = (
        run_warehouse(spark),
        open_tables(spark, data_dir),
        QUARTER_START,
        QUARTER_LENGTH,
    )
    propensity.train_churn(*model_args)
    return propensity.predict_churn(*model_args)


def spend_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's predicted and actual spend in the quarter."""
    model_args = (
        run_warehouse(spark),
        open_tables(spark, data_dir),
        QUARTER_START,
        QUARTER_LENGTH,
    )
    propensity.train_spend(*model_args)
    return propensity.predict_spend(*model_args)


def group_repurchase_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarter's repurchase probability and actual outcome per customer and group."""
    model_args = (
        run_warehouse(spark),
        open_tables(spark, data_dir),
        QUARTER_START,
        QUARTER_LENGTH,
    )
    propensity.train_repurchase(*model_args)
    return propensity.predict_repurchase(*model_args)


def sku_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten SKUs per customer that they had not bought before the quarter started."""
    warehouse = run_warehouse(spark)
    recommendations.train_recommender(
        warehouse, open_tables(spark, data_dir), QUARTER_START
    )
    return recommendations.recommend(warehouse.snapshot(), RECOMMENDATION_COUNT)


def group_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual daily receipt line counts per product group over 28 days."""
    return demand.forecast_group_demand(
        open_tables(spark, data_dir), FORECAST_START, FORECAST_DAYS
    )


def sku_group_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each SKU's group from its name and report the receipt lines affected."""
    return catalogue.suggest_groups(open_tables(spark, data_dir))


def customer_taste_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign customers to eight clusters by their product group mix."""
    tables = open_tables(spark, data_dir)
    return tastes.cluster_customers(run_warehouse(spark), tables, TASTE_CLUSTER_COUNT)


def lookalike_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five lookalikes per customer by similarity of product group mix."""
    return tastes.find_lookalikes(open_tables(spark, data_dir), LOOKALIKE_COUNT)


def discount_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how purchase quantity responds to the discount, per product group."""
    return discounts.fit_discount_response(open_tables(spark, data_dir)).drop(
        "max_rate"
    )


def offer_depth_optimization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the discount depth that maximises margin per purchase for each customer and group."""
    return discounts.optimize_discount_depths(open_tables(spark, data_dir))


def offer_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each customer's spend and margin uplift for a campaign starting at the analysis time.

    The model is trained on the treatment and control arms of campaigns that had ended by then.
    """
    warehouse = run_warehouse(spark)
    tables = open_tables(spark, data_dir)
    analysis_time = tables.analysis_time or QUARTER_END
    daily_totals = uplift.daily_customer_totals(tables)
    arms = uplift.campaign_arms(
        read_raw_input(spark, data_dir, "campaign_offers"), ended_by=analysis_time
    )
    uplift.train_uplift(warehouse, daily_totals, arms)
    return uplift.predict_uplift(
        warehouse, daily_totals, analysis_time, CAMPAIGN_LENGTH
    )
