"""Propensity models for customer churn, spend and product group repurchase.

Each ``train_`` function fits on labels from the ``horizon`` ending at the cut-off and stores the
model; each ``predict_`` function scores with the stored model. Predictions include the actual
outcomes, as far as the tables cover them, so that models can be backtested.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from tillmark.functions.columns import project
from tillmark.functions.exact import cents_to_money
from tillmark.models.features import (
    AVERAGE_CHECK,
    CUSTOMER_FEATURES,
    PAIR_FEATURES,
    build_customer_histories,
    build_pair_histories,
    baseline_visits,
)
from tillmark.models.linear import LinearModel, store_models, load_prediction_exprs
from tillmark.session import run_concurrently, stage
from tillmark.sources.tables import Tables
from tillmark.sources.warehouse import Warehouse

CHURN_MODEL = "churn_model"
SPEND_MODEL = "spend_model"
REPURCHASE_MODEL = "repurchase_model"

_CREDIBILITY_WEIGHT = "visits / (visits + 3)"

CHURN = LinearModel("churn", "binomial", CUSTOMER_FEATURES)
REPURCHASE = LinearModel("repurchase", "binomial", PAIR_FEATURES)
# Spend = visits * spend per visit. The first model predicts the visit rate relative to the
# customer's baseline; the second shrinks spend per visit toward the chain-wide average for
# customers with few visits.
VISIT_RATE = LinearModel("pace", "poisson", CUSTOMER_FEATURES)
SPEND_PER_VISIT = LinearModel(
    "check",
    "gaussian",
    {
        "own_check": f"{_CREDIBILITY_WEIGHT} * {AVERAGE_CHECK}",
        "trust": _CREDIBILITY_WEIGHT,
    },
)


def train_churn(
    warehouse: Warehouse, tables: Tables, cut_off: datetime, horizon: timedelta
) -> None:
    """Train and store a logistic regression model of customer churn."""
    training_data = build_customer_histories(tables, cut_off - horizon, horizon)
    store_models(
        warehouse,
        CHURN_MODEL,
        {CHURN.name: CHURN.fit(training_data, "later_visits = 0")},
    )


def predict_churn(
    warehouse: Warehouse, tables: Tables, cut_off: datetime, horizon: timedelta
) -> DataFrame:
    """Predict the probability that each customer has no receipts within the horizon."""
    (probability_expr,) = load_prediction_exprs(warehouse, CHURN_MODEL, CHURN)
    return project(
        build_customer_histories(tables, cut_off, horizon),
        "customer_id",
        churned="later_visits = 0",
        churn_probability=f"round({probability_expr}, 9)",
    )


def train_spend(
    warehouse: Warehouse, tables: Tables, cut_off: datetime, horizon: timedelta
) -> None:
    """Train and store the visit rate and spend-per-visit models."""
    training_data = stage(build_customer_histories(tables, cut_off - horizon, horizon))
    baseline_expr = baseline_visits(horizon)
    retained_customers = training_data.filter("later_visits > 0")
    rate_coefficients, spend_coefficients = run_concurrently(
        warehouse.spark,
        lambda: VISIT_RATE.fit(
            training_data, f"later_visits / {baseline_expr}", weight=baseline_expr
        ),
        lambda: SPEND_PER_VISIT.fit(
            retained_customers,
            "later_cents / (100 * later_visits)",
            weight="later_visits",
        ),
    )
    store_models(
        warehouse,
        SPEND_MODEL,
        {VISIT_RATE.name: rate_coefficients, SPEND_PER_VISIT.name: spend_coefficients},
    )


def predict_spend(
    warehouse: Warehouse, tables: Tables, cut_off: datetime, horizon: timedelta
) -> DataFrame:
    """Predict each customer's total spend over the horizon."""
    visit_rate_expr, spend_per_visit_expr = load_prediction_exprs(
        warehouse, SPEND_MODEL, VISIT_RATE, SPEND_PER_VISIT
    )
    return project(
        build_customer_histories(tables, cut_off, horizon),
        "customer_id",
        actual_summ=cents_to_money("later_cents"),
        predicted_summ=f"round({baseline_visits(horizon)} * {visit_rate_expr} * greatest({spend_per_visit_expr}, 0D), 2)",
    )


def train_repurchase(
    warehouse: Warehouse, tables: Tables, cut_off: datetime, horizon: timedelta
) -> None:
    """Train and store a logistic regression model of product group repurchase."""
    coefficients = REPURCHASE.fit(
        build_pair_histories(tables, cut_off - horizon, horizon), "bought_again"
    )
    store_models(warehouse, REPURCHASE_MODEL, {REPURCHASE.name: coefficients})


def predict_repurchase(
    warehouse: Warehouse, tables: Tables, cut_off: datetime, horizon: timedelta
) -> DataFrame:
    """Predict the probability that a customer repurchases a product group within the horizon."""
    (probability_expr,) = load_prediction_exprs(warehouse, REPURCHASE_MODEL, REPURCHASE)
    return project(
        build_pair_histories(tables, cut_off, horizon),
        *("customer_id", "group_id", "bought_again"),
        probability=f"round({probability_expr}, 9)",
    )
