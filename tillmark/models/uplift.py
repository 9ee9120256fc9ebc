"""Uplift modelling: estimate the incremental spend that an offer causes for each customer.

This is the R-learner of Nie and Wager (Biometrika, 2021). An outcome model predicts a customer's
spend during a campaign and a propensity model predicts who received the offer, both from
pre-campaign features. The outcome residual is then regressed on the treatment residual multiplied
by the customer's habit features. This keeps customers who are simply more likely to receive an
offer from being mistaken for responsive ones.

Effects are small relative to the noise in spend, and a customer takes part in many campaigns.
Standard errors are therefore clustered by customer, and only significant effects are acted on.
"""

from datetime import datetime, timedelta
from itertools import product

import numpy as np
from pyspark.sql import DataFrame

from tillmark.functions.columns import with_columns, project, aggregate_by
from tillmark.functions.times import truncate_to_day, timestamp_literal
from tillmark.models.linear import (
    INTERCEPT,
    LinearModel,
    store_models,
    load_coefficients,
)
from tillmark.operators.activity import filter_dated_receipts, filter_owned_cards
from tillmark.operators.purchases import matched_lines, join_price_totals
from tillmark.session import run_concurrently, stage
from tillmark.sources.tables import Tables
from tillmark.sources.warehouse import Warehouse

UPLIFT_MODEL = "uplift_model"

# Effect modifiers: the features with which the treatment effect may vary.
HABIT_FEATURES = {
    "pace": "ln(pace)",
    "absence": "log1p(idle_days)",
    "basket": "ln(basket)",
    "discount_use": "discount_use",
}
_RECENCY_FEATURES = {
    "last_month": "log1p(month_weight)",
    "last_season": "log1p(season_weight)",
}

SPEND = LinearModel("spend", "poisson", HABIT_FEATURES | _RECENCY_FEATURES)
TREATMENT = LinearModel("treatment", "binomial", HABIT_FEATURES | _RECENCY_FEATURES)
EFFECT = LinearModel("effect", "gaussian", HABIT_FEATURES)
_EFFECT_TERMS = {INTERCEPT: "1", **HABIT_FEATURES}

# Minimum effect size to act on, as a share of the customer's baseline spend.
UPLIFT_THRESHOLD = 0.05
# A non-responder is labelled 'sure_thing' if expected to retain this share of their baseline spend.
LOYALTY_THRESHOLD = 0.5

# Scheffé's bound: if offers have no effect, no customer's z-score exceeds it in 95% of fits.
_Z_THRESHOLD = 3.33
# Added to a customer's tenure, so that a short history does not inflate their visit rate.
_SMOOTHING_DAYS = 30

_CAMPAIGN_KEY = ["customer_id", "first_day", "end_day"]


def daily_customer_totals(tables: Tables) -> DataFrame:
    """Aggregate line counts, discounted line counts, spend and margin per customer and day."""
    filtered = tables.replace(
        receipts=filter_dated_receipts(tables.receipts),
        cards=filter_owned_cards(tables.cards),
    )
    lines = with_columns(
        join_price_totals(matched_lines(filtered), tables.store_prices, "left"),
        day=truncate_to_day("transaction_datetime"),
        margin="sku_summ_paid - summed_cost * sku_amount / price_rows",
    )
    totals = aggregate_by(
        lines,
        ["customer_id", "day"],
        lines="count(*)",
        discounted="count_if(sku_discount > 0)",
        paid="double(coalesce(sum(sku_summ_paid), 0))",
        margin="double(sum(margin))",
        paid_with_margin="double(sum(IF(margin IS NULL, NULL, sku_summ_paid)))",
    )
    return stage(totals)


def campaign_arms(issued: DataFrame, ended_by: datetime) -> DataFrame:
    """Return ``(customer_id, start_date, end_date, treated)`` per past campaign participant."""
    participants = issued.filter(
        f"arm IN ('offer', 'control') AND end_date <= {timestamp_literal(ended_by)}"
    )
    return aggregate_by(
        participants,
        ["customer_id", "start_date", "end_date"],
        treated="any(arm = 'offer')",
    )


def train_uplift(
    warehouse: Warehouse, daily_totals: DataFrame, arms: DataFrame
) -> None:
    """Fit and store the models, using the rows of ``arms`` whose customer has a prior purchase."""
    examples = stage(
        with_columns(
            _build_campaign_features(daily_totals, arms, "treated"),
            kept="greatest(later, 0) / usual",
        )
    )
    spend, treatment = run_concurrently(
        warehouse.spark,
        lambda: SPEND.fit(examples, "kept", weight="usual_visits"),
        lambda: TREATMENT.fit(examples, "treated"),
    )
    effect, covariance = _fit_effect(
        with_columns(
            examples,
            extra_spend=f"kept - {SPEND.prediction(spend)}",
            extra_treatment=f"int(treated) - {TREATMENT.prediction(treatment)}",
        )
    )
    coefs = {
        SPEND.name: spend,
        TREATMENT.name: treatment,
        EFFECT.name: dict(zip(_EFFECT_TERMS, effect)),
    }
    coefs |= {
        f"covariance_{term}": dict(zip(_EFFECT_TERMS, row))
        for term, row in zip(_EFFECT_TERMS, covariance)
    }
    store_models(warehouse, UPLIFT_MODEL, coefs)


def predict_uplift(
    warehouse: Warehouse, daily_totals: DataFrame, start: datetime, duration: timedelta
) -> DataFrame:
    """Predict each customer's spend without an offer, their uplift and their response segment.

    ``uplift_margin`` is the incremental spend times the customer's historical margin rate, before
    the cost of the reward. Only a significant effect labels a customer ``'persuadable'`` or
    ``'put_off'``. All others are labelled ``'sure_thing'`` or ``'lost_cause'``.
    """
    coefs = load_coefficients(warehouse, UPLIFT_MODEL)
    spend, treatment, effect = (
        m.prediction(coefs[m.name]) for m in (SPEND, TREATMENT, EFFECT)
    )
    variance = " + ".join(
        f"{sql} * {EFFECT.prediction(coefs[f'covariance_{term}'])}"
        for term, sql in _EFFECT_TERMS.items()
    )
    customers = with_columns(
        daily_totals.select("customer_id").distinct(),
        start_date=timestamp_literal(start),
        end_date=timestamp_literal(start + duration),
    )
    scored = with_columns(
        with_columns(
            _build_campaign_features(daily_totals, customers),
            effect=effect,
            error=f"sqrt(greatest({variance}, 0D))",
        ),
        untreated=f"greatest({spend} - {treatment} * effect, 0D)",
    )
    return project(
        with_columns(scored, effect="greatest(effect, -untreated)"),
        "customer_id",
        expected_summ="round(usual * untreated, 2)",
        uplift_summ="round(usual * effect, 2)",
        uplift_margin="round(usual * effect * margin_rate, 2)",
        standard_error="round(usual * error, 2)",
        response=f"""CASE
            WHEN abs(effect) >= greatest({UPLIFT_THRESHOLD}, {_Z_THRESHOLD} * error)
            THEN IF(effect > 0, 'persuadable', 'put_off')
            ELSE IF(untreated >= {LOYALTY_THRESHOLD}, 'sure_thing', 'lost_cause')
        END""",
    )


def _build_campaign_features(
    daily_totals: DataFrame, campaigns: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Compute each customer's pre-campaign features and their spend during the campaign.

    Basket value is shrunk toward the global mean from before the earliest campaign, so that the
    baseline spend (``usual``) is positive even for customers whose history has only returns.
    """
    bounds = {
        "first_day": truncate_to_day("start_date"),
        "end_day": truncate_to_day("end_date"),
    }
    campaigns = project(campaigns, "customer_id", *passthrough_cols, **bounds)
    earliest = campaigns.selectExpr("min(first_day)").first()[0]
    pre_campaign = daily_totals.filter(
        f"day < {truncate_to_day(timestamp_literal(earliest))} AND paid > 0"
    )
    mean_basket = pre_campaign.selectExpr("coalesce(round(avg(paid), 2), 1D)").first()[
        0
    ]

    def sum_history(expr: str) -> str:
        return f"sum(IF(days_ago > 0, {expr}, 0))"

    joined = daily_totals.join(campaigns, "customer_id").filter("day < end_day")
    features = aggregate_by(
        with_columns(joined, days_ago="datediff(first_day, day)"),
        [*_CAMPAIGN_KEY, *passthrough_cols],
        idle_days="min(IF(days_ago > 0, days_ago, NULL))",
        pace=f"{sum_history('1')} / (greatest(max(days_ago), 0) + {_SMOOTHING_DAYS})",
        basket=f"(greatest({sum_history('paid')}, 0) + {mean_basket!r}D) / ({sum_history('1')} + 1)",
        discount_use=f"({sum_history('discounted')} + 1) / ({sum_history('lines')} + 3)",
        month_weight=sum_history("exp(-days_ago / 30)"),
        season_weight=sum_history("exp(-days_ago / 120)"),
        margin_rate=f"try_divide({sum_history('margin')}, {sum_history('paid_with_margin')})",
        later="sum(IF(days_ago > 0, 0, paid))",
    )
    expected_visits = "pace * greatest(datediff(end_day, first_day), 1)"
    return with_columns(
        features.filter("idle_days IS NOT NULL"),
        usual_visits=expected_visits,
        usual=f"{expected_visits} * basket",
    )


def _fit_effect(residuals: DataFrame) -> tuple[list[float], list[list[float]]]:
    """Fit weighted least squares (no intercept) and its sandwich covariance from aggregate sums."""
    regressors = [f"extra_treatment * {sql}" for sql in _EFFECT_TERMS.values()]

    def sum_cross_products(
        df: DataFrame, left: list[str], right: list[str]
    ) -> np.ndarray:
        sums = (f"coalesce(sum({a} * {b}), 0D)" for a, b in product(left, right))
        return np.array(df.selectExpr(*sums).first()).reshape(len(left), len(right))

    weighted = [f"usual_visits * {regressor}" for regressor in regressors]
    normal_equations = sum_cross_products(
        residuals, weighted, [*regressors, "extra_spend"]
    )
    gram_inverse = np.linalg.pinv(normal_equations[:, :-1], rcond=1e-10, hermitian=True)
    coefs = (gram_inverse @ normal_equations[:, -1]).round(8).tolist()

    fitted = " + ".join(
        f"{coef!r}D * {regressor}" for coef, regressor in zip(coefs, regressors)
    )
    scores = {
        f"score_{i}": f"sum({regressor} * (extra_spend - ({fitted})))"
        for i, regressor in enumerate(weighted)
    }
    score_cov = sum_cross_products(
        aggregate_by(residuals, ["customer_id"], **scores), list(scores), list(scores)
    )
    return coefs, (gram_inverse @ score_cov @ gram_inverse).round(12).tolist()
