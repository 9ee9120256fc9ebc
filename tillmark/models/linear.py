"""Generalised linear models that are fitted by MLlib, stored as a table and scored in SQL."""

import math
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmark.functions.columns import to_named_columns
from tillmark.sources.warehouse import Warehouse

INTERCEPT = "intercept"

_INVERSE_LINKS = {
    "binomial": "1 / (1 + exp(-({})))",
    # Cap the exponent to keep predictions finite for customers far outside the training range.
    "poisson": "exp(least({}, 30D))",
    "gaussian": "({})",
}
_EPSILON = 1e-6

Coefficients = dict[str, float]


@dataclass(frozen=True)
class LinearModel:
    """A binomial, Poisson or Gaussian GLM whose features are named, non-null SQL expressions."""

    name: str
    family: str
    features: dict[str, str]
    ridge: float = 1e-4

    def fit(self, df: DataFrame, label: str, weight: str = "1") -> Coefficients:
        """Fit the model and return the intercept and one coefficient per feature."""
        features_expr = (
            f"array({', '.join(f'double({expr})' for expr in self.features.values())})"
        )
        training_data = df.select(
            *to_named_columns(label=f"double({label})", weight=f"double({weight})"),
            array_to_vector(F.expr(features_expr)).alias("features"),
        ).persist()
        try:
            min_label, max_label = training_data.selectExpr(
                "min(label)", "max(label)"
            ).first()
            if min_label == max_label:
                return {
                    INTERCEPT: self._intercept_for(min_label),
                    **dict.fromkeys(self.features, 0.0),
                }
            model = GeneralizedLinearRegression(
                family=self.family, regParam=self.ridge, weightCol="weight", tol=1e-4
            ).fit(training_data)
        finally:
            training_data.unpersist()
        coefficients = {
            INTERCEPT: model.intercept,
            **dict(zip(self.features, model.coefficients)),
        }
        # Round for reproducibility: the last digits depend on task completion order.
        return {name: round(float(value), 8) for name, value in coefficients.items()}

    def prediction(self, coefficients: Coefficients) -> str:
        """Return the model's prediction as a SQL expression."""
        terms = {INTERCEPT: "1", **self.features}
        weighted_terms = (
            f"{coefficients[name]!r}D * double({expr})" for name, expr in terms.items()
        )
        return _INVERSE_LINKS[self.family].format(" + ".join(weighted_terms))

    def _intercept_for(self, constant_label: float | None) -> float:
        """Return the intercept that predicts a constant label, or 0 if there were no labels."""
        if constant_label is None or self.family == "gaussian":
            return constant_label or 0.0
        denominator = 1 - constant_label if self.family == "binomial" else 1
        return math.log(max(constant_label, _EPSILON) / max(denominator, _EPSILON))


def store_models(
    warehouse: Warehouse, table: str, coefficients_by_model: dict[str, Coefficients]
) -> None:
    """Overwrite ``table`` with the coefficients of related models, keyed by model name."""
    rows = [
        {"model": model, "feature": feature, "coefficient": coefficient}
        for model, coefficients in coefficients_by_model.items()
        for feature, coefficient in coefficients.items()
    ]
    with warehouse.transaction() as txn:
        txn.replace(
            table, txn.spark.createDataFrame(pa.Table.from_pylist(rows)).coalesce(1)
        )


def load_coefficients(warehouse: Warehouse, table: str) -> dict[str, Coefficients]:
    """Load the latest stored coefficients, keyed by model name."""
    coefficients_by_model: dict[str, Coefficients] = {}
    for row in warehouse.read(table).collect():
        coefficients_by_model.setdefault(row.model, {})[row.feature] = row.coefficient
    return coefficients_by_model


def load_prediction_exprs(
    warehouse: Warehouse, table: str, *models: LinearModel
) -> list[str]:
    """Return each model's ``prediction`` expression using the latest stored coefficients."""
    coefficients_by_model = load_coefficients(warehouse, table)
    return [model.prediction(coefficients_by_model[model.name]) for model in models]
