"""Forecast each customer's revenue over the next 90 days with ridge regression on a log scale."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame

from airtally.functions.totals import named_columns
from airtally.models.examples import build_customer_features, damped, feature_vector
from airtally.models.store import model_path, save_model
from airtally.sources.scratch import temporarily
from airtally.sources.tables import Database

MODEL_NAME = "revenue_forecast"
PREDICTIONS_TABLE = "revenue_predictions"
HORIZON_DAYS = 90

# Near 1 for a recently active customer and near 0 after two months of inactivity. Payment history
# is only predictive while a customer is still active, so the payment features are multiplied by this decay.
_RECENCY_DECAY = "coalesce(exp(-days_since_activity / 20), 0)"
_PAYMENT_FEATURES = tuple(
    map(damped, ("payments_90d", "payments_lifetime", "revenue_lifetime"))
)

FEATURES = (
    _RECENCY_DECAY,
    "days_since_activity IS NULL",
    "days_since_payment IS NULL",
    *_PAYMENT_FEATURES,
    *(f"{_RECENCY_DECAY} * {feature}" for feature in _PAYMENT_FEATURES),
    *map(damped, ("account_age_days", "days_since_activity", "days_since_payment")),
    *map(damped, ("payments_30d", "revenue_90d", "sessions_30d", "sessions_90d")),
)

# Log of the largest total the warehouse can store. Capping at this value keeps predictions finite.
_MAX_LOG_PREDICTION = 41.4


def _filter_existing_customers(customer_features: DataFrame) -> DataFrame:
    return customer_features.where("account_age_days > 0").selectExpr(
        "*", "revenue_90d AS previous_revenue"
    )


def _with_predicted_revenue(
    model: LinearRegressionModel, customer_features: DataFrame
) -> DataFrame:
    return model.transform(
        customer_features.withColumn("features", feature_vector(FEATURES))
    ).selectExpr(
        "*",
        f"expm1(least(greatest(prediction, 0), {_MAX_LOG_PREDICTION})) AS predicted_revenue",
    )


def _compute_error_metrics(holdout_df: DataFrame) -> dict[str, float | None]:
    def build_rmsle_expr(prediction_col: str) -> str:
        return (
            f"sqrt(avg(pow({damped(prediction_col)} - {damped('actual_revenue')}, 2)))"
        )

    metrics = named_columns(
        held_out_customers="count(*)",
        log_error=build_rmsle_expr("predicted_revenue"),
        log_error_if_unchanged=build_rmsle_expr("previous_revenue"),
    )
    return holdout_df.select(*metrics).first().asDict()


def train_revenue_forecast(
    warehouse: Database,
    customers: DataFrame,
    billing: DataFrame,
    sessions: DataFrame,
    cutoff: date,
) -> DataFrame:
    """Train on revenue after ``cutoff``, save the model with its holdout metrics, and score all existing customers.

    The fit minimizes relative error, so each prediction is a typical value for its customer and their sum
    underestimates total revenue. If the training set is empty, no model is saved and
    the last 90 days' revenue is carried forward.
    """
    customer_features = _filter_existing_customers(
        build_customer_features(customers, billing, sessions, cutoff, HORIZON_DAYS)
    )
    table = warehouse.table(PREDICTIONS_TABLE)
    columns = ("customer_id", "held_out", "previous_revenue", "actual_revenue")
    with temporarily(
        customer_features.selectExpr("*", "later_revenue AS actual_revenue")
    ) as examples:
        train_df = examples.where("NOT held_out")
        if train_df.isEmpty():
            baseline_expr = "greatest(DOUBLE(previous_revenue), 0) AS predicted_revenue"
            return table.replace(examples.selectExpr(*columns, baseline_expr))
        estimator = LinearRegression(solver="normal", regParam=0.05)
        model = estimator.fit(
            train_df.select(
                *named_columns(
                    features=feature_vector(FEATURES), label=damped("actual_revenue")
                )
            )
        )
        predictions = table.replace(
            _with_predicted_revenue(model, examples).select(
                *columns, "predicted_revenue"
            )
        )
    save_model(
        warehouse,
        MODEL_NAME,
        model,
        _compute_error_metrics(predictions.where("held_out")),
        cutoff + timedelta(HORIZON_DAYS),
    )
    return predictions


def forecast_revenue(
    warehouse: Database,
    customers: DataFrame,
    billing: DataFrame,
    sessions: DataFrame,
    as_of: date,
) -> DataFrame:
    """Predict revenue for the 90 days from ``as_of`` with the saved model, for customers signed up by then."""
    model = LinearRegressionModel.load(model_path(warehouse, MODEL_NAME))
    customer_features = _filter_existing_customers(
        build_customer_features(customers, billing, sessions, as_of)
    )
    return _with_predicted_revenue(model, customer_features).select(
        "customer_id", "previous_revenue", "predicted_revenue"
    )
