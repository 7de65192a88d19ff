"""Predict churn probability for active customers with logistic regression."""

from __future__ import annotations

import logging
from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from airtally.churn import CHURN_DAYS
from airtally.functions.totals import named_columns
from airtally.models.examples import build_customer_features, damped, feature_vector
from airtally.models.store import model_path, save_model
from airtally.sources.scratch import temporarily
from airtally.sources.tables import Database

MODEL_NAME = "churn_model"
PREDICTIONS_TABLE = "churn_predictions"

FEATURES = (
    "days_since_activity",
    *map(
        damped,
        ("days_since_activity", "account_age_days", "active_weeks", "data_mb_30d"),
    ),
    *map(damped, ("sessions_30d", "sessions_90d", "sessions_lifetime")),
    *map(damped, ("payments_30d", "payments_90d", "revenue_lifetime")),
    f"{damped('sessions_30d + payments_30d')} - {damped('sessions_prev_30d + payments_prev_30d')}",
    # Expected number of events during the current inactive period, at the customer's 90-day activity rate.
    damped("(days_since_activity - 1) * (sessions_90d + payments_90d) / 90"),
)

log = logging.getLogger(__name__)


def _filter_active(customer_features: DataFrame) -> DataFrame:
    return customer_features.where(f"days_since_activity <= {CHURN_DAYS}")


def _with_churn_probability(
    model: LogisticRegressionModel | None, customer_features: DataFrame
) -> DataFrame:
    """Add ``churn_probability``, which is null if there was no training data to fit a model on."""
    if model is None:
        return customer_features.selectExpr("*", "DOUBLE(NULL) AS churn_probability")
    predictions = model.transform(
        customer_features.withColumn("features", feature_vector(FEATURES))
    )
    return predictions.withColumn(
        "churn_probability", vector_to_array("probability")[1]
    )


def _fit(train_df: DataFrame) -> LogisticRegressionModel | None:
    if train_df.isEmpty():
        log.warning("No active customers to train on; no churn model is saved")
        return None
    estimator = LogisticRegression(family="binomial", regParam=0.01, tol=1e-5)
    return estimator.fit(
        train_df.select(
            *named_columns(features=feature_vector(FEATURES), label="DOUBLE(churned)")
        )
    )


def _evaluate(holdout_df: DataFrame) -> dict[str, float | None]:
    predictions = holdout_df.selectExpr("DOUBLE(churned) AS label", "churn_probability")
    metrics = predictions.select(
        *named_columns(
            held_out_customers="count(*)",
            churned_share="avg(label)",
            mean_probability="avg(churn_probability)",
            brier_score="avg(pow(churn_probability - label, 2))",
        )
    ).first()
    has_both_classes = metrics.churned_share not in (None, 0, 1)
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="churn_probability")
    return {
        **metrics.asDict(),
        "area_under_roc": evaluator.evaluate(predictions) if has_both_classes else None,
    }


def train_churn_model(
    warehouse: Database,
    customers: DataFrame,
    billing: DataFrame,
    sessions: DataFrame,
    cutoff: date,
) -> DataFrame:
    """Train on inactivity after ``cutoff``, save the model with its holdout metrics, and return predictions.

    Covers all customers who were active in the 90 days before the cutoff. If the training set is empty,
    no model is saved and every probability defaults to 0.5.
    """
    customer_features = _filter_active(
        build_customer_features(customers, billing, sessions, cutoff, CHURN_DAYS)
    )
    with temporarily(
        customer_features.selectExpr("*", "later_activity = 0 AS churned")
    ) as examples:
        model = _fit(examples.where("NOT held_out"))
        scored = _with_churn_probability(model, examples).select(
            "customer_id", "held_out", "churned", "churn_probability"
        )
        predictions = warehouse.table(PREDICTIONS_TABLE).replace(
            scored.fillna({"churn_probability": 0.5})
        )
    if model is not None:
        metrics = _evaluate(predictions.where("held_out"))
        save_model(
            warehouse, MODEL_NAME, model, metrics, cutoff + timedelta(CHURN_DAYS)
        )
    return predictions


def load_churn_model(warehouse: Database) -> LogisticRegressionModel:
    """Load the most recently trained churn model from the warehouse."""
    return LogisticRegressionModel.load(model_path(warehouse, MODEL_NAME))


def score_churn(
    model: LogisticRegressionModel | None,
    customers: DataFrame,
    billing: DataFrame,
    sessions: DataFrame,
    as_of: date,
) -> DataFrame:
    """Predict churn probability for each customer who was active in the 90 days before ``as_of``.

    ``revenue_at_risk`` is that probability times the revenue of those 90 days. It identifies the most
    valuable targets for a retention offer, who are rarely the customers most likely to churn.
    Without a model the probability is null, as is the revenue at risk for customers with positive revenue.
    """
    return _with_churn_probability(
        model,
        _filter_active(build_customer_features(customers, billing, sessions, as_of)),
    ).selectExpr(
        "customer_id",
        "days_since_activity",
        "revenue_90d",
        "churn_probability",
        "IF(revenue_90d > 0, churn_probability * revenue_90d, 0) AS revenue_at_risk",
    )
