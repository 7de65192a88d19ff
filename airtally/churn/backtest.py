"""Backtest the churn rule against historical outcomes."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from airtally.activity import get_activity_with_horizon
from airtally.churn import CHURN_DAYS
from airtally.churn.signals import get_existing_accounts
from airtally.functions.rules import STANDARD_RULES, BusinessRules
from airtally.functions.totals import named_columns, sum_or_zero


def _confusion_matrix_sql(prediction_col: str) -> str:
    return f"""struct(
        '{prediction_col}' AS rule_name,
        count_if({prediction_col} AND churned) AS true_positives,
        count_if({prediction_col} AND NOT churned) AS false_positives,
        count_if(NOT {prediction_col} AND churned) AS false_negatives,
        count_if(NOT {prediction_col} AND NOT churned) AS true_negatives)"""


def churn_rule_backtest(
    customers: DataFrame,
    billing: DataFrame,
    sessions: DataFrame,
    cutoff: date,
    churn_days: int = CHURN_DAYS,
    rules: BusinessRules = STANDARD_RULES,
) -> DataFrame:
    """Compute the confusion matrix, precision and recall without (``simple``) and with (``grace``) a grace period.

    Predictions use only data from before the cutoff. A customer is labelled as churned if they have
    no activity in the following ``churn_days`` days.
    """
    history = (
        get_activity_with_horizon(billing, sessions, cutoff, churn_days)
        .groupBy("customer_id")
        .agg(
            *named_columns(
                total_revenue=sum_or_zero("amount", "days_ago > 0"),
                total_sessions="count_if(is_session AND days_ago > 0)",
                later_activity="count_if(days_ago <= 0)",
            )
        )
    )
    predictions = (
        get_existing_accounts(customers, cutoff)
        .join(history, "customer_id", "left")
        .fillna(0)
        .select(
            *named_columns(
                simple=rules.at_risk(),
                grace=rules.at_risk(spare_new_accounts=True),
                churned="later_activity = 0",
            )
        )
    )
    return (
        predictions.selectExpr(
            f"array({_confusion_matrix_sql('simple')}, {_confusion_matrix_sql('grace')}) AS outcomes"
        )
        .selectExpr("inline(outcomes)")
        .selectExpr(
            "*",
            "try_divide(true_positives, true_positives + false_positives) AS precision_rate",
            "try_divide(true_positives, true_positives + false_negatives) AS recall_rate",
        )
    )
