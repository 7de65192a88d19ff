"""What is known about each customer at a cutoff date, and what they did afterwards."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from airtally.activity import get_activity_with_horizon
from airtally.churn.signals import compute_account_ages
from airtally.functions.totals import named_columns, sum_or_zero

# One customer in five is kept out of training, to measure the models on.
HOLDOUT_CONDITION = "customer_id % 5 = 0"

_LOOKBACK_WINDOWS = {"30d": (1, 30), "prev_30d": (31, 60), "90d": (1, 90)}


def build_customer_features(
    customers: DataFrame,
    billing: DataFrame,
    sessions: DataFrame,
    cutoff: date,
    horizon_days: int = 0,
) -> DataFrame:
    """Per customer, measures of the time before ``cutoff``, in one pass over the activity.

    Only ``later_activity`` and ``later_revenue`` look beyond it, by ``horizon_days`` days.
    ``held_out`` marks the customers that training must leave alone. The days since the last activity or
    payment are null for a customer who has never had one.
    """
    past = "days_ago > 0"
    spans = {
        span: f"days_ago BETWEEN {first} AND {last}"
        for span, (first, last) in _LOOKBACK_WINDOWS.items()
    }
    counts = {}
    for span, within in {**spans, "lifetime": past}.items():
        counts[f"sessions_{span}"] = f"count_if(is_session AND {within})"
        counts[f"payments_{span}"] = f"count_if(is_payment AND {within})"
    counts.update(
        data_mb_30d=f"sum(DOUBLE(data_used_mb)) FILTER (WHERE {spans['30d']})",
        revenue_90d=sum_or_zero("amount", spans["90d"]),
        revenue_lifetime=sum_or_zero("amount", past),
        active_weeks=f"bit_count(bit_or(IF({spans['90d']}, shiftleft(1, INT((days_ago - 1) DIV 7)), 0)))",
        later_activity=f"count_if(NOT {past})",
        later_revenue=sum_or_zero("amount", f"NOT {past}"),
    )
    silences = {
        "days_since_activity": f"min(days_ago) FILTER (WHERE {past})",
        "days_since_payment": f"min(days_ago) FILTER (WHERE is_payment AND {past})",
    }
    history = (
        get_activity_with_horizon(billing, sessions, cutoff, horizon_days)
        .selectExpr("*", "amount > 0 AS is_payment")
        .groupBy("customer_id")
        .agg(*named_columns(**counts, **silences))
    )
    return (
        compute_account_ages(customers, cutoff)
        .join(history, "customer_id", "left")
        .fillna(0, list(counts))
        .withColumn("held_out", expr(HOLDOUT_CONDITION))
    )


def damped(measure: str) -> str:
    """ln(1 + x) with negatives as 0, so that the busiest customers don't dominate a fit."""
    return f"log1p(greatest(DOUBLE({measure}), 0))"


def feature_vector(features: Sequence[str]) -> Column:
    """SQL expressions as the vector that estimators take."""
    return array_to_vector(
        expr(f"array({', '.join(f'DOUBLE({feature})' for feature in features)})")
    )
