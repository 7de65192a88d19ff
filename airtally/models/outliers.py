"""Multivariate outlier detection on account usage, timing and payments.

Fixed thresholds only catch extreme values of a single measure. Each account is instead scored by its
Mahalanobis distance from the mean, which also detects values that are normal individually
but anomalous in combination, such as steady usage with no payments.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from airtally.activity import with_session_timestamps, filter_non_null_customer
from airtally.functions.times import HOUR, elapsed_seconds, period_number
from airtally.functions.totals import named_columns, sum_or_zero
from airtally.models.examples import damped
from airtally.operators.ordered import compute_value_ranks
from airtally.operators.skew import LookupTable
from airtally.sources.scratch import materialize

# UTC hours that correspond to 00:00-05:00 in the operator's local time zone.
NIGHT_HOURS = (23, 0, 1, 2, 3)

# Smooth rates with a pseudocount of normal events, so that accounts with few events don't get extreme rates.
_PRIOR_EVENT_COUNT = 20

SIGNALS = {
    "revenue": damped("total_revenue"),
    "transactions": damped("total_transactions"),
    "data volume": damped("total_data_used_mb"),
    "sessions": damped("total_sessions"),
    "time online": damped("seconds_online / 60"),
    "night use": f"sqrt(night_sessions / (total_sessions + {_PRIOR_EVENT_COUNT}))",
    "failed sessions": f"sqrt(failed_sessions / (total_sessions + {_PRIOR_EVENT_COUNT}))",
    "unpaid transactions": f"sqrt(unpaid_transactions / (total_transactions + {_PRIOR_EVENT_COUNT}))",
}

# Added to the diagonal of the correlation matrix to keep it invertible when signals are collinear.
_RIDGE = 0.01

_SIGNAL_COLUMNS = [label.replace(" ", "_") for label in SIGNALS]
_REPORT_COLUMNS = (
    "total_revenue",
    "total_transactions",
    "total_data_used_mb",
    "total_sessions",
)
_IS_ACTIVE = "total_transactions + total_sessions > 0"


def _build_customer_profiles(
    customers: DataFrame, billing: DataFrame, sessions: DataFrame
) -> DataFrame:
    billing_totals = (
        filter_non_null_customer(billing)
        .groupBy("customer_id")
        .agg(
            *named_columns(
                total_revenue=sum_or_zero("amount"),
                total_transactions="count(*)",
                unpaid_transactions="count_if((amount > 0) IS NOT TRUE)",
            )
        )
    )
    usage_totals = (
        with_session_timestamps(filter_non_null_customer(sessions))
        .withColumns(
            {
                "seconds": elapsed_seconds("started_at", "ended_at"),
                "hour": period_number("started_at", HOUR),
            }
        )
        .groupBy("customer_id")
        .agg(
            *named_columns(
                total_data_used_mb=sum_or_zero("data_used_mb"),
                total_sessions="count(*)",
                seconds_online="sum(DOUBLE(seconds))",
                night_sessions=f"count_if(pmod(hour, 24) IN {NIGHT_HOURS})",
                failed_sessions="count_if((seconds > 0) IS NOT TRUE)",
            )
        )
    )
    customer_ids = customers.select("customer_id")
    return (
        customer_ids.join(billing_totals, "customer_id", "left")
        .join(usage_totals, "customer_id", "left")
        .fillna(0)
    )


def _fit(signals: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Estimate the mean vector and precision (inverse covariance) matrix. Constant signals get zero weight."""
    pairs = list(zip(*np.triu_indices(len(SIGNALS))))
    mean_exprs = ", ".join(f"avg({column})" for column in _SIGNAL_COLUMNS)
    moment_exprs = ", ".join(
        f"avg({_SIGNAL_COLUMNS[i]} * {_SIGNAL_COLUMNS[j]})" for i, j in pairs
    )
    row = signals.selectExpr(f"array({mean_exprs})", f"array({moment_exprs})").first()
    mean, second_moments = (
        np.nan_to_num(np.array(values, dtype=float)) for values in row
    )

    covariance = np.zeros((len(SIGNALS), len(SIGNALS)))
    for (i, j), value in zip(pairs, second_moments):
        covariance[i, j] = covariance[j, i] = value - mean[i] * mean[j]
    inverse_std = np.array(
        [variance**-0.5 if variance > 1e-9 else 0 for variance in np.diag(covariance)]
    )
    scaling = np.outer(inverse_std, inverse_std)
    return (
        mean,
        np.linalg.inv(covariance * scaling + _RIDGE * np.eye(len(SIGNALS))) * scaling,
    )


def _with_outlier_scores(
    signals: DataFrame, mean: np.ndarray, precision: np.ndarray
) -> DataFrame:
    """Add the Mahalanobis distance as ``score`` and the most anomalous signal as ``finding``.

    The ``*_pull`` columns hold the precision matrix times the deviation vector. Dividing one by the square root
    of its diagonal precision entry gives the standardized residual from regressing that signal on the others.
    """
    deviations = {
        column: expr(f"{column} - {value}D")
        for column, value in zip(_SIGNAL_COLUMNS, mean)
    }
    weighted_deviations = {
        f"{column}_pull": expr(
            " + ".join(
                f"{weight}D * {other}"
                for weight, other in zip(weights, _SIGNAL_COLUMNS)
            )
        )
        for column, weights in zip(_SIGNAL_COLUMNS, precision)
    }
    squared_distance = " + ".join(
        f"{column} * {column}_pull" for column in _SIGNAL_COLUMNS
    )
    residuals = ", ".join(
        f"""struct(try_divide(abs({column}_pull), sqrt({weight}D)) AS size,
                   IF({column}_pull > 0, 'high {label}', 'low {label}') AS finding)"""
        for column, label, weight in zip(_SIGNAL_COLUMNS, SIGNALS, np.diag(precision))
    )
    score_columns = named_columns(
        score=f"IF({_IS_ACTIVE}, bround(sqrt(greatest({squared_distance}, 0)), 4), 0)",
        finding=f"IF({_IS_ACTIVE}, greatest({residuals}).finding, NULL)",
    )
    return (
        signals.withColumns(deviations)
        .withColumns(weighted_deviations)
        .select("customer_id", *score_columns, *_REPORT_COLUMNS)
    )


def unusual_customers(
    customers: DataFrame, billing: DataFrame, sessions: DataFrame
) -> DataFrame:
    """Return each customer's outlier ``score``, ``rank`` (1 is the most anomalous) and ``finding``.

    The finding names the signal that deviates most from the value predicted by the account's other
    signals, such as "low revenue". Inactive accounts score 0 and have a null finding. Ties share a rank.
    """
    signal_columns = named_columns(**dict(zip(_SIGNAL_COLUMNS, SIGNALS.values())))
    signals = materialize(
        _build_customer_profiles(customers, billing, sessions).select(
            "customer_id", *_REPORT_COLUMNS, *signal_columns
        )
    )
    scored = materialize(
        _with_outlier_scores(signals, *_fit(signals.where(_IS_ACTIVE)))
    )
    ranks = compute_value_ranks(scored, "score").selectExpr(
        "score", "total - below - ties + 1 AS rank"
    )
    ranked = LookupTable.of(ranks, "score").attach(scored, spread_by="customer_id")
    return ranked.select("customer_id", "rank", "score", "finding", *_REPORT_COLUMNS)
