"""Per-customer churn signals as of a date. Activity on or after that date is ignored unless stated otherwise."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from airtally.activity import (
    get_activity_before,
    filter_started_sessions,
    filter_non_null_customer,
)
from airtally.functions.rules import STANDARD_RULES, BusinessRules
from airtally.functions.times import days_before, utc_midnight, utc_month
from airtally.functions.totals import named_columns, sum_or_zero
from airtally.operators.periods import distinct_periods
from airtally.plans.marts import aggregate_user_revenue

TREND_WEEKS = 13


def compute_account_ages(customers: DataFrame, as_of: date) -> DataFrame:
    """Compute ``account_age_days`` per customer (0 or less for sign-ups on or after ``as_of``)."""
    return customers.select(
        "customer_id", *named_columns(account_age_days=days_before(as_of, "created_at"))
    )


def get_existing_accounts(customers: DataFrame, as_of: date) -> DataFrame:
    """Return account ages for customers who signed up before ``as_of``."""
    return compute_account_ages(
        customers.where(col("created_at") < utc_midnight(as_of)), as_of
    )


def flag_churn_risk_with_grace(
    customers: DataFrame,
    billing: DataFrame,
    sessions: DataFrame,
    as_of: date,
    rules: BusinessRules = STANDARD_RULES,
) -> DataFrame:
    """Flag churn risk, exempting new accounts in the grace period. Totals are not filtered by ``as_of``."""
    session_counts = (
        filter_non_null_customer(sessions)
        .groupBy("customer_id")
        .agg(*named_columns(total_sessions="count(*)"))
    )
    return (
        compute_account_ages(customers, as_of)
        .join(
            aggregate_user_revenue(billing).select("customer_id", "total_revenue"),
            "customer_id",
            "left",
        )
        .join(session_counts, "customer_id", "left")
        .fillna(0, ["total_revenue", "total_sessions"])
        .withColumn("churn_risk", rules.churn_risk(spare_new_accounts=True))
    )


def churn_features(
    customers: DataFrame, billing: DataFrame, sessions: DataFrame, as_of: date
) -> DataFrame:
    """Compute account age, recency, current and previous 30-day metrics, and lifetime billing per existing customer."""
    aggregations = {}
    for suffix, condition in {
        "30d": "days_ago <= 30",
        "prev_30d": "days_ago BETWEEN 31 AND 60",
    }.items():
        aggregations[f"sessions_{suffix}"] = f"count_if(is_session AND {condition})"
        aggregations[f"data_mb_{suffix}"] = sum_or_zero("data_used_mb", condition)
        aggregations[f"revenue_{suffix}"] = sum_or_zero("amount", condition)
    aggregations["lifetime_revenue"] = sum_or_zero("amount")
    aggregations["active_months"] = "count(DISTINCT billed_month)"

    history = (
        get_activity_before(billing, sessions, as_of)
        .withColumn("billed_month", when(~col("is_session"), utc_month("occurred_at")))
        .groupBy("customer_id")
        .agg(*named_columns(days_since_activity="min(days_ago)", **aggregations))
    )
    return (
        get_existing_accounts(customers, as_of)
        .join(history, "customer_id", "left")
        .fillna(0, list(aggregations))
        .selectExpr(
            "*",
            "(sessions_30d - sessions_prev_30d) / nullif(sessions_prev_30d, 0) AS session_change",
        )
    )


def engagement_trend(
    customers: DataFrame, sessions: DataFrame, as_of: date
) -> DataFrame:
    """Compute the least-squares slope of each customer's weekly session count over the 13 weeks before ``as_of``.

    With week indexes centered on the middle week, the slope is the sum of the sessions' week indexes
    divided by a constant, so weeks without sessions need no rows. A bitmask tracks the active weeks.
    """
    middle_week = TREND_WEEKS // 2
    sum_of_squares = sum((week - middle_week) ** 2 for week in range(TREND_WEEKS))
    trends = (
        filter_started_sessions(filter_non_null_customer(sessions))
        .select(
            "customer_id", *named_columns(days_ago=days_before(as_of, "started_at"))
        )
        .where(f"days_ago BETWEEN 1 AND {7 * TREND_WEEKS}")
        .selectExpr("customer_id", "INT((days_ago - 1) DIV 7) AS weeks_ago")
        .groupBy("customer_id")
        .agg(
            *named_columns(
                sessions="count(*)",
                active_weeks="BIGINT(bit_count(bit_or(shiftleft(1, weeks_ago))))",
                slope=f"sum({middle_week} - weeks_ago) / {sum_of_squares}",
            )
        )
    )
    return (
        customers.select("customer_id")
        .join(trends, "customer_id", "left")
        .fillna(0, ["sessions", "active_weeks", "slope"])
        .selectExpr(
            "*",
            "CASE WHEN slope > 0 THEN 'rising' WHEN slope < 0 THEN 'falling' ELSE 'flat' END AS trend",
        )
    )


def overdue_customers(
    customers: DataFrame, billing: DataFrame, sessions: DataFrame, as_of: date
) -> DataFrame:
    """Compare current inactivity with historical activity gaps for each customer with at least two active days.

    A customer is overdue only when their inactivity exceeds every previous gap, which avoids flagging
    infrequent and seasonal users. The window processes one row per customer and active day.
    """
    active_days = distinct_periods(
        get_activity_before(billing, sessions, as_of), "customer_id", "days_ago"
    )
    gaps = active_days.selectExpr(
        "*",
        "days_ago - lag(days_ago) OVER (PARTITION BY customer_id ORDER BY days_ago) AS gap",
    )
    return (
        gaps.groupBy("customer_id")
        .agg(
            *named_columns(
                active_days="count(*)",
                median_gap_days="median(gap)",
                longest_gap_days="max(gap)",
                silent_days="min(days_ago)",
            )
        )
        .where("active_days >= 2")
        .join(customers.select("customer_id"), "customer_id")
        .selectExpr("*", "silent_days > longest_gap_days AS overdue")
    )
