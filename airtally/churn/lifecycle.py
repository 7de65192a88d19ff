"""Activation, retention and survival metrics, aggregated over the whole customer base."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import datediff, expr, product

from airtally.activity import (
    activity,
    get_activity_before,
    filter_payments,
    with_session_timestamps,
    filter_non_null_customer,
)
from airtally.churn import CHURN_DAYS
from airtally.functions.times import DAY, month_number, utc_date, utc_month
from airtally.functions.totals import named_columns, sum_or_zero
from airtally.operators.skew import LookupTable


def new_customer_activation(
    customers: DataFrame, billing: DataFrame, sessions: DataFrame
) -> DataFrame:
    """Compute 30-day session and payment activation counts and median days to first payment, per sign-up month.

    Activity before sign-up is ignored. That check needs the sign-up time on every event before
    aggregation, so a skew-aware join is used to handle high-volume customers.
    """
    signups = customers.select("customer_id", "created_at")
    payment_events = filter_payments(billing).selectExpr(
        "customer_id",
        "transaction_id AS event_id",
        "transaction_date AS occurred_at",
        "false AS is_session",
    )
    session_events = with_session_timestamps(
        filter_non_null_customer(sessions)
    ).selectExpr(
        "customer_id",
        "session_id AS event_id",
        "started_at AS occurred_at",
        "true AS is_session",
    )
    first_events = (
        LookupTable(signups, "customer_id", signups.count())
        .attach(
            payment_events.unionByName(session_events),
            spread_by="event_id",
            how="inner",
        )
        .selectExpr(
            "customer_id",
            "is_session",
            "IF(occurred_at >= created_at, occurred_at, NULL) AS counted_at",
        )
        .groupBy("customer_id")
        .agg(
            *named_columns(
                first_session="min(counted_at) FILTER (WHERE is_session)",
                first_payment="min(counted_at) FILTER (WHERE NOT is_session)",
            )
        )
    )
    activation = signups.join(first_events, "customer_id", "left").select(
        *named_columns(
            signup_month=utc_month("created_at"),
            used_soon=f"unix_micros(first_session) - unix_micros(created_at) < {30 * DAY}",
            paid_soon=f"unix_micros(first_payment) - unix_micros(created_at) < {30 * DAY}",
            days_to_payment=datediff(utc_date("first_payment"), utc_date("created_at")),
        )
    )
    return activation.groupBy("signup_month").agg(
        *named_columns(
            customers="count(*)",
            used_in_30d="count_if(used_soon)",
            paid_in_30d="count_if(paid_soon)",
            both_in_30d="count_if(used_soon AND paid_soon)",
            never_paid="count_if(days_to_payment IS NULL)",
            # The exact median keeps one count per distinct number of days, not one entry per customer.
            median_days_to_payment="median(days_to_payment)",
        )
    )


def cohort_retention(
    customers: DataFrame, billing: DataFrame, sessions: DataFrame
) -> DataFrame:
    """Compute active customers, retention and revenue per monthly cohort, by calendar months since sign-up."""
    cohorts = customers.select(
        "customer_id", *named_columns(signup_month=utc_month("created_at"))
    )
    cohort_sizes = cohorts.groupBy("signup_month").agg(
        *named_columns(cohort_size="count(*)")
    )
    return (
        activity(billing, sessions)
        .groupBy("customer_id", *named_columns(month=utc_month("occurred_at")))
        .agg(*named_columns(amount="sum(amount)"))
        .join(cohorts, "customer_id")
        .where("month >= signup_month")
        .groupBy(
            "signup_month",
            *named_columns(
                months_since=month_number("month") - month_number("signup_month")
            ),
        )
        .agg(*named_columns(active_customers="count(*)", revenue=sum_or_zero("amount")))
        .join(cohort_sizes, "signup_month")
        .selectExpr(
            "signup_month",
            "months_since",
            "cohort_size",
            "active_customers",
            "active_customers / cohort_size AS retention",
            "revenue",
        )
    )


def customer_survival(
    customers: DataFrame,
    billing: DataFrame,
    sessions: DataFrame,
    as_of: date,
    churn_days: int = CHURN_DAYS,
) -> DataFrame:
    """Compute the Kaplan-Meier survival curve of customer lifetime (days from first to last activity).

    Customers inactive for at most ``churn_days`` may still return, so they are censored rather than
    churned. The final unpartitioned windows process only one row per distinct ``lifetime_days`` value.
    """
    lifetimes = (
        get_activity_before(billing, sessions, as_of)
        .groupBy("customer_id")
        .agg(
            *named_columns(
                lifetime_days="max(days_ago) - min(days_ago)",
                gone=f"min(days_ago) > {churn_days}",
            )
        )
        .join(customers.select("customer_id"), "customer_id")
        .groupBy("lifetime_days")
        .agg(*named_columns(churned="count_if(gone)", censored="count_if(NOT gone)"))
    )
    return lifetimes.selectExpr(
        "lifetime_days",
        "sum(churned + censored) OVER (ORDER BY lifetime_days DESC) AS at_risk",
        "churned",
        "censored",
    ).withColumn(
        "survival",
        product(expr("1 - churned / at_risk")).over(Window.orderBy("lifetime_days")),
    )
