"""Month-end snapshots of each customer's cumulative totals, segment and churn risk."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lag, lit

from airtally.activity import activity
from airtally.functions.rules import STANDARD_RULES, BusinessRules
from airtally.functions.times import utc_date, utc_midnight
from airtally.functions.totals import named_columns, sum_or_zero
from airtally.operators.frames import union_all
from airtally.operators.periods import fill_gaps
from airtally.sources.tables import Database

SNAPSHOTS_TABLE = "customer_monthly_snapshots"


def build_monthly_snapshots(
    customers: DataFrame,
    billing: DataFrame,
    sessions: DataFrame,
    year: int,
    rules: BusinessRules = STANDARD_RULES,
) -> DataFrame:
    """Return one row per month of ``year`` for each customer signed up by month end, active or not.

    Totals are cumulative from the start of the data, so January includes all earlier years. All twelve
    months are computed in one pass: the sign-up is treated as another event, and a window computes
    running totals over each customer's monthly sums (at most twelve rows).
    """
    signups = customers.selectExpr(
        "customer_id", "created_at AS occurred_at", "true AS is_signup"
    )
    month_of_year = F.month(greatest(utc_date("occurred_at"), lit(date(year, 1, 1))))
    monthly_totals = (
        union_all([activity(billing, sessions), signups])
        .where(col("occurred_at") < utc_midnight(date(year + 1, 1, 1)))
        .groupBy("customer_id", *named_columns(month_of_year=month_of_year))
        .agg(
            *named_columns(
                revenue=sum_or_zero("amount"),
                sessions="count_if(is_session)",
                signups="count(is_signup)",
            )
        )
    )
    cumulative_window = "OVER (PARTITION BY customer_id ORDER BY month_of_year)"
    customer_window = Window.partitionBy("customer_id").orderBy("month_of_year")
    return (
        fill_gaps(monthly_totals, "month_of_year", ["customer_id"], through=12)
        .selectExpr(
            "customer_id",
            "month_of_year",
            f"CAST(sum(revenue) {cumulative_window} AS DECIMAL(20,2)) AS total_revenue",
            f"sum(sessions) {cumulative_window} AS total_sessions",
            f"sum(signups) {cumulative_window} > 0 AS signed_up",
        )
        .where("signed_up")
        .withColumns(
            {"customer_segment": rules.segment(), "churn_risk": rules.churn_risk()}
        )
        .select(
            *named_columns(month=f"make_date({year}, month_of_year, 1)"),
            "customer_id",
            "total_revenue",
            "total_sessions",
            "customer_segment",
            "churn_risk",
            *named_columns(
                previous_segment=lag("customer_segment").over(customer_window)
            ),
        )
    )


def write_snapshots(
    warehouse: Database,
    customers: DataFrame,
    billing: DataFrame,
    sessions: DataFrame,
    year: int,
    months: Iterable[int] = range(1, 13),
    rules: BusinessRules = STANDARD_RULES,
) -> DataFrame:
    """Overwrite only the snapshot partitions for ``months`` of ``year``, and return the new rows."""
    partitions = [date(year, month, 1).isoformat() for month in months]
    snapshots = build_monthly_snapshots(
        customers, billing, sessions, year, rules
    ).where(col("month").isin(partitions))
    return warehouse.table(SNAPSHOTS_TABLE, partition_by="month").replace_partitions(
        snapshots, partitions
    )
