"""Orphan activity detection and reconciliation of the analytics table against its sources."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from airtally.activity import with_session_timestamps, filter_non_null_customer
from airtally.functions.totals import TOTAL_TYPE, named_columns, sum_or_zero
from airtally.operators.frames import union_all

RECONCILIATION_TABLE = "mart_reconciliation"

# Maps each reconciled measure to its column in the analytics table.
_MEASURES = {
    "revenue": "total_revenue",
    "transactions": "total_transactions",
    "data_used_mb": "total_data_used_mb",
    "sessions": "total_sessions",
}


class ReconciliationError(RuntimeError):
    """Raised when there is an unexplained difference between analytics and source totals."""


def orphan_activity(
    customers: DataFrame, billing: DataFrame, sessions: DataFrame
) -> DataFrame:
    """Return totals for customer ids that have transactions or sessions but no customer record."""
    events = union_all(
        [
            billing.selectExpr(
                "customer_id",
                "false AS is_session",
                "amount",
                "transaction_date AS occurred_at",
            ),
            with_session_timestamps(sessions).selectExpr(
                "customer_id",
                "true AS is_session",
                "data_used_mb",
                "started_at AS occurred_at",
            ),
        ]
    )
    return (
        filter_non_null_customer(events)
        .groupBy("customer_id")
        .agg(
            *named_columns(
                transactions="count_if(NOT is_session)",
                sessions="count_if(is_session)",
                revenue=sum_or_zero("amount"),
                data_mb=sum_or_zero("data_used_mb"),
                first_seen="min(occurred_at)",
                last_seen="max(occurred_at)",
            )
        )
        .join(customers.select("customer_id"), "customer_id", "left_anti")
    )


def reconcile(
    analytics: DataFrame, customers: DataFrame, billing: DataFrame, sessions: DataFrame
) -> DataFrame:
    """Break down each measure's source total into null-customer, unknown-customer, mart and unexplained amounts.

    Source totals are computed independently of the code that builds the analytics table.
    """
    source_rows = union_all(
        [
            billing.selectExpr(
                "customer_id", "amount AS revenue", "1L AS transactions"
            ),
            sessions.selectExpr("customer_id", "data_used_mb", "1L AS sessions"),
        ]
    )
    source_totals = (
        source_rows.groupBy("customer_id")
        .agg(*named_columns(**{measure: f"sum({measure})" for measure in _MEASURES}))
        .join(
            customers.selectExpr("customer_id", "true AS known"), "customer_id", "left"
        )
        .selectExpr(
            *_MEASURES,
            "CASE WHEN customer_id IS NULL THEN 'null' WHEN known THEN 'known' ELSE 'unknown' END AS part",
        )
    )
    mart_totals = analytics.select(*named_columns(**_MEASURES, part="'mart'"))
    category_filters = {
        "source_total": "part <> 'mart'",
        "null_customer": "part = 'null'",
        "unknown_customer": "part = 'unknown'",
        "in_mart": "part = 'mart'",
    }
    aggregations = {
        measure: struct(
            *named_columns(
                **{
                    name: sum_or_zero(measure, condition)
                    for name, condition in category_filters.items()
                }
            )
        )
        for measure in _MEASURES
    }
    return (
        source_totals.unionByName(mart_totals)
        .agg(*named_columns(**aggregations))
        .unpivot([], list(_MEASURES), "measure", "totals")
        .select("measure", "totals.*")
        .selectExpr(
            "*",
            f"CAST(source_total - null_customer - unknown_customer - in_mart AS {TOTAL_TYPE}) AS unexplained",
        )
    )


def require_reconciled(report: DataFrame) -> None:
    """Raise ``ReconciliationError`` if any of the four rows from ``reconcile`` has an unexplained difference."""
    if differences := report.where("unexplained <> 0").collect():
        details = ", ".join(f"{row.measure}: {row.unexplained}" for row in differences)
        raise ReconciliationError(
            f"The analytics table does not add up to its sources ({details})"
        )
