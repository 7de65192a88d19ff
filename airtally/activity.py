"""Parse session timestamps and combine transactions and sessions into customer activity events."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StringType

from airtally.functions.times import days_before, parse_time, utc_midnight
from airtally.operators.frames import with_pushdown_barrier, union_all


def _as_timestamp(sessions: DataFrame, column: str) -> Column:
    """Return the column as a timestamp. Raw session times are strings; cleaned ones are already timestamps."""
    return (
        parse_time(column)
        if isinstance(sessions.schema[column].dataType, StringType)
        else col(column)
    )


def filter_non_null_customer(df: DataFrame) -> DataFrame:
    """Keep rows with a non-null ``customer_id``, without checking that it exists in the customer table."""
    return df.where("customer_id IS NOT NULL")


def with_session_timestamps(sessions: DataFrame) -> DataFrame:
    """Add ``started_at`` and ``ended_at`` timestamp columns. Unparseable values become null."""
    return sessions.withColumns(
        {
            "started_at": _as_timestamp(sessions, "start_time"),
            "ended_at": _as_timestamp(sessions, "end_time"),
        }
    )


def filter_started_sessions(sessions: DataFrame) -> DataFrame:
    """Add ``started_at`` and keep sessions with a valid start time. The end time is not parsed."""
    parsed = sessions.withColumn("started_at", _as_timestamp(sessions, "start_time"))
    return with_pushdown_barrier(parsed, "started_at").where("started_at IS NOT NULL")


def filter_completed_sessions(sessions: DataFrame) -> DataFrame:
    """Add both timestamps and keep sessions where ``ended_at`` is after ``started_at``."""
    return with_pushdown_barrier(
        with_session_timestamps(sessions), "started_at", "ended_at"
    ).where("ended_at > started_at")


def filter_payments(billing: DataFrame) -> DataFrame:
    """Keep transactions with a customer ID and a positive amount, excluding refunds, zeros and nulls."""
    return filter_non_null_customer(billing).where("amount > 0")


def activity(billing: DataFrame, sessions: DataFrame) -> DataFrame:
    """Union transactions with sessions that have a valid start time, dropping rows with a null customer ID.

    Columns: ``customer_id``, ``occurred_at``, ``is_session``, ``amount`` and ``data_used_mb``.
    """
    return union_all(
        [
            filter_non_null_customer(billing).selectExpr(
                "customer_id",
                "transaction_date AS occurred_at",
                "false AS is_session",
                "amount",
            ),
            filter_started_sessions(filter_non_null_customer(sessions)).selectExpr(
                "customer_id",
                "started_at AS occurred_at",
                "true AS is_session",
                "data_used_mb",
            ),
        ]
    )


def get_activity_with_horizon(
    billing: DataFrame, sessions: DataFrame, as_of: date, days_after: int
) -> DataFrame:
    """Return events before ``as_of`` plus ``days_after`` days, with ``days_ago`` (0 or less from ``as_of`` on)."""
    horizon_end = utc_midnight(as_of + timedelta(days_after))
    events = activity(billing, sessions).where(col("occurred_at") < horizon_end)
    return events.withColumn("days_ago", days_before(as_of, "occurred_at"))


def get_activity_before(
    billing: DataFrame, sessions: DataFrame, as_of: date
) -> DataFrame:
    """Return events before ``as_of``, with ``days_ago`` (1 for the previous day)."""
    return get_activity_with_horizon(billing, sessions, as_of, days_after=0)
