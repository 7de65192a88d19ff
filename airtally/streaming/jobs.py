"""Streaming jobs that process all available files in an input directory and return the output table.

Rerunning a job against the same warehouse processes only the files added since the previous run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airtally.schemas import BILLING, FILE_ORDER, SESSIONS
from airtally.sources.inputs import Inputs
from airtally.sources.targets import open_warehouse
from airtally.streaming import deliveries, episodes, limits, totals


def stream_import_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally ingest session lines into a deduplicated table of bucketed sessions."""
    inputs = Inputs(spark, data_dir)
    warehouse = open_warehouse(spark)
    deliveries.start_session_import(
        inputs.extract_stream(SESSIONS), warehouse
    ).awaitTermination()
    return (
        deliveries.sessions_table(warehouse).read().drop(*FILE_ORDER, "first_delivered")
    )


def stream_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update monthly revenue per customer from incoming billing lines, including corrections."""
    inputs = Inputs(spark, data_dir)
    warehouse = open_warehouse(spark)
    deliveries.start_monthly_revenue(
        inputs.extract_stream(BILLING), warehouse
    ).awaitTermination()
    return deliveries.monthly_revenue_table(warehouse).read()


def stream_hourly_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update hourly session counts and data volume per customer country."""
    inputs = Inputs(spark, data_dir)
    warehouse = open_warehouse(spark)
    totals.start_hourly_usage(
        inputs.stored_stream(SESSIONS), inputs.customers, warehouse
    ).awaitTermination()
    return totals.hourly_usage_table(warehouse).read().drop("month")


def stream_customer_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each customer's totals, value segment, churn flag and revenue-usage mismatch flag."""
    inputs = Inputs(spark, data_dir)
    warehouse = open_warehouse(spark)
    billing = inputs.stored_stream(BILLING)
    sessions = inputs.stored_stream(SESSIONS)
    totals.start_customer_status(
        billing, sessions, inputs.customers, warehouse
    ).awaitTermination()
    return totals.customer_status_table(warehouse).read()


def stream_usage_bursts(
    spark: SparkSession, data_dir: str, pause_minutes: int = 30
) -> DataFrame:
    """Group each customer's incoming sessions into usage bursts separated by inactivity gaps."""
    inputs = Inputs(spark, data_dir)
    warehouse = open_warehouse(spark)
    episodes.start_usage_bursts(
        inputs.stored_stream(SESSIONS), warehouse, pause_minutes
    ).awaitTermination()
    return episodes.bursts_table(warehouse).read().drop("month")


def stream_usage_alerts(
    spark: SparkSession, data_dir: str, limit_mb: int = 1000
) -> DataFrame:
    """Emit one alert per customer and month, for the session at which data usage first exceeds the limit."""
    inputs = Inputs(spark, data_dir)
    warehouse = open_warehouse(spark)
    limits.start_usage_alerts(
        inputs.stored_stream(SESSIONS), warehouse, limit_mb
    ).awaitTermination()
    return limits.usage_alerts_table(warehouse).read()


def stream_inactivity_alerts(
    spark: SparkSession, data_dir: str, silent_days: int = 30
) -> DataFrame:
    """Emit an early churn warning when a customer becomes inactive, and record when activity resumes."""
    inputs = Inputs(spark, data_dir)
    warehouse = open_warehouse(spark)
    billing = inputs.stored_stream(BILLING)
    sessions = inputs.stored_stream(SESSIONS)
    episodes.start_inactivity_alerts(
        billing, sessions, warehouse, silent_days
    ).awaitTermination()
    return episodes.inactivity_alerts_table(warehouse).read()
