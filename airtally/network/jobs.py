"""Network usage analytics jobs that read from an input directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airtally.network import load, sketches, usage
from airtally.sources.inputs import Inputs
from airtally.sources.targets import open_warehouse


def rolling_30d_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's daily usage and rolling 30-day totals."""
    return usage.rolling_30d_usage(Inputs(spark, data_dir).sessions)


def customer_online_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's online time without double-counting overlapping sessions."""
    return usage.compute_online_time(Inputs(spark, data_dir).sessions)


def usage_spikes(spark: SparkSession, data_dir: str, factor: int = 10) -> DataFrame:
    """Find sessions whose data rate exceeds ``factor`` times the customer's median rate."""
    return usage.usage_spikes(Inputs(spark, data_dir).sessions, factor)


def daily_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily and rolling 30-day active customer counts."""
    return load.daily_active_customers(Inputs(spark, data_dir).sessions)


def hourly_network_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly load by prorating each session's duration and data over the hours it spans."""
    return load.compute_hourly_load(Inputs(spark, data_dir).sessions)


def peak_concurrent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each day's peak concurrent session count and when it was first reached."""
    return load.peak_concurrent_sessions(Inputs(spark, data_dir).sessions)


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily HyperLogLog sketches and use them to estimate daily, weekly and monthly active customers."""
    table = open_warehouse(spark).table(sketches.DAILY_SKETCHES_TABLE)
    return sketches.active_customers(
        table.replace(sketches.build_daily_sketches(Inputs(spark, data_dir).sessions))
    )


def approx_session_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly percentiles of session duration and data volume."""
    return sketches.compute_session_quantiles(Inputs(spark, data_dir).sessions)


def approx_heavy_users(
    spark: SparkSession, data_dir: str, share: float = 0.002
) -> DataFrame:
    """Find customers with a large share of all sessions using frequent-items sketches."""
    return sketches.find_heavy_users(Inputs(spark, data_dir).sessions, share)
