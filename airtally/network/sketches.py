"""Approximate metrics from bounded-size sketches, for when exact computation is too expensive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from airtally.activity import (
    filter_started_sessions,
    with_session_timestamps,
    filter_non_null_customer,
)
from airtally.functions.times import elapsed_seconds, utc_date, utc_month
from airtally.functions.totals import named_columns
from airtally.operators.frames import with_pushdown_barrier
from airtally.operators.skew import find_frequent_values

DAILY_SKETCHES_TABLE = "daily_customer_sketches"

# 2**14 registers: at most 16 KB per day, with a standard error under 1%.
_REGISTER_BITS = 14

# Limits the rank error to 1/2000, well within the reports' tolerance of one percentage point.
_QUANTILE_ACCURACY = 2000


def build_daily_sketches(sessions: DataFrame) -> DataFrame:
    """Return the exact session count and a HyperLogLog sketch of customer IDs for each UTC day."""
    return (
        filter_started_sessions(filter_non_null_customer(sessions))
        .groupBy(*named_columns(usage_date=utc_date("started_at")))
        .agg(
            *named_columns(
                sessions="count(*)",
                customers=f"hll_sketch_agg(customer_id, {_REGISTER_BITS})",
            )
        )
    )


def active_customers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers per day, week (starting Monday) and month from ``build_daily_sketches`` output."""
    periods_expr = """explode(map(
        'day', usage_date, 'week', trunc(usage_date, 'WEEK'), 'month', trunc(usage_date, 'MONTH')
    )) AS (grain, period_start)"""
    return (
        sketches.selectExpr("sessions", "customers", periods_expr)
        .groupBy("grain", "period_start")
        .agg(
            *named_columns(
                sessions="sum(sessions)",
                approx_customers="hll_sketch_estimate(hll_union_agg(customers))",
            )
        )
    )


def compute_session_quantiles(
    sessions: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate monthly percentiles of session duration and data volume, without interpolating between values."""
    measures = {
        "duration_sec": elapsed_seconds("started_at", "ended_at"),
        "data_used_mb": col("data_used_mb"),
    }
    fractions = ", ".join(f"{percentile / 100}D" for percentile in percentiles)
    summary_exprs = {
        measure: f"""struct(
            count({measure}) AS observations,
            percentile_approx({measure}, array({fractions}), {_QUANTILE_ACCURACY}) AS quantiles)"""
        for measure in measures
    }
    return (
        with_pushdown_barrier(with_session_timestamps(sessions), "started_at")
        .where("started_at IS NOT NULL")
        .select(
            *named_columns(
                month=utc_month("started_at"),
                **{name: value.cast("double") for name, value in measures.items()},
            )
        )
        .groupBy("month")
        .agg(*named_columns(**summary_exprs))
        .unpivot("month", list(measures), "measure", "summary")
        .selectExpr(
            "month",
            "measure",
            "summary.observations",
            "posexplode(summary.quantiles) AS (place, value)",
        )
        .selectExpr(
            "month",
            "measure",
            f"array({', '.join(map(str, percentiles))})[place] AS percentile",
            "observations",
            "value AS approx_value",
        )
    )


def find_heavy_users(sessions: DataFrame, share: float = 0.002) -> DataFrame:
    """Return every customer with at least ``share`` of all sessions, and none with less than half that share."""
    return find_frequent_values(
        filter_non_null_customer(sessions), "customer_id", share
    ).selectExpr(
        "value AS customer_id", "estimate AS approx_sessions", "total AS total_sessions"
    )
