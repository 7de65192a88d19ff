"""Per-customer network usage metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from airtally.activity import (
    filter_completed_sessions,
    filter_started_sessions,
    filter_non_null_customer,
)
from airtally.functions.times import (
    HOUR,
    SECOND,
    elapsed_seconds,
    period_number,
    utc_date,
)
from airtally.functions.totals import TOTAL_TYPE, named_columns, sum_or_zero
from airtally.operators.frames import union_all
from airtally.operators.intervals import merge_intervals, split_finalized_intervals
from airtally.operators.ordered import with_lower_median
from airtally.operators.skew import heavy_key_predicate, id_block

BYTES_PER_MB = 1_000_000

# Maximum number of slices per hour for a heavy customer's sessions.
_SLICES_PER_HOUR = 2**16


def rolling_30d_usage(sessions: DataFrame) -> DataFrame:
    """Return session count and data volume per customer and active day, with 30-day totals ending on that day."""
    rolling_window = "OVER (PARTITION BY customer_id ORDER BY unix_date(usage_date) RANGE 29 PRECEDING)"
    return (
        filter_started_sessions(filter_non_null_customer(sessions))
        .groupBy("customer_id", *named_columns(usage_date=utc_date("started_at")))
        .agg(*named_columns(sessions="count(*)", data_mb=sum_or_zero("data_used_mb")))
        .selectExpr(
            "*",
            f"sum(sessions) {rolling_window} AS sessions_30d",
            f"CAST(sum(data_mb) {rolling_window} AS {TOTAL_TYPE}) AS data_mb_30d",
            f"count(*) {rolling_window} AS active_days_30d",
        )
    )


def compute_online_time(sessions: DataFrame) -> DataFrame:
    """Compute each customer's online time, merging overlapping or adjacent sessions into intervals.

    To handle skew, a heavy customer's sessions are first merged in small slices, then per hour. At most
    two intervals per hour remain for the final merge, which all other customers go through directly.
    """
    # Durations are doubles because a heavy customer's total microseconds can overflow a bigint.
    duration_micros = "DOUBLE(unix_micros(last_at) - unix_micros(first_at))"
    intervals = (
        filter_completed_sessions(filter_non_null_customer(sessions))
        .selectExpr(
            "customer_id", "session_id", "started_at AS first_at", "ended_at AS last_at"
        )
        .selectExpr("*", "1L AS merged", f"{duration_micros} AS session_micros")
    )
    keys = ["customer_id"]
    sum_cols = ["merged", "session_micros"]
    is_heavy = heavy_key_predicate(filter_non_null_customer(sessions), *keys)
    if is_heavy is None:
        merged_intervals = merge_intervals(intervals, keys, sums=sum_cols)
    else:
        slice_key = struct(
            period_number("first_at", HOUR),
            id_block("session_id", bits=12) % _SLICES_PER_HOUR,
        )
        slice_intervals = merge_intervals(
            intervals.where(is_heavy).withColumn("slice", slice_key),
            [*keys, "slice"],
            sums=sum_cols,
        )
        finalized, pending = split_finalized_intervals(
            slice_intervals, keys, HOUR, sum_cols
        )
        merged_intervals = merge_intervals(
            union_all([intervals.where(~is_heavy), pending]), keys, sums=sum_cols
        ).unionByName(finalized)
    return merged_intervals.groupBy("customer_id").agg(
        *named_columns(
            sessions="sum(merged)",
            session_seconds=f"sum(session_micros) / {SECOND}",
            stretches="count(*)",
            online_seconds=f"sum({duration_micros}) / {SECOND}",
            longest_stretch_seconds=f"max({duration_micros}) / {SECOND}",
        )
    )


def usage_spikes(
    sessions: DataFrame, factor: int = 10, min_sessions: int = 10
) -> DataFrame:
    """Return sessions whose data rate exceeds ``factor`` times the customer's exact median rate.

    Only sessions that used data and lasted at least a second are considered. Customers with fewer than
    ``min_sessions`` such sessions have no baseline and are excluded.
    """
    session_rates = (
        filter_completed_sessions(
            filter_non_null_customer(sessions).where("data_used_mb > 0")
        )
        .withColumn("seconds", elapsed_seconds("started_at", "ended_at"))
        .where("seconds >= 1")
        .selectExpr(
            "session_id",
            "customer_id",
            "data_used_mb",
            f"BIGINT(data_used_mb * {BYTES_PER_MB}) DIV nullif(seconds, 0) AS bytes_per_sec",
        )
    )
    is_heavy = heavy_key_predicate(filter_non_null_customer(sessions), "customer_id")
    return (
        with_lower_median(session_rates, "customer_id", "bytes_per_sec", is_heavy)
        .where(f"total >= {min_sessions} AND bytes_per_sec > {factor} * median")
        .selectExpr(*session_rates.columns, "median AS median_bytes_per_sec")
    )
