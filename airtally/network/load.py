"""Network-wide load metrics.

These metrics count open sessions or active customers over time. Each aggregates the deltas at interval
boundaries per period in parallel, then takes a running sum over the days or hours that have deltas.
The periods in between are filled in afterwards, also in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from airtally.activity import (
    filter_completed_sessions,
    filter_started_sessions,
    filter_non_null_customer,
)
from airtally.functions.times import DAY, HOUR, SECOND, period_number, utc_date
from airtally.functions.totals import named_columns
from airtally.operators.periods import distinct_periods, expand_spans, fill_gaps


def daily_active_customers(sessions: DataFrame) -> DataFrame:
    """Return exact active customer counts for each day and the 30-day window ending on it.

    A customer enters the 30-day count on their first active day, or one at least 30 days after the
    previous one. They leave it 30 days after an active day unless they are active again before then.
    """
    customer_window = "OVER (PARTITION BY customer_id ORDER BY day)"
    session_starts = filter_started_sessions(
        filter_non_null_customer(sessions)
    ).withColumn("day", period_number("started_at", DAY).cast("int"))
    daily_counts = (
        distinct_periods(session_starts, "customer_id", "day")
        .selectExpr(
            "day",
            f"day - lag(day) {customer_window} AS since",
            f"lead(day) {customer_window} - day AS until",
        )
        .groupBy("day")
        .agg(
            *named_columns(
                active_customers="count(*)",
                first_time_customers="count_if(since IS NULL)",
                entering="count_if(since IS NULL OR since >= 30)",
                lapsing="count_if(until IS NULL OR until >= 30)",
            )
        )
    )
    cumulative_lapsed = "coalesce(sum(lapsing) OVER (ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 30 PRECEDING), 0)"
    return (
        fill_gaps(daily_counts, "day")
        .fillna(0)
        .selectExpr(
            "date_from_unix_date(day) AS usage_date",
            "active_customers",
            f"sum(entering) OVER (ORDER BY day) - {cumulative_lapsed} AS active_30d",
            "first_time_customers",
        )
        .selectExpr("*", "active_customers / nullif(active_30d, 0) AS stickiness")
    )


def _explode_boundary_hours(sessions: DataFrame) -> DataFrame:
    """Explode each session into its first and last ``hour``, with the ``overlap`` in microseconds.

    ``hourly_mb`` is the data used in each full hour between the two, or null if there are none.
    """
    spans = filter_completed_sessions(sessions).select(
        *named_columns(
            begins="unix_micros(started_at)",
            ends="unix_micros(ended_at)",
            megabytes="DOUBLE(coalesce(data_used_mb, 0))",
            first_hour=period_number("started_at", HOUR),
            last_hour=period_number(
                "timestamp_micros(unix_micros(ended_at) - 1)", HOUR
            ),
        )
    )
    mb_per_hour = f"CAST(megabytes * {HOUR} / (ends - begins) AS DECIMAL(38,20))"
    return spans.selectExpr(
        "*",
        f"IF(last_hour > first_hour + 1, {mb_per_hour}, NULL) AS hourly_mb",
        "explode(IF(first_hour = last_hour, array(first_hour), array(first_hour, last_hour))) AS hour",
    ).selectExpr(
        "*",
        f"DOUBLE(least(ends, (hour + 1) * {HOUR}) - greatest(begins, hour * {HOUR})) AS overlap",
    )


def compute_hourly_load(sessions: DataFrame) -> DataFrame:
    """Return session count, busy seconds and data volume per UTC hour, prorating each session over its duration.

    A session contributes directly to its first and last hour. The full hours in between come from
    a running sum, which uses decimal rates so that adding and later subtracting a rate cancels exactly.
    """
    boundary_totals = (
        _explode_boundary_hours(sessions)
        .groupBy("hour")
        .agg(
            *named_columns(
                end_sessions="count(*)",
                end_micros="sum(overlap)",
                end_mb="sum(megabytes * (overlap / (ends - begins)))",
                opened="count(hourly_mb) FILTER (WHERE hour = first_hour)",
                closed="count(hourly_mb) FILTER (WHERE hour = last_hour)",
                opened_mb="sum(hourly_mb) FILTER (WHERE hour = first_hour)",
                closed_mb="sum(hourly_mb) FILTER (WHERE hour = last_hour)",
            )
        )
    )
    running_window = "OVER (ORDER BY hour)"
    running_totals = (
        boundary_totals.fillna(0)
        .selectExpr(
            "*",
            f"sum(opened - closed) {running_window} AS open",
            f"sum(opened_mb) {running_window} - sum(closed_mb) {running_window} AS open_mb",
        )
        .selectExpr(
            "*",
            f"IF(open > 0, lead(hour) {running_window} - 1, hour) AS unchanged_until",
        )
    )
    # Sessions that start in an hour are already in its boundary totals, so exclude them from its spanning count.
    return (
        expand_spans(running_totals, "hour", "unchanged_until", "covered")
        .selectExpr("*", "IF(covered = hour, open - opened, open) AS spanning")
        .selectExpr(
            f"timestamp_micros(covered * {HOUR}) AS hour_start",
            "IF(covered = hour, end_sessions, 0) + spanning AS sessions",
            f"IF(covered = hour, end_micros / {SECOND}, 0) + spanning * {HOUR // SECOND} AS busy_seconds",
            "IF(covered = hour, end_mb + DOUBLE(open_mb - opened_mb), DOUBLE(open_mb)) AS data_mb",
        )
    )


def _aggregate_peak_concurrency(deltas: DataFrame, period_col: str) -> DataFrame:
    """Roll up concurrency deltas into one delta of the same form per period.

    Each delta starts at ``first_at`` and changes the open session count by ``net``. ``rise`` is its
    peak relative to the starting count, first reached at ``rise_at``.
    """
    level_before = f"sum(net) OVER (PARTITION BY {period_col} ORDER BY first_at ROWS UNBOUNDED PRECEDING) - net"
    return (
        deltas.selectExpr("*", f"{level_before} + rise AS level")
        .groupBy(period_col)
        .agg(
            *named_columns(
                first_at="min(first_at)",
                net="sum(net)",
                rise="max(level)",
                rise_at="min(struct(-level, rise_at)).rise_at",
            )
        )
    )


def peak_concurrent_sessions(sessions: DataFrame) -> DataFrame:
    """Return the peak concurrent session count per UTC day and the timestamp at which it was first reached.

    Starts and ends are netted per timestamp, then rolled up by second, hour and day, so no group exceeds
    a million rows (one per microsecond). The peak is at midnight if the count carried over from the previous
    day holds past midnight and is never exceeded that day.
    """
    deltas = (
        filter_completed_sessions(sessions)
        .selectExpr("posexplode(array(started_at, ended_at)) AS (side, first_at)")
        .groupBy("first_at")
        .agg(*named_columns(net="sum(IF(side = 0, 1, -1))"))
        .select("*", *named_columns(rise="net", rise_at="first_at"))
    )
    for period_col, period_micros in {
        "second": SECOND,
        "hour": HOUR,
        "day": DAY,
    }.items():
        deltas = _aggregate_peak_concurrency(
            deltas.withColumn(period_col, period_number("first_at", period_micros)),
            period_col,
        )
    daily_totals = deltas.selectExpr(
        "*", "sum(net) OVER (ORDER BY day) AS open"
    ).selectExpr(
        "*", "IF(open > 0, lead(day) OVER (ORDER BY day) - 1, day) AS unchanged_until"
    )
    return (
        expand_spans(daily_totals, "day", "unchanged_until", "covered")
        .selectExpr(
            "*",
            "IF(covered = day, open - net, open) AS carried",
            f"timestamp_micros(covered * {DAY}) AS midnight",
        )
        .selectExpr(
            "*", "covered > day OR (first_at > midnight AND rise <= 0) AS at_midnight"
        )
        .select(
            *named_columns(
                usage_date=utc_date("midnight"),
                peak_sessions="IF(at_midnight, carried, carried + rise)",
                peak_at="IF(at_midnight, midnight, rise_at)",
            )
        )
        .where("peak_sessions > 0")
    )
