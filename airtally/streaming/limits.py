"""Streaming alerts for the session at which a customer first exceeds a monthly data limit."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from airtally.activity import filter_started_sessions, filter_non_null_customer
from airtally.functions.times import utc_month
from airtally.functions.totals import named_columns, sum_or_zero
from airtally.operators.skew import (
    LookupTable,
    heavy_key_predicate,
    reduce_in_slices,
    salt,
)
from airtally.plans.incremental import add_to_totals, anti_join_keys
from airtally.sources.scratch import temporarily
from airtally.sources.tables import Database, Table
from airtally.streaming.batches import start_table_stream, get_state_database

_KEYS = ["customer_id", "month"]


def usage_alerts_table(warehouse: Database) -> Table:
    """Return the alerts table, partitioned by month, with at most one row per customer and month."""
    schema = """
        customer_id bigint, month date, session_id bigint, crossed_at timestamp, data_mb_at_alert decimal(20,2)"""
    return warehouse.table("live_usage_alerts", schema, partition_by="month")


def _take_until_limit_exceeded(
    sessions: DataFrame, group: list[str], limit_mb: int
) -> DataFrame:
    """Return each group's sessions up to and including the limit breach, with the running total ``used_mb``."""
    window_spec = f"PARTITION BY {', '.join(group)} ORDER BY started_at, session_id ROWS UNBOUNDED PRECEDING"
    cumulative_usage = sessions.withColumn(
        "used_mb", expr(f"sum(data_used_mb) OVER ({window_spec})")
    )
    return cumulative_usage.where(f"used_mb - data_used_mb <= {limit_mb}")


def session_log_table(warehouse: Database) -> Table:
    """Return the log of all metered sessions seen by the alert stream, partitioned by month and sorted by customer."""
    schema = "customer_id bigint, session_id bigint, started_at timestamp, data_used_mb decimal(10,2), month date"
    state_db = get_state_database(usage_alerts_table(warehouse))
    return state_db.table(
        "metered_sessions", schema, partition_by="month", order_by="customer_id"
    )


def _find_limit_breaches(sessions: DataFrame, limit_mb: int) -> DataFrame:
    """Return one alert for each customer and month whose usage exceeds the limit.

    Adding sessions can only move an alert earlier, so a session past the limit in any subset of a month is also
    past it in the full month. Skewed customers are therefore pruned in many salted slices and then in a few.
    Each slice outputs at most one session per 0.01 MB of the limit, plus one.
    """
    prune = partial(_take_until_limit_exceeded, limit_mb=limit_mb)
    is_heavy_key = heavy_key_predicate(sessions, "customer_id")
    salt_cols = [salt(sessions, "session_id"), expr("pmod(xxhash64(session_id), 32)")]
    return (
        reduce_in_slices(sessions, _KEYS, prune, is_heavy_key, salt_cols)
        .where(f"used_mb > {limit_mb}")
        .selectExpr(
            *_KEYS,
            "session_id",
            "started_at AS crossed_at",
            "used_mb AS data_mb_at_alert",
        )
    )


def start_usage_alerts(
    sessions: DataFrame,
    warehouse: Database,
    limit_mb: int = 1000,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Update ``usage_alerts_table`` with the session at which a customer's monthly usage first exceeds ``limit_mb``.

    A late-arriving session can move an alert earlier, so all sessions are appended to a log. Running totals identify
    the customer-months in each batch that are over the limit, and only their logged sessions are sorted.
    """
    alerts = usage_alerts_table(warehouse)
    session_log = session_log_table(warehouse)
    totals = get_state_database(alerts).table(
        "totals",
        "customer_id bigint, month date, data_mb decimal(20,2)",
        partition_by="month",
    )
    join_key_expr = f"struct({', '.join(_KEYS)}) AS customer_month"

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        metered = filter_started_sessions(batch_df).withColumn(
            "month", utc_month("started_at")
        )
        appended = session_log.append(
            metered.select(*session_log.schema.fieldNames()), tag
        )
        batch_usage = appended.groupBy(*_KEYS).agg(
            *named_columns(data_mb=sum_or_zero("data_used_mb"))
        )
        add_to_totals(totals, batch_usage, _KEYS, tag)
        over_limit = totals.read(session_log.partitions_of(appended)).where(
            f"data_mb > {limit_mb}"
        )
        with temporarily(
            over_limit.join(batch_usage, _KEYS, "left_semi").select(*_KEYS)
        ) as affected_keys:
            months = alerts.partitions_of(affected_keys)
            logged_sessions = LookupTable(
                affected_keys.selectExpr(join_key_expr),
                "customer_month",
                affected_keys.count(),
            ).attach(
                session_log.read(months).selectExpr("*", join_key_expr),
                spread_by="session_id",
                how="inner",
            )
            unchanged = anti_join_keys(alerts.read(months), affected_keys)
            alerts.replace_partitions(
                unchanged.unionByName(_find_limit_breaches(logged_sessions, limit_mb)),
                months,
                tag,
            )

    sessions_with_usage = (
        filter_non_null_customer(sessions).where("data_used_mb > 0").drop("end_time")
    )
    return start_table_stream(
        [alerts, totals, session_log],
        sessions_with_usage,
        process_batch,
        trigger_interval,
        limit_mb=limit_mb,
    )
