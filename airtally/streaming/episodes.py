"""Streaming detection of usage bursts and inactivity gaps, which late rows can merge, split or shorten.

Both streams store customer activity as intervals. Merging intervals is order-independent, so each
batch is merged into the stored intervals without reprocessing the original rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.streaming import StreamingQuery

from airtally.activity import (
    activity,
    filter_started_sessions,
    filter_non_null_customer,
)
from airtally.functions.times import DAY, MINUTE, utc_month
from airtally.functions.totals import TOTAL_TYPE
from airtally.operators.frames import union_all
from airtally.operators.intervals import instants_to_intervals, merge_intervals
from airtally.operators.skew import broadcast_if_small
from airtally.plans.incremental import anti_join_keys
from airtally.sources.scratch import temporarily
from airtally.sources.tables import Database, Table
from airtally.streaming.batches import start_table_stream, get_state_database

_CUSTOMER_KEY = ["customer_id"]
_BURST_KEY = ["customer_id", "first_start"]
_BURST_SUM_COLUMNS = ["sessions", "data_mb"]


def bursts_table(warehouse: Database) -> Table:
    """Return the table with one row per burst of a customer's sessions, partitioned by month of ``last_start``."""
    schema = """
        customer_id bigint, first_start timestamp, last_start timestamp,
        sessions bigint, data_mb decimal(20,2), month date"""
    return warehouse.table("live_usage_bursts", schema, partition_by="month")


def inactivity_alerts_table(warehouse: Database) -> Table:
    """Return the table with one row per long inactivity gap. ``resumed_at`` is null while the gap is ongoing."""
    schema = "customer_id bigint, silent_since timestamp, alert_at timestamp, resumed_at timestamp"
    return warehouse.table("live_inactivity_alerts", schema)


def start_usage_bursts(
    sessions: DataFrame,
    warehouse: Database,
    pause_minutes: int = 30,
    every: str | None = None,
) -> StreamingQuery:
    """Start a stream that maintains ``bursts_table``. A gap over ``pause_minutes`` between starts opens a new burst.

    A batch cannot affect a burst that ended more than ``pause_minutes`` before its earliest session, so
    earlier month partitions are pruned. Only customers in the batch are re-merged, and only partitions that
    gain or lose a burst are rewritten.
    """
    table = bursts_table(warehouse)
    max_gap_micros = pause_minutes * MINUTE

    def build_bursts(intervals_df: DataFrame, *extra_sum_cols: str) -> DataFrame:
        return (
            merge_intervals(
                intervals_df,
                _CUSTOMER_KEY,
                max_gap_micros,
                [*_BURST_SUM_COLUMNS, *extra_sum_cols],
            )
            .withColumnsRenamed({"first_at": "first_start", "last_at": "last_start"})
            .withColumn("month", utc_month("last_start"))
        )

    def update_bursts(batch_df: DataFrame, tag: str) -> None:
        starts_df = filter_started_sessions(
            filter_non_null_customer(batch_df)
        ).selectExpr(
            "customer_id",
            "started_at",
            "1L AS sessions",
            f"CAST(coalesce(data_used_mb, 0) AS {TOTAL_TYPE}) AS data_mb",
        )
        intervals_df = instants_to_intervals(
            starts_df, _CUSTOMER_KEY, "started_at", max_gap_micros, _BURST_SUM_COLUMNS
        )
        if table.is_new():
            table.replace(build_bursts(intervals_df), tag)
            return
        with temporarily(intervals_df) as incoming_df:
            min_month_expr = utc_month(
                f"timestamp_micros(unix_micros(min(first_at)) - {max_gap_micros})"
            )
            (min_month,) = incoming_df.select(min_month_expr.cast("string")).first()
            existing_df = table.read().where(
                col("month") >= lit(min_month).cast("date")
            )
            candidates_df = existing_df.join(
                broadcast_if_small(incoming_df.select(*_CUSTOMER_KEY).distinct()),
                _CUSTOMER_KEY,
                "left_semi",
            )
            candidate_intervals_df = candidates_df.selectExpr(
                "*",
                "first_start AS first_at",
                "last_start AS last_at",
                "0L AS new_parts",
            )
            combined_df = union_all(
                [candidate_intervals_df, incoming_df.selectExpr("*", "1L AS new_parts")]
            )
            with temporarily(build_bursts(combined_df, "new_parts")) as merged_df:
                changed_df = merged_df.where("new_parts > 0").drop("new_parts")
                with temporarily(
                    candidates_df.join(
                        merged_df.where("new_parts = 0"), _BURST_KEY, "left_anti"
                    )
                ) as superseded_df:
                    affected_partitions = table.partitions_of(
                        changed_df.unionByName(superseded_df)
                    )
                    unchanged_df = anti_join_keys(
                        table.read(affected_partitions),
                        superseded_df.select(*_BURST_KEY),
                    )
                    table.replace_partitions(
                        unchanged_df.unionByName(changed_df), affected_partitions, tag
                    )

    return start_table_stream(
        [table], sessions, update_bursts, every, pause_minutes=pause_minutes
    )


def _find_inactivity_gaps(intervals_df: DataFrame, threshold_micros: int) -> DataFrame:
    """Find gaps over the threshold after activity intervals, using the latest activity of any customer as "now"."""
    max_event_time = intervals_df.select(F.max("last_at")).scalar()
    gaps_df = intervals_df.selectExpr(
        "customer_id",
        "last_at AS silent_since",
        f"timestamp_micros(unix_micros(last_at) + {threshold_micros}) AS alert_at",
        "lead(first_at) OVER (PARTITION BY customer_id ORDER BY first_at) AS resumed_at",
    )
    return gaps_df.where(coalesce("resumed_at", max_event_time) > col("alert_at"))


def start_inactivity_alerts(
    billing: DataFrame,
    sessions: DataFrame,
    warehouse: Database,
    silent_days: int = 30,
    every: str | None = None,
) -> StreamingQuery:
    """Start a stream that maintains ``inactivity_alerts_table`` with gaps over ``silent_days`` across both inputs.

    The state is each customer's activity intervals, at most one per ``silent_days`` regardless of event volume.
    Any batch can advance event time for all customers, so the alerts are fully recomputed from the intervals.
    """
    alerts_table = inactivity_alerts_table(warehouse)
    intervals_table = get_state_database(alerts_table).table(
        "active_spells", "customer_id bigint, first_at timestamp, last_at timestamp"
    )
    threshold_micros = silent_days * DAY

    def update_alerts(batch_df: DataFrame, tag: str) -> None:
        incoming_df = instants_to_intervals(
            batch_df, _CUSTOMER_KEY, "occurred_at", threshold_micros
        )
        merged_df = intervals_table.replace(
            merge_intervals(
                incoming_df.unionByName(intervals_table.read()),
                _CUSTOMER_KEY,
                threshold_micros,
            ),
            tag,
        )
        alerts_table.replace(_find_inactivity_gaps(merged_df, threshold_micros), tag)

    events_df = activity(billing, sessions).select("customer_id", "occurred_at")
    return start_table_stream(
        [alerts_table, intervals_table],
        events_df,
        update_alerts,
        every,
        silent_days=silent_days,
    )
