"""Streaming aggregations that maintain running totals per hour and country, and per customer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from airtally.activity import with_session_timestamps, filter_non_null_customer
from airtally.functions.rules import STANDARD_RULES, BusinessRules
from airtally.functions.text import HOME_COUNTRY
from airtally.functions.times import utc_hour, utc_month
from airtally.functions.totals import named_columns, sum_or_zero
from airtally.operators.frames import with_pushdown_barrier, union_all
from airtally.operators.skew import LookupTable
from airtally.plans.incremental import add_to_totals
from airtally.sources.scratch import temporarily
from airtally.sources.tables import Database, Table
from airtally.streaming.batches import start_table_stream, get_or_create_stream_id

UNKNOWN_COUNTRY = "Unknown"

_CUSTOMER_TOTALS = (
    "total_revenue",
    "total_transactions",
    "total_data_used_mb",
    "total_sessions",
)


def hourly_usage_table(warehouse: Database) -> Table:
    """Return the table of session, data and failure totals per start hour and customer country, partitioned by month."""
    schema = """
        hour_start timestamp, country string, sessions bigint, data_mb decimal(20,2),
        failed_sessions bigint, month date"""
    return warehouse.table("live_hourly_usage", schema, partition_by="month")


def customer_status_table(warehouse: Database) -> Table:
    """Return the table of per-customer totals and the labels derived from them."""
    schema = """
        customer_id bigint, total_revenue decimal(20,2), total_transactions bigint,
        total_data_used_mb decimal(20,2), total_sessions bigint,
        customer_segment string, churn_risk string, mismatch boolean"""
    return warehouse.table("live_customer_status", schema)


def start_hourly_usage(
    sessions: DataFrame,
    customers: DataFrame,
    warehouse: Database,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Aggregate incoming sessions into ``hourly_usage_table``. A session counts as failed unless it ends after it starts."""
    table = hourly_usage_table(warehouse)
    country_lookup = LookupTable.with_text(
        customers.select("customer_id", "country").fillna({"country": HOME_COUNTRY}),
        "customer_id",
        "country",
    )

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        started_sessions = (
            with_pushdown_barrier(with_session_timestamps(batch_df), "started_at")
            .where("started_at IS NOT NULL")
            .select(
                "session_id",
                "customer_id",
                "data_used_mb",
                *named_columns(
                    hour_start=utc_hour("started_at"),
                    failed="(ended_at > started_at) IS NOT TRUE",
                ),
            )
        )
        batch_totals = (
            country_lookup.attach(started_sessions, spread_by="session_id")
            .fillna({"country": UNKNOWN_COUNTRY})
            .groupBy("hour_start", "country")
            .agg(
                *named_columns(
                    sessions="count(*)",
                    data_mb=sum_or_zero("data_used_mb"),
                    failed_sessions="count_if(failed)",
                )
            )
            .withColumn("month", utc_month("hour_start"))
        )
        add_to_totals(table, batch_totals, ["month", "hour_start", "country"], tag)

    return start_table_stream([table], sessions, process_batch, trigger_interval)


def start_customer_status(
    billing: DataFrame,
    sessions: DataFrame,
    customers: DataFrame,
    warehouse: Database,
    rules: BusinessRules = STANDARD_RULES,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Update ``customer_status_table`` from a billing stream and a session stream.

    Spark's state store holds one row of totals per customer and emits the rows changed by each batch.
    These overwrite the matching rows in the table, which is initialized with zero totals for every customer.
    """
    table = customer_status_table(warehouse)

    def with_labels(totals: DataFrame) -> DataFrame:
        labels = named_columns(
            customer_segment=rules.segment(),
            churn_risk=rules.churn_risk(),
            mismatch=rules.mismatch(),
        )
        return totals.select("customer_id", *_CUSTOMER_TOTALS, *labels)

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        # Materializing the batch consumes every row, which Spark requires to commit its state.
        with temporarily(batch_df) as changed:
            joined = (
                table.read()
                .alias("stored")
                .join(changed.alias("changed"), "customer_id", "left")
            )
            merge_exprs = [
                f"coalesce(changed.{col_name}, stored.{col_name}) AS {col_name}"
                for col_name in _CUSTOMER_TOTALS
            ]
            table.replace(
                with_labels(joined.selectExpr("customer_id", *merge_exprs)), tag
            )

    if not table.exists():
        get_or_create_stream_id(table, {"rules": rules})
        table.replace(
            with_labels(
                customers.select("customer_id")
                .join(table.read(), "customer_id", "left")
                .fillna(0)
            )
        )

    events = union_all(
        [
            billing.selectExpr("customer_id", "false AS is_session", "amount"),
            sessions.selectExpr("customer_id", "true AS is_session", "data_used_mb"),
        ]
    )
    running_totals = (
        filter_non_null_customer(events)
        .groupBy("customer_id")
        .agg(
            *named_columns(
                total_revenue=sum_or_zero("amount"),
                total_transactions="count_if(NOT is_session)",
                total_data_used_mb=sum_or_zero("data_used_mb"),
                total_sessions="count_if(is_session)",
            )
        )
    )
    return start_table_stream(
        [table],
        running_totals,
        process_batch,
        trigger_interval,
        output_mode="update",
        rules=rules,
    )
