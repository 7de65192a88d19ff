"""Checks on delivered files for invalid records, duplicate keys and late arrivals.

Each function takes the output of ``read_records`` for one source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from airtally.activity import filter_started_sessions
from airtally.functions.times import utc_date, utc_month
from airtally.functions.totals import named_columns, sum_or_zero
from airtally.operators.skew import LookupTable
from airtally.schemas import BILLING, FILE_ORDER, SESSIONS, Source
from airtally.sources.records import (
    LINEAGE_COLUMNS,
    keep_first,
    rejected_records,
    valid_records,
)
from airtally.sources.scratch import materialize, temporarily

QUARANTINE_TABLE = "extract_rejects"


def rejects(records: DataFrame, source: Source) -> DataFrame:
    """Return each distinct invalid record with its raw line and first rejection reason."""
    invalid = rejected_records(records).distinct()
    return invalid.selectExpr(
        f"'{source.name}' AS source", *FILE_ORDER, "line", "reason"
    )


def duplicate_keys(records: DataFrame, source: Source) -> DataFrame:
    """Return the ids with multiple valid records. ``versions`` is 1 if they are exact duplicates.

    ``last_differs`` flags ids for which an import, which keeps the first record, misses an update. Lines are
    parsed once. Distinct counts are expensive, so an id-only pass first narrows the input to duplicate keys.
    """
    content = f"struct({', '.join(source.value_columns)}) AS content"
    with temporarily(
        valid_records(records).selectExpr(
            f"{source.key} AS record_id", *FILE_ORDER, content
        )
    ) as valid:
        duplicate_ids = LookupTable.of(
            valid.groupBy("record_id").count().where("count > 1").drop("count"),
            "record_id",
        )
        duplicates = materialize(
            duplicate_ids.attach(valid, spread_by="line_no", how="inner").distinct()
        )
    sort_key = f"struct({', '.join(FILE_ORDER)}, content)"
    return (
        duplicates.groupBy(*named_columns(source=f"'{source.name}'"), "record_id")
        .agg(
            *named_columns(
                records="count(*)",
                files="count(DISTINCT file_name)",
                versions="count(DISTINCT content)",
                last_differs=f"NOT (min({sort_key}).content <=> max({sort_key}).content)",
            )
        )
        .where("records > 1")
    )


def dedup_policy_impact(billing_records: DataFrame) -> DataFrame:
    """Compare transaction counts and revenue per UTC month under three billing deduplication policies.

    ``distinct`` drops only exact duplicates, so it counts every retry. ``first`` is the policy used by
    imports, and ``latest`` the one used by staging and merges. The differences show each policy's impact.
    """
    position = f"struct({', '.join(FILE_ORDER)})"
    versions = materialize(
        valid_records(billing_records)
        .groupBy(*BILLING.columns)
        .agg(
            *named_columns(first_seen=f"min({position})", last_seen=f"max({position})")
        )
        .selectExpr(
            "transaction_id",
            "first_seen",
            "last_seen",
            "struct(transaction_date, amount) AS booked",
        )
    )
    deduplicated = versions.groupBy("transaction_id").agg(
        *named_columns(
            first="min_by(booked, first_seen)",
            latest="max_by(booked, struct(booked.transaction_date, last_seen))",
        )
    )
    aggregations = {}
    for policy in ("distinct", "first", "latest"):
        aggregations[f"{policy}_transactions"] = f"count_if(policy = '{policy}')"
        aggregations[f"{policy}_revenue"] = sum_or_zero(
            "booked.amount", f"policy = '{policy}'"
        )
    return (
        deduplicated.unpivot([], ["first", "latest"], "policy", "booked")
        .unionByName(versions.selectExpr("'distinct' AS policy", "booked"))
        .groupBy(*named_columns(month=utc_month("booked.transaction_date")))
        .agg(*named_columns(**aggregations))
    )


def _get_event_times(records: DataFrame, source: Source) -> DataFrame:
    """Return the delivery time and event time of the first valid record for each id."""
    time_column = {BILLING.name: "transaction_date", SESSIONS.name: "start_time"}[
        source.name
    ]
    first_records = valid_records(
        keep_first(
            records.select(source.key, *LINEAGE_COLUMNS, time_column, "line", "reason"),
            source,
        )
    )
    if source is SESSIONS:
        return filter_started_sessions(first_records).selectExpr(
            "delivered_at", "started_at AS occurred_at"
        )
    return first_records.selectExpr("delivered_at", f"{time_column} AS occurred_at")


def late_arrivals(
    records: DataFrame, source: Source, late_after_days: int = 7
) -> DataFrame:
    """Report late record counts and maximum lag per delivery date and event month, for billing or sessions."""
    return (
        _get_event_times(records, source)
        .select(
            *named_columns(
                delivery_date=utc_date("delivered_at"),
                event_date=utc_date("occurred_at"),
            )
        )
        .selectExpr(
            f"'{source.name}' AS source",
            "delivery_date",
            "trunc(event_date, 'MONTH') AS event_month",
            "datediff(delivery_date, event_date) AS lag_days",
        )
        .groupBy("source", "delivery_date", "event_month")
        .agg(
            *named_columns(
                records="count(*)",
                late_records=f"count_if(lag_days > {late_after_days})",
                max_lag_days="max(lag_days)",
            )
        )
    )
