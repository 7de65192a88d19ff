"""Checks for defects in stored transactions and sessions that key uniqueness does not prevent."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from airtally.activity import filter_payments, with_session_timestamps
from airtally.functions.times import SECOND, utc_date
from airtally.functions.totals import named_columns
from airtally.operators.ordered import filter_adjacent_pairs
from airtally.operators.skew import heavy_key_predicate, id_block, time_slices

_SESSION_DEFECTS = {
    "missing_time": "has_null_time",
    "unreadable_time": "has_bad_time",
    "reversed_time": "ended_at < started_at",
    "zero_length": "ended_at = started_at",
    "null_data": "data_used_mb IS NULL",
    "negative_data": "data_used_mb < 0",
    "null_customer": "customer_id IS NULL",
}


def session_defects(sessions: DataFrame) -> DataFrame:
    """Count defective sessions per UTC start date, using a null date for missing or unparseable start times.

    Sessions that differ only by id are grouped first. If a group has a customer id and both
    timestamps, all but one of its sessions count as duplicates (``logged_twice``).
    """
    session_groups = (
        with_session_timestamps(sessions)
        .groupBy(
            "customer_id",
            "started_at",
            "ended_at",
            "data_used_mb",
            *named_columns(
                has_null_time="start_time IS NULL OR end_time IS NULL",
                has_bad_time="(start_time IS NOT NULL AND started_at IS NULL)"
                " OR (end_time IS NOT NULL AND ended_at IS NULL)",
            ),
        )
        .agg(*named_columns(copies="count(*)"))
    )
    has_dedup_key = (
        "customer_id IS NOT NULL AND started_at IS NOT NULL AND ended_at IS NOT NULL"
    )
    return session_groups.groupBy(
        *named_columns(start_date=utc_date("started_at"))
    ).agg(
        *named_columns(
            sessions="sum(copies)",
            **{
                defect: f"sum(IF({condition}, copies, 0))"
                for defect, condition in _SESSION_DEFECTS.items()
            },
            logged_twice=f"sum(IF({has_dedup_key}, copies - 1, 0))",
        )
    )


def missing_transaction_ids(billing: DataFrame) -> DataFrame:
    """Return gaps in the transaction id sequence, with the transaction dates before and after each gap.

    Ids are compared in nested blocks, and each level reads only the boundary rows of its sub-blocks,
    so no window partition exceeds 2**19 rows regardless of the number or distribution of ids.
    """
    gaps = filter_adjacent_pairs(
        billing.select("transaction_id", "transaction_date"),
        keys=[],
        order=["transaction_id", "transaction_date"],
        condition="previous.transaction_id + 1 < transaction_id",
        heavy=lit(True),
        slices=[id_block("transaction_id", bits) for bits in (12, 29, 46)],
    )
    return gaps.selectExpr(
        "previous.transaction_id + 1 AS gap_start",
        "transaction_id - 1 AS gap_end",
        "CAST(CAST(transaction_id AS DECIMAL(20,0)) - previous.transaction_id - 1 AS DECIMAL(20,0)) AS missing_ids",
        "previous.transaction_date AS date_before",
        "transaction_date AS date_after",
    )


def double_charges(billing: DataFrame, within_seconds: int = 60) -> DataFrame:
    """Return payments made within ``within_seconds`` of a previous one with the same customer and amount.

    Rows with a skewed (customer, amount) key are compared within short time slices first.
    """
    charges = filter_payments(billing).select(
        "transaction_id", "customer_id", "amount", "transaction_date"
    )
    elapsed_micros = (
        "unix_micros(transaction_date) - unix_micros(previous.transaction_date)"
    )
    duplicates = filter_adjacent_pairs(
        charges,
        keys=["customer_id", "amount"],
        order=["transaction_date", "transaction_id"],
        condition=f"{elapsed_micros} <= {within_seconds * SECOND}",
        heavy=heavy_key_predicate(charges, "customer_id", "amount"),
        slices=time_slices("transaction_date", "transaction_id"),
    )
    return duplicates.selectExpr(
        "transaction_id",
        "previous.transaction_id AS previous_transaction_id",
        "customer_id",
        "amount",
        "transaction_date",
        f"({elapsed_micros}) / {SECOND} AS seconds_apart",
    )
