"""Restatements of previously reported monthly revenue caused by each billing delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame

from airtally.activity import filter_non_null_customer
from airtally.functions.times import utc_month
from airtally.functions.totals import TOTAL_TYPE, named_columns, sum_or_zero
from airtally.operators.dedup import last_per_key
from airtally.operators.frames import union_all
from airtally.plans.incremental import scan_candidate_matches
from airtally.schemas import FILE_ORDER
from airtally.sources.records import valid_records
from airtally.sources.scratch import materialize


def revenue_restatements(billing: DataFrame, records: DataFrame) -> DataFrame:
    """Return revenue before, ``added`` by new IDs, ``corrected`` and after, per delivery and affected UTC month.

    The current version of a transaction is the record with the latest transaction date so far, with ties broken by
    latest arrival. Each delivery is first deduplicated by ID, so an ID has at most one row per delivery.
    Only existing rows with an incoming ID are shuffled; the rest contribute as monthly aggregates.
    """
    valid = valid_records(records).drop("currency")
    deduplicated = materialize(
        last_per_key(
            valid, ["transaction_id", "delivered_at"], ["transaction_date", *FILE_ORDER]
        )
    )
    prior_versions_window = "PARTITION BY transaction_id ORDER BY delivered_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    adjustments = (
        union_all(
            [
                deduplicated,
                scan_candidate_matches(
                    billing.drop("currency"), deduplicated, "transaction_id"
                )[0],
            ]
        )
        .selectExpr(
            "*",
            "struct(transaction_date, delivered_at AS arrived, customer_id, amount) AS record",
        )
        .selectExpr(
            "delivered_at",
            "record",
            f"max(record) OVER ({prior_versions_window}) AS counted",
        )
        .where("delivered_at IS NOT NULL AND (counted IS NULL OR record > counted)")
        .selectExpr(
            "delivered_at",
            "counted IS NULL AS is_new",
            "explode(map(1, record, -1, counted)) AS (sign, booked)",
        )
        .selectExpr(
            "delivered_at",
            "is_new",
            "booked.customer_id",
            "booked.transaction_date",
            "sign * booked.amount AS amount",
        )
    )
    running_revenue = "sum(change) OVER (PARTITION BY month ORDER BY delivered_at)"
    return (
        filter_non_null_customer(union_all([adjustments, billing]))
        .groupBy("delivered_at", *named_columns(month=utc_month("transaction_date")))
        .agg(
            *named_columns(
                change=sum_or_zero("amount"),
                added=sum_or_zero("amount", "is_new"),
                corrected=sum_or_zero("amount", "NOT is_new"),
            )
        )
        .selectExpr(
            "delivered_at",
            "month",
            f"CAST({running_revenue} - change AS {TOTAL_TYPE}) AS revenue_before",
            "added",
            "corrected",
            f"CAST({running_revenue} AS {TOTAL_TYPE}) AS revenue_after",
        )
        .where("added <> 0 OR corrected <> 0")
    )
