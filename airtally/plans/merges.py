"""Upsert incoming records into existing tables.

Unlike imports, these jobs can update existing rows. Each deduplicates its input by id before joining
and commits its result atomically, so an interrupted job leaves either the old or the new table version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from airtally.plans.imports import route_records, rejects_table, standardize_records
from airtally.plans.incremental import read_matches_for_join, anti_join_keys
from airtally.schemas import BILLING, CUSTOMERS
from airtally.sources.records import keep_last, keep_latest_transactions, read_records
from airtally.sources.scratch import temporarily
from airtally.sources.tables import Database
from airtally.sources.targets import source_table


def merge_customers(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge deduplicated ``incoming`` customers into ``existing``, marking each inserted, updated or unchanged."""
    values_expr = f"struct({', '.join(CUSTOMERS.value_columns)})"
    action_expr = """
        CASE WHEN stored IS NULL THEN 'inserted'
             WHEN delivered IS NOT NULL AND NOT (delivered <=> stored) THEN 'updated'
             ELSE 'unchanged' END"""
    return (
        existing.selectExpr("customer_id", f"{values_expr} AS stored")
        .join(
            incoming.selectExpr("customer_id", f"{values_expr} AS delivered"),
            "customer_id",
            "full",
        )
        .selectExpr(
            "customer_id",
            "coalesce(delivered, stored) AS merged",
            f"{action_expr} AS action",
        )
        .select("customer_id", "merged.*", "action")
    )


def upsert_customers(database: Database, lines: DataFrame) -> DataFrame:
    """Upsert each customer's last valid record and return the table with each row's ``action``."""
    table = source_table(database, CUSTOMERS)
    records = keep_last(read_records(lines, CUSTOMERS), CUSTOMERS)
    return route_records(
        records,
        rejects_table(database, CUSTOMERS),
        lambda valid_df: table.replace(merge_customers(table.read(), valid_df)),
    )


def detect_billing_changes(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Mark incoming transactions as ``inserted`` or ``replaced``, dropping any older than the existing row."""
    return (
        standardize_records(incoming, BILLING)
        .join(
            existing.selectExpr("transaction_id", "transaction_date AS stored_date"),
            "transaction_id",
            "left",
        )
        .where("stored_date IS NULL OR transaction_date >= stored_date")
        .selectExpr("*", "IF(stored_date IS NULL, 'inserted', 'replaced') AS action")
    )


def upsert_billing(database: Database, lines: DataFrame) -> DataFrame:
    """Upsert each transaction's latest valid record and return the table with each row's ``action``.

    Only monthly partitions that gain or lose a row are rewritten. A table that still contains linked files
    is fully rewritten once to partition it.
    """
    table = source_table(database, BILLING)

    def mark_kept(df: DataFrame) -> DataFrame:
        return df.withColumn("action", lit("kept"))

    def upsert(valid_df: DataFrame) -> DataFrame:
        with temporarily(
            detect_billing_changes(
                read_matches_for_join(table, valid_df, BILLING.key), valid_df
            )
        ) as changes:
            replaced_keys = changes.where("action = 'replaced'").select(BILLING.key)

            def apply_changes(existing: DataFrame) -> DataFrame:
                return mark_kept(anti_join_keys(existing, replaced_keys)).unionByName(
                    changes.drop("stored_date")
                )

            if not table.is_divided():
                return table.replace(apply_changes(table.read()))
            affected_dates = changes.selectExpr(
                "explode(array_compact(array(transaction_date, stored_date))) AS transaction_date"
            )
            affected_partitions = table.partitions_of(affected_dates)
            unaffected_rows = table.read(
                [
                    month
                    for month in table.partitions()
                    if month not in affected_partitions
                ]
            )
            return table.replace_partitions(
                apply_changes(table.read(affected_partitions)), affected_partitions
            ).unionByName(mark_kept(unaffected_rows))

    return route_records(
        keep_latest_transactions(read_records(lines, BILLING)),
        rejects_table(database, BILLING),
        upsert,
    )
