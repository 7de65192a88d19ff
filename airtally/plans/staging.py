"""Warehouse staging tables: raw or cleaned copies of the source tables."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame

from airtally.activity import with_session_timestamps
from airtally.functions.text import HOME_COUNTRY, lower_case, title_case
from airtally.functions.times import elapsed_seconds
from airtally.functions.totals import named_columns
from airtally.operators.dedup import last_per_key
from airtally.operators.frames import union_all
from airtally.schemas import BILLING, CUSTOMERS, SESSIONS
from airtally.session import run_concurrently
from airtally.sources.tables import Database

CLEANED_BILLING_TABLE = "stg_billing_deduplicated"


def clean_customers(
    customers: DataFrame, default_country: str = HOME_COUNTRY
) -> DataFrame:
    """Title-case names, lowercase emails and fill null countries with the default. Whitespace is not trimmed."""
    normalized = customers.withColumns(
        {"name": title_case("name"), "email": lower_case("email")}
    )
    return normalized.fillna({"country": default_country})


def get_latest_transactions(billing: DataFrame) -> DataFrame:
    """Deduplicate any DataFrame with the billing columns to one row per transaction id.

    Keeps the latest date, breaking ties by highest amount, then highest customer id. Nulls rank lowest.
    """
    return last_per_key(
        billing, ["transaction_id"], ["transaction_date", "amount", "customer_id"]
    )


def deduplicate_billing(warehouse: Database, billing: DataFrame) -> DataFrame:
    """Deduplicate a stored table with ``get_latest_transactions``, then overwrite and return the cleaned billing table."""
    transactions = billing.select(
        "transaction_id", "customer_id", "amount", "transaction_date"
    )
    return warehouse.table(CLEANED_BILLING_TABLE).replace(
        clean_billing(get_latest_transactions(transactions))
    )


def clean_billing(transactions: DataFrame) -> DataFrame:
    """Drop the currency column and fill null amounts with 0.

    Expects one row per transaction, as in the source table or the output of ``get_latest_transactions``.
    """
    projected = transactions.select(
        "transaction_id", "customer_id", "amount", "transaction_date"
    )
    return projected.fillna(0, ["amount"])


def clean_sessions(sessions: DataFrame) -> DataFrame:
    """Parse session timestamps and add a duration. Null usage and unknown or negative durations become 0."""
    return (
        with_session_timestamps(sessions)
        .select(
            "session_id",
            "customer_id",
            "data_used_mb",
            *named_columns(
                start_time="started_at",
                end_time="ended_at",
                session_duration_sec=elapsed_seconds("started_at", "ended_at"),
            ),
        )
        .fillna(0, ["data_used_mb", "session_duration_sec"])
    )


def replace_tables(
    warehouse: Database, tables: Mapping[str, DataFrame], tag: str = ""
) -> dict[str, DataFrame]:
    """Overwrite independent tables concurrently and return their stored contents by name."""
    writes = [
        partial(warehouse.table(name).replace, df, tag) for name, df in tables.items()
    ]
    return dict(zip(tables, run_concurrently(warehouse.spark, writes)))


def load_staging(
    warehouse: Database,
    customers: DataFrame,
    billing: DataFrame,
    sessions: DataFrame,
    tag: str = "",
) -> dict[str, DataFrame]:
    """Overwrite the three staging tables with raw copies and return them in argument order."""
    copies = {
        CUSTOMERS.staging_table: customers,
        BILLING.staging_table: billing,
        SESSIONS.staging_table: sessions,
    }
    return replace_tables(warehouse, copies, tag)


def load_cleaned_staging(
    warehouse: Database,
    customers: DataFrame,
    billing: DataFrame,
    sessions: DataFrame,
    tag: str = "",
) -> dict[str, DataFrame]:
    """Overwrite the three cleaned staging tables and return them in argument order."""
    cleaned = {
        CUSTOMERS.staging_table: clean_customers(customers),
        CLEANED_BILLING_TABLE: clean_billing(billing),
        SESSIONS.staging_table: clean_sessions(sessions),
    }
    return replace_tables(warehouse, cleaned, tag)


def count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``table_name`` and ``row_count`` for each table. Parquet counts come from footer metadata."""
    return union_all(
        df.selectExpr(f"'{name}' AS table_name", "count(*) AS row_count")
        for name, df in tables.items()
    )
