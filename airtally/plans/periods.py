"""Read billing transactions by time range, using partition pruning to avoid a full table scan."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from airtally.schemas import BILLING
from airtally.sources.tables import Database
from airtally.sources.targets import source_table


def partition_billing_by_month(database: Database) -> None:
    """Partition the billing table by month if it contains linked files. Imports and merges preserve this layout."""
    table = source_table(database, BILLING)
    if not table.is_divided():
        table.replace(table.read())


def _to_utc(timestamp: datetime) -> datetime:
    return (
        timestamp.astimezone(timezone.utc)
        if timestamp.tzinfo
        else timestamp.replace(tzinfo=timezone.utc)
    )


def read_transactions_between(
    database: Database, start: datetime, end: datetime
) -> DataFrame:
    """Return the transactions in ``[start, end)``, treating naive datetimes as UTC.

    Nothing is written. If the table is partitioned, only the months overlapping the range are listed and read.
    """
    table, start, end = (
        source_table(database, BILLING).pinned(),
        _to_utc(start),
        _to_utc(end),
    )
    inclusive_end = end - timedelta(microseconds=1) if end > start else start
    first_month, last_month = (
        timestamp.date().replace(day=1).isoformat()
        for timestamp in (start, inclusive_end)
    )
    months = [
        month for month in table.partitions() if first_month <= month <= last_month
    ]
    lower_bound, upper_bound = (
        expr(f"TIMESTAMP'{timestamp.isoformat()}'") for timestamp in (start, end)
    )
    transactions = table.read(months if table.is_divided() else None)
    return transactions.where(
        (col("transaction_date") >= lower_bound)
        & (col("transaction_date") < upper_bound)
    )
