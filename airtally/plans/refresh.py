"""Incremental refresh of warehouse tables from newly imported source data.

A refreshed table's latest write is tagged with the versions of the source tables that it covers.
A refresh reads only the rows appended after those versions and advances the tag in the same
write, so a repeated or interrupted refresh never double-counts. After a billing merge, only the affected
months are recomputed. If a source has changed in any other way, or the table has no such
tag or was built with different business rules, the table is fully rebuilt.
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, map_filter

from airtally.functions.rules import STANDARD_RULES, BusinessRules
from airtally.functions.totals import TOTAL_TYPE, named_columns
from airtally.operators.frames import union_all
from airtally.plans import marts
from airtally.plans.incremental import add_to_totals
from airtally.schemas import BILLING, SESSIONS, SOURCES, Source
from airtally.sources.tables import Database, Table
from airtally.sources.targets import source_table

# Additive totals for every customer id seen, including ids with no customer record.
TOTALS_TABLE = "customer_activity_totals"

# Measures stored in the totals table for each month in which a customer was billed.
_BILLING_MEASURE_TYPES = {"total_revenue": TOTAL_TYPE, "total_transactions": "bigint"}


@dataclass(frozen=True)
class _SourceChange:
    """A change to a source table: the ``replaced`` partitions were cleared, then ``rows`` were added."""

    rows: DataFrame
    replaced: list[str]

    @classmethod
    def of(cls, table: Table, since_version: int) -> _SourceChange | None:
        """Return the change after ``since_version``, or None if the whole table was overwritten."""
        if (appended := table.appended_since(since_version)) is not None:
            return cls(appended, [])
        partitions = table.partitions_changed_since(since_version)
        return None if partitions is None else cls(table.read(partitions), partitions)


class _PendingChanges:
    """Source table changes that have not yet been applied to a derived table."""

    def __init__(
        self,
        target: Table,
        database: Database,
        sources: Sequence[Source],
        rules: BusinessRules | None = None,
    ):
        self._prefix = (
            f"covers{zlib.crc32(repr(rules).encode()):08x}" if rules else "covers"
        )
        self.tables = [source_table(database, source).pinned() for source in sources]
        self.tag = "-".join(
            [self._prefix, *(str(table.version()) for table in self.tables)]
        )
        self._covered = target.last_tag()

    def is_empty(self) -> bool:
        return self._covered == self.tag

    def _versions(self) -> list[int]:
        prefix, *versions = self._covered.split("-")
        return [int(version) for version in versions] if prefix == self._prefix else []

    def changes(self) -> list[_SourceChange] | None:
        """Return the change to each source, or None if a full rebuild is required."""
        changes = [
            _SourceChange.of(table, version)
            for table, version in zip(self.tables, self._versions())
        ]
        return None if not changes or None in changes else changes

    def everything(self) -> list[DataFrame]:
        """Read all rows of each source for a full rebuild."""
        return [table.read() for table in self.tables]


def refresh_monthly_revenue(database: Database, warehouse: Database) -> DataFrame:
    """Refresh and return the monthly revenue table, which is partitioned by month.

    ``month_refreshed`` flags the rows in partitions written by this call.
    """
    table = warehouse.table(
        marts.MONTHLY_REVENUE_TABLE, marts.MONTHLY_REVENUE_SCHEMA, partition_by="month"
    )
    previous_version = table.version()
    pending = _PendingChanges(table, database, [BILLING])
    if not pending.is_empty():
        (billing_change,) = pending.changes() or [None]
        if billing_change is None:
            table.replace(
                marts.aggregate_monthly_revenue(*pending.everything()), pending.tag
            )
        elif billing_change.replaced:
            table.replace_partitions(
                marts.aggregate_monthly_revenue(billing_change.rows),
                billing_change.replaced,
                pending.tag,
            )
        else:
            add_to_totals(
                table,
                marts.aggregate_monthly_revenue(billing_change.rows),
                ["customer_id", "month"],
                pending.tag,
            )
    refreshed_months = table.partitions(since=previous_version)
    return table.read().withColumn(
        "month_refreshed", col("month").isin(refreshed_months)
    )


def _aggregate_activity_totals(
    billing: DataFrame, sessions: DataFrame, rules: BusinessRules
) -> DataFrame:
    """Build totals table rows. ``billed`` is a small map keyed by month, so months can be counted and replaced."""
    monthly_map = "map_from_entries(collect_list(struct(month, struct(total_revenue, total_transactions))))"
    billing_totals = (
        marts.aggregate_monthly_revenue(billing)
        .groupBy("customer_id")
        .agg(*named_columns(billed=monthly_map))
    )
    return billing_totals.join(
        marts.sum_session_measures(marts.session_buckets(sessions, rules)),
        "customer_id",
        "full",
    )


def _null_safe_add(left: str, right: str, data_type: str) -> str:
    """Return SQL that adds two totals, falling back to the other operand if one is null."""
    return f"coalesce(CAST({left} + {right} AS {data_type}), {left}, {right})"


def _add_billing_totals(left: str, right: str) -> str:
    sums = (
        f"{_null_safe_add(f'{left}.{name}', f'{right}.{name}', dtype)} AS {name}"
        for name, dtype in _BILLING_MEASURE_TYPES.items()
    )
    return f"struct({', '.join(sums)})"


def _merge_activity_totals(old: DataFrame, new: DataFrame) -> DataFrame:
    """Sum two ``_aggregate_activity_totals`` results per customer."""
    merged_map = f"map_zip_with(old.billed, new.billed, (month, one, other) -> {_add_billing_totals('one', 'other')})"
    sums = {
        name: _null_safe_add(f"old.{name}", f"new.{name}", dtype)
        for name, dtype in old.drop("customer_id", "billed").dtypes
    }
    joined = old.alias("old").join(new.alias("new"), "customer_id", "full")
    return joined.select(
        "customer_id",
        *named_columns(
            billed=f"coalesce({merged_map}, old.billed, new.billed)", **sums
        ),
    )


def _refresh_totals(
    database: Database, warehouse: Database, rules: BusinessRules
) -> DataFrame:
    table = warehouse.table(TOTALS_TABLE)
    pending = _PendingChanges(table, database, [BILLING, SESSIONS], rules)
    if pending.is_empty():
        return table.read()
    changes = pending.changes()
    if changes is None:
        return table.replace(
            _aggregate_activity_totals(*pending.everything(), rules), pending.tag
        )
    billing_change, sessions_change = changes
    existing_totals = table.read().withColumn(
        "billed",
        map_filter("billed", lambda month, _: ~month.isin(billing_change.replaced)),
    )
    return table.replace(
        _merge_activity_totals(
            existing_totals,
            _aggregate_activity_totals(
                billing_change.rows, sessions_change.rows, rules
            ),
        ),
        pending.tag,
    )


def _derive_measures(totals: DataFrame) -> DataFrame:
    """Sum the billing totals across months and derive the averages."""
    null_fields = ", ".join(
        f"CAST(NULL AS {dtype}) AS {name}"
        for name, dtype in _BILLING_MEASURE_TYPES.items()
    )
    overall = f"aggregate(map_values(billed), struct({null_fields}), (one, other) -> {_add_billing_totals('one', 'other')})"
    sums = totals.select(
        "*",
        *named_columns(overall=overall, active_months="array_size(map_keys(billed))"),
    )
    return marts.with_average_duration(marts.with_arpu(sums.select("*", "overall.*")))


def refresh_user_analytics(
    database: Database, warehouse: Database, rules: BusinessRules = STANDARD_RULES
) -> DataFrame:
    """Upsert the analytics rows of customers who are new or have new activity, and return the table.

    Processed sessions are not reread, and processed transactions are reread only for months changed by a merge.
    After a merge, all rows are rebuilt from the totals table. That table also covers ids that have no
    customer record yet, so a late-arriving customer record picks up its earlier activity.
    """
    table = warehouse.table(marts.ANALYTICS_TABLE)
    pending = _PendingChanges(table, database, SOURCES, rules)
    if pending.is_empty():
        return table.read()

    totals = _derive_measures(_refresh_totals(database, warehouse, rules))
    customers = pending.tables[0].read()
    changes = pending.changes()
    if changes is None or any(change.replaced for change in changes):
        return table.replace(
            marts.build_analytics(customers, totals, rules=rules), pending.tag
        )

    affected_ids = union_all(
        change.rows.select("customer_id") for change in changes
    ).distinct()
    updated = marts.build_analytics(
        customers.join(affected_ids, "customer_id", "left_semi"), totals, rules=rules
    )
    unaffected = table.read().join(affected_ids, "customer_id", "left_anti")
    return table.replace(unaffected.unionByName(updated), pending.tag)
