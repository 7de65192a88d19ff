"""Streaming jobs over delivered CSV lines: session import and monthly revenue with corrections."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, struct
from pyspark.sql.streaming import StreamingQuery

from airtally.activity import with_session_timestamps, filter_non_null_customer
from airtally.functions.rules import STANDARD_RULES, BusinessRules
from airtally.functions.times import utc_date, utc_month
from airtally.functions.totals import named_columns, sum_or_zero
from airtally.operators.frames import coalesce_for_write, union_all
from airtally.operators.skew import LookupTable
from airtally.plans.imports import route_records, rejects_table
from airtally.plans.incremental import (
    add_to_totals,
    read_matches_for_join,
    anti_join_keys,
)
from airtally.plans.marts import MONTHLY_REVENUE_SCHEMA, with_session_type
from airtally.schemas import BILLING, EXTRACT_SCHEMA, SESSIONS, Source
from airtally.sources import records
from airtally.sources.scratch import temporarily
from airtally.sources.tables import Database, Table
from airtally.streaming.batches import (
    BatchHandler,
    start_table_stream,
    get_state_database,
)

# Field order matters: structs are compared field by field to determine the latest billing record.
_BILLING_RECORD_TYPE = "struct<transaction_date timestamp, file_name string, line_no bigint, customer_id bigint, amount decimal(10,2)>"

log = logging.getLogger(__name__)


def sessions_table(warehouse: Database) -> Table:
    """Return the table with one row per session, including type and lineage, partitioned by first delivery date."""
    schema = """
        session_id bigint, customer_id bigint, data_used_mb decimal(10,2), start_time timestamp,
        end_time timestamp, session_duration_sec bigint, session_type string,
        file_name string, line_no bigint, first_delivered date"""
    return warehouse.table(
        "live_sessions", schema, partition_by="first_delivered", order_by="session_id"
    )


def monthly_revenue_table(warehouse: Database) -> Table:
    """Return the table of monthly revenue and transactions per customer, using each transaction's latest record."""
    return warehouse.table(
        "live_monthly_revenue", MONTHLY_REVENUE_SCHEMA, partition_by="month"
    )


def _pending_lines_table(table: Table) -> Table:
    return get_state_database(table).table("lines_without_header", EXTRACT_SCHEMA)


def read_stream_rejects(warehouse: Database, source: Source) -> DataFrame:
    """Return the lines that the source's stream has not ingested: invalid lines and those awaiting a header.

    Pending lines are reported as ``bad_header``, as in a batch import, until their header arrives.
    """
    table = (
        sessions_table(warehouse)
        if source is SESSIONS
        else monthly_revenue_table(warehouse)
    )
    pending_df = (
        _pending_lines_table(table)
        .read()
        .distinct()
        .withColumn("reason", lit("bad_header"))
    )
    return union_all([rejects_table(warehouse, source).read(), pending_df])


def _start_record_stream(
    lines: DataFrame,
    source: Source,
    deduplicate: Callable[[DataFrame], DataFrame],
    batch_handler: BatchHandler,
    warehouse: Database,
    tables: Sequence[Table],
    every: str | None,
    **parameters: object,
) -> StreamingQuery:
    """Parse and deduplicate each batch, passing valid records to ``batch_handler`` and quarantining invalid ones.

    A line cannot be parsed until its file's header arrives, so it is buffered in a pending table.
    That table is written last, so that a replayed batch sees the same pending lines as before.
    """
    layouts = get_state_database(tables[0]).table("layouts", records.LAYOUT_SCHEMA)
    pending = _pending_lines_table(tables[0])
    rejects = rejects_table(warehouse, source)

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        if pending.has_write(tag):
            return
        layouts.append(
            records.parse_file_layouts(batch_df, source).join(
                layouts.read(), "file_name", "left_anti"
            ),
            tag,
        )
        layouts_df = layouts.read().selectExpr("*", "true AS has_header")
        joined_df = LookupTable(layouts_df, "file_name", layouts_df.count()).attach(
            batch_df.where("line_no <> 1").unionByName(pending.read()),
            spread_by="line_no",
        )
        deduplicated_df = deduplicate(
            records.parse_lines(joined_df.where("has_header"), source)
        )
        route_records(
            deduplicated_df, rejects, lambda valid_df: batch_handler(valid_df, tag), tag
        )
        if pending_count := pending.replace(
            joined_df.where("has_header IS NULL").select(*batch_df.columns), tag
        ).count():
            log.warning(
                "%d %s lines are waiting for the header of their file",
                pending_count,
                source.name,
            )

    return start_table_stream(
        [*tables, layouts, pending, rejects], lines, process_batch, every, **parameters
    )


def start_session_import(
    lines: DataFrame,
    warehouse: Database,
    rules: BusinessRules = STANDARD_RULES,
    every: str | None = None,
) -> StreamingQuery:
    """Start a stream that upserts each session's first valid record in file order into ``sessions_table``.

    New ids are appended. A partition is rewritten only when a late record precedes the stored one
    in file order. Both steps are idempotent, so they need no tags.
    """
    table = sessions_table(warehouse)
    columns = table.schema.fieldNames()

    def upsert_sessions(valid_df: DataFrame, _tag: str) -> None:
        incoming_df = (
            with_session_type(with_session_timestamps(valid_df), rules)
            .drop("start_time", "end_time")
            .withColumnsRenamed({"started_at": "start_time", "ended_at": "end_time"})
        )
        existing_df = read_matches_for_join(table, valid_df, "session_id").selectExpr(
            "session_id", "struct(file_name, line_no) AS stored_from", "first_delivered"
        )
        with temporarily(
            coalesce_for_write(incoming_df.join(existing_df, "session_id"))
        ) as matched_df:
            updates_df = matched_df.where(
                "struct(file_name, line_no) < stored_from"
            ).select(*columns)
            if affected_partitions := table.partitions_of(updates_df):
                unchanged_df = anti_join_keys(
                    table.read(affected_partitions), updates_df.select("session_id")
                )
                table.replace_partitions(
                    unchanged_df.unionByName(updates_df), affected_partitions
                )
            inserts_df = incoming_df.join(matched_df, "session_id", "left_anti")
            table.append(
                inserts_df.withColumn(
                    "first_delivered", utc_date("delivered_at")
                ).select(*columns)
            )

    deduplicate = partial(records.keep_first, source=SESSIONS)
    return _start_record_stream(
        lines,
        SESSIONS,
        deduplicate,
        upsert_sessions,
        warehouse,
        [table],
        every,
        rules=rules,
    )


def latest_entries(ledger: DataFrame) -> DataFrame:
    """Return each transaction's latest record, aliased as ``superseded`` for comparison with incoming records."""
    return ledger.groupBy("transaction_id").agg(
        *named_columns(superseded="max(record)")
    )


def start_monthly_revenue(
    lines: DataFrame, warehouse: Database, every: str | None = None
) -> StreamingQuery:
    """Start a stream that maintains ``monthly_revenue_table``, with corrections replacing earlier records.

    Whenever a transaction has a new latest record, it is appended to a ledger along with the record it
    supersedes. The batch's entries are then applied as deltas: new records are added, superseded ones subtracted.
    """
    revenue_table = monthly_revenue_table(warehouse)
    ledger_schema = f"transaction_id bigint, record {_BILLING_RECORD_TYPE}, superseded {_BILLING_RECORD_TYPE}"
    ledger = get_state_database(revenue_table).table(
        "ledger", ledger_schema, order_by="transaction_id"
    )
    record_fields = ledger.schema["record"].dataType.fieldNames()

    def update_revenue(valid_df: DataFrame, tag: str) -> None:
        incoming_df = valid_df.select(
            "transaction_id", *named_columns(record=struct(*record_fields))
        )
        existing_df = read_matches_for_join(
            ledger, incoming_df, "transaction_id", latest_entries
        )
        joined_df = incoming_df.join(existing_df, "transaction_id", "left")
        new_entries_df = ledger.append(
            joined_df.where("superseded IS NULL OR record > superseded"), tag
        )

        signed_records_df = new_entries_df.selectExpr(
            "explode(map(1, record, -1, superseded)) AS (sign, booked)"
        )
        deltas_df = (
            filter_non_null_customer(signed_records_df.select("sign", "booked.*"))
            .groupBy("customer_id", *named_columns(month=utc_month("transaction_date")))
            .agg(
                *named_columns(
                    total_revenue=sum_or_zero("sign * amount"),
                    total_transactions="sum(sign)",
                )
            )
        )
        add_to_totals(
            revenue_table,
            deltas_df,
            ["customer_id", "month"],
            tag,
            keep="total_transactions > 0",
        )

    deduplicate = records.keep_latest_transactions
    return _start_record_stream(
        lines,
        BILLING,
        deduplicate,
        update_revenue,
        warehouse,
        [revenue_table, ledger],
        every,
    )
