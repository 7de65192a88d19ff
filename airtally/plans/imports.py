"""Import CSV extracts into the source tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial
from typing import TypeVar

from pyspark.sql import DataFrame

from airtally.functions.text import normalize_currency
from airtally.functions.totals import named_columns
from airtally.operators.frames import coalesce_for_write, union_all
from airtally.operators.skew import id_block
from airtally.plans.incremental import read_matches_for_join
from airtally.schemas import BILLING, SOURCES, Source
from airtally.session import run_concurrently
from airtally.sources.records import (
    LINE_BIT,
    LINEAGE_COLUMNS,
    REJECT_SCHEMA,
    keep_first,
    read_records,
    rejected_records,
    valid_records,
)
from airtally.sources.scratch import temporarily
from airtally.sources.tables import Database, Table
from airtally.sources.targets import source_table

T = TypeVar("T")


def rejects_table(database: Database, source: Source) -> Table:
    """Return the table of all invalid records received so far, with their raw text and rejection reason."""
    return database.table(f"rejected_{source.name}", REJECT_SCHEMA)


def skipped_records_table(database: Database, source: Source) -> Table:
    """Return the table of records that the latest import skipped because their id already existed."""
    return database.table(f"already_stored_{source.name}", source.schema)


def standardize_records(records: DataFrame, source: Source) -> DataFrame:
    """Select the source table's columns and, for billing, normalize currency codes."""
    rows = records.select(*source.columns)
    return (
        rows.withColumn("currency", normalize_currency("currency"))
        if source is BILLING
        else rows
    )


def route_records(
    records: DataFrame,
    rejects: Table,
    process_valid: Callable[[DataFrame], T],
    tag: str = "",
) -> T:
    """Materialize deduplicated ``records``, pass valid ones to ``process_valid`` and append the rest to ``rejects``.

    Rejected records already written by an earlier attempt are not appended again.
    """
    with temporarily(records) as materialized:
        new_rejects = coalesce_for_write(
            rejected_records(materialized).join(
                rejects.read(), list(LINEAGE_COLUMNS), "left_anti"
            )
        )
        result, _ = run_concurrently(
            rejects.spark,
            [
                lambda: process_valid(valid_records(materialized)),
                lambda: rejects.append(new_rejects, tag),
            ],
        )
    return result


def import_extract(
    database: Database, source: Source, lines: DataFrame, tag: str = ""
) -> DataFrame:
    """Append the first valid record, in file order, for each new id and return the appended rows.

    The table is created if it is missing. Existing rows are never updated, so reimporting the same files
    appends nothing. Invalid records and records whose id already exists are written to separate tables.
    """
    return import_records(
        database, source, keep_first(read_records(lines, source), source), tag
    )


def import_records(
    database: Database, source: Source, deduplicated: DataFrame, tag: str = ""
) -> DataFrame:
    """Import records already deduplicated by ``keep_first``. See ``import_extract``."""
    table = source_table(database, source)
    table.create()

    def append_new_records(valid_df: DataFrame) -> DataFrame:
        rows = standardize_records(valid_df, source)
        if not (table.is_new() or table.has_write(tag)):
            skipped = coalesce_for_write(
                rows.join(
                    read_matches_for_join(table, rows, source.key),
                    source.key,
                    "left_semi",
                )
            )
            rows = rows.join(
                skipped_records_table(database, source).replace(skipped),
                source.key,
                "left_anti",
            )
        return table.append(rows, tag)

    return route_records(
        deduplicated, rejects_table(database, source), append_new_records, tag
    )


def import_all(database: Database, extracts: Mapping[str, DataFrame]) -> None:
    """Import all sources concurrently from ``extracts``, which is keyed by source name."""
    run_concurrently(
        database.spark,
        [
            partial(import_extract, database, source, extracts[source.name])
            for source in SOURCES
        ],
    )


def is_import_finished(database: Database, source: Source, tag: str) -> bool:
    """Return whether the import with this tag has committed to both the source and rejects tables."""
    return source_table(database, source).has_write(tag) and rejects_table(
        database, source
    ).has_write(tag)


def summarize_import(
    database: Database, source: Source, lines: DataFrame, appended: DataFrame
) -> DataFrame:
    """Return one row reconciling the record counts of the import that just wrote ``appended``.

    A record is ``invalid``, ``repeated`` (a valid duplicate of an earlier id), ``already_stored`` or
    ``appended``. Counts come from the stored tables; a line ingested twice is counted once.
    """
    line_bitmasks = union_all(
        [
            lines.where("line_no <> 1").selectExpr(
                *LINEAGE_COLUMNS, f"{LINE_BIT} AS delivered"
            ),
            rejects_table(database, source)
            .read()
            .selectExpr(*LINEAGE_COLUMNS, f"{LINE_BIT} AS rejected"),
        ]
    )
    line_counts = line_bitmasks.groupBy(
        "file_name", "delivered_at", id_block("line_no", bits=6)
    ).agg(
        *named_columns(
            records="bit_count(bit_or(delivered))",
            invalid="bit_count(bit_or(delivered) & bit_or(rejected))",
        )
    )
    counts = union_all(
        [
            line_counts.select("records", "invalid"),
            skipped_records_table(database, source)
            .read()
            .selectExpr("1 AS already_stored"),
            appended.selectExpr("1 AS appended"),
            source_table(database, source).read().selectExpr("1 AS rows_after"),
        ]
    )
    return counts.agg(
        *named_columns(
            **{column: f"coalesce(sum({column}), 0)" for column in counts.columns}
        )
    ).selectExpr(
        f"'{source.table}' AS table_name",
        "records",
        "invalid",
        "records - invalid - already_stored - appended AS repeated",
        "already_stored",
        "appended",
        "rows_after",
    )
