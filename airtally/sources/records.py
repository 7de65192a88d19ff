"""Parse delivered CSV lines into typed records, then validate and deduplicate them."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, expr
from pyspark.sql.types import StringType

from airtally.functions.fields import (
    null_if_missing,
    split_fields,
    try_cast_field,
    unquote,
)
from airtally.functions.totals import named_columns
from airtally.operators.dedup import first_per_key, last_per_key
from airtally.operators.frames import with_pushdown_barrier
from airtally.operators.skew import LookupTable
from airtally.schemas import FILE_ORDER, Source

# Columns that identify where a record came from.
LINEAGE_COLUMNS = (*FILE_ORDER, "delivered_at")

# A line's bit in the bitmask of its 64-line block. Bitmasks count distinct lines without shuffling every line.
LINE_BIT = "shiftleft(1L, INT(line_no & 63))"

LAYOUT_SCHEMA = "file_name string, positions array<int>"
REJECT_SCHEMA = "file_name string, line_no bigint, delivered_at timestamp, line string, reason string"


def parse_file_layouts(lines: DataFrame, source: Source) -> DataFrame:
    """Return the declared columns' positions for each file that has a line 1; null if the header is invalid."""
    num_columns = len(source.columns)
    header_names = array(
        *[unquote(f"get(fields, {index})") for index in range(num_columns)]
    )
    positions_sql = ", ".join(
        f"INT(array_position(names, '{column}')) - 1" for column in source.columns
    )
    return (
        lines.where("line_no = 1")
        .select("file_name", *named_columns(fields=split_fields("line")))
        .select("file_name", "fields", *named_columns(names=header_names))
        .selectExpr("file_name", "fields", f"array({positions_sql}) AS positions")
        .selectExpr(
            "file_name",
            f"IF(array_size(fields) = {num_columns} AND array_min(positions) >= 0, positions, NULL) AS positions",
        )
        .distinct()
    )


def parse_lines(lines: DataFrame, source: Source) -> DataFrame:
    """Parse and validate data lines already joined with their file's ``positions``; see ``read_records``."""
    columns = source.columns
    missing_value_sql = " OR ".join(
        f"{field.name}_text IS NULL" for field in source.schema if not field.nullable
    )
    bad_value_sql = " OR ".join(
        f"({field.name}_text IS NOT NULL AND {field.name} IS NULL)"
        for field in source.schema
        if not isinstance(field.dataType, StringType)
    )
    reason_sql = f"""
        CASE WHEN positions IS NULL THEN 'bad_header'
             WHEN NOT array_size(fields) <=> {len(columns)} THEN 'malformed'
             WHEN {missing_value_sql} THEN 'missing_value'
             WHEN {bad_value_sql} THEN 'bad_value' END"""
    parsed_df = (
        lines.withColumn("fields", split_fields("line"))
        .selectExpr(
            "*",
            *[
                f"get(fields, positions[{i}]) AS {name}_text"
                for i, name in enumerate(columns)
            ],
        )
        .withColumns({f"{name}_text": unquote(f"{name}_text") for name in columns})
        .withColumns(
            {f"{name}_text": null_if_missing(f"{name}_text") for name in columns}
        )
        .withColumns(
            {
                field.name: try_cast_field(f"{field.name}_text", field.dataType)
                for field in source.schema
            }
        )
        .selectExpr(*LINEAGE_COLUMNS, "line", *columns, f"{reason_sql} AS reason")
    )
    return with_pushdown_barrier(parsed_df, *columns, "reason")


def read_records(lines: DataFrame, source: Source) -> DataFrame:
    """Return one row per data line with its lineage, raw text, typed values and rejection ``reason``.

    Fields are mapped to columns using the header in line 1 of their file. ``reason`` is null for a
    valid record, and otherwise names the first failed check:

    - ``bad_header``: the file has no line 1 with exactly the declared column names;
    - ``malformed``: the line does not have the declared number of well-formed fields;
    - ``missing_value``: a non-nullable column has no value;
    - ``bad_value``: a value cannot be cast to its column's type.

    Rows are not deduplicated here: a line ingested twice produces two rows.
    """
    layout_lookup = LookupTable.of(parse_file_layouts(lines, source), "file_name")
    return parse_lines(
        layout_lookup.attach(lines.where("line_no <> 1"), spread_by="line_no"), source
    )


def valid_records(records: DataFrame) -> DataFrame:
    """Return the lineage columns and typed values of the valid records."""
    return records.where("reason IS NULL").drop("line", "reason")


def rejected_records(records: DataFrame) -> DataFrame:
    """Return the lineage columns, raw text and rejection reason of the invalid records."""
    return records.where("reason IS NOT NULL").select(
        *LINEAGE_COLUMNS, "line", "reason"
    )


def _deduplicate_by_key(
    records: DataFrame,
    key: str,
    dedup_fn: Callable[..., DataFrame],
    order_by: Sequence[str],
) -> DataFrame:
    """Deduplicate valid records by key and invalid ones by file and line, in one shuffle to avoid parsing twice."""
    keyed_df = records.withColumns(
        {
            key: expr(f"IF(reason IS NULL, {key}, NULL)"),
            "line": expr("IF(reason IS NULL, NULL, line)"),
            "invalid_line": expr(
                f"IF(reason IS NULL, NULL, struct({', '.join(FILE_ORDER)}))"
            ),
        }
    )
    return dedup_fn(keyed_df, [key, "invalid_line"], order_by).drop("invalid_line")


def keep_first(records: DataFrame, source: Source) -> DataFrame:
    """Keep the first valid record per key in file order, and one copy of each invalid line."""
    return _deduplicate_by_key(records, source.key, first_per_key, FILE_ORDER)


def keep_last(records: DataFrame, source: Source) -> DataFrame:
    """Keep the last valid record per key in file order, and one copy of each invalid line."""
    return _deduplicate_by_key(records, source.key, last_per_key, FILE_ORDER)


def keep_latest_transactions(records: DataFrame) -> DataFrame:
    """Deduplicate billing records like ``keep_last``, ordering by transaction date and then file order."""
    return _deduplicate_by_key(
        records, "transaction_id", last_per_key, ["transaction_date", *FILE_ORDER]
    )
