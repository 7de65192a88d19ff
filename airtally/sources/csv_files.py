"""Ingest CSV files as an extract: one row per line, with its file name and line number."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from airtally.functions.totals import named_columns
from airtally.operators.skew import LookupTable
from airtally.sources.scratch import temporarily


def _with_line_numbers(lines: DataFrame) -> DataFrame:
    """Add per-file line numbers: the position within the split plus the line count of all preceding splits."""
    cumulative_line_count = (
        "sum(size) OVER (PARTITION BY split.file ORDER BY split.start)"
    )
    split_offsets = (
        lines.groupBy("split")
        .agg(*named_columns(size="count(*)", last_serial="max(serial)"))
        .selectExpr("split", f"{cumulative_line_count} - last_serial AS shift")
    )
    return (
        LookupTable.of(split_offsets, "split")
        .attach(lines, spread_by="serial")
        .selectExpr(
            "split.file AS file_name",
            "serial + shift AS line_no",
            "delivered_at",
            "line",
        )
    )


@contextmanager
def picked_up(spark: SparkSession, path: str) -> Iterator[DataFrame]:
    """Yield the lines of a CSV file, directory or glob as an extract, valid only inside the ``with`` block.

    Large files are read in parallel splits, and each task assigns consecutive IDs to its lines.
    The lines are materialized with these IDs so that they stay stable across recomputation.
    ``delivered_at`` is the file's modification time.
    """
    raw_lines = spark.read.text(path).selectExpr(
        "struct(_metadata.file_path AS file, _metadata.file_block_start AS start) AS split",
        "_metadata.file_modification_time AS delivered_at",
        "monotonically_increasing_id() AS serial",
        "value AS line",
    )
    with temporarily(raw_lines) as lines:
        yield _with_line_numbers(lines)
