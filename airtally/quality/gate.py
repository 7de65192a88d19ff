"""Pre-run validation of delivered files, so the warehouse is never rebuilt with a file missing or unusable."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from airtally.functions.totals import named_columns
from airtally.operators.frames import union_all
from airtally.operators.skew import LookupTable, id_block
from airtally.schemas import SOURCES, Source
from airtally.session import run_concurrently
from airtally.sources import files
from airtally.sources.records import LINE_BIT, parse_file_layouts, parse_lines
from airtally.sources.scratch import materialize

# Maximum number of files listed in a rejection error. The log lists all of them.
_MAX_REPORTED_FILES = 50

log = logging.getLogger(__name__)


class DeliveryRefused(Exception):
    """Raised when a delivered file is unusable or an extract has no files."""


def file_verdicts(lines: DataFrame, source: Source) -> DataFrame:
    """Return each file's record counts, first rejected line and ``verdict``.

    A file is ``unusable`` if it lacks a valid header or all its records are rejected, ``partial`` if some are,
    and otherwise ``clean``. Lines are counted with one bitmap per 64-line block, so a line read twice counts once.
    """
    layouts = LookupTable.of(parse_file_layouts(lines, source), "file_name")
    block_counts = (
        parse_lines(
            layouts.attach(lines.where("line_no <> 1"), spread_by="line_no"), source
        )
        .groupBy("file_name", id_block("line_no", bits=6).alias("block"))
        .agg(
            *named_columns(
                records=f"bit_count(bit_or({LINE_BIT}))",
                rejected=f"bit_count(bit_or({LINE_BIT}) FILTER (WHERE reason IS NOT NULL))",
                first="min(struct(line_no, reason)) FILTER (WHERE reason IS NOT NULL)",
            )
        )
    )
    verdict = """
        CASE WHEN NOT has_header OR (records > 0 AND rejected = records) THEN 'unusable'
             WHEN rejected > 0 THEN 'partial' ELSE 'clean' END"""
    return (
        union_all(
            [
                block_counts,
                layouts.table.selectExpr(
                    "file_name", "positions IS NOT NULL AS has_header"
                ),
            ]
        )
        .groupBy("file_name")
        .agg(
            *named_columns(
                records="coalesce(sum(records), 0)",
                rejected="coalesce(sum(rejected), 0)",
                first="min(first)",
                has_header="any(has_header) IS TRUE",
            )
        )
        .selectExpr(
            f"'{source.name}' AS source",
            "file_name",
            "records",
            "records - rejected AS valid_records",
            "rejected AS rejected_records",
            "first.line_no AS first_rejected_line",
            "first.reason AS first_reason",
            f"{verdict} AS verdict",
        )
    )


def _get_rejection_reasons(
    verdicts: DataFrame, expected_sources: Sequence[str]
) -> list[str]:
    delivered_sources = {
        row.source for row in verdicts.select("source").distinct().collect()
    }
    unusable_files = (
        verdicts.where("verdict = 'unusable'")
        .orderBy("source", "file_name")
        .take(_MAX_REPORTED_FILES)
    )
    return [
        *(
            f"there is no {source} file"
            for source in expected_sources
            if source not in delivered_sources
        ),
        *(
            f"{row.file_name} is unusable ({row.first_reason or 'bad_header'})"
            for row in unusable_files
        ),
    ]


def validate_delivery(extracts: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``file_verdicts`` for extracts keyed by source name, with the overall ``run_refused`` flag on every row."""
    spark = next(iter(extracts.values())).sparkSession
    checks = [
        partial(file_verdicts, extracts[source.name], source)
        for source in SOURCES
        if source.name in extracts
    ]
    verdicts = materialize(union_all(run_concurrently(spark, checks)))
    return verdicts.withColumn(
        "run_refused", lit(bool(_get_rejection_reasons(verdicts, list(extracts))))
    )


def require_files(spark: SparkSession, paths: Mapping[str, str]) -> None:
    """Raise ``DeliveryRefused`` for an empty file or a source path with no files, which yield no lines to validate."""
    rejection_reasons = []
    for source, path in paths.items():
        sizes = files.get_data_file_sizes(spark, path)
        rejection_reasons += [
            f"{name} is unusable (empty)"
            for name, size in sorted(sizes.items())
            if not size
        ]
        if not sizes:
            rejection_reasons.append(f"there is no {source} file at {path}")
    if rejection_reasons:
        raise DeliveryRefused("; ".join(rejection_reasons[:_MAX_REPORTED_FILES]))


def require_valid_delivery(extracts: Mapping[str, DataFrame]) -> None:
    """Log every file's counts and verdict, and raise ``DeliveryRefused`` if validation fails."""
    verdicts = validate_delivery(extracts)
    for row in verdicts.orderBy("source", "file_name").toLocalIterator():
        level = logging.INFO if row.verdict == "clean" else logging.WARNING
        counts = (row.records, row.valid_records, row.rejected_records)
        log.log(
            level,
            "%s is %s: %d records, %d valid, %d rejected",
            row.file_name,
            row.verdict,
            *counts,
        )
    if rejection_reasons := _get_rejection_reasons(verdicts, list(extracts)):
        raise DeliveryRefused("; ".join(rejection_reasons))
