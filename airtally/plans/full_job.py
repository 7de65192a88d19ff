"""End-to-end pipeline from three CSV extracts to the analytics table."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame

from airtally.functions.rules import STANDARD_RULES, BusinessRules
from airtally.plans.imports import import_extract, is_import_finished
from airtally.plans.marts import MART_TABLES, build_marts
from airtally.plans.staging import (
    CLEANED_BILLING_TABLE,
    load_cleaned_staging,
    load_staging,
    count_table_rows,
)
from airtally.schemas import SOURCES, Source
from airtally.session import run_concurrently
from airtally.sources.tables import Database
from airtally.sources.targets import source_table

STEPS = (
    "import_customers",
    "import_billing",
    "import_sessions",
    "load_staging",
    "build_marts",
)

log = logging.getLogger(__name__)


def _steps_until(stop_after: str) -> tuple[str, ...]:
    return STEPS[: STEPS.index(stop_after) + 1]


def get_pending_imports(
    database: Database, run_id: str, stop_after: str
) -> list[Source]:
    """Return the sources whose extracts ``run`` still needs to import."""
    requested_sources = [
        source
        for source in SOURCES
        if f"import_{source.name}" in _steps_until(stop_after)
    ]
    return [
        source
        for source in requested_sources
        if not is_import_finished(database, source, run_id)
    ]


def run(
    database: Database,
    warehouse: Database,
    extracts: Mapping[str, DataFrame],
    run_id: str = "",
    use_cleaned_staging: bool = False,
    stop_after: str = STEPS[-1],
    rules: BusinessRules = STANDARD_RULES,
) -> dict[str, DataFrame]:
    """Import the ``extracts`` (keyed by source name), load the staging tables and build the marts.

    The job is safe to interrupt and restart at any point: table writes are atomic, and no ID is
    appended twice. Restarting with the same ``run_id`` also skips committed writes, so new extracts
    need a new ``run_id``. Without one, every step is rerun.

    With ``use_cleaned_staging``, the marts are built from cleaned staging tables instead of raw copies.
    Returns the rows appended by each import, keyed by source name.
    """
    steps = _steps_until(stop_after)
    import_tasks = {
        source.name: partial(
            import_extract, database, source, extracts[source.name], run_id
        )
        for source in get_pending_imports(database, run_id, stop_after)
    }
    appended = dict(
        zip(import_tasks, run_concurrently(database.spark, import_tasks.values()))
    )
    if "load_staging" not in steps:
        return appended

    load_fn = load_cleaned_staging if use_cleaned_staging else load_staging
    staging_tables = load_fn(
        warehouse,
        *[source_table(database, source).read() for source in SOURCES],
        tag=run_id,
    )
    for table_name, row_count in count_table_rows(staging_tables).collect():
        log.info("%s holds %d rows", table_name, row_count)

    if "build_marts" in steps:
        build_marts(warehouse, *staging_tables.values(), rules=rules, tag=run_id)
    return appended


def get_finished_tables(
    database: Database, warehouse: Database
) -> dict[str, DataFrame]:
    """Return the job's source, staging and mart tables that have a committed write, keyed by name."""
    derived_names = [
        *(source.staging_table for source in SOURCES),
        CLEANED_BILLING_TABLE,
        *MART_TABLES,
    ]
    tables = {source.table: source_table(database, source) for source in SOURCES}
    tables.update({name: warehouse.table(name) for name in derived_names})
    committed = {name: table for name, table in tables.items() if table.exists()}
    return dict(
        zip(
            committed,
            run_concurrently(
                database.spark, [table.read for table in committed.values()]
            ),
        )
    )
