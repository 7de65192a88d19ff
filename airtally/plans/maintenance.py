"""Storage maintenance: compact the small files left by appends and expire data past its retention period.

The library deletes only folders created by the current run. Expired folders from earlier runs are reported
for the operator's own retention job to delete. Run this only while no job or stream is writing to the tables.
"""

from __future__ import annotations

import time
from collections.abc import Sequence
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import SparkSession

from airtally.session import run_concurrently
from airtally.sources import files
from airtally.sources.scratch import list_scratch_directories
from airtally.sources.tables import Database, Table
from airtally.sources.targets import get_table
from airtally.streaming.batches import get_state_database


class MaintenanceResult(NamedTuple):
    """A table's data file counts, including superseded files, and the ``expired`` folders this run may not delete."""

    table_name: str
    files_before: int
    files_after: int
    superseded_files: int
    expired: list[str]


def list_tables(database: Database) -> dict[str, Table]:
    """Return the database's tables and their streaming state tables, keyed by name."""
    tables = {name: get_table(database, name) for name in database.table_names()}
    state_dbs = {name: get_state_database(table) for name, table in tables.items()}
    return tables | {
        f"{name}/{state_name}": state_db.table(state_name)
        for name, state_db in state_dbs.items()
        for state_name in state_db.table_names()
    }


def _maintain_table(name: str, table: Table, retention: timedelta) -> MaintenanceResult:
    def count_files(folders: Sequence[str]) -> int:
        return sum(
            len(files.get_data_file_sizes(table.spark, folder)) for folder in folders
        )

    files_before = count_files([f"{table.path}/write=*"])
    table.compact()
    expired = table.pinned(
        at_time=time.time() - retention.total_seconds()
    ).superseded_folders()
    remaining = [
        folder for folder in expired if not files.remove_if_owned(table.spark, folder)
    ]
    return MaintenanceResult(
        name,
        files_before,
        count_files([f"{table.path}/write=*"]),
        count_files(table.superseded_folders()),
        remaining,
    )


def maintain(database: Database, retention: timedelta) -> list[MaintenanceResult]:
    """Compact every table and expire data that has been superseded for at least ``retention``.

    Current rows and linked input files are never modified, and tables stay readable if interrupted. ``retention``
    must exceed the longest query runtime, since a query reads the version that was current when it started.
    """
    tables = list_tables(database).items()
    return run_concurrently(
        database.spark,
        [lambda entry=entry: _maintain_table(*entry, retention) for entry in tables],
    )


def find_expired_scratch_folders(
    spark: SparkSession, retention: timedelta
) -> list[str]:
    """Return the scratch folders last modified at least ``retention`` ago."""
    cutoff = time.time() - retention.total_seconds()
    return [
        folder
        for folder in list_scratch_directories(spark)
        if files.get_modification_time(spark, folder) <= cutoff
    ]
