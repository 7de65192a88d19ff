"""Expose stored tables to Spark SQL as temporary views."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from airtally.sources import tables
from airtally.sources.tables import Database
from airtally.sources.targets import get_table

# Names of the views created by the last ``register_views`` call and its listeners.
_registered_views: set[str] = set()


def _make_view_listener(database: Database) -> Callable[[str], None]:
    def refresh_view(name: str) -> None:
        try:
            get_table(database, name).read().createOrReplaceTempView(name)
            _registered_views.add(name)
        except FileNotFoundError:
            # An empty partitioned table has no data file to infer its schema from.
            database.spark.catalog.dropTempView(name)

    return refresh_view


def register_views(*databases: Database) -> None:
    """Register each table in these databases as a temporary view, dropping all previously registered views.

    No data is copied or rebuilt. Each view shows only its table's current rows and is refreshed on every write
    by this process, including writes to new tables. Call again to pick up writes from other processes.
    """
    tables.listeners.clear()
    while _registered_views:
        databases[0].spark.catalog.dropTempView(_registered_views.pop())
    for database in databases:
        refresh_view = tables.listeners[database.root] = _make_view_listener(database)
        for name in database.table_names():
            refresh_view(name)


def run_sql(database: Database, warehouse: Database, statement: str) -> DataFrame:
    """Run a Spark SQL query against the current contents of the source and warehouse tables."""
    register_views(database, warehouse)
    return database.spark.sql(statement)
