"""Job output locations: the source database and the warehouse, both set by environment variables."""

from __future__ import annotations

import logging
import os

from pyspark.sql import SparkSession

from airtally.functions.times import utc_month
from airtally.schemas import BILLING, SOURCES, Source
from airtally.sources.scratch import new_scratch_path
from airtally.sources.tables import Database, Table

DATABASE_ENV_VAR = "AIRTALLY_DATABASE"
WAREHOUSE_ENV_VAR = "AIRTALLY_WAREHOUSE"

log = logging.getLogger(__name__)


def _open(spark: SparkSession, env_var: str, label: str) -> Database:
    root = os.environ.get(env_var)
    if not root:
        root = new_scratch_path(spark, label)
        log.info("%s is not set; using the new %s %s", env_var, label, root)
    return Database(spark, root.rstrip("/"))


def open_database(spark: SparkSession) -> Database:
    """Open the database of imported records at ``$AIRTALLY_DATABASE``, or a new one on shared storage if unset."""
    return _open(spark, DATABASE_ENV_VAR, "database")


def open_warehouse(spark: SparkSession) -> Database:
    """Open the warehouse of derived tables at ``$AIRTALLY_WAREHOUSE``, or a new one on shared storage if unset."""
    return _open(spark, WAREHOUSE_ENV_VAR, "warehouse")


def source_table(database: Database, source: Source) -> Table:
    """Return the table for a source. Billing is partitioned by UTC month and sorted by id within each file."""
    if source is not BILLING:
        return database.table(source.table, source.schema)
    month = utc_month("transaction_date")
    return database.table(
        source.table,
        source.schema,
        partition_by="month",
        partition_value=month,
        order_by=source.key,
    )


def get_table(database: Database, name: str) -> Table:
    """Return a table by name, with its declared schema if it is a source table."""
    source = next((source for source in SOURCES if source.table == name), None)
    return source_table(database, source) if source else database.table(name)
