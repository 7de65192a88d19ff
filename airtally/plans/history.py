"""Type 2 slowly changing dimension (SCD2) tracking each customer's name, email and country."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import asc_nulls_first, lag, lead, row_number, struct

from airtally.functions.totals import named_columns
from airtally.operators.dedup import last_per_key
from airtally.operators.frames import union_all
from airtally.schemas import CUSTOMERS, FILE_ORDER
from airtally.sources.records import LINEAGE_COLUMNS, read_records, valid_records
from airtally.sources.tables import Database

HISTORY_TABLE = "customer_history"

# One state per customer and delivery. Unchanged states are kept because a late-arriving file can turn them into changes.
STATES_TABLE = "customer_states"

_TRACKED_COLUMNS = ("name", "email", "country")


def build_initial_states(customers: DataFrame) -> DataFrame:
    """Build the initial state of each existing customer, valid from ``created_at``."""
    return customers.selectExpr(
        "customer_id", *_TRACKED_COLUMNS, "created_at AS valid_from"
    )


def apply_deliveries(states: DataFrame, records: DataFrame) -> DataFrame:
    """Merge ``records`` into ``states``, keeping one state per customer and delivery.

    A delivery is all records with the same ``delivered_at``; within it, each customer's last valid record is kept.
    States retain their lineage columns, so replayed and late-arriving deliveries are ordered correctly.
    """
    incoming = valid_records(records).selectExpr(
        "customer_id", *_TRACKED_COLUMNS, *LINEAGE_COLUMNS, "delivered_at AS valid_from"
    )
    candidates = union_all([incoming, states]).select(*incoming.columns)
    return last_per_key(candidates, ["customer_id", "delivered_at"], FILE_ORDER)


def build_versions(states: DataFrame) -> DataFrame:
    """Build a numbered SCD2 version for each customer's first state and for every subsequent change."""
    customer_window = Window.partitionBy("customer_id").orderBy(
        asc_nulls_first("delivered_at")
    )
    tracked_values = struct(*_TRACKED_COLUMNS)
    return (
        states.withColumn(
            "unchanged",
            tracked_values.eqNullSafe(lag(tracked_values).over(customer_window)),
        )
        .where("NOT unchanged")
        .select(
            "*",
            *named_columns(
                version=row_number().over(customer_window),
                valid_to=lead("valid_from").over(customer_window),
            ),
        )
        .selectExpr(
            "customer_id",
            "version",
            *_TRACKED_COLUMNS,
            "valid_from",
            "valid_to",
            "valid_to IS NULL AS is_current",
        )
    )


def update_history(
    warehouse: Database, customers: DataFrame, lines: DataFrame
) -> DataFrame:
    """Apply extract lines, in any order, to the history, initializing it from ``customers`` on the first run."""
    states_table = warehouse.table(STATES_TABLE)
    existing_states = (
        states_table.read()
        if states_table.exists()
        else build_initial_states(customers)
    )
    states = states_table.replace(
        apply_deliveries(existing_states, read_records(lines, CUSTOMERS))
    )
    return warehouse.table(HISTORY_TABLE).replace(build_versions(states))
