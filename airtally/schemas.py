"""Schemas for the operator's three data sources: customers, billing and sessions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


@dataclass(frozen=True)
class Source:
    """A data source's schema and its extract, source table and staging table names.

    The first field of ``schema`` is the primary key. Non-nullable fields are required:
    an incoming record that is missing one is invalid.
    """

    name: str
    extract: str
    table: str
    staging_table: str
    schema: StructType

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def key(self) -> str:
        return self.columns[0]

    @property
    def value_columns(self) -> list[str]:
        return self.columns[1:]


CUSTOMERS = Source(
    name="customers",
    extract="customer_extract",
    table="src_customers",
    staging_table="stg_customers",
    schema=StructType(
        [
            StructField("customer_id", LongType(), nullable=False),
            StructField("name", StringType()),
            StructField("email", StringType()),
            StructField("country", StringType()),
            StructField("created_at", TimestampType(), nullable=False),
        ]
    ),
)

BILLING = Source(
    name="billing",
    extract="billing_extract",
    table="src_billing_transactions",
    staging_table="stg_billing",
    schema=StructType(
        [
            StructField("transaction_id", LongType(), nullable=False),
            StructField("customer_id", LongType()),
            StructField("amount", DecimalType(10, 2)),
            StructField("currency", StringType()),
            StructField("transaction_date", TimestampType(), nullable=False),
        ]
    ),
)

# Session timestamps are stored as raw strings from the network equipment and may be unparseable.
SESSIONS = Source(
    name="sessions",
    extract="session_extract",
    table="src_network_sessions",
    staging_table="stg_sessions",
    schema=StructType(
        [
            StructField("session_id", LongType(), nullable=False),
            StructField("customer_id", LongType()),
            StructField("data_used_mb", DecimalType(10, 2)),
            StructField("start_time", StringType()),
            StructField("end_time", StringType()),
        ]
    ),
)

SOURCES = (CUSTOMERS, BILLING, SESSIONS)

# Daily exchange rates as entered by the sites, in NGN per unit of currency.
RATES_SCHEMA = "rate_id bigint, rate_date date, currency string, rate decimal(12,6)"

# An extract holds the raw lines of delivered CSV files, one row per ingested line.
EXTRACT_SCHEMA = "file_name string, line_no bigint, delivered_at timestamp, line string"

# Columns that identify a line and sort lines in delivery order.
FILE_ORDER = ("file_name", "line_no")
