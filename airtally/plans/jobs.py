"""Jobs that build and maintain tables from an input directory.

Jobs write to the database and warehouse configured in the environment, or to new ones, and return
their output as read back from storage.
"""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from airtally.operators.frames import union_all
from airtally.plans import full_job, marts, merges, periods, refresh, staging
from airtally.plans.history import update_history
from airtally.plans.imports import import_all, import_extract, summarize_import
from airtally.plans.snapshots import write_snapshots
from airtally.schemas import BILLING, CUSTOMERS, SESSIONS, SOURCES, Source
from airtally.sources import views
from airtally.sources.inputs import Inputs
from airtally.sources.records import (
    keep_latest_transactions,
    read_records,
    valid_records,
)
from airtally.sources.scratch import materialize
from airtally.sources.targets import open_database, open_warehouse, source_table


def _replace_table(table_name: str, df: DataFrame) -> DataFrame:
    return open_warehouse(df.sparkSession).table(table_name).replace(df)


def _import_source(spark: SparkSession, data_dir: str, source: Source) -> DataFrame:
    database = open_database(spark)
    import_extract(database, source, Inputs(spark, data_dir).extract(source))
    return source_table(database, source).read()


def full_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the three extracts, load the warehouse and build every table up to the analytics table."""
    warehouse = open_warehouse(spark)
    full_job.run(open_database(spark), warehouse, Inputs(spark, data_dir).extracts())
    return warehouse.table(marts.ANALYTICS_TABLE).read()


def full_run_resumed(
    spark: SparkSession, data_dir: str, stop_after: str = "import_billing"
) -> DataFrame:
    """Simulate failure recovery: stop the full job after a step, resume it and return each table's row count."""
    database = open_database(spark)
    warehouse = open_warehouse(spark)
    extracts = Inputs(spark, data_dir).extracts()
    run_id = uuid.uuid4().hex
    full_job.run(database, warehouse, extracts, run_id, stop_after=stop_after)
    full_job.run(database, warehouse, extracts, run_id)
    return staging.count_table_rows(full_job.get_finished_tables(database, warehouse))


def import_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the customer files into the typed customer table, one row per customer."""
    return _import_source(spark, data_dir, CUSTOMERS)


def import_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the billing files into the transaction table, deduplicated and with normalized currency codes."""
    return _import_source(spark, data_dir, BILLING)


def import_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the session files into the session table, one row per session, keeping timestamps as strings."""
    return _import_source(spark, data_dir, SESSIONS)


def import_all_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append customers, billing and sessions to the existing tables, and return reconciliation counts."""
    inputs = Inputs(spark, data_dir)
    database = inputs.as_database(*SOURCES)
    summaries = []
    for source in SOURCES:
        lines = inputs.extract(source)
        appended = import_extract(database, source, lines)
        summaries.append(summarize_import(database, source, lines, appended))
    return union_all(summaries)


def load_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full load of the three source tables into staging, and return the row counts."""
    database = Inputs(spark, data_dir).as_database(*SOURCES)
    source_dfs = [source_table(database, source).read() for source in SOURCES]
    staged = staging.load_staging(open_warehouse(spark), *source_dfs)
    return (
        staging.count_table_rows(staged)
        .selectExpr(
            "table_name AS target_table", "table_name AS source_table", "row_count"
        )
        .replace(
            {source.staging_table: source.table for source in SOURCES},
            subset=["source_table"],
        )
    )


def stage_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cleaned customer table: title-case names, lower-case emails and a default country."""
    return _replace_table(
        CUSTOMERS.staging_table,
        staging.clean_customers(Inputs(spark, data_dir).customers),
    )


def stage_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cleaned billing table from the extract, keeping the latest record per transaction."""
    latest = keep_latest_transactions(
        read_records(Inputs(spark, data_dir).extract(BILLING), BILLING)
    )
    return _replace_table(
        staging.CLEANED_BILLING_TABLE, staging.clean_billing(valid_records(latest))
    )


def stage_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cleaned session table: parse timestamps, default missing usage to zero and add durations."""
    return _replace_table(
        SESSIONS.staging_table, staging.clean_sessions(Inputs(spark, data_dir).sessions)
    )


def agg_user_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the table of revenue and transaction count per customer."""
    return _replace_table(
        marts.REVENUE_TABLE,
        marts.aggregate_user_revenue(Inputs(spark, data_dir).billing),
    )


def agg_user_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the table of data usage, average session duration and session count per customer."""
    return _replace_table(
        marts.USAGE_TABLE, marts.aggregate_user_usage(Inputs(spark, data_dir).sessions)
    )


def agg_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the table of revenue and transaction count per customer and month."""
    return _replace_table(
        marts.MONTHLY_REVENUE_TABLE,
        marts.aggregate_monthly_revenue(Inputs(spark, data_dir).billing),
    )


def agg_arpu(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the table of each customer's average revenue per active month."""
    return _replace_table(marts.ARPU_TABLE, marts.arpu(Inputs(spark, data_dir).billing))


def session_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the table that classifies each session as short, medium or long."""
    return _replace_table(
        marts.SESSION_BUCKETS_TABLE,
        marts.session_buckets(Inputs(spark, data_dir).sessions),
    )


def agg_session_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the table of short, medium and long session counts per customer."""
    return _replace_table(
        marts.DISTRIBUTION_TABLE,
        marts.aggregate_session_distribution(Inputs(spark, data_dir).sessions),
    )


def user_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-customer analytics directly from the source tables, without writing anything."""
    return marts.user_analytics(*Inputs(spark, data_dir).all_stored())


def build_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the seven mart tables directly from the source tables, without cleaning."""
    return marts.build_marts(
        open_warehouse(spark), *Inputs(spark, data_dir).all_stored()
    )


def build_marts_cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the three cleaned staging tables, then build the seven mart tables from them."""
    warehouse = open_warehouse(spark)
    cleaned = staging.load_cleaned_staging(
        warehouse, *Inputs(spark, data_dir).all_stored()
    )
    return marts.build_marts(warehouse, *cleaned.values())


def upsert_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert incoming customer records: insert new customers and update changed ones."""
    inputs = Inputs(spark, data_dir)
    return merges.upsert_customers(
        inputs.as_database(CUSTOMERS), inputs.extract(CUSTOMERS)
    )


def upsert_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert incoming transactions and corrections, keeping the latest record per transaction."""
    inputs = Inputs(spark, data_dir)
    return merges.upsert_billing(inputs.as_database(BILLING), inputs.extract(BILLING))


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the SCD2 history of each customer's name, email and country."""
    inputs = Inputs(spark, data_dir)
    return update_history(
        open_warehouse(spark), inputs.customers, inputs.extract(CUSTOMERS)
    )


def refresh_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import new and late-arriving transactions, and rewrite only the affected monthly revenue partitions."""
    inputs = Inputs(spark, data_dir)
    database = inputs.as_database(BILLING)
    warehouse = open_warehouse(spark)
    refresh.refresh_monthly_revenue(database, warehouse)
    import_extract(database, BILLING, inputs.extract(BILLING))
    return refresh.refresh_monthly_revenue(database, warehouse)


def refresh_user_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the three extracts and refresh the analytics table incrementally."""
    inputs = Inputs(spark, data_dir)
    database = inputs.as_database(*SOURCES)
    warehouse = open_warehouse(spark)
    refresh.refresh_user_analytics(database, warehouse)
    import_all(database, inputs.extracts())
    return refresh.refresh_user_analytics(database, warehouse)


def customer_monthly_snapshots(
    spark: SparkSession, data_dir: str, year: int = 2025, month: int = 0
) -> DataFrame:
    """Backfill month-end snapshots of customer totals, segment and churn flag for a year or a single month."""
    months = [month] if month else range(1, 13)
    return write_snapshots(
        open_warehouse(spark), *Inputs(spark, data_dir).all_stored(), year, months
    )


def billing_by_period(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2025, 12, 15),
    end: datetime = datetime(2026, 2, 1),
) -> DataFrame:
    """Partition the billing table by month, import new transactions and return those in ``[start, end)``."""
    inputs = Inputs(spark, data_dir)
    database = inputs.as_database(BILLING)
    periods.partition_billing_by_month(database)
    import_extract(database, BILLING, inputs.extract(BILLING))
    return periods.read_transactions_between(database, start, end)


def _query_table_metrics(spark: SparkSession, run_no: int) -> DataFrame:
    def build_metrics_query(table_name: str) -> str:
        revenue_column = next(
            (
                column
                for column in spark.table(table_name).columns
                if column in ("amount", "total_revenue")
            ),
            None,
        )
        revenue_expr = (
            f"coalesce(sum({revenue_column}), 0)" if revenue_column else "NULL"
        )
        return f"SELECT {run_no}, '{table_name}', count(*), CAST({revenue_expr} AS DECIMAL(20,2)) FROM {table_name}"

    table_names = [
        *(name for source in SOURCES for name in (source.table, source.staging_table)),
        *marts.MART_TABLES,
    ]
    return spark.sql(" UNION ALL ".join(map(build_metrics_query, table_names))).toDF(
        "run_no", "table_name", "row_count", "revenue"
    )


def warehouse_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse before and after the import, querying row counts and revenue via SQL views each time."""
    inputs = Inputs(spark, data_dir)
    database = inputs.as_database(*SOURCES)
    warehouse = open_warehouse(spark)
    views.register_views(database, warehouse)
    staged = staging.load_staging(
        warehouse, *(source_table(database, source).read() for source in SOURCES)
    )
    marts.build_marts(warehouse, *staged.values())
    initial_metrics = materialize(_query_table_metrics(spark, 1))
    full_job.run(database, warehouse, inputs.extracts())
    return initial_metrics.union(_query_table_metrics(spark, 2))
