"""Customer report jobs that read from an input directory. Only ``analytics_changes`` writes tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airtally.plans.imports import import_all
from airtally.plans.marts import build_revenue_analytics, user_analytics
from airtally.plans.refresh import refresh_user_analytics
from airtally.reports import accounts, customers
from airtally.schemas import SOURCES
from airtally.sources.inputs import Inputs
from airtally.sources.targets import open_warehouse


def _load_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_analytics(*Inputs(spark, data_dir).all_stored())


def top_customers(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Report the customers with the highest total revenue."""
    inputs = Inputs(spark, data_dir)
    return customers.top_customers(
        build_revenue_analytics(inputs.customers, inputs.billing), count
    )


def customer_segmentation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each customer's value segment, with revenue, transactions and ARPU."""
    inputs = Inputs(spark, data_dir)
    return customers.customer_segmentation(
        build_revenue_analytics(inputs.customers, inputs.billing)
    )


def churn_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag customers with a low session count and low revenue as high churn risk."""
    return customers.churn_risk(_load_analytics(spark, data_dir))


def revenue_usage_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report customers with high data usage but very low revenue."""
    return customers.revenue_usage_mismatch(_load_analytics(spark, data_dir))


def segment_country_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate customer count, revenue, usage and churn risk by country and value segment, with all subtotals."""
    return customers.segment_country_summary(_load_analytics(spark, data_dir))


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts that share an email or a name, and sum each group's revenue."""
    inputs = Inputs(spark, data_dir)
    return accounts.linked_accounts(inputs.customers, inputs.billing)


def analytics_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the analytics table from the extracts, and report new customers and segment or flag changes."""
    inputs = Inputs(spark, data_dir)
    database = inputs.as_database(*SOURCES)
    warehouse = open_warehouse(spark)
    previous_analytics = refresh_user_analytics(database, warehouse)
    import_all(database, inputs.extracts())
    return customers.analytics_changes(
        previous_analytics, refresh_user_analytics(database, warehouse)
    )
