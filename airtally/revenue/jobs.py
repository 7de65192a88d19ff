"""Revenue analysis jobs that read from an input directory. None of them writes tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from airtally.churn import DEFAULT_AS_OF
from airtally.revenue import assurance, currencies, rankings, restatements, trends
from airtally.schemas import BILLING
from airtally.sources.inputs import Inputs
from airtally.sources.records import read_records


def monthly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report company-wide monthly revenue, billed customers, revenue per customer and growth."""
    return trends.monthly_kpis(Inputs(spark, data_dir).billing)


def revenue_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each customer's gap-filled monthly revenue, with change, three-month moving average and running total."""
    return trends.revenue_history(Inputs(spark, data_dir).billing)


def revenue_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each month's revenue change into new, returning, expansion, contraction and lost revenue."""
    return trends.revenue_movements(Inputs(spark, data_dir).billing)


def revenue_by_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the unconverted monthly amounts per currency that make up the revenue totals."""
    return trends.revenue_by_currency(Inputs(spark, data_dir).billing)


def revenue_in_home_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each customer's monthly revenue to NGN at daily rates, and flag value segment changes."""
    inputs = Inputs(spark, data_dir)
    return currencies.revenue_in_home_currency(inputs.billing, inputs.exchange_rates)


def revenue_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each billing delivery restates previously reported monthly revenue."""
    inputs = Inputs(spark, data_dir)
    return restatements.revenue_restatements(
        inputs.billing, read_records(inputs.extract(BILLING), BILLING)
    )


def top_customers_by_month(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Report each month's top customers by revenue, with their rank in the previous month."""
    inputs = Inputs(spark, data_dir)
    return rankings.top_customers_by_month(inputs.customers, inputs.billing, count)


def revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue and cumulative revenue share by top customer percentile."""
    inputs = Inputs(spark, data_dir)
    return rankings.revenue_concentration(inputs.customers, inputs.billing)


def rfm_scores(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Score each paying customer from 1 to 5 on recency, frequency and monetary value."""
    inputs = Inputs(spark, data_dir)
    return rankings.rfm_scores(inputs.customers, inputs.billing, as_of)


def unbilled_usage_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive months in which a customer had data usage but no positive revenue."""
    inputs = Inputs(spark, data_dir)
    return assurance.unbilled_usage_spells(inputs.billing, inputs.sessions)


def usage_per_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each session to the customer's most recent preceding payment."""
    inputs = Inputs(spark, data_dir)
    return assurance.usage_per_payment(inputs.billing, inputs.sessions)


def billing_audit_sample(
    spark: SparkSession, data_dir: str, per_month: int = 100, seed: int = 42
) -> DataFrame:
    """Draw a reproducible random sample of each month's transactions, with sampling weights."""
    return assurance.draw_audit_sample(Inputs(spark, data_dir).billing, per_month, seed)
