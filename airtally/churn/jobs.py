"""Churn and retention jobs. They read from an input directory and write no tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from airtally.churn import DEFAULT_AS_OF, DEFAULT_CUTOFF, backtest, lifecycle, signals
from airtally.sources.inputs import Inputs


def churn_risk_grace(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Flag churn risk, exempting accounts that are at most 30 days old."""
    return signals.flag_churn_risk_with_grace(
        *Inputs(spark, data_dir).all_stored(), as_of
    )


def churn_features(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute each customer's account age, recency, 30-day usage and revenue, and change in engagement."""
    return signals.churn_features(*Inputs(spark, data_dir).all_stored(), as_of)


def engagement_trend(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute the trend in each customer's weekly session count over the last thirteen weeks."""
    inputs = Inputs(spark, data_dir)
    return signals.engagement_trend(inputs.customers, inputs.sessions, as_of)


def overdue_customers(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compare each customer's current inactivity with their historical activity gaps."""
    return signals.overdue_customers(*Inputs(spark, data_dir).all_stored(), as_of)


def churn_rule_backtest(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Measure the precision and recall of the churn rule, with and without the grace period."""
    return backtest.churn_rule_backtest(*Inputs(spark, data_dir).all_stored(), cutoff)


def new_customer_activation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show, per sign-up month, how quickly new customers start using the network and paying."""
    return lifecycle.new_customer_activation(*Inputs(spark, data_dir).all_stored())


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show retention and revenue of each sign-up cohort by months since sign-up."""
    return lifecycle.cohort_retention(*Inputs(spark, data_dir).all_stored())


def customer_survival(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Estimate the share of customers still active a given number of days after their first activity."""
    return lifecycle.customer_survival(*Inputs(spark, data_dir).all_stored(), as_of)
