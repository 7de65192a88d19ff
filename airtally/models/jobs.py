"""Training and scoring jobs over an input directory. Models, reports and predictions are saved to the warehouse."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from airtally.churn import CHURN_DAYS, DEFAULT_AS_OF, DEFAULT_CUTOFF
from airtally.models import churn, clusters, forecast, outliers
from airtally.models.store import has_model, has_lookahead_leakage
from airtally.plans.marts import user_analytics
from airtally.sources.inputs import Inputs
from airtally.sources.scratch import new_scratch_path
from airtally.sources.tables import Database
from airtally.sources.targets import open_warehouse


def behaviour_clusters(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Cluster customers into segments by spending and usage."""
    analytics = user_analytics(*Inputs(spark, data_dir).all_stored())
    return clusters.train_clusters(open_warehouse(spark), analytics, count)


def churn_model(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Train a model to predict each active customer's probability of churning in the 90 days from the cutoff."""
    return churn.train_churn_model(
        open_warehouse(spark), *Inputs(spark, data_dir).all_stored(), cutoff
    )


def revenue_at_risk(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Score churn for customers active at a date, retraining if the saved model is missing or leaks future data."""
    warehouse = open_warehouse(spark)
    sources = Inputs(spark, data_dir).all_stored()
    if has_model(warehouse, churn.MODEL_NAME) and has_lookahead_leakage(
        warehouse, churn.MODEL_NAME, as_of
    ):
        # Train the backdated model in a scratch warehouse so that it doesn't replace the current one.
        warehouse = Database(spark, new_scratch_path(spark, "warehouse"))
    if not has_model(warehouse, churn.MODEL_NAME):
        churn.train_churn_model(
            warehouse, *sources, cutoff=as_of - timedelta(CHURN_DAYS)
        )
    model = (
        churn.load_churn_model(warehouse)
        if has_model(warehouse, churn.MODEL_NAME)
        else None
    )
    return churn.score_churn(model, *sources, as_of)


def revenue_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Train a model to predict each customer's revenue over the 90 days from the cutoff."""
    return forecast.train_revenue_forecast(
        open_warehouse(spark), *Inputs(spark, data_dir).all_stored(), cutoff
    )


def unusual_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank accounts by an outlier score based on usage, timing and payments."""
    return outliers.unusual_customers(*Inputs(spark, data_dir).all_stored())
