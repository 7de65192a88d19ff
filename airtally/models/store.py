"""Persist fitted models and their evaluation reports in the warehouse."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Mapping
from datetime import date

from pyspark.ml.util import MLWritable
from pyspark.sql.functions import lit

from airtally.sources.tables import Database, Table

log = logging.getLogger(__name__)


def report_table(warehouse: Database, name: str) -> Table:
    """Return the single-row table with the path and metrics of the model's current version."""
    return warehouse.table(f"{name}_report")


def save_model(
    warehouse: Database,
    name: str,
    model: MLWritable,
    metrics: Mapping[str, float | None],
    outcomes_until: date | None = None,
) -> None:
    """Save a new model version, keeping earlier ones. It becomes current once its report is written.

    For predictive models, ``outcomes_until`` is the exclusive end date of the training label window.
    """
    model_dir = f"models/{name}/{uuid.uuid4().hex}"
    model.save(f"{warehouse.root}/{model_dir}")
    columns = [
        lit(value).cast("double").alias(metric) for metric, value in metrics.items()
    ]
    columns.append(lit(outcomes_until).cast("date").alias("outcomes_until"))
    report = warehouse.spark.range(1, numPartitions=1).select(
        lit(model_dir).alias("model_folder"), *columns
    )
    report_table(warehouse, name).replace(report)
    log.info("Saved %s in %s: %s", name, model_dir, dict(metrics))


def has_model(warehouse: Database, name: str) -> bool:
    """Return whether a model with this name has been saved."""
    return report_table(warehouse, name).exists()


def has_lookahead_leakage(warehouse: Database, name: str, as_of: date) -> bool:
    """Return whether the model's current version was trained on outcomes from ``as_of`` or later."""
    outcomes_until = (
        report_table(warehouse, name).read().first().asDict().get("outcomes_until")
    )
    return outcomes_until is not None and outcomes_until > as_of


def model_path(warehouse: Database, name: str) -> str:
    """Return the path of the model's current version."""
    return (
        f"{warehouse.root}/{report_table(warehouse, name).read().first().model_folder}"
    )
