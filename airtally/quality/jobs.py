"""Jobs that run data quality checks on an input directory."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from airtally.operators.frames import union_all
from airtally.plans.marts import ANALYTICS_TABLE, user_analytics
from airtally.quality import defects, deliveries, gate, profile, reconciliation
from airtally.schemas import BILLING, SESSIONS, SOURCES, Source
from airtally.session import run_concurrently
from airtally.sources.inputs import Inputs
from airtally.sources.records import read_records
from airtally.sources.targets import open_warehouse


def _check_extracts(
    inputs: Inputs,
    check: Callable[[DataFrame, Source], DataFrame],
    sources: Sequence[Source] = SOURCES,
) -> DataFrame:
    def run_check(source: Source) -> DataFrame:
        return check(read_records(inputs.extract(source), source), source)

    return union_all(
        run_concurrently(
            inputs.spark, [partial(run_check, source) for source in sources]
        )
    )


def extract_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the three extracts and overwrite the quarantine table with the rejected records and reasons."""
    rejects = _check_extracts(Inputs(spark, data_dir), deliveries.rejects)
    return open_warehouse(spark).table(deliveries.QUARANTINE_TABLE).replace(rejects)


def delivery_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every delivered file and report whether the delivery would be rejected."""
    return gate.validate_delivery(Inputs(spark, data_dir).extracts())


def duplicate_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ids delivered more than once, distinguishing exact duplicates from conflicting records."""
    return _check_extracts(Inputs(spark, data_dir), deliveries.duplicate_keys)


def dedup_policy_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly revenue under the distinct, keep-first and keep-latest deduplication policies."""
    return deliveries.dedup_policy_impact(
        read_records(Inputs(spark, data_dir).extract(BILLING), BILLING)
    )


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the arrival lag of billing and session records, and the event months in each delivery."""
    return _check_extracts(
        Inputs(spark, data_dir), deliveries.late_arrivals, [BILLING, SESSIONS]
    )


def source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the three source tables for nulls, distinct values and skew."""
    inputs = Inputs(spark, data_dir)
    return union_all(
        profile.profile_table(inputs.stored(source), source.table) for source in SOURCES
    )


def daily_volume_check(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Flag days with unusually low or high record counts for their weekday, e.g. from outages or missing files."""
    inputs = Inputs(spark, data_dir)
    return profile.check_daily_volumes(inputs.billing, inputs.sessions, as_of)


def session_defects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each day's sessions with invalid timestamps, missing usage, no customer or a duplicate log entry."""
    return defects.session_defects(Inputs(spark, data_dir).sessions)


def missing_transaction_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the transaction ids, which point to billing records that never arrived."""
    return defects.missing_transaction_ids(Inputs(spark, data_dir).billing)


def double_charges(
    spark: SparkSession, data_dir: str, within_seconds: int = 60
) -> DataFrame:
    """Find payments charged again under a new id, which deduplication by id cannot catch."""
    return defects.double_charges(Inputs(spark, data_dir).billing, within_seconds)


def orphan_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """List customer ids with activity but no customer record, and their totals excluded from the analytics table."""
    return reconciliation.orphan_activity(*Inputs(spark, data_dir).all_stored())


def mart_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the analytics table, reconcile its totals against the sources, and fail on unexplained differences."""
    sources = Inputs(spark, data_dir).all_stored()
    warehouse = open_warehouse(spark)
    analytics = warehouse.table(ANALYTICS_TABLE).replace(user_analytics(*sources))
    comparison = reconciliation.reconcile(analytics, *sources)
    report = warehouse.table(reconciliation.RECONCILIATION_TABLE).replace(comparison)
    reconciliation.require_reconciled(report)
    return report
