"""Per-customer aggregates and the wide analytics table that joins them.

Amounts are summed without currency conversion. Aggregates include customer ids missing from the
customer table; only the analytics table is limited to known customers. Transactions and sessions
are always aggregated before they are joined, so high-volume customers do not skew the joins.
"""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame

from airtally.activity import with_session_timestamps, filter_non_null_customer
from airtally.functions.rules import STANDARD_RULES, BusinessRules
from airtally.functions.times import elapsed_seconds, utc_month
from airtally.functions.totals import named_columns, sum_or_null
from airtally.plans.staging import replace_tables
from airtally.schemas import SESSIONS
from airtally.session import run_concurrently
from airtally.sources.scratch import temporarily
from airtally.sources.tables import Database

REVENUE_TABLE = "agg_user_revenue"
USAGE_TABLE = "agg_user_usage"
MONTHLY_REVENUE_TABLE = "agg_monthly_revenue"
ARPU_TABLE = "agg_arpu"
SESSION_BUCKETS_TABLE = "session_buckets"
DISTRIBUTION_TABLE = "agg_session_distribution"
ANALYTICS_TABLE = "dw_user_analytics"

MART_TABLES = (
    REVENUE_TABLE,
    USAGE_TABLE,
    MONTHLY_REVENUE_TABLE,
    ARPU_TABLE,
    SESSION_BUCKETS_TABLE,
    DISTRIBUTION_TABLE,
    ANALYTICS_TABLE,
)

MONTHLY_REVENUE_SCHEMA = "customer_id bigint, month date, total_revenue decimal(20,2), total_transactions bigint"

_REVENUE_COLUMNS = ("total_revenue", "total_transactions")
_ARPU_COLUMNS = ("total_revenue", "active_months", "arpu")
_USAGE_COLUMNS = ("total_data_used_mb", "avg_session_duration_sec", "total_sessions")
_DISTRIBUTION_COLUMNS = ("short_sessions", "medium_sessions", "long_sessions")


def aggregate_user_revenue(billing: DataFrame) -> DataFrame:
    """Aggregate revenue and transaction count per customer. Revenue is null if all amounts are null."""
    return (
        filter_non_null_customer(billing)
        .groupBy("customer_id")
        .agg(
            *named_columns(
                total_revenue=sum_or_null("amount"), total_transactions="count(*)"
            )
        )
    )


def aggregate_monthly_revenue(billing: DataFrame) -> DataFrame:
    """Aggregate revenue and transaction count per customer for each UTC month with a transaction."""
    return (
        filter_non_null_customer(billing)
        .groupBy("customer_id", *named_columns(month=utc_month("transaction_date")))
        .agg(
            *named_columns(
                total_revenue=sum_or_null("amount"), total_transactions="count(*)"
            )
        )
    )


def with_arpu(totals: DataFrame) -> DataFrame:
    """Add ``arpu``, the average revenue per active month (a month with at least one transaction)."""
    return totals.selectExpr(
        "*", "DOUBLE(total_revenue) / nullif(active_months, 0) AS arpu"
    )


def aggregate_billing_totals(monthly_revenue: DataFrame) -> DataFrame:
    """Roll up monthly revenue into all per-customer billing measures, avoiding a second billing scan."""
    return with_arpu(
        monthly_revenue.groupBy("customer_id").agg(
            *named_columns(
                total_revenue=sum_or_null("total_revenue"),
                total_transactions="sum(total_transactions)",
                active_months="count(*)",
            )
        )
    )


def arpu(billing: DataFrame) -> DataFrame:
    """Compute each customer's total revenue, active month count and average revenue per active month."""
    return aggregate_billing_totals(aggregate_monthly_revenue(billing)).select(
        "customer_id", *_ARPU_COLUMNS
    )


def with_session_type(
    sessions: DataFrame, rules: BusinessRules = STANDARD_RULES
) -> DataFrame:
    """Add ``session_duration_sec`` and ``session_type`` to the output of ``with_session_timestamps``."""
    with_duration = sessions.withColumn(
        "session_duration_sec", elapsed_seconds("started_at", "ended_at")
    )
    return with_duration.withColumn("session_type", rules.session_type())


def session_buckets(
    sessions: DataFrame, rules: BusinessRules = STANDARD_RULES
) -> DataFrame:
    """Return every session with its original columns, duration and session type.

    A session that ends before it starts has a duration of 0 and is classified as short. One with a
    missing or unparseable timestamp has a null duration and is classified as long.
    """
    classified = with_session_type(with_session_timestamps(sessions), rules)
    return classified.select(*SESSIONS.columns, "session_duration_sec", "session_type")


def with_average_duration(totals: DataFrame) -> DataFrame:
    """Add ``avg_session_duration_sec``, treating null durations as 0."""
    return totals.selectExpr(
        "*",
        "total_duration_sec / nullif(total_sessions, 0) AS avg_session_duration_sec",
    )


def sum_session_measures(buckets: DataFrame) -> DataFrame:
    """Aggregate the additive session measures per customer from the output of ``session_buckets``."""
    return (
        filter_non_null_customer(buckets)
        .groupBy("customer_id")
        .agg(
            *named_columns(
                total_data_used_mb=sum_or_null("data_used_mb"),
                total_duration_sec="sum(DOUBLE(coalesce(session_duration_sec, 0)))",
                total_sessions="count(*)",
                short_sessions="count_if(session_type = 'short')",
                medium_sessions="count_if(session_type = 'medium')",
                long_sessions="count_if(session_type = 'long')",
            )
        )
    )


def aggregate_session_totals(buckets: DataFrame) -> DataFrame:
    """Aggregate all session measures per customer in one pass over the output of ``session_buckets``."""
    return with_average_duration(sum_session_measures(buckets))


def aggregate_user_usage(sessions: DataFrame) -> DataFrame:
    """Aggregate data usage, average session duration and session count per customer."""
    return aggregate_session_totals(session_buckets(sessions)).select(
        "customer_id", *_USAGE_COLUMNS
    )


def aggregate_session_distribution(
    sessions: DataFrame, rules: BusinessRules = STANDARD_RULES
) -> DataFrame:
    """Count short, medium and long sessions per customer."""
    return sum_session_measures(session_buckets(sessions, rules)).select(
        "customer_id", *_DISTRIBUTION_COLUMNS
    )


def _select_customer_attributes(customers: DataFrame) -> DataFrame:
    return customers.selectExpr(
        "customer_id", "name AS customer_name", "email", "country"
    )


def build_revenue_analytics(customers: DataFrame, billing: DataFrame) -> DataFrame:
    """Build the analytics table's customer and billing columns, for reports that do not need session data."""
    totals = aggregate_billing_totals(aggregate_monthly_revenue(billing)).drop(
        "active_months"
    )
    return (
        _select_customer_attributes(customers)
        .join(totals, "customer_id", "left")
        .fillna(0, [*_REVENUE_COLUMNS, "arpu"])
    )


def build_analytics(
    customers: DataFrame, *totals: DataFrame, rules: BusinessRules = STANDARD_RULES
) -> DataFrame:
    """Left join customers to per-customer ``totals``, which together provide the billing and session measures.

    Missing measures default to 0, except average data per session, which is null for customers without sessions.
    """
    joined = _select_customer_attributes(customers)
    customer_columns = joined.columns
    for totals_df in totals:
        joined = joined.join(totals_df, "customer_id", "left")
    measures = [*_REVENUE_COLUMNS, *_USAGE_COLUMNS, "arpu", *_DISTRIBUTION_COLUMNS]
    return joined.fillna(0, measures).select(
        *customer_columns,
        *measures,
        *named_columns(
            avg_data_per_session_mb="DOUBLE(total_data_used_mb) / nullif(total_sessions, 0)",
            customer_segment=rules.segment(),
        ),
    )


def user_analytics(
    customers: DataFrame,
    billing: DataFrame,
    sessions: DataFrame,
    rules: BusinessRules = STANDARD_RULES,
) -> DataFrame:
    """Return the analytics table as a lazy query, without writing anything.

    Spark prunes columns the caller doesn't select, so a report that only counts sessions never
    reads their timestamps.
    """
    return build_analytics(
        customers,
        aggregate_billing_totals(aggregate_monthly_revenue(billing)),
        aggregate_session_totals(session_buckets(sessions, rules)),
        rules=rules,
    )


def build_marts(
    warehouse: Database,
    customers: DataFrame,
    billing: DataFrame,
    sessions: DataFrame,
    rules: BusinessRules = STANDARD_RULES,
    tag: str = "",
) -> DataFrame:
    """Overwrite the seven mart tables and return the stored analytics table.

    Billing and sessions are each read once and grouped by customer once. The four per-customer
    aggregates and the analytics table are all derived from those two results.
    """
    with ExitStack() as stack:

        def summarize_billing() -> DataFrame:
            monthly_revenue = warehouse.table(MONTHLY_REVENUE_TABLE).replace(
                aggregate_monthly_revenue(billing), tag
            )
            return stack.enter_context(
                temporarily(aggregate_billing_totals(monthly_revenue))
            )

        def summarize_sessions() -> DataFrame:
            buckets = warehouse.table(SESSION_BUCKETS_TABLE).replace(
                session_buckets(sessions, rules), tag
            )
            return stack.enter_context(temporarily(aggregate_session_totals(buckets)))

        billing_totals, session_totals = run_concurrently(
            warehouse.spark, [summarize_billing, summarize_sessions]
        )
        tables = {
            ANALYTICS_TABLE: build_analytics(
                customers, billing_totals, session_totals, rules=rules
            ),
            REVENUE_TABLE: billing_totals.select("customer_id", *_REVENUE_COLUMNS),
            ARPU_TABLE: billing_totals.select("customer_id", *_ARPU_COLUMNS),
            USAGE_TABLE: session_totals.select("customer_id", *_USAGE_COLUMNS),
            DISTRIBUTION_TABLE: session_totals.select(
                "customer_id", *_DISTRIBUTION_COLUMNS
            ),
        }
        return replace_tables(warehouse, tables, tag)[ANALYTICS_TABLE]
