"""Revenue assurance: reconcile customer usage against payments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    desc_nulls_first,
    lag,
    lead,
    lit,
    row_number,
    when,
)

from airtally.activity import (
    activity,
    filter_payments,
    filter_started_sessions,
    filter_non_null_customer,
)
from airtally.functions.times import HOUR, month_number, utc_month
from airtally.functions.totals import TOTAL_TYPE, named_columns, sum_or_zero
from airtally.operators.frames import union_all
from airtally.operators.ordered import top_n_per_key
from airtally.operators.skew import (
    pre_aggregate_heavy_keys,
    heavy_key_predicate,
    time_slices,
)
from airtally.sources.scratch import materialize


def unbilled_usage_spells(
    billing: DataFrame, sessions: DataFrame, min_months: int = 2
) -> DataFrame:
    """Find runs of consecutive months in which a customer had data usage but no positive revenue."""
    unbilled_months = (
        activity(billing, sessions)
        .groupBy("customer_id", *named_columns(month=utc_month("occurred_at")))
        .agg(
            *named_columns(
                revenue=sum_or_zero("amount"),
                usage=sum_or_zero("data_used_mb"),
                started="count_if(is_session)",
            )
        )
        .where("usage > 0 AND revenue <= 0")
    )
    # Gaps and islands: month number minus row number is constant across consecutive months.
    island_id = month_number("month") - row_number().over(
        Window.partitionBy("customer_id").orderBy("month")
    )
    return (
        unbilled_months.withColumn("spell", island_id)
        .groupBy("customer_id", "spell")
        .agg(
            *named_columns(
                first_month="min(month)",
                last_month="max(month)",
                months="INT(count(*))",
                sessions="sum(started)",
                data_mb=sum_or_zero("usage"),
            )
        )
        .where(f"months >= {min_months}")
        .drop("spell")
    )


def _attribute_usage_to_payments(events: DataFrame, group: list[str]) -> DataFrame:
    """Attribute each group's usage to the preceding payment; usage before the first payment becomes one row.

    With events in descending time order, a payment's usage is its running total minus that of the next
    later payment. A payment with events on both sides cannot receive usage from outside the group, so
    ``settled`` is set to its transaction ID, which isolates it in its own group in later passes.
    """
    desc_window = Window.partitionBy(*group).orderBy(
        desc("occurred_at"), desc_nulls_first("transaction_id")
    )
    running_window = desc_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    is_payment = col("transaction_id").isNotNull()
    is_between_payments = lag(is_payment).over(desc_window) & lead(is_payment).over(
        desc_window
    )

    def diff_running_total(column: str) -> Column:
        return col(column) - lag(column, default=0).over(desc_window)

    return (
        events.withColumns(
            {
                "sessions": F.sum("sessions").over(running_window),
                "data_mb": F.sum("data_mb").over(running_window),
                "is_earliest": lead(is_payment).over(desc_window).isNull(),
            }
        )
        .where(is_payment | col("is_earliest"))
        .withColumns(
            {
                "sessions": diff_running_total("sessions"),
                "data_mb": diff_running_total("data_mb").cast(TOTAL_TYPE),
                "next_payment_at": coalesce(
                    "next_payment_at",
                    when(is_payment, lag("occurred_at").over(desc_window)),
                ),
                "settled": coalesce(
                    "settled", when(is_between_payments, col("transaction_id"))
                ),  # Both neighbours must be payments.
            }
        )
    )


def usage_per_payment(billing: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return each payment with totals for the sessions started between it and the customer's next payment.

    The as-of join is implemented as a union of payments and sessions, sorted per customer, instead of a range join.
    To handle skew, heavy customers are pre-aggregated by hour, and heavy hours are first pre-aggregated
    in smaller time buckets.
    """
    billing = filter_payments(billing)
    sessions = filter_non_null_customer(sessions)
    payment_events = billing.selectExpr(
        "customer_id", "transaction_date AS occurred_at", "transaction_id", "amount"
    )
    usage_events = filter_started_sessions(sessions).selectExpr(
        "customer_id",
        "started_at AS occurred_at",
        "session_id",
        "1L AS sessions",
        "data_used_mb AS data_mb",
    )
    events = (
        union_all([payment_events, usage_events])
        .fillna(0, ["sessions", "data_mb"])
        .selectExpr(
            "*", "TIMESTAMP(NULL) AS next_payment_at", "BIGINT(NULL) AS settled"
        )
    )

    keys = ["customer_id", "settled"]
    *sub_hour_buckets, hour_bucket = time_slices(
        "occurred_at", "transaction_id", "session_id"
    )
    is_heavy_customer = heavy_key_predicate(
        union_all([billing, sessions]), "customer_id"
    )
    if is_heavy_customer is not None:
        heavy_events = materialize(events.where(is_heavy_customer))
        is_heavy_hour = heavy_key_predicate(
            heavy_events, "customer_id", f"unix_micros(occurred_at) DIV {HOUR}"
        )
        heavy_events = pre_aggregate_heavy_keys(
            heavy_events,
            keys,
            _attribute_usage_to_payments,
            is_heavy_hour,
            sub_hour_buckets,
        )
        events = union_all(
            [
                events.where(~is_heavy_customer),
                pre_aggregate_heavy_keys(
                    heavy_events,
                    keys,
                    _attribute_usage_to_payments,
                    lit(True),
                    [hour_bucket],
                ),
            ]
        )
    attributed = _attribute_usage_to_payments(events, keys)

    return attributed.where("transaction_id IS NOT NULL").selectExpr(
        "transaction_id",
        "customer_id",
        "amount",
        "occurred_at AS transaction_date",
        "next_payment_at",
        "sessions",
        "data_mb",
    )


def draw_audit_sample(
    billing: DataFrame, per_month: int = 100, seed: int = 42
) -> DataFrame:
    """Return a random sample of transactions, stratified by month, with sampling weights.

    Rows with the lowest hash of seed and transaction ID are selected, so the sample is independent of row order.
    """
    transactions = billing.select(
        "transaction_id",
        "customer_id",
        "amount",
        *named_columns(month=utc_month("transaction_date")),
    )
    monthly_counts = transactions.groupBy("month").agg(
        *named_columns(month_transactions="count(*)")
    )
    hash_order = f"xxhash64({seed}, transaction_id), transaction_id"
    return (
        top_n_per_key(
            transactions, ["month"], hash_order, per_month, spread_by="transaction_id"
        )
        .join(monthly_counts, "month")
        .selectExpr(
            *transactions.columns,
            "month_transactions",
            f"month_transactions / least(month_transactions, {per_month}) AS weight",
        )
    )
