"""Monthly revenue trends.

Billing is aggregated by month before any window is applied, so a per-customer or company-wide
window partition holds at most one row per month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from airtally.functions.text import normalize_currency
from airtally.functions.times import month_number, month_start, utc_month
from airtally.functions.totals import (
    TOTAL_TYPE,
    named_columns,
    sum_or_null,
    sum_or_zero,
)
from airtally.operators.periods import fill_gaps
from airtally.plans.marts import aggregate_monthly_revenue

_CUSTOMER_MONTH_WINDOW = "PARTITION BY customer_id ORDER BY month_no"


def _aggregate_revenue_by_month_number(billing: DataFrame) -> DataFrame:
    return aggregate_monthly_revenue(billing).select(
        "customer_id",
        *named_columns(
            month_no=month_number("month"), revenue="coalesce(total_revenue, 0)"
        ),
    )


def revenue_history(billing: DataFrame) -> DataFrame:
    """Return each customer's monthly revenue from their first transaction to their last, filling gaps with 0."""
    three_month_window = f"OVER ({_CUSTOMER_MONTH_WINDOW} ROWS 2 PRECEDING)"
    return (
        fill_gaps(
            _aggregate_revenue_by_month_number(billing), "month_no", ["customer_id"]
        )
        .fillna(0, ["revenue"])
        .select(
            "customer_id",
            *named_columns(month=month_start("month_no")),
            "revenue",
            *named_columns(
                revenue_change=f"CAST(revenue - lag(revenue) OVER ({_CUSTOMER_MONTH_WINDOW}) AS {TOTAL_TYPE})",
                avg_revenue_3m=f"DOUBLE(sum(revenue) {three_month_window}) / count(*) {three_month_window}",
                cumulative_revenue=f"CAST(sum(revenue) OVER ({_CUSTOMER_MONTH_WINDOW}) AS {TOTAL_TYPE})",
            ),
        )
    )


def monthly_kpis(billing: DataFrame) -> DataFrame:
    """Return company-wide revenue, billed customers and growth. Growth is null unless prior-month revenue is positive."""
    previous_month_revenue = "sum(revenue) OVER (ORDER BY month_no RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING)"
    return (
        aggregate_monthly_revenue(billing)
        .groupBy("month")
        .agg(
            *named_columns(
                revenue=sum_or_zero("total_revenue"),
                transactions="sum(total_transactions)",
                billed_customers="count(*)",
            )
        )
        .withColumn("month_no", month_number("month"))
        .selectExpr("*", f"{previous_month_revenue} AS earlier")
        .selectExpr(
            "month",
            "revenue",
            "transactions",
            "billed_customers",
            "DOUBLE(revenue) / billed_customers AS revenue_per_customer",
            "IF(earlier > 0, DOUBLE(revenue - earlier) / DOUBLE(earlier), NULL) AS revenue_growth",
            f"CAST(sum(revenue) OVER (PARTITION BY year(month) ORDER BY month) AS {TOTAL_TYPE}) AS revenue_ytd",
        )
    )


def revenue_movements(billing: DataFrame) -> DataFrame:
    """Break down each month's revenue change into new, returning, expansion, contraction and lost revenue.

    A customer's monthly revenue is floored at 0 when refunds exceed payments. For every month,
    closing = opening + new + returning + expansion - contraction - lost.
    """
    customer_window = f"OVER ({_CUSTOMER_MONTH_WINDOW})"
    with_adjacent_months = (
        _aggregate_revenue_by_month_number(billing)
        .selectExpr("customer_id", "month_no", "greatest(revenue, 0) AS value")
        .selectExpr(
            "month_no",
            "value",
            f"IF(lag(month_no) {customer_window} = month_no - 1, lag(value) {customer_window}, 0) AS earlier",
            f"IF(lead(month_no) {customer_window} = month_no + 1, lead(value) {customer_window}, 0) AS later",
            f"count_if(value > 0) {customer_window} AS paying_months",
        )
    )
    monthly_movements = with_adjacent_months.groupBy("month_no").agg(
        *named_columns(
            new_revenue=sum_or_zero("value", "paying_months = 1"),
            returning_revenue=sum_or_zero("value", "paying_months > 1 AND earlier = 0"),
            expansion=sum_or_zero("value - earlier", "earlier > 0 AND value > earlier"),
            contraction=sum_or_zero("earlier - value", "value > 0 AND value < earlier"),
            lost_next_month=sum_or_zero("value", "later = 0"),
            closing=sum_or_zero("value"),
        )
    )
    return (
        fill_gaps(monthly_movements, "month_no")
        .select(
            *named_columns(
                month=month_start("month_no"),
                opening="lag(closing) OVER (ORDER BY month_no)",
            ),
            "new_revenue",
            "returning_revenue",
            "expansion",
            "contraction",
            *named_columns(
                lost_revenue="lag(lost_next_month) OVER (ORDER BY month_no)"
            ),
            "closing",
        )
        .fillna(0)
    )


def revenue_by_currency(billing: DataFrame) -> DataFrame:
    """Return monthly totals per normalized currency, with counts of distinct raw spellings and null currencies.

    Transactions are pre-aggregated by raw spelling, so each spelling is normalized only once per month.
    """
    return (
        billing.groupBy(
            *named_columns(month=utc_month("transaction_date"), spelling="currency")
        )
        .agg(*named_columns(spelled="count(*)", amount="sum(amount)"))
        .groupBy("month", *named_columns(currency=normalize_currency("spelling")))
        .agg(
            *named_columns(
                transactions="sum(spelled)",
                total_amount=sum_or_null("amount"),
                spellings="count(spelling)",
                defaulted="sum(IF(spelling IS NULL, spelled, 0))",
            )
        )
    )
