"""Exact customer revenue rankings that avoid sorting all customers in a single partition."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, when

from airtally.activity import filter_payments
from airtally.functions.times import days_before, utc_midnight
from airtally.functions.totals import TOTAL_TYPE, named_columns, sum_or_zero
from airtally.operators.ordered import top_n_per_key, compute_value_ranks
from airtally.operators.skew import LookupTable
from airtally.plans.marts import aggregate_monthly_revenue, aggregate_user_revenue
from airtally.sources.scratch import materialize

# Maps each RFM score column to its measure, with recency negated so that higher is always better.
_RFM_MEASURES = {
    "r_score": "-recency_days",
    "f_score": "frequency",
    "m_score": "monetary",
}
_RFM_LEVELS = 5


def top_customers_by_month(
    customers: DataFrame, billing: DataFrame, count: int = 10
) -> DataFrame:
    """Return each month's top customers by revenue, with their previous month's rank among all customers.

    Ties are broken by lowest customer ID. Only the top customers are ranked: the previous rank is one plus
    the number of customers who outranked them, so each row is compared with at most ``count`` customers.
    """
    monthly_revenue = materialize(
        aggregate_monthly_revenue(billing)
        .join(customers.select("customer_id"), "customer_id")
        .selectExpr("month", "customer_id", "coalesce(total_revenue, 0) AS revenue")
    )
    top_customers = materialize(
        top_n_per_key(
            monthly_revenue,
            ["month"],
            "revenue DESC, customer_id",
            count,
            "customer_id",
        )
    )

    next_month_top_customers = (
        top_customers.selectExpr("add_months(month, -1) AS month", "customer_id")
        .join(monthly_revenue, ["month", "customer_id"])
        .groupBy("month")
        .agg(
            *named_columns(
                next_leaders="collect_list(struct(customer_id AS leader_id, revenue AS leader_revenue))"
            )
        )
    )
    ranks_higher = "revenue > leader_revenue OR (revenue = leader_revenue AND customer_id < leader_id)"
    previous_ranks = (
        LookupTable.of(next_month_top_customers, "month")
        .attach(monthly_revenue, spread_by="customer_id", how="inner")
        .selectExpr(
            "add_months(month, 1) AS month",
            "customer_id",
            "revenue",
            "inline(next_leaders)",
        )
        .groupBy("month", "leader_id")
        .agg(*named_columns(previous_place=f"1 + count_if({ranks_higher})"))
        .withColumnRenamed("leader_id", "customer_id")
    )
    return (
        top_customers.join(customers, "customer_id")
        .join(previous_ranks, ["month", "customer_id"], "left")
        .selectExpr(
            "month",
            "BIGINT(place) AS place",
            "customer_id",
            "name AS customer_name",
            "revenue",
            "previous_place",
        )
    )


def revenue_concentration(customers: DataFrame, billing: DataFrame) -> DataFrame:
    """Return revenue and cumulative revenue share for each top customer percentile, from 1 to 100.

    Customers with equal revenue occupy a range of consecutive ranks. Their order within the range
    doesn't affect any total, so the range is allocated to percentile buckets arithmetically.
    """
    customer_revenue = (
        customers.select("customer_id")
        .join(aggregate_user_revenue(billing), "customer_id", "left")
        .selectExpr("coalesce(total_revenue, 0) AS value")
    )

    def rank_to_percentile(rank_expr: str) -> str:
        return f"INT((100 * ({rank_expr}) + total - 1) DIV total)"

    percentile_allocations = (
        compute_value_ranks(customer_revenue, "value")
        .selectExpr(
            "value",
            "total",
            "total - below - ties AS ahead",
            "total - below AS last_rank",
        )
        .selectExpr(
            "*",
            f"explode(sequence({rank_to_percentile('ahead + 1')}, {rank_to_percentile('last_rank')})) AS top_percent",
        )
        .selectExpr(
            "top_percent",
            "value",
            "least(last_rank, top_percent * total DIV 100)"
            " - greatest(ahead, (top_percent - 1) * total DIV 100) AS members",
        )
        .where("members > 0")
    )
    cumulative_share = "try_divide(DOUBLE(sum(revenue) OVER (ORDER BY top_percent)), DOUBLE(sum(revenue) OVER ()))"
    return (
        percentile_allocations.groupBy("top_percent")
        .agg(
            *named_columns(
                customers="sum(members)",
                revenue=sum_or_zero("value * members"),
                min_revenue="min(value)",
            )
        )
        .selectExpr("*", f"{cumulative_share} AS cumulative_share")
    )


def rfm_scores(customers: DataFrame, billing: DataFrame, as_of: date) -> DataFrame:
    """Score each paying customer from 1 to 5 on recency, frequency and monetary value.

    Scores are quintiles based on the fraction of customers with a strictly worse value, so ties get the
    same score. Exact ranks are only used to find the minimum value for each score.
    """
    rfm_metrics = materialize(
        filter_payments(billing)
        .where(col("transaction_date") < utc_midnight(as_of))
        .groupBy("customer_id")
        .agg(
            *named_columns(
                recency_days=days_before(as_of, "max(transaction_date)"),
                frequency="count(*)",
                monetary=sum_or_zero("amount"),
            )
        )
        .join(customers.select("customer_id"), "customer_id")
    )
    unpivoted_metrics = rfm_metrics.selectExpr(
        *[
            f"CAST({measure} AS {TOTAL_TYPE}) AS {name}"
            for name, measure in _RFM_MEASURES.items()
        ]
    ).unpivot([], list(_RFM_MEASURES), "name", "value")
    # Safe to collect: at most 15 rows (3 measures x 5 scores).
    thresholds = (
        compute_value_ranks(unpivoted_metrics, "value", ["name"])
        .groupBy(
            "name", *named_columns(score=f"INT(1 + {_RFM_LEVELS} * below DIV total)")
        )
        .agg(*named_columns(lowest="min(value)"))
        .collect()
    )

    def build_score_column(name: str) -> Column:
        score_thresholds = sorted(
            ((row.score, row.lowest) for row in thresholds if row.name == name)
        )
        score_column = lit(1)
        for score, min_value in score_thresholds:
            score_column = when(
                expr(_RFM_MEASURES[name]) >= min_value, score
            ).otherwise(score_column)
        return score_column

    return rfm_metrics.withColumns(
        {name: build_score_column(name) for name in _RFM_MEASURES}
    )
