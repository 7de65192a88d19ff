"""Customer reports that depend only on the analytics table, whether persisted or computed on the fly."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_if, desc, struct

from airtally.functions.rules import STANDARD_RULES, BusinessRules
from airtally.functions.text import HOME_COUNTRY
from airtally.functions.totals import named_columns, sum_or_zero

_CUSTOMER_COLUMNS = ("customer_id", "customer_name", "email", "country")


def top_customers(analytics: DataFrame, count: int = 10) -> DataFrame:
    """Return the top ``count`` customers by descending revenue, breaking ties by lowest customer ID."""
    return (
        analytics.select(*_CUSTOMER_COLUMNS, "total_revenue", "total_transactions")
        .orderBy(desc("total_revenue"), "customer_id")
        .limit(count)
    )


def customer_segmentation(
    analytics: DataFrame, rules: BusinessRules = STANDARD_RULES
) -> DataFrame:
    """Return each customer's value segment, recomputed from ``rules`` to allow custom thresholds."""
    return analytics.select(
        *_CUSTOMER_COLUMNS,
        "total_revenue",
        "total_transactions",
        "arpu",
        *named_columns(customer_segment=rules.segment()),
    )


def churn_risk(
    analytics: DataFrame, rules: BusinessRules = STANDARD_RULES
) -> DataFrame:
    """Return all customers, flagging those with both a low session count and low revenue."""
    return analytics.select(
        *_CUSTOMER_COLUMNS,
        "total_revenue",
        "total_sessions",
        "arpu",
        *named_columns(churn_risk=rules.churn_risk()),
    )


def revenue_usage_mismatch(
    analytics: DataFrame, rules: BusinessRules = STANDARD_RULES
) -> DataFrame:
    """Return customers with high data usage but very low revenue, sorted by descending usage."""
    return (
        analytics.where(rules.mismatch())
        .select(
            *_CUSTOMER_COLUMNS,
            "total_data_used_mb",
            "total_revenue",
            "total_sessions",
            "arpu",
        )
        .orderBy(desc("total_data_used_mb"), "customer_id")
    )


def segment_country_summary(
    analytics: DataFrame,
    rules: BusinessRules = STANDARD_RULES,
    default_country: str = HOME_COUNTRY,
) -> DataFrame:
    """Aggregate customer count, revenue, usage and churn risk by country and segment.

    A null country or segment marks a subtotal. The grand total row is returned even for empty input.
    """
    segment_totals = (
        analytics.fillna({"country": default_country})
        .groupBy("country", *named_columns(customer_segment=rules.segment()))
        .agg(
            *named_columns(
                customers="count(*)",
                revenue="sum(total_revenue)",
                data_mb="sum(total_data_used_mb)",
                at_risk=count_if(rules.at_risk()),
            )
        )
    )
    agg_exprs = named_columns(
        customers="coalesce(sum(customers), 0)",
        total_revenue=sum_or_zero("revenue"),
        total_data_used_mb=sum_or_zero("data_mb"),
        high_risk_customers="coalesce(sum(at_risk), 0)",
    )
    grouping_sets = [["country", "customer_segment"], ["country"], ["customer_segment"]]
    subtotals = segment_totals.groupingSets(
        grouping_sets, "country", "customer_segment"
    ).agg(*agg_exprs)
    return subtotals.unionByName(
        segment_totals.agg(*agg_exprs), allowMissingColumns=True
    )


def analytics_changes(
    old: DataFrame, new: DataFrame, rules: BusinessRules = STANDARD_RULES
) -> DataFrame:
    """Compare two snapshots of the analytics table and return the ``added`` and ``relabelled`` customers.

    The labels are the value segment, the churn flag and the revenue-usage mismatch. Both snapshots are labelled
    with the same ``rules``, so any difference comes from the data. Old values are null for added customers.
    """
    snapshot_columns = named_columns(
        revenue="total_revenue",
        segment=rules.segment(),
        churn_risk=rules.churn_risk(),
        mismatch=rules.mismatch(),
    )
    labels = ("segment", "churn_risk", "mismatch")
    return (
        new.select("customer_id", struct(*snapshot_columns).alias("new"))
        .join(
            old.select("customer_id", struct(*snapshot_columns).alias("old")),
            "customer_id",
            "left",
        )
        .where(" OR ".join(f"NOT old.{label} <=> new.{label}" for label in labels))
        .selectExpr(
            "customer_id",
            "IF(old IS NULL, 'added', 'relabelled') AS change",
            *(
                f"{snapshot}.{field} AS {snapshot}_{field}"
                for field in ("revenue", *labels)
                for snapshot in ("old", "new")
            ),
        )
    )
