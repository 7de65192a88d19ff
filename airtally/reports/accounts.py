"""Entity resolution for accounts that belong to the same person."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from airtally.functions.text import HOME_COUNTRY, normalize_text
from airtally.functions.totals import named_columns, sum_or_zero
from airtally.operators.components import connected_components
from airtally.operators.skew import LookupTable
from airtally.plans.marts import aggregate_user_revenue
from airtally.session import run_concurrently
from airtally.sources.scratch import materialize, temporarily


def _hash_key(required_column: str, *extra_columns: str) -> Column:
    """Hash string columns into a fixed-width key, which is null if ``required_column`` is null or empty."""
    # Normalized text contains no newlines, so a newline is a safe delimiter.
    concat_expr = " || chr(10) || ".join([required_column, *extra_columns])
    return expr(
        f"CASE WHEN {required_column} <> '' THEN unhex(sha2({concat_expr}, 256)) END"
    )


def _build_match_keys(customers: DataFrame, default_country: str) -> DataFrame:
    normalized_columns = {
        column: normalize_text(column) for column in ("name", "email", "country")
    }
    return (
        customers.fillna({"country": default_country})
        .select("customer_id", *named_columns(**normalized_columns))
        .select(
            "customer_id",
            *named_columns(
                email_key=_hash_key("email"), name_key=_hash_key("name", "country")
            ),
        )
    )


def _build_min_id_lookup(accounts: DataFrame, kind: str) -> LookupTable:
    """Build a lookup of the minimum customer id for each match key shared by multiple accounts."""
    shared_keys = (
        accounts.where(f"{kind}_key IS NOT NULL")
        .groupBy(f"{kind}_key")
        .agg(*named_columns(anchor="min(customer_id)", holders="count(*)"))
        .where("holders > 1")
    )
    return LookupTable.of(
        shared_keys.selectExpr(f"{kind}_key", f"anchor AS {kind}_anchor"), f"{kind}_key"
    )


def _with_min_linked_ids(accounts: DataFrame) -> DataFrame:
    email_lookup, name_lookup = run_concurrently(
        accounts.sparkSession,
        [
            partial(_build_min_id_lookup, accounts, "email"),
            partial(_build_min_id_lookup, accounts, "name"),
        ],
    )
    with_min_ids = name_lookup.attach(
        email_lookup.attach(accounts, spread_by="customer_id"), spread_by="customer_id"
    )
    return with_min_ids.drop("email_key", "name_key")


def _with_connected_component(with_min_ids: DataFrame) -> DataFrame:
    components = connected_components(
        with_min_ids.selectExpr("email_anchor AS a", "name_anchor AS b")
    )
    nodes = with_min_ids.selectExpr(
        "*", "coalesce(email_anchor, name_anchor, customer_id) AS node"
    )
    return components.attach(nodes, spread_by="customer_id").selectExpr(
        "customer_id", "total_revenue", "coalesce(component, node) AS component"
    )


def linked_accounts(
    customers: DataFrame, billing: DataFrame, default_country: str = HOME_COUNTRY
) -> DataFrame:
    """Return the minimum id, size and revenue of each customer's group of linked accounts.

    Accounts are linked transitively by matching email, or matching name and country, ignoring case and
    whitespace. Account pairs are never generated. Each shared match key is represented by its minimum
    customer id (the ``*_anchor`` columns), and an account that shares both keys forms an edge between
    those two ids. Connected components runs only on these edges, at most one per account.
    """
    revenue = aggregate_user_revenue(billing).select("customer_id", "total_revenue")
    keyed_accounts = _build_match_keys(customers, default_country).join(
        revenue, "customer_id", "left"
    )
    with temporarily(keyed_accounts) as accounts, temporarily(
        _with_min_linked_ids(accounts)
    ) as with_min_ids:
        members = materialize(_with_connected_component(with_min_ids))
    groups = members.groupBy("component").agg(
        *named_columns(
            group_id="min(customer_id)",
            group_size="count(*)",
            group_revenue=sum_or_zero("total_revenue"),
        )
    )
    return (
        LookupTable.of(groups.where("group_size > 1"), "component")
        .attach(members, spread_by="customer_id")
        .selectExpr(
            "customer_id",
            "coalesce(group_id, customer_id) AS group_id",
            "coalesce(group_size, 1) AS group_size",
            "coalesce(group_revenue, total_revenue, 0) AS group_revenue",
        )
    )
