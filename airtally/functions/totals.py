"""Aggregate expressions. Amounts and data usage are summed as decimals, so totals don't depend on row order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

TOTAL_TYPE = "decimal(20,2)"


def named_columns(**expressions: str | Column) -> list[Column]:
    """Alias each expression with its keyword name, for ``select`` and ``agg``. Strings are parsed as SQL."""
    return [
        expr(f"{value} AS `{name}`") if isinstance(value, str) else value.alias(name)
        for name, value in expressions.items()
    ]


def sum_or_null(value: str) -> Column:
    """Return the exact sum of the non-null values, or null if there are none."""
    return expr(f"CAST(sum({value}) AS {TOTAL_TYPE})")


def sum_or_zero(value: str, where: str | None = None) -> Column:
    """Return the exact sum of the non-null values in rows matching ``where``, or 0 if there are none."""
    filter_clause = f" FILTER (WHERE {where})" if where else ""
    return expr(f"CAST(coalesce(sum({value}){filter_clause}, 0) AS {TOTAL_TYPE})")
