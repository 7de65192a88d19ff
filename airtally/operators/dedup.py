"""Deduplication to one row per key, selected by sort order.

These operators use aggregates rather than windows: partial aggregation keeps one row per key in each
task before the shuffle, so even a heavily duplicated key does not cause skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def _select_row_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], agg_func: str
) -> DataFrame:
    other_cols = [column for column in rows.columns if column not in (*keys, *order)]
    return (
        rows.groupBy(*keys)
        .agg(expr(f"{agg_func}(struct({', '.join([*order, *other_cols])})) AS picked"))
        .selectExpr(
            *[
                column if column in keys else f"picked.{column}"
                for column in rows.columns
            ]
        )
    )


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row per key by ``order``. The remaining columns break ties deterministically."""
    return _select_row_per_key(rows, keys, order, "min")


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the last row per key by ``order``. The remaining columns break ties deterministically."""
    return _select_row_per_key(rows, keys, order, "max")
