"""Small DataFrame reshaping helpers."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def coalesce_for_write(df: DataFrame) -> DataFrame:
    """Rebalance partitions to avoid small files when writing a small subset of a large table."""
    return df.hint("rebalance")


def sum_by(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum every non-key column per key, preserving its name and type."""
    sum_exprs = [
        expr(f"CAST(sum({column}) AS {data_type}) AS {column}")
        for column, data_type in df.dtypes
        if column not in keys
    ]
    return df.groupBy(*keys).agg(*sum_exprs)


def with_pushdown_barrier(df: DataFrame, *columns: str) -> DataFrame:
    """Block predicate pushdown on expensive columns so downstream filters do not recompute them.

    Spark pushes a filter below a projection by inlining the column's expression, so a parsed timestamp
    used in two predicates would be parsed three times. Emitting the columns from a generator prevents this,
    while filters on other columns still reach the scan. The columns move to the end of the schema.
    """
    other_cols = [column for column in df.columns if column not in columns]
    return df.selectExpr(*other_cols, f"inline(array(struct({', '.join(columns)})))")
