"""Operators for merging overlapping or nearby time intervals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, expr

from airtally.functions.times import period_number
from airtally.functions.totals import named_columns
from airtally.sources.scratch import materialize


def _aggregate_intervals(
    df: DataFrame, group_cols: Sequence[str], sums: Sequence[str]
) -> DataFrame:
    dtypes = dict(df.dtypes)
    sum_exprs = {column: f"CAST(sum({column}) AS {dtypes[column]})" for column in sums}
    return df.groupBy(*group_cols).agg(
        *named_columns(first_at="min(first_at)", last_at="max(last_at)", **sum_exprs)
    )


def merge_intervals(
    df: DataFrame, keys: Sequence[str], max_gap: int = 0, sums: Sequence[str] = ()
) -> DataFrame:
    """Merge each key's ``first_at``..``last_at`` intervals that are at most ``max_gap`` microseconds apart.

    The ``sums`` columns are summed per merged interval. Merging subsets and then merging the results
    gives the same intervals, so callers can pre-aggregate to limit the rows per key.
    """
    window = Window.partitionBy(*keys).orderBy("first_at")
    max_previous_end = F.max("last_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    starts_new_interval = expr(
        f"unix_micros(first_at) - unix_micros(reach) > {max_gap}"
    )
    numbered = df.withColumn("reach", max_previous_end).withColumn(
        "run", count_if(starts_new_interval).over(window)
    )
    return _aggregate_intervals(numbered, [*keys, "run"], sums).drop("run")


def split_finalized_intervals(
    df: DataFrame, keys: Sequence[str], period_micros: int, sums: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Merge a heavy key's intervals by start period; return the finalized ones and those pending another merge.

    Only a period's last interval can overlap later periods. Intervals overlapped from earlier periods all belong
    to one merged interval and are combined. The rest are finalized, so at most two per period remain pending.
    """
    group_cols = [*keys, "period"]
    merged = materialize(
        merge_intervals(
            df.withColumn("period", period_number("first_at", period_micros)),
            group_cols,
            0,
            sums,
        )
    )
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("period")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    period_ends = (
        merged.groupBy(*group_cols)
        .agg(*named_columns(latest="max(last_at)"))
        .withColumn("reach", F.max("latest").over(preceding_window))
    )
    flagged = merged.join(period_ends, group_cols).selectExpr(
        "*", "(first_at <= reach) IS TRUE AS reached"
    )
    finalized = flagged.where("NOT reached AND last_at < latest")
    pending = _aggregate_intervals(
        flagged.where("reached OR last_at = latest"), [*group_cols, "reached"], sums
    )
    return tuple(
        subset.select(*keys, "first_at", "last_at", *sums)
        for subset in (finalized, pending)
    )


def instants_to_intervals(
    df: DataFrame,
    keys: Sequence[str],
    timestamp_col: str,
    max_gap: int,
    sums: Sequence[str] = (),
) -> DataFrame:
    """Pre-aggregate timestamps for ``merge_intervals`` into one interval per key and non-empty ``max_gap`` bucket.

    Timestamps in the same bucket are always less than ``max_gap`` apart, so a plain aggregate can merge
    them. This bounds even a heavy key's row count by the number of buckets in the time range.
    """
    points = df.select(
        *keys,
        *sums,
        *named_columns(
            first_at=timestamp_col,
            last_at=timestamp_col,
            period=period_number(timestamp_col, max_gap),
        ),
    )
    return _aggregate_intervals(points, [*keys, "period"], sums).drop("period")
