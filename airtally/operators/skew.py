"""Detection and mitigation of data skew caused by heavy keys, which have too many rows for one task.

Joins and windows need skew handling; aggregates do not, since Spark partially aggregates before the
shuffle. Classifying a key as heavy only affects its execution path, never the result.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    desc,
    explode,
    expr,
    lit,
    sequence,
    shiftright,
    struct,
    when,
)

from airtally.functions.times import HOUR, SECOND, period_number
from airtally.functions.totals import named_columns
from airtally.operators.frames import union_all
from airtally.session import get_shuffle_partitions
from airtally.sources.scratch import materialize

# Maximum row count for broadcasting a narrow lookup table.
BROADCAST_ROWS = 1_000_000

# Bytes of free text that count as one extra row when sizing a lookup table.
_TEXT_BYTES_PER_ROW = 64

# Keys with fewer rows are not worth the overhead of skew handling.
MIN_HEAVY_ROWS = 1_000

# Minimum row share used for heavy key detection, which bounds the number of heavy keys.
MIN_HEAVY_SHARE = 1 / 10_000

# Sentinel for counting null IDs. A real ID with this value would only share their execution path.
_NULL_ID = -(2**63)

# A step reduces rows grouped by the given columns. It must give the same result
# when it has already been applied to subsets of a group.
Step = Callable[[DataFrame, list[str]], DataFrame]


def find_frequent_values(df: DataFrame, value: str, share: float) -> DataFrame:
    """Find non-null values in at least ``share`` of the rows; return ``value``, ``estimate`` and the exact ``total``.

    Uses a single pass with frequent-items sketches whose size depends only on ``share``. The error is
    less than a quarter of ``share`` times the total, so no value at or above ``share`` is missed and
    none below half of it is reported. Per-task sketches are merged in groups and the group counts
    are then summed, so no single task has to merge every sketch.
    """
    top_k = math.ceil(8 / share)
    max_items_tracked = math.ceil(32 / share)
    task_group = f"spark_partition_id() % {get_shuffle_partitions(df.sparkSession)}"
    return (
        df.select(*named_columns(item=value, task_group=task_group))
        .groupBy("task_group")
        .agg(
            *named_columns(
                top=f"approx_top_k(item, {top_k}, {max_items_tracked})", seen="count(*)"
            )
        )
        # Encode the total row count as the count of the null value. It is the highest count, so it survives the limit.
        .selectExpr(
            "inline(top || array(struct(NULL AS item, seen AS count))) AS (value, estimate)"
        )
        .groupBy("value")
        .agg(*named_columns(estimate="sum(estimate)"))
        .orderBy(desc("estimate"), "value")
        .limit(top_k)
        .selectExpr("*", "max(IF(value IS NULL, estimate, 0)) OVER () AS total")
        .where(f"value IS NOT NULL AND estimate >= total * {0.75 * share}D")
    )


def heavy_key_predicate(df: DataFrame, *keys: str) -> Column | None:
    """Return a predicate matching keys that would fill at least half a shuffle partition, or None if there are none.

    Requires one pass over the key columns. ``MIN_HEAVY_SHARE`` bounds how many keys can qualify.
    A single bigint ID is compared directly to allow predicate pushdown; other keys are compared by hash.
    """
    share = max(MIN_HEAVY_SHARE, 0.5 / get_shuffle_partitions(df.sparkSession))
    is_single_id = len(keys) == 1 and dict(df.dtypes).get(keys[0]) == "bigint"
    key_expr = (
        f"coalesce({keys[0]}, {_NULL_ID}L)"
        if is_single_id
        else f"xxhash64({', '.join(keys)})"
    )
    heavy_values = [
        row.value
        for row in find_frequent_values(df, key_expr, share)
        .where(f"estimate >= {MIN_HEAVY_ROWS}")
        .collect()
    ]
    if not heavy_values:
        return None
    in_clause = f"IN ({', '.join(f'{value}L' for value in heavy_values)})"
    if not is_single_id:
        return expr(f"{key_expr} {in_clause}")
    return expr(
        f"{keys[0]} {'IS NULL OR' if _NULL_ID in heavy_values else 'IS NOT NULL AND'} {keys[0]} {in_clause}"
    )


def id_block(column: str, bits: int) -> Column:
    """Return a slice key that buckets IDs into blocks of ``2 ** bits`` consecutive values."""
    return shiftright(column, bits)


def time_slices(timestamp_col: str, *ids: str) -> list[Column]:
    """Return fine-to-coarse slice keys for rows ordered by time and ID: ID blocks per timestamp, second, hour."""
    id_slices = [
        struct(timestamp_col, *(id_block(column, bits) for column in ids))
        for bits in (12, 26)
    ]
    return [
        *id_slices,
        period_number(timestamp_col, SECOND),
        period_number(timestamp_col, HOUR),
    ]


def _salt_count(df: DataFrame) -> int:
    """Return the number of salt buckets: one per shuffle partition, with a minimum to avoid uneven hashing."""
    return max(get_shuffle_partitions(df.sparkSession), 256)


def salt(df: DataFrame, spread_by: str) -> Column:
    """Return a salt that spreads rows across all tasks, including identical rows from different input partitions.

    Unlike a random salt, it assigns a row to the same bucket when it is recomputed after a failure.
    """
    return expr(f"pmod(xxhash64({spread_by}, spark_partition_id()), {_salt_count(df)})")


def pre_aggregate_heavy_keys(
    df: DataFrame,
    keys: Sequence[str],
    step: Step,
    heavy: Column | None,
    slices: Sequence[Column],
) -> DataFrame:
    """Apply ``step`` to the ``heavy`` rows at each level of ``slices``; pass other rows through unchanged."""
    if heavy is None:
        return df
    heavy_df = df.where(heavy)
    for slice_key in slices:
        heavy_df = step(heavy_df.withColumn("slice", slice_key), [*keys, "slice"]).drop(
            "slice"
        )
    return union_all([df.where(~heavy), heavy_df])


def reduce_in_slices(
    df: DataFrame,
    keys: Sequence[str],
    step: Step,
    heavy: Column | None,
    slices: Sequence[Column],
) -> DataFrame:
    """Apply a windowed ``step`` per key without sending all of a heavy key's rows to one task.

    Heavy keys are pre-aggregated per slice, finest first. The partial results are unioned with the other
    rows for a final step per key, so regular keys are shuffled only once.
    """
    return step(pre_aggregate_heavy_keys(df, keys, step, heavy, slices), list(keys))


def fits_broadcast(keys: DataFrame) -> bool:
    """Count the materialized ``keys`` and return whether they are within the broadcast threshold."""
    return keys.count() <= BROADCAST_ROWS


def broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Add a broadcast join hint to the materialized ``keys`` if they pass ``fits_broadcast``."""
    return broadcast(keys) if fits_broadcast(keys) else keys


@dataclass(frozen=True)
class LookupTable:
    """A narrow lookup table with one row per ``key`` and at most ``size`` rows, for joining to a large table."""

    table: DataFrame
    key: str
    size: int

    @classmethod
    def of(cls, table: DataFrame, key: str) -> LookupTable:
        """Create a lookup from a table of unknown size by materializing and counting it."""
        materialized = materialize(table)
        return cls(materialized, key, materialized.count())

    @classmethod
    def with_text(cls, table: DataFrame, key: str, text_col: str) -> LookupTable:
        """Create a lookup from a materialized table, counting the bytes in ``text_col`` towards its size."""
        row_count, text_bytes = table.selectExpr(
            "count(*)", f"sum(octet_length({text_col}))"
        ).first()
        return cls(table, key, row_count + (text_bytes or 0) // _TEXT_BYTES_PER_ROW)

    def attach(self, df: DataFrame, spread_by: str, how: str = "left") -> DataFrame:
        """Join the lookup to ``df`` with a left or inner join.

        A small lookup is broadcast. Otherwise heavy keys are salted on the ``spread_by`` column,
        and their lookup rows are replicated for every salt value.
        """
        if self.size <= BROADCAST_ROWS:
            return df.join(broadcast(self.table), self.key, how)
        is_heavy = heavy_key_predicate(df, self.key)
        if is_heavy is None:
            return df.join(self.table, self.key, how)
        max_salt = when(is_heavy, _salt_count(df) - 1).otherwise(0).cast("bigint")
        replicated = self.table.withColumn("salt", explode(sequence(lit(0), max_salt)))
        salted = df.withColumn("salt", when(is_heavy, salt(df, spread_by)).otherwise(0))
        return salted.join(replicated, [self.key, "salt"], how).drop("salt")
