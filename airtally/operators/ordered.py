"""Exact ranks, medians and adjacent-row comparisons that avoid single-partition sorts."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    lag,
    lead,
    lit,
    struct,
    when,
)

from airtally.functions.totals import named_columns
from airtally.operators.skew import reduce_in_slices, salt
from airtally.sources.scratch import materialize, temporarily

# Values are ranked in logarithmic bands, each about 0.1% wide.
_BANDS_PER_E_FOLD = 1024


def top_n_per_key(
    rows: DataFrame, keys: Sequence[str], order: str, n: int, spread_by: str
) -> DataFrame:
    """Return the first ``n`` rows per key with a 1-based ``place``. ``order`` is SQL defining a total order.

    Spark's window group limit keeps only ``n`` rows per key in each task before the shuffle. It does not
    apply to large ``n``, in which case the limit is first applied within salted slices.
    """

    def limit_per_group(df: DataFrame, group_cols: list[str]) -> DataFrame:
        row_number = expr(
            f"row_number() OVER (PARTITION BY {', '.join(group_cols)} ORDER BY {order})"
        )
        return df.withColumn("place", row_number).where(f"place <= {n}")

    uses_group_limit = n <= int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    return reduce_in_slices(
        rows,
        keys,
        limit_per_group,
        None if uses_group_limit else lit(True),
        [salt(rows, spread_by)],
    )


def compute_value_ranks(
    rows: DataFrame, value_col: str, keys: Sequence[str] = ()
) -> DataFrame:
    """For each key and distinct non-null number, count equal rows (``ties``), rows ``below`` it and the ``total``.

    Equal values are counted first. Distinct values are then sorted in parallel within narrow
    bands, and only the band sizes are summed sequentially. There are fewer than 90,000 bands per key
    for magnitudes up to 10**18.
    """
    band_expr = (
        f"BIGINT(signum({value_col}) * log1p(abs({value_col})) * {_BANDS_PER_E_FOLD})"
    )
    value_counts = (
        rows.where(f"{value_col} IS NOT NULL")
        .groupBy(*keys, value_col)
        .agg(*named_columns(ties="count(*)"))
        .selectExpr("*", f"coalesce({band_expr}, 0) AS band")
    )
    key_window = Window.partitionBy(*keys)
    band_offsets = (
        value_counts.groupBy(*keys, "band")
        .agg(*named_columns(size="sum(ties)"))
        .select(
            *keys,
            "band",
            *named_columns(
                in_lower_bands=F.sum("size").over(key_window.orderBy("band"))
                - col("size"),
                total=F.sum("size").over(key_window),
            ),
        )
    )
    cumulative_count = F.sum("ties").over(
        Window.partitionBy(*keys, "band").orderBy(value_col)
    )
    return (
        value_counts.withColumn("up_to_value", cumulative_count)
        .join(band_offsets, [*keys, "band"])
        .selectExpr(
            *keys,
            value_col,
            "ties",
            "in_lower_bands + up_to_value - ties AS below",
            "total",
        )
    )


def with_lower_median(
    rows: DataFrame, key: str, value_col: str, heavy: Column | None
) -> DataFrame:
    """Add each key's row count (``total``) and exact ``median``, using the lower middle value for even counts.

    Regular keys are sorted in a window. Medians for ``heavy`` keys come from ``compute_value_ranks``
    and are broadcast, which is safe because ``heavy_key_predicate`` bounds the number of heavy keys.
    """
    median_rank = "(total + 1) DIV 2"
    window_spec = f"PARTITION BY {key} ORDER BY {value_col}"
    unbounded_window = (
        f"OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    )
    regular_df = (
        (rows if heavy is None else rows.where(~heavy))
        .selectExpr(
            "*",
            f"count(*) {unbounded_window} AS total",
            f"row_number() OVER ({window_spec}) AS place",
        )
        .selectExpr(
            *rows.columns,
            "total",
            f"max(IF(place = {median_rank}, {value_col}, NULL)) {unbounded_window} AS median",
        )
    )
    if heavy is None:
        return regular_df
    heavy_df = materialize(rows.where(heavy))
    medians = (
        compute_value_ranks(heavy_df, value_col, [key])
        .where(f"{median_rank} BETWEEN below + 1 AND below + ties")
        .selectExpr(key, "total", f"{value_col} AS median")
    )
    return regular_df.unionByName(heavy_df.join(broadcast(medians), key))


def filter_adjacent_pairs(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    condition: str,
    heavy: Column | None,
    slices: Sequence[Column],
) -> DataFrame:
    """Return rows that satisfy ``condition`` when paired with the previous row for the same key.

    ``order`` must be unique within a key. The previous row's ``order`` columns are added as the struct
    ``previous`` for ``condition`` to reference. ``slices`` split heavy keys into progressively larger
    contiguous ranges; only a range's first and last rows have neighbours outside it. Interior rows are
    marked ``settled``: each becomes its own group if it satisfies the condition and is dropped otherwise.
    """
    sort_key = struct(*order)
    sort_key_type = rows.select(sort_key).schema[0].dataType

    def pair_with_previous(df: DataFrame, group_cols: list[str]) -> DataFrame:
        window = Window.partitionBy(*group_cols).orderBy(*order)
        previous_sort_key = lag(sort_key).over(window)
        is_interior = previous_sort_key.isNotNull() & lead(
            lit(True), default=False
        ).over(window)
        return df.withColumns(
            {
                "previous": coalesce("previous", previous_sort_key),
                "settled": coalesce("settled", when(is_interior, sort_key)),
            }
        ).where(f"settled IS NULL OR ({condition})")

    null_sort_key = lit(None).cast(sort_key_type)
    unpaired = rows.withColumns({"previous": null_sort_key, "settled": null_sort_key})
    paired = reduce_in_slices(
        unpaired, [*keys, "settled"], pair_with_previous, heavy, slices
    )
    return paired.where(condition).drop("settled")


@contextmanager
def in_total_order(rows: DataFrame, *order: str) -> Iterator[DataFrame]:
    """Yield the rows with a 0-based global index (``place``) by a unique ``order``, valid within the ``with`` block.

    Each task numbers its own range partition. Only the partition sizes are summed sequentially.
    """
    numbered = rows.orderBy(*order).select(
        "*",
        *named_columns(
            part="spark_partition_id()", serial="monotonically_increasing_id()"
        ),
    )
    with temporarily(numbered) as materialized:
        partition_stats = materialized.groupBy("part").agg(
            *named_columns(size="count(*)", last_serial="max(serial)")
        )
        offsets = partition_stats.selectExpr(
            "part", "sum(size) OVER (ORDER BY part) - last_serial - 1 AS shift"
        )
        yield materialized.join(broadcast(offsets), "part").selectExpr(
            *rows.columns, "serial + shift AS place"
        )
