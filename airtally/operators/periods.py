"""Time series of integer-indexed hours, days or months. The date range bounds their length, regardless of skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, lead, lit

from airtally.functions.totals import named_columns
from airtally.session import get_shuffle_partitions

# Maximum number of periods that one row is exploded into at a time.
_PERIODS_PER_CHUNK = 4096


def distinct_periods(df: DataFrame, key: str, period_col: str) -> DataFrame:
    """Return distinct pairs of ``key`` and integer ``period_col``, partitioned by key for a downstream window.

    Periods are packed into bitmaps, 64 per row, for both shuffles.
    """
    return (
        df.groupBy(key, *named_columns(word=f"shiftright({period_col}, 6)"))
        .agg(*named_columns(bits=f"bit_or(shiftleft(1L, INT({period_col} & 63)))"))
        .repartition(key)
        .selectExpr("*", "explode(sequence(0, 63)) AS bit")
        .where("bit_get(bits, bit) = 1")
        .selectExpr(key, f"word * 64 + bit AS {period_col}")
    )


def fill_gaps(
    df: DataFrame, period_col: str, keys: Sequence[str] = (), through: int | None = None
) -> DataFrame:
    """Add a row with null measures for each missing integer between a key's minimum and maximum ``period_col``.

    ``df`` must have one row per key and period, so the date range bounds the rows per key. If
    ``through`` is set, every key's series is extended up to and including that period.
    """
    next_period = lead(period_col).over(Window.partitionBy(*keys).orderBy(period_col))
    gap_end = coalesce(
        next_period - 1, col(period_col) if through is None else lit(through)
    )
    measures = [
        column for column in df.columns if column != period_col and column not in keys
    ]
    return (
        df.withColumn("gap_end", gap_end)
        .selectExpr("*", f"explode(sequence({period_col}, gap_end)) AS filled")
        .selectExpr(
            *keys,
            f"filled AS {period_col}",
            *[
                f"IF(filled = {period_col}, {measure}, NULL) AS {measure}"
                for measure in measures
            ],
        )
    )


def expand_spans(
    df: DataFrame, start_col: str, end_col: str, period_col: str
) -> DataFrame:
    """Explode each row into one row per ``period_col`` value from ``start_col`` to ``end_col``, inclusive.

    Spans are split into chunks and repartitioned before they are exploded, so even a span of thousands
    of years is expanded in parallel.
    """
    chunks = df.selectExpr(
        "*", f"explode(sequence({start_col}, {end_col}, {_PERIODS_PER_CHUNK})) AS chunk"
    )
    return (
        chunks.repartition(get_shuffle_partitions(df.sparkSession), "chunk")
        .selectExpr(
            "*",
            f"explode(sequence(chunk, least(chunk + {_PERIODS_PER_CHUNK - 1}, {end_col}))) AS {period_col}",
        )
        .drop("chunk")
    )
