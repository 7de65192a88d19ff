"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import sys
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    arrow_udf,
    bit_get,
    coalesce,
    expr,
    lit,
    pmod,
    shiftright,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from airtally.llm.text import SLICE_BYTES, iter_text_slices
from airtally.operators.skew import LookupTable, fits_broadcast
from airtally.session import get_shuffle_partitions
from airtally.sources.scratch import materialize

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to 8 MB to bound Python worker memory, unless the session already sets a limit."""
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, "8m")


def map_texts(
    docs: DataFrame,
    slice_func: Callable[[list[bytes]], pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Return a column that applies ``slice_func`` to lists of complete UTF-8 texts, treating null as empty."""
    use_small_batches(docs.sparkSession)

    def map_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                slice_func(text_slice)
                for text_slice in iter_text_slices(texts, slice_bytes)
            ]
        )

    return arrow_udf(map_batch, return_type)("text")


def materialize_and_release_shuffles(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to shared storage and have Spark clean up its shuffle files, which are no longer needed."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def salted_join(
    df: DataFrame, lookup_df: DataFrame, key: str, salt_by: str, how: str = "inner"
) -> DataFrame:
    """Join two DataFrames of any size, salting the join keys that are skewed in ``df``. Scans ``df`` twice."""
    return LookupTable(lookup_df, key, sys.maxsize).attach(df, salt_by, how)


def with_group_totals(
    df: DataFrame, key: str, salt_by: str, **aggregations: tuple[str, str]
) -> DataFrame:
    """Add aggregates over a non-null ``key`` to each row of a narrow DataFrame, e.g. ``first_id=("min", "doc_id")``.

    A plain window function would sort a whole group in one task. Instead, groups are salted on ``salt_by``
    and only the partial aggregates are combined, so the aggregate functions must be min, max or sum.
    """
    num_salts = max(64, get_shuffle_partitions(df.sparkSession))
    salted_df = df.withColumn("slice", pmod(xxhash64(salt_by), lit(num_salts)))
    partial_totals = salted_df.groupBy(key, "slice").agg(
        *(
            expr(f"{function}({value}) AS {name}")
            for name, (function, value) in aggregations.items()
        )
    )
    group_totals = partial_totals.withColumns(
        {
            name: expr(f"{function}({name})").over(Window.partitionBy(key))
            for name, (function, _) in aggregations.items()
        }
    )
    return salted_df.join(group_totals, [key, "slice"]).drop("slice")


def _bitmap_position(df: DataFrame) -> tuple[Column, Column]:
    """Return the bitmap word and bit index for ``doc_id``. Each non-integer ID gets its own word."""
    doc_id = df["doc_id"]
    if not isinstance(df.schema["doc_id"].dataType, IntegralType):
        return doc_id, lit(0)
    return shiftright(doc_id, 6), coalesce(doc_id.bitwiseAND(63).cast("int"), lit(0))


def filter_by_ids(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Filter ``docs`` against ``ids`` with a null-safe ``"semi"`` or ``"anti"`` join on ``doc_id``.

    The IDs are packed into a sparse bitmap, which is broadcast if its word count is small enough, to avoid
    shuffling text. With sequential IDs, a broadcast bitmap holds 64 times as many as a plain list would.
    """
    word, bit = _bitmap_position(ids)
    positions = ids.select(word.alias("word"), bit.alias("bit"))
    bitmap = materialize_and_release_shuffles(
        positions.groupBy("word").agg(expr("bit_or(shiftleft(1L, bit)) AS bits"))
    )
    build_side = bitmap.hint("broadcast" if fits_broadcast(bitmap) else "shuffle_hash")
    word, bit = _bitmap_position(docs)
    return docs.join(
        build_side,
        word.eqNullSafe(build_side["word"]) & (bit_get(build_side["bits"], bit) == 1),
        how,
    )
