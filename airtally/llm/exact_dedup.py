"""Exact deduplication with a two-pass Bloom filter, using only Spark built-in functions.

Most texts occur once. The first pass finds the filter bits set by two or more rows. In the second pass,
a row that sets any other bit is guaranteed unique and skips the shuffle; only the remaining candidates are
shuffled and compared by SHA-256. The filter affects performance only, never the result.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    sha2,
    struct,
    xxhash64,
)

from airtally.llm.rows import materialize_and_release_shuffles, with_group_totals

# Each value sets three bits in one 64-bit word, so a probe is a single lookup. The other hash bits select the word.
_BITS = [f"INT(shiftright(hash, {shift}) & 63)" for shift in (0, 6, 12)]
_WORD = "shiftright(hash, 18)"

_CELLS_PER_ROW = 32

# Maximum number of filter words broadcast to each executor. Must be a power of two.
MAX_FILTER_WORDS = 1 << 21


@dataclass(frozen=True)
class DuplicateFilter:
    """Sparse Bloom filter of at most ``size`` words, storing the ``bits`` set more than once in each ``word``."""

    words: DataFrame
    size: int

    @classmethod
    def of(
        cls, df: DataFrame, key: Column, max_words: int = MAX_FILTER_WORDS
    ) -> DuplicateFilter:
        """Build a counting filter sized to the row count, with map-side aggregation of its cells (first pass).

        The sparse map of repeated cells is folded into at most ``max_words`` words. Folding can only add false
        positives; with the default size, this becomes noticeable at a few hundred million rows.
        """
        num_counter_words = 1 << (df.count() * _CELLS_PER_ROW // 64).bit_length()
        size = min(num_counter_words, 1 << (max_words.bit_length() - 1))
        cells_sql = ", ".join(
            f"({_WORD} & {num_counter_words - 1}) * 64 + {bit}" for bit in _BITS
        )
        repeated_bits = (
            df.select(xxhash64(key).alias("hash"))
            .selectExpr(f"explode(array({cells_sql})) AS cell")
            .groupBy("cell")
            .count()
            .where("count > 1")
            .groupBy(expr(f"shiftright(cell, 6) & {size - 1} AS word"))
            .agg(expr("bit_or(shiftleft(1L, INT(cell & 63))) AS bits"))
        )
        return cls(materialize_and_release_shuffles(repeated_bits), size)

    def split(self, df: DataFrame, key: Column) -> tuple[DataFrame, DataFrame]:
        """Split the input into guaranteed-unique rows and candidate duplicates, without a shuffle (second pass)."""
        all_bits_set = " AND ".join(
            f"bit_get(coalesce(bits, 0L), {bit}) = 1" for bit in _BITS
        )
        probed = (
            df.select(struct("*").alias("row"), xxhash64(key).alias("hash"))
            .withColumn("word", expr(f"{_WORD} & {self.size - 1}"))
            .join(broadcast(self.words), "word", "left")
        )
        return probed.where(f"NOT ({all_bits_set})").select("row.*"), probed.where(
            all_bits_set
        ).select("row.*")


def _text() -> Column:
    return coalesce("text", lit(""))


def find_duplicate_groups(
    docs: DataFrame, max_words: int = MAX_FILTER_WORDS
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each input row.

    Texts are compared byte for byte, with null treated as empty. The largest ``doc_id`` in each group is
    kept; null ids rank lowest. Duplicate rows each count toward the group size and get the same ``kept`` flag.
    Other columns are ignored, and empty input produces empty output. Texts are read once and never shuffled.
    """
    digests = materialize_and_release_shuffles(
        docs.select("doc_id", sha2(_text(), 256).alias("text_sha256"))
    )
    digest = col("text_sha256")
    unique, candidates = DuplicateFilter.of(digests, digest, max_words).split(
        digests, digest
    )
    grouped = with_group_totals(
        candidates,
        "text_sha256",
        "doc_id",
        keep_id=("max", "doc_id"),
        group_size=("sum", "1"),
    )
    return (
        unique.selectExpr("*", "doc_id AS keep_id", "1L AS group_size")
        .unionByName(grouped)
        .selectExpr(
            "doc_id",
            "keep_id",
            "group_size",
            "doc_id <=> keep_id AS kept",
            "text_sha256",
        )
    )


def drop_exact_duplicates(
    docs: DataFrame, max_words: int = MAX_FILTER_WORDS
) -> DataFrame:
    """Deduplicate by text, keeping the row that ``find_duplicate_groups`` selects, with all its columns.

    Ties on text and ``doc_id`` are broken arbitrarily. Map-side aggregation keeps one row per text in each
    task before the shuffle, so heavily duplicated texts do not cause skew.
    """
    unique, candidates = DuplicateFilter.of(docs, _text(), max_words).split(
        docs, _text()
    )
    deduplicated = (
        candidates.select(sha2(_text(), 256).alias("digest"), struct("*").alias("row"))
        .groupBy("digest")
        .agg(expr("max_by(row, struct(row.doc_id)) AS row"))
    )
    return unique.union(deduplicated.select("row.*"))
