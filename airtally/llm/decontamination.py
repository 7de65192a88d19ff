"""Benchmark contamination detection using size-partitioned MinHash containment search.

A short item and a long document have near-zero Jaccard similarity even if one contains the other, so their
MinHash values would rarely match. As in LSH Ensemble (Zhu et al., 2016), the items are partitioned by
size, here in powers of two. Each partition is probed with document blocks whose length equals its upper
bound. Each hash function then detects a contained item with probability at least a third of the
threshold, regardless of document length or the position of the item's shingles. Every candidate is verified
against the full document's shingles.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_distinct, concat, sort_array, struct

from airtally.llm.rows import map_texts, materialize_and_release_shuffles
from airtally.llm.text import (
    ALPHANUMERIC,
    HashIndex,
    RaggedArray,
    sizes_to_offsets,
    mix64,
    concat_ranges,
    shingles,
    to_struct_array,
    words,
)

# Approximate amount of benchmark text to index and broadcast at once. Larger benchmarks take multiple passes.
BYTES_PER_PASS = 8 << 20

# Estimated signature overhead per item, in equivalent bytes of text.
_BYTES_PER_ITEM = 200


class _BenchmarkIndex(NamedTuple):
    """Index for a single pass: item ids, item shingles, and MinHash values partitioned by block length."""

    item_ids: pa.Array
    items: RaggedArray
    multipliers: np.ndarray
    partitions: dict[int, HashIndex]


def required_hash_count(threshold: float, false_negative_rate: float) -> int:
    """Return the number of hash functions needed to stay within ``false_negative_rate`` for items at the threshold."""
    return math.ceil(math.log(false_negative_rate) / math.log(1 - threshold / 3))


def _build_index(benchmark: pa.Table, width: int, num_hashes: int) -> _BenchmarkIndex:
    texts = [
        text or b"" for text in benchmark["text"].cast(pa.large_binary()).to_pylist()
    ]
    items = shingles(words(texts, ALPHANUMERIC), width).distinct()
    multipliers = mix64(np.arange(1, num_hashes + 1, dtype=np.uint64)) | np.uint64(1)
    nonempty = np.flatnonzero(items.sizes())
    signatures = np.stack(
        [
            np.minimum.reduceat(items.values * multiplier, items.bounds[nonempty])
            for multiplier in multipliers
        ],
        1,
    )
    block_lengths = 1 << np.frexp(items.sizes()[nonempty])[1]
    partitions = {}
    for length in np.unique(block_lengths).tolist():
        in_partition = block_lengths == length
        partitions[length] = HashIndex.of(
            signatures[in_partition].ravel(),
            np.repeat(nonempty[in_partition], num_hashes),
        )
    return _BenchmarkIndex(
        benchmark["item_id"].combine_chunks(), items, multipliers, partitions
    )


def _block_signatures(
    docs: RaggedArray, index: _BenchmarkIndex
) -> Iterator[tuple[int, RaggedArray]]:
    """Yield per-document MinHash signatures for each block length, merging adjacent blocks to double the length."""
    length = min(index.partitions)
    counts = -(-docs.sizes() // length)
    starts = np.repeat(docs.bounds[:-1], counts) + concat_ranges(0, counts) * length
    # Pad each document's last block with its last shingle, which leaves the minima unchanged.
    blocks = docs.values[
        np.minimum(
            np.arange(length)[:, None] + starts, np.repeat(docs.bounds[1:] - 1, counts)
        )
    ]
    minima = np.stack(
        [(blocks * multiplier).min(axis=0) for multiplier in index.multipliers], 1
    )
    while length <= max(index.partitions):
        offsets = sizes_to_offsets(counts)
        if length in index.partitions:
            yield length, RaggedArray(minima, offsets)
        length, counts = 2 * length, (counts + 1) // 2
        left = np.repeat(offsets[:-1], counts) + 2 * concat_ranges(0, counts)
        minima = np.minimum(
            minima[left],
            minima[np.minimum(left + 1, np.repeat(offsets[1:] - 1, counts))],
        )


def _find_candidates(
    docs: RaggedArray, index: _BenchmarkIndex
) -> dict[int, list[np.ndarray]]:
    """Map documents to the items that share a MinHash value with one of their blocks, omitting those with none."""
    candidates: dict[int, list[np.ndarray]] = {}
    for length, signatures in (
        _block_signatures(docs, index) if index.partitions else ()
    ):
        partition = index.partitions[length]
        probes = RaggedArray(
            signatures.values.ravel(), signatures.bounds * len(index.multipliers)
        )
        hits = probes.where(partition.holds(probes.values))
        for doc_idx in np.flatnonzero(hits.sizes()).tolist():
            candidates.setdefault(doc_idx, []).append(
                partition.payloads_of(hits.of(doc_idx))
            )
    return candidates


def _search(
    index: _BenchmarkIndex, texts: Sequence[bytes], width: int, threshold: float
) -> pa.ListArray:
    docs = shingles(words(texts, ALPHANUMERIC), width)
    counts = np.zeros(len(texts), np.int64)
    matched_items = []
    containments = []
    for doc_idx, candidate_arrays in sorted(_find_candidates(docs, index).items()):
        items = np.concatenate(candidate_arrays)
        sizes = index.items.bounds[items + 1] - index.items.bounds[items]
        item_shingles = index.items.values[
            concat_ranges(index.items.bounds[items], sizes)
        ]
        doc_shingles = np.sort(docs.of(doc_idx))
        is_present = (
            doc_shingles.take(np.searchsorted(doc_shingles, item_shingles), mode="clip")
            == item_shingles
        )
        scores = RaggedArray(is_present, sizes_to_offsets(sizes)).sums() / sizes
        is_match = scores >= threshold
        counts[doc_idx] = is_match.sum()
        matched_items += items[is_match].tolist()
        containments += scores[is_match].tolist()
    item_ids = index.item_ids.take(pa.array(matched_items, pa.int64()))
    matches = to_struct_array(
        item_id=item_ids, containment=pa.array(containments, pa.float64())
    )
    return pa.ListArray.from_arrays(sizes_to_offsets(counts).astype(np.int32), matches)


def _matches_column(
    docs: DataFrame,
    index: _BenchmarkIndex,
    width: int,
    threshold: float,
    return_type: str,
) -> Column:
    partitions = {
        length: tuple(partition) for length, partition in index.partitions.items()
    }
    broadcast_index = docs.sparkSession.sparkContext.broadcast(
        (index.item_ids, tuple(index.items), index.multipliers, partitions)
    )

    def search(texts: list[bytes]) -> pa.ListArray:
        item_ids, items, multipliers, tables = broadcast_index.value
        by_length = {length: HashIndex(*arrays) for length, arrays in tables.items()}
        return _search(
            _BenchmarkIndex(item_ids, RaggedArray(*items), multipliers, by_length),
            texts,
            width,
            threshold,
        )

    return map_texts(docs, search, return_type)


def find_benchmark_items(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    false_negative_rate: float = 1e-6,
) -> DataFrame:
    """Add a ``benchmark_matches`` column with the ``item_id`` and ``containment`` of each item found in ``text``.

    Containment is the fraction of an item's distinct ``width``-word shingles that occur anywhere in the
    text, and must be at least ``threshold``. Words are runs of letters, digits and non-ASCII characters, with A-Z
    lowercased. There are no false positives, and a true match is missed with probability below ``false_negative_rate``.

    An item shorter than one shingle matches only a text of exactly those words. Texts that are null or have no words
    never match on either side, and an empty benchmark produces empty arrays. Matches are deduplicated and sorted by
    id, which may be a number or a string. Duplicate rows are preserved, and an existing ``benchmark_matches`` column
    is overwritten. Document text is never shuffled.
    """
    if width < 1 or not 0 < threshold <= 1 or not 0 < false_negative_rate < 1:
        raise ValueError(
            "width must be positive, threshold in (0, 1] and miss_chance in (0, 1)"
        )
    items = benchmark.select("item_id", "text").where("text IS NOT NULL").distinct()
    matches_type = f"array<struct<item_id: {items.schema[0].dataType.simpleString()}, containment: double>>"
    estimated_bytes = (
        items.selectExpr(f"sum(octet_length(text) + {_BYTES_PER_ITEM}L)").first()[0]
        or 0
    )
    num_passes = estimated_bytes // BYTES_PER_PASS + 1

    result = docs.withColumn("benchmark_matches", array().cast(matches_type))
    for pass_idx in range(num_passes):
        pass_items = items.where(
            f"pmod(xxhash64(item_id, text), {num_passes}) = {pass_idx}"
        ).toArrow()
        index = _build_index(
            pass_items, width, required_hash_count(threshold, false_negative_rate)
        )
        # Materialize between passes so that a task never holds multiple indexes at once.
        result = materialize_and_release_shuffles(result) if pass_idx else result
        all_matches = concat(
            "benchmark_matches",
            _matches_column(result, index, width, threshold, matches_type),
        )
        result = result.withColumn(
            "benchmark_matches", sort_array(array_distinct(all_matches))
        )
    return result


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Drop rows where ``find_benchmark_items`` finds a match and return the rest unchanged."""
    annotated = find_benchmark_items(
        docs.select(struct("*").alias("row"), "text"), benchmark, width, threshold
    )
    return annotated.where("size(benchmark_matches) = 0").select("row.*")
