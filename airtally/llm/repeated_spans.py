"""Exact substring deduplication: remove all repeated text spans, using suffix arrays over corpus partitions.

A *window* is a fixed-length byte range within one document. Equal windows are adjacent in a suffix array, but a
single task cannot sort the suffixes of a whole corpus, so windows are first partitioned by content:

1. A window's *anchor* (minimizer) is its half-length substring with the lowest hash, so equal windows have equal
   anchors. Consecutive windows that share an anchor form a *segment*. Only segment offsets and hashes are shuffled.
2. Identical segments are deduplicated to one representative, flagged as repeated. An anchor with no other segments
   needs no sorting.
3. For the remaining anchors, the segment bytes are fetched and their suffixes sorted by Lyndon grouping.
4. A skewed anchor, with too many distinct segments for one task (e.g. at the edge of a very common passage), is
   repartitioned using the whole window as the anchor. This leaves one distinct segment per group.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator, Sequence
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, coalesce, col, expr, when

from airtally.functions.totals import named_columns
from airtally.llm.packed import (
    RECORDS_AT_ONCE,
    Records,
    bucket_count,
    concat_records,
    coalesce_batches,
    pack,
    select_records,
    unpack,
)
from airtally.llm.rows import materialize_and_release_shuffles, use_small_batches
from airtally.llm.suffix_array import build_suffix_array
from airtally.llm.text import (
    GOLDEN,
    sizes_to_offsets,
    changes,
    hash_ranges,
    mix64,
    sliding_uint64,
    concat_ranges,
    to_signed,
)
from airtally.session import get_shuffle_partitions

# Maximum distinct segments per anchor in one suffix sort, and sent by one batch to the anchor's bucket, respectively.
SEGMENTS_PER_SORT = 512
SEGMENTS_PER_BATCH = 32

# Segment state flags: has an exact duplicate; anchor is too skewed to sort; needs suffix sorting.
_REPEATED, _CROWDED, _TO_SORT = 1, 2, 4

# Text is hashed in chunks of about this many windows. The offset within a chunk is stored in the hash's low bits.
_CHUNK_BYTES = 1 << 15
_POSITION_MASK = np.uint64((1 << 24) - 1)

# Placeholder for the anchor, which all segments in a sort share. This byte never occurs in valid UTF-8.
_ANCHOR_MARK = b"\xff"

# Document join key. Duplicate rows share a key, which is safe because their results are identical.
_DOC_KEY_EXPR = "xxhash64(doc_id, text)"

_PACKED_SCHEMA = (
    "bucket long, key array<long>, start array<int>, length array<int>, lead array<int>,"
    " anchor array<long>, digest array<long>, state array<byte>"
)
_SEGMENT_SCHEMA = "key long, start int, length int, lead int, anchor long, state byte"
_SPAN_SCHEMA = "key long, start int, length int"

# A document or part of one: (document key, start offset, bytes, state flags).
_Part = tuple[int, int, bytes, int]


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _chunk_parts(parts: Iterable[_Part], window: int) -> Iterator[list[_Part]]:
    """Combine short parts and split long ones into chunks, so that each window falls in exactly one chunk."""
    buffer, size = [], 0
    for key, start, data, state in parts:
        for offset in range(0, len(data) - window + 1, _CHUNK_BYTES):
            buffer.append(
                (
                    key,
                    start + offset,
                    data[offset : offset + _CHUNK_BYTES + window - 1],
                    state,
                )
            )
            size += len(buffer[-1][2])
            if size >= _CHUNK_BYTES:
                yield buffer
                buffer, size = [], 0
    if buffer:
        yield buffer


def _compute_anchors(
    data: bytes, window: int, anchor_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every ``anchor_bytes``-long substring, and the offset of each window's leftmost minimum."""
    hashes = mix64(sliding_uint64(data)[: len(data) - 7])
    width = 8
    while width < anchor_bytes:
        step = min(width, anchor_bytes - width)
        hashes = hashes[:-step] * (GOLDEN + np.uint64(2 * width)) + hashes[step:]
        width = width + step
    min_hashes = (hashes & ~_POSITION_MASK) | np.arange(len(hashes), dtype=np.uint64)
    while width < window:
        step = min(width - anchor_bytes + 1, window - width)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        width = width + step
    return hashes, to_signed(min_hashes & _POSITION_MASK)


def _build_segments(parts: Sequence[_Part], window: int, anchor_bytes: int) -> Records:
    keys, doc_offsets, texts, states = zip(*parts)
    data = b"".join(texts)
    part_offsets = sizes_to_offsets([len(text) for text in texts])
    hashes, anchor_offsets = _compute_anchors(data, window, anchor_bytes)
    window_starts = concat_ranges(part_offsets[:-1], np.diff(part_offsets) - window + 1)
    first_window_indices = np.flatnonzero(changes(anchor_offsets[window_starts]))
    starts = window_starts[first_window_indices]
    lengths = np.diff(first_window_indices, append=len(window_starts)) + window - 1
    part_indices = np.searchsorted(part_offsets, starts, "right") - 1
    return {
        "key": np.array(keys, np.int64)[part_indices],
        "start": (
            starts - part_offsets[part_indices] + np.array(doc_offsets)[part_indices]
        ).astype(np.int32),
        "length": lengths.astype(np.int32),
        "lead": (anchor_offsets[starts] - starts).astype(np.int32),
        "anchor": to_signed(mix64(hashes[anchor_offsets[starts]])),
        "digest": to_signed(hash_ranges(data, starts, lengths)),
        "state": np.array(states, np.int8)[part_indices],
    }


def _aggregate_over_runs(
    ufunc: np.ufunc, values: np.ndarray, is_run_start: np.ndarray
) -> np.ndarray:
    """Aggregate ``values`` over each run of consecutive rows, and return the run's result for every row."""
    return ufunc.reduceat(values, np.flatnonzero(is_run_start), dtype=np.int32)[
        np.cumsum(is_run_start) - 1
    ]


def _compare_segments(
    segments: Records, max_per_anchor: int
) -> tuple[Records, np.ndarray, np.ndarray]:
    """Compare segments that share an anchor and update their state flags.

    Return the updated segments, a mask selecting one per distinct content, and a mask selecting one per anchor.
    """
    order = np.argsort(segments["digest"])
    order = order[np.argsort(segments["anchor"][order], kind="stable")]
    state = segments["state"][order]
    is_new_anchor = changes(segments["anchor"][order])
    is_new_content = is_new_anchor | changes(segments["digest"][order])
    state[~is_new_content | np.append(~is_new_content[1:], False)] |= _REPEATED
    distinct_counts = _aggregate_over_runs(np.add, is_new_content, is_new_anchor)
    is_skewed = (distinct_counts > max_per_anchor) | (
        _aggregate_over_runs(np.maximum, state & _CROWDED, is_new_anchor) > 0
    )
    has_unresolved = (
        _aggregate_over_runs(np.minimum, state & _REPEATED, is_new_anchor) == 0
    )
    state = (state & _REPEATED) | np.where(
        is_skewed,
        _CROWDED,
        np.where(has_unresolved & (distinct_counts > 1), _TO_SORT, 0),
    )
    inverse_order = np.empty_like(order)
    inverse_order[order] = np.arange(len(order))
    return (
        segments | {"state": state.astype(np.int8)[inverse_order]},
        is_new_content[inverse_order],
        is_new_anchor[inverse_order],
    )


def _merge_into_spans(segments: Records) -> Records:
    """Merge overlapping or adjacent repeated segments into spans, once their content is no longer needed."""
    segments = select_records(
        segments, np.lexsort((segments["start"], segments["key"]))
    )
    starts = (np.cumsum(changes(segments["key"])) << 32) + segments["start"]
    running_max_end = np.maximum.accumulate(starts + segments["length"])
    is_span_start = starts > np.append(0, running_max_end)[:-1]
    spans = select_records(segments, is_span_start)
    position_hashes = to_signed(mix64((spans["key"] + spans["start"]).view(np.uint64)))
    lengths = (
        running_max_end[np.roll(is_span_start, -1)] - starts[is_span_start]
    ).astype(np.int32)
    return spans | {
        "length": lengths,
        "anchor": position_hashes,
        "digest": position_hashes,
        "state": np.full(len(position_hashes), _REPEATED, np.int8),
    }


def _classify_segments(
    parts: DataFrame, window: int, anchor_bytes: int, num_windows: int
) -> DataFrame:
    """Return the spans of ``parts`` covered by duplicate segments, plus the segments that need further comparison."""
    expected_segments = 2 * num_windows / (window - anchor_bytes + 2)
    num_buckets = max(
        bucket_count(expected_segments), get_shuffle_partitions(parts.sparkSession)
    )
    # There are about as many batches as buckets. Cap each batch so that a single anchor cannot overflow its bucket.
    max_per_batch = min(max(RECORDS_AT_ONCE // num_buckets, 1), SEGMENTS_PER_BATCH)

    def map_to_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segment_batches = (
            _build_segments(chunk, window, anchor_bytes)
            for chunk in _chunk_parts(_iter_rows(batches), window)
        )
        for batch in coalesce_batches(segment_batches):
            segments, is_representative, is_first_for_anchor = _compare_segments(
                batch, max_per_batch
            )
            # For a skewed anchor, one segment carries the flag to its bucket. The rest are distributed by digest.
            route_by_anchor = is_first_for_anchor | (segments["state"] & _CROWDED == 0)
            partition_keys = np.where(
                route_by_anchor, segments["anchor"], segments["digest"]
            )[is_representative]
            duplicate_spans = _merge_into_spans(
                select_records(segments, ~is_representative)
            )
            yield pack(
                concat_records(
                    [select_records(segments, is_representative), duplicate_spans]
                ),
                np.append(partition_keys, duplicate_spans["anchor"]),
                num_buckets,
            )

    def reduce_bucket(table: pa.Table) -> pa.Table:
        segments, is_representative, _ = _compare_segments(
            unpack(table), SEGMENTS_PER_SORT
        )
        spans = _merge_into_spans(
            select_records(segments, segments["state"] & _REPEATED > 0)
        )
        candidates = select_records(
            segments, is_representative & (segments["state"] > _REPEATED)
        )
        # Spans no longer need an anchor, and zeros compress well.
        spans["anchor"] = np.zeros_like(spans["anchor"])
        return pa.table(concat_records([spans, candidates])).drop_columns("digest")

    packed_segments = parts.select("key", "start", "data", "state").mapInArrow(
        map_to_buckets, _PACKED_SCHEMA
    )
    return packed_segments.groupBy("bucket").applyInArrow(
        reduce_bucket, _SEGMENT_SCHEMA
    )


def _fetch_segment_bytes(segments: DataFrame, docs: DataFrame) -> DataFrame:
    """Add each segment's bytes as ``data``. Each document is joined once, regardless of its segment count."""

    def slice_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            segment_batch = pa.RecordBatch.from_struct_array(batch["wanted"].flatten())
            texts, doc_indices = (
                batch["data"].to_pylist(),
                batch["wanted"].value_parent_indices(),
            )
            byte_ranges = zip(
                doc_indices.to_pylist(),
                segment_batch["start"].to_pylist(),
                segment_batch["length"].to_pylist(),
            )
            data = pa.array(
                [
                    texts[doc_index][start : start + length]
                    for doc_index, start, length in byte_ranges
                ],
                pa.binary(),
            )
            yield segment_batch.add_column(
                0, "key", batch["key"].take(doc_indices)
            ).append_column("data", data)

    segments_by_doc = segments.groupBy("key").agg(
        *named_columns(
            wanted="collect_list(struct(start, length, lead, anchor, state))"
        )
    )
    joined = docs.select("doc_id", "text").join(
        segments_by_doc.hint("shuffle_hash"), expr(f"{_DOC_KEY_EXPR} = key")
    )
    return joined.selectExpr("key", "wanted", "BINARY(text) AS data").mapInArrow(
        slice_segments, f"{_SEGMENT_SCHEMA}, data binary"
    )


def _find_duplicate_windows(
    segments: Sequence[tuple], window: int, anchor_bytes: int
) -> Iterator[tuple[int, int, int]]:
    """Sort the suffixes of one anchor's segments, and yield the spans of windows that match an adjacent entry."""
    compacted_segments = [
        data[:anchor_offset] + _ANCHOR_MARK + data[anchor_offset + anchor_bytes :]
        for *_, anchor_offset, data in segments
    ]
    block = b"".join(compacted_segments)
    width = window - anchor_bytes + 1
    is_window_start = b"".join(
        b"\1" * (len(segment) - width + 1) + bytes(width - 1)
        for segment in compacted_segments
    )
    is_repeated = bytearray(len(block))
    for left, right in itertools.pairwise(
        start for start in build_suffix_array(block) if is_window_start[start]
    ):
        if block[left : left + width] == block[right : right + width]:
            is_repeated[left] = is_repeated[right] = 1

    offset = 0
    for (_, key, start, *_), segment in zip(segments, compacted_segments):
        # All windows in a segment overlap at the anchor, so the first and last repeated windows bound a single span.
        first = is_repeated.find(1, offset, offset + len(segment))
        last = is_repeated.rfind(1, offset, offset + len(segment))
        if first >= 0:
            yield key, start + first - offset, last - first + window
        offset += len(segment)


def _find_spans_by_suffix_sort(
    segments: DataFrame, window: int, anchor_bytes: int
) -> DataFrame:
    def find_partition_spans(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        groups = itertools.groupby(_iter_rows(batches), itemgetter(0))
        spans = (
            span
            for _, group in groups
            for span in _find_duplicate_windows(list(group), window, anchor_bytes)
        )
        while span_batch := list(itertools.islice(spans, 10_000)):
            keys, starts, lengths = np.array(span_batch, np.int64).T
            yield pa.record_batch(
                {
                    "key": keys,
                    "start": starts.astype(np.int32),
                    "length": lengths.astype(np.int32),
                }
            )

    segments_by_anchor = segments.select(
        "anchor", "key", "start", "lead", "data"
    ).repartition("anchor")
    return segments_by_anchor.sortWithinPartitions("anchor").mapInArrow(
        find_partition_spans, _SPAN_SCHEMA
    )


def _find_repeated_spans(docs: DataFrame, window: int) -> DataFrame:
    """Return the ``key`` and maximal repeated ``spans`` of each document that contains repeated text."""
    anchor_bytes = window // 2
    keyed_docs = docs.where("text IS NOT NULL").selectExpr(
        f"{_DOC_KEY_EXPR} AS key", "0 AS start", "BINARY(text) AS data", "0Y AS state"
    )
    total_bytes = docs.selectExpr("sum(octet_length(text))").first()[0] or 0
    segments = materialize_and_release_shuffles(
        _classify_segments(keyed_docs, window, anchor_bytes, total_bytes)
    )

    spans = segments.where(f"state = {_REPEATED}").select("key", "start", "length")
    spans = spans.union(
        _find_spans_by_suffix_sort(
            _fetch_segment_bytes(segments.where(f"state >= {_TO_SORT}"), docs),
            window,
            anchor_bytes,
        )
    )
    skewed_segments = segments.where(f"state & {_CROWDED} > 0")
    if num_windows := skewed_segments.selectExpr(f"sum(length - {window - 1})").first()[
        0
    ]:
        parts = _fetch_segment_bytes(skewed_segments, docs).withColumn(
            "state", expr(f"state & {_REPEATED}Y")
        )
        # A segment's bucket depends on the rest of its batch, so task retries must see rows in the same order.
        parts = parts.sortWithinPartitions("key", "start", "length", "state")
        second_pass_spans = _classify_segments(
            parts, window, window, num_windows
        ).where(f"state = {_REPEATED}")
        spans = spans.union(second_pass_spans.select("key", "start", "length"))

    # Merge intervals: with starts and ends sorted separately, there is a gap wherever a start exceeds the previous end.
    endpoints = spans.groupBy("key").agg(
        *named_columns(
            starts="sort_array(collect_list(start))",
            ends="sort_array(collect_list(start + length))",
        )
    )
    starts_expr = (
        "filter(starts, (start, i) -> coalesce(start > get(ends, i - 1), true))"
    )
    ends_expr = "filter(ends, (stop, i) -> coalesce(get(starts, i + 1) > stop, true))"
    return endpoints.selectExpr(
        "key",
        f"zip_with({starts_expr}, {ends_expr}, (start, stop) -> struct(start, stop)) AS spans",
    )


def _strip_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    stripped_texts = []
    for text, removed_spans in zip(texts.to_pylist(), spans.to_pylist()):
        offsets = [
            0,
            *(
                offset
                for span in removed_spans or ()
                for offset in (span["start"], span["stop"])
            ),
            None,
        ]
        stripped_texts.append(
            text
            and b"".join(
                text[start:stop] for start, stop in zip(offsets[::2], offsets[1::2])
            )
        )
    return pa.array(stripped_texts, pa.binary())


def remove_repeated_spans(docs: DataFrame, window: int = 200) -> DataFrame:
    """Remove every byte of ``text`` covered by a sequence of ``window`` UTF-8 bytes that occurs more than once.

    All occurrences are removed, including overlapping ones and those within a single document. Matches never cross
    document boundaries and are computed on the original input. All rows are returned, with these columns added or
    replaced: ``removed_spans`` (maximal spans, as byte offsets ``start`` and exclusive ``stop``), ``kept_bytes``, and
    ``kept_text``, in which partial characters left at span boundaries are replaced with U+FFFD.

    Null text is treated as empty, and text shorter than the window is unchanged. Duplicate rows count as repeats of
    each other. IDs may be null or duplicated. Identical segments are detected by two 64-bit hashes. ``docs`` is scanned
    several times, so it must return the same rows in the same order on every scan, as stored tables do.
    """
    if not 16 <= window <= 1 << 16:
        raise ValueError("window must be between 16 and 65536 bytes")
    use_small_batches(docs.sparkSession)
    spans_by_doc = (
        _find_repeated_spans(docs, window).hint("shuffle_hash").alias("found")
    )
    joined = docs.drop("removed_spans", "kept_bytes", "kept_text").alias("doc")
    joined = joined.join(spans_by_doc, expr(f"{_DOC_KEY_EXPR} = found.key"), "left")
    text_bytes = expr("BINARY(coalesce(doc.text, ''))")
    spans = col("found.spans")
    stripped_bytes = arrow_udf(_strip_spans, "binary")(
        when(spans.isNotNull(), text_bytes), spans
    )
    added_columns = named_columns(
        removed_spans=coalesce(spans, array()),
        kept_bytes=coalesce(stripped_bytes, text_bytes),
    )
    return joined.select("doc.*", *added_columns).withColumn(
        "kept_text", expr("make_valid_utf8(STRING(kept_bytes))")
    )
