"""Group large numbers of small records by hash, packing thousands of them into each shuffle row.

With per-row overhead, a single-record row would be several times the size of the record. Tasks instead send
arrays of records to hash buckets, and the bucket count scales with the data to keep each bucket small.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

from airtally.llm.text import RaggedArray, changes

# A columnar batch: equal-length arrays keyed by column name.
Records = dict[str, np.ndarray]

# Approximate number of records a task holds in memory, on both the map and reduce sides of the shuffle.
RECORDS_AT_ONCE = 1 << 19


def bucket_count(records: float) -> int:
    return int(records // RECORDS_AT_ONCE) + 1


def select_records(records: Records, indexer: np.ndarray) -> Records:
    return {name: column[indexer] for name, column in records.items()}


def concat_records(batches: Sequence[Records]) -> Records:
    return {
        name: np.concatenate([batch[name] for batch in batches]) for name in batches[0]
    }


def coalesce_batches(batches: Iterable[Records]) -> Iterator[Records]:
    """Coalesce small batches into non-empty batches of about ``RECORDS_AT_ONCE`` records."""
    buffer, count = [], 0
    for batch in batches:
        buffer.append(batch)
        count += len(next(iter(batch.values())))
        if count >= RECORDS_AT_ONCE:
            yield concat_records(buffer)
            buffer, count = [], 0
    if count:
        yield concat_records(buffer)


def pack(records: Records, hashes: np.ndarray, num_buckets: int) -> pa.RecordBatch:
    """Pack records into one row per non-empty hash bucket: ``bucket``, followed by each column as an array."""
    bucket_ids = (hashes % num_buckets).astype(np.min_scalar_type(num_buckets))
    order = np.argsort(bucket_ids, kind="stable")
    offsets = np.append(np.flatnonzero(changes(bucket_ids[order])), len(order))
    arrays = {
        name: RaggedArray(column[order], offsets).to_arrow()
        for name, column in records.items()
    }
    return pa.record_batch(
        {"bucket": bucket_ids[order[offsets[:-1]]].astype(np.int64), **arrays}
    )


def unpack(table: pa.Table) -> Records:
    """Flatten packed rows back into records."""
    return {
        name: table[name].combine_chunks().flatten().to_numpy()
        for name in table.column_names
        if name != "bucket"
    }
