"""Vectorized tokenization and shingling of text batches into 64-bit hash arrays. These helpers run on executors."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SPACE = 0x20

# Process text in slices of about this size so that intermediate arrays fit in the CPU cache.
SLICE_BYTES = 1 << 18

# SplitMix64 increment and multipliers (all odd).
GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)


def _make_folding_table(separators: Iterable[int]) -> bytes:
    """Build a ``bytes.translate`` table that lowercases A-Z and maps separators to spaces."""
    separator_set = set(separators)
    return bytes(
        SPACE if byte in separator_set else byte for byte in range(256)
    ).lower()


# Translation tables that define word characters. Non-ASCII bytes always count as word characters.
NON_SPACE = _make_folding_table(b" \t\n\v\f\r")
ALPHANUMERIC = _make_folding_table(
    byte for byte in range(128) if not chr(byte).isalnum()
)
ALPHABETIC = _make_folding_table(byte for byte in range(128) if not chr(byte).isalpha())


class RaggedArray(NamedTuple):
    """A variable-length list of values per text. Text ``i`` maps to ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each value belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.sizes())

    def of(self, text_index: int) -> np.ndarray:
        return self.values[self.bounds[text_index] : self.bounds[text_index + 1]]

    def sums(self) -> np.ndarray:
        """Sum the integer values of each text. Hash sums wrap around on overflow."""
        prefix_sums = np.cumsum(self.values)
        return np.diff(
            np.concatenate([np.zeros(1, prefix_sums.dtype), prefix_sums])[self.bounds]
        )

    def where(self, mask: np.ndarray) -> RaggedArray:
        indices = np.flatnonzero(mask)
        return RaggedArray(self.values[indices], np.searchsorted(indices, self.bounds))

    def counted(self) -> tuple[RaggedArray, np.ndarray]:
        """Return each text's distinct values in ascending order, and their counts within that text."""
        values = self.values.copy()
        for start, end in pairwise(self.bounds.tolist()):
            values[start:end].sort()
        is_run_start = np.append(changes(values), True)
        is_run_start[self.bounds] = True
        return RaggedArray(values, self.bounds).where(is_run_start[:-1]), np.diff(
            np.flatnonzero(is_run_start)
        )

    def distinct(self) -> RaggedArray:
        return self.counted()[0]

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(
            self.bounds.astype(np.int32), to_signed(self.values)
        )


def to_signed(values: np.ndarray) -> np.ndarray:
    """Reinterpret unsigned integers as signed, as Spark requires. Other arrays are returned unchanged."""
    return values.view(f"i{values.itemsize}") if values.dtype.kind == "u" else values


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Combine equal-length columns into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def changes(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row that differs from the previous one in any column."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return changed


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of ``counts[i]`` consecutive integers starting at ``starts[i]``."""
    offsets = sizes_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection in which every output bit depends on every input bit."""
    values = values ^ (values >> np.uint64(30))
    values *= _MIX_1
    values ^= values >> np.uint64(27)
    values *= _MIX_2
    values ^= values >> np.uint64(31)
    return values


def sliding_uint64(data: bytes) -> np.ndarray:
    """Return the little-endian uint64 at each byte offset of ``data``, zero-padding the end."""
    return np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))


def hash_ranges(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash each byte range of ``data`` in 8-byte chunks. Ranges must be non-empty."""
    chunk_counts = (lengths + 7) >> 3
    offsets = sizes_to_offsets(chunk_counts)
    chunk_indices = concat_ranges(0, chunk_counts)
    chunks = sliding_uint64(data)[np.repeat(starts, chunk_counts) + 8 * chunk_indices]
    chunks[offsets[1:] - 1] <<= (8 * (-lengths & 7)).astype(np.uint64)
    chunks += (chunk_indices + 1).view(np.uint64) * GOLDEN
    return mix64(RaggedArray(mix64(chunks), offsets).sums() + lengths.astype(np.uint64))


def iter_text_slices(
    texts: pa.Array, target_bytes: int = SLICE_BYTES
) -> Iterator[list[bytes]]:
    """Yield whole UTF-8 texts in order, in batches of about ``target_bytes``. Nulls become empty texts."""
    batch, batch_bytes = [], 0
    for text in texts.cast(pa.large_binary()):
        batch.append(text.as_py() or b"")
        batch_bytes += len(batch[-1]) + 32
        if batch_bytes >= target_bytes:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch


def split_and_hash(
    texts: Sequence[bytes], separator: int, folding_table: bytes | None = None
) -> RaggedArray:
    """Apply ``folding_table``, split on the separator byte and hash the non-empty tokens."""
    delimiter = bytes([separator])
    data = delimiter.join([b"", *texts, b""]).translate(folding_table)
    in_token = np.frombuffer(data, np.uint8) != separator
    boundaries = np.flatnonzero(in_token[1:] != in_token[:-1]) + 1
    starts = boundaries[::2].copy()
    lengths = boundaries[1::2] - boundaries[::2]
    text_starts = sizes_to_offsets([len(text) + 1 for text in texts])
    return RaggedArray(
        hash_ranges(data, starts, lengths), np.searchsorted(starts, text_starts)
    )


def words(texts: Sequence[bytes], folding_table: bytes) -> RaggedArray:
    """Tokenize each text and return its word hashes in order."""
    return split_and_hash(texts, SPACE, folding_table)


def shingles(sequences: RaggedArray, width: int) -> RaggedArray:
    """Hash every ``width``-word shingle, in order. Shorter texts yield one shingle; texts with no words yield none."""
    sizes = sequences.sizes()
    starts = sizes_to_offsets(sizes + width - 1)
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[concat_ranges(starts[:-1], sizes)] = sequences.values
    hashes = padded[: starts[-1]].copy()
    for offset in range(1, width):
        hashes *= GOLDEN
        hashes += padded[offset : offset + len(hashes)]
    counts = np.where(sizes > 0, np.maximum(sizes - width + 1, 1), 0)
    return RaggedArray(
        mix64(hashes[concat_ranges(starts[:-1], counts)]), sizes_to_offsets(counts)
    )


class HashIndex(NamedTuple):
    """A sorted hash index with a bitmap prefilter on the low bits, which rejects most misses in one lookup."""

    keys: np.ndarray
    payloads: np.ndarray
    gate: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, payloads: np.ndarray) -> HashIndex:
        order = np.argsort(keys, kind="stable")
        prefilter = np.zeros(1 << min(24, (64 * len(keys)).bit_length()), bool)
        prefilter[to_signed(keys) & (len(prefilter) - 1)] = True
        return cls(keys[order], payloads[order], prefilter)

    def holds(self, probes: np.ndarray) -> np.ndarray:
        """Return a mask of the probes that are in the index."""
        found = self.gate.take(to_signed(probes) & (len(self.gate) - 1))
        candidates = probes[found]
        found[found.copy()] = (
            self.keys.take(np.searchsorted(self.keys, candidates), mode="clip")
            == candidates
        )
        return found

    def payloads_of(self, probes: np.ndarray) -> np.ndarray:
        """Return the distinct payloads of the keys that match any probe."""
        probes = np.unique(probes)
        starts = np.searchsorted(self.keys, probes, "left")
        return np.unique(
            self.payloads[
                concat_ranges(
                    starts, np.searchsorted(self.keys, probes, "right") - starts
                )
            ]
        )
