"""Test the vectorised text helpers against plain Python string operations."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from airtally.llm import packed
from airtally.llm.text import (
    ALPHANUMERIC,
    NON_SPACE,
    HashIndex,
    iter_text_slices,
    shingles,
    words,
)
from tests.llm.support import alphanumeric_words, shingle_set, spaced_words

TEXTS = st.lists(
    st.text("aAb_1 \t\n\0é\xa0.", max_size=40) | st.text(max_size=30),
    min_size=1,
    max_size=6,
)


@settings(deadline=None, database=None)
@given(
    TEXTS,
    st.sampled_from([(NON_SPACE, spaced_words), (ALPHANUMERIC, alphanumeric_words)]),
)
def test_words_and_hashes_map_one_to_one(texts, tokenization):
    folding, tokenize = tokenization
    word_hashes = words([text.encode() for text in texts], folding)
    expected = [tokenize(text) for text in texts]
    assert word_hashes.sizes().tolist() == [len(tokens) for tokens in expected]
    pairs = set(zip(sum(expected, []), word_hashes.values.tolist()))
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({word_hash for _, word_hash in pairs})
    )


@settings(deadline=None, database=None)
@given(TEXTS, st.integers(1, 5))
def test_hashed_shingle_overlap_matches_reference(texts, width):
    shingle_hashes = shingles(
        words([text.encode() for text in texts], NON_SPACE), width
    ).distinct()
    expected = [shingle_set(spaced_words(text), width) for text in texts]
    assert shingle_hashes.sizes().tolist() == [
        len(expected_set) for expected_set in expected
    ]
    for index, expected_set in enumerate(expected):
        assert len(
            np.intersect1d(shingle_hashes.of(0), shingle_hashes.of(index))
        ) == len(expected[0] & expected_set)


def test_slices_preserve_text_boundaries_and_order():
    texts = pa.array(["skipped", "a" * 100, None, "é", "b"]).slice(1)
    assert list(iter_text_slices(texts, 90)) == [
        [b"a" * 100],
        [b"", "é".encode(), b"b"],
    ]


def test_hash_index_returns_all_payloads_for_key():
    index = HashIndex.of(np.array([7, 2**63, 7], np.uint64), np.array([1, 2, 3]))
    probes = np.array([7, 7 + 2**40, 2**63, 2**64 - 1], np.uint64)
    assert index.holds(probes).tolist() == [True, False, True, False]
    assert index.payloads_of(probes[:2]).tolist() == [1, 3]
    assert not HashIndex.of(probes[:0], probes[:0]).holds(probes).any()


def test_packed_records_are_bucketed_by_hash_and_round_trip():
    records = {"value": np.array([5, -1, 8, 2])}
    packed_table = pa.Table.from_batches([packed.pack(records, records["value"], 3)])
    assert packed_table["bucket"].to_pylist() == [2]
    assert packed.unpack(packed_table)["value"].tolist() == [5, -1, 8, 2]
