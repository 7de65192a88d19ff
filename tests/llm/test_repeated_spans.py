"""Test suffix arrays against a naive sort, and span removal against brute-force window counting."""

from collections import Counter
from itertools import groupby
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from airtally.llm import jobs, packed, repeated_spans
from airtally.llm.repeated_spans import remove_repeated_spans
from airtally.llm.suffix_array import compute_lyndon_groups, build_suffix_array
from tests.llm.support import make_df, sort_rows, random_words, with_conflicting_columns

BYTES = st.text("ab", max_size=80).map(str.encode) | st.binary(max_size=60)


@settings(deadline=None, database=None, max_examples=400)
@given(BYTES)
def test_suffixes_are_sorted(text):
    assert build_suffix_array(text) == sorted(
        range(len(text)), key=lambda start: text[start:]
    )


@settings(deadline=None, database=None)
@given(BYTES)
def test_lyndon_groups_and_previous_smaller_suffixes_match_brute_force(text):
    positions = range(len(text))
    prefixes = [
        text[i : next(j for j in range(i, len(text) + 1) if text[j:] < text[i:])]
        for i in positions
    ]
    groups, previous_smaller = compute_lyndon_groups(text)
    assert groups == [sorted(prefixes).index(prefix) for prefix in prefixes]
    assert previous_smaller == [
        max((j for j in range(i) if text[j:] < text[i:]), default=-1) for i in positions
    ]


def brute_force_remove_spans(rows: list[tuple], window: int) -> list[tuple]:
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        text[start : start + window]
        for text in texts
        for start in range(len(text) - window + 1)
    )
    results = []
    for (doc_id, _), text in zip(rows, texts):
        removal_mask = bytearray(len(text))
        for start in range(len(text) - window + 1):
            if counts[text[start : start + window]] > 1:
                removal_mask[start : start + window] = b"\1" * window
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(text)), removal_mask.__getitem__)
            if is_removed
        ]
        kept_bytes = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        results.append((doc_id, [(run[0], run[-1] + 1) for run in runs], kept_bytes))
    return results


def make_corpus(window: int) -> list[tuple]:
    """Build a corpus with repeats near the window size (within and across texts), periodic text and a shared passage."""
    rng = Random(window)

    def random_text(length: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz ") -> str:
        return "".join(rng.choices(alphabet, k=length))

    passage = random_text(3 * window)
    original = random_text(20 * window)
    long_text = random_text(100_000)
    window_text = random_text(window)
    texts = [
        random_text(rng.randrange(window))
        + passage
        + random_text(rng.randrange(window))
        for _ in range(150)
    ]
    texts += [
        random_text(window)
        + passage[rng.randrange(window) :][: rng.randrange(2 * window)]
        + "#"
        for _ in range(60)
    ]
    for length in (window - 1, window, window + 1):
        cross_doc_span = random_text(length)
        intra_doc_span = random_text(length)
        texts += [
            f"<{cross_doc_span}>",
            f"({cross_doc_span})",
            f"[{intra_doc_span}]{random_text(9)}/{intra_doc_span}!",
        ]
    texts += [
        original[:offset] + "?" + original[offset + 1 :]
        for offset in range(0, len(original), 3 * window + 7)
    ]
    texts += [
        long_text,
        f"1{long_text[32_700:33_100]}2{long_text[-window:]}",
        window_text,
        window_text[: window // 2],
        window_text[window // 2 :],
    ]
    texts += [
        "0" * window,
        "1" * (window + 1),
        "xyz" * 20_000,
        random_text(3000, "01"),
        random_text(5000, "aaaaaaaaaaaaaaab"),
    ]
    multibyte_text = random_text(window, "éü日")
    texts += [
        f"ä{multibyte_text}é",
        f"Ĥ{multibyte_text}è",
        " ".join(random_words(rng, 300)),
        None,
        "",
        "short",
        "short",
    ]
    duplicate_text = random_text(2 * window)
    return [
        *enumerate(texts),
        (-1, duplicate_text),
        (-1, duplicate_text),
        (None, random_text(2 * window)),
        (None, f"{passage}{random_text(50)}"),
    ]


def run_span_removal(docs, window: int) -> list[tuple]:
    return sort_rows(
        remove_repeated_spans(docs, window)
        .select("doc_id", "removed_spans", "kept_bytes")
        .collect()
    )


@pytest.mark.parametrize(
    ("window", "per_batch", "per_sort"), [(200, 1000, 1000), (200, 3, 6), (17, 32, 40)]
)
def test_removed_spans_match_brute_force(
    spark, monkeypatch, window, per_batch, per_sort
):
    monkeypatch.setattr(repeated_spans, "SEGMENTS_PER_BATCH", per_batch)
    monkeypatch.setattr(repeated_spans, "SEGMENTS_PER_SORT", per_sort)
    monkeypatch.setattr(packed, "RECORDS_AT_ONCE", 1000)
    rows = make_corpus(window)
    assert run_span_removal(
        with_conflicting_columns(make_df(spark, rows), "kept_bytes"), window
    ) == sort_rows(brute_force_remove_spans(rows, window))


def test_preserves_input_columns_and_replaces_partial_utf8_characters(spark):
    docs = with_conflicting_columns(
        make_df(spark, [(1, "a 0123456789abcdefé b"), (2, "0123456789abcdefè")])
    )
    rows = sort_rows(remove_repeated_spans(docs, 16).collect())
    assert [row[:-3] for row in rows] == sort_rows(docs.collect())
    assert [row[-2:] for row in rows] == [(b"a \xa9 b", "a � b"), (b"\xa8", "�")]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "too short")]])
def test_removes_nothing_from_empty_input_or_texts_shorter_than_window(spark, rows):
    assert run_span_removal(make_df(spark, rows), 200) == brute_force_remove_spans(
        rows, 200
    )


def test_job_span_and_byte_counts_match_brute_force(spark, small_dir):
    rows = (
        jobs.read_table(spark, small_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    report_df = jobs.suffix_array_dedup(spark, small_dir).selectExpr(
        "doc_id", "n_spans", "n_bytes - n_removed"
    )
    assert sort_rows(report_df.collect()) == sort_rows(
        (doc_id, len(spans), len(kept_bytes))
        for doc_id, spans, kept_bytes in brute_force_remove_spans(rows, 200)
    )
