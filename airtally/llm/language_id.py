"""Language identification by cross-parsing (Ziv and Merhav, 1993).

A text is split greedily into the longest phrases that occur in a language's training sample. Encoding a
phrase against a sample of ``n`` bytes costs about ``log n`` bits, so the phrase count times ``log n``
estimates the text's cross-entropy under that language. The language with the lowest estimate is
predicted. A suffix automaton of the sample finds the longest matches with one transition per byte.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, lit, pmod, xxhash64

from airtally.llm.rows import map_texts
from airtally.llm.text import (
    ALPHABETIC,
    SPACE,
    RaggedArray,
    sizes_to_offsets,
    concat_ranges,
    to_struct_array,
)

UNDETERMINED = "und"

# Texts are split into lanes of this size so parsing vectorizes across thousands of them. Phrases never span lanes.
LANE_BYTES = 512

# Limit on the combined size of all languages' transition tables, since every task holds all of them in memory.
MAX_TABLE_BYTES = 1 << 30

_PREDICTION_SCHEMA = "lang_pred string, score double, match_length double"


class SuffixAutomaton(NamedTuple):
    """A language's suffix automaton, extended with one phrase-start state per symbol.

    ``symbols`` maps bytes to symbol IDs, with 0 for bytes absent from the sample. State ``n`` starts a phrase with
    symbol ``n``. ``edges`` holds packed int32 triples of (state, symbol, next state).
    """

    lang: str
    sample_bytes: int
    states: int
    symbols: bytes
    edges: bytes

    def width(self) -> int:
        return max(self.symbols) + 1

    def table(self) -> np.ndarray:
        """Build a flat, row-major transition table of next-state row offsets. A mismatch starts a new phrase."""
        state, symbol, next_state = np.frombuffer(self.edges, np.int32).reshape(-1, 3).T
        transitions = np.tile(
            np.arange(self.width(), dtype=np.int32) * self.width(), (self.states, 1)
        )
        transitions[state, symbol] = next_state * self.width()
        return transitions.ravel()


def _normalize_letters(texts: Sequence[bytes]) -> RaggedArray:
    """Lowercase each text, pad it with spaces and collapse each run of ASCII non-letters to a single space."""
    lowered = [
        text if text.isascii() else text.decode(errors="replace").lower().encode()
        for text in texts
    ]
    data = np.frombuffer(
        b"".join(b" " + text + b" " for text in lowered).translate(ALPHABETIC), np.uint8
    )
    offsets = sizes_to_offsets([len(text) + 2 for text in lowered])
    keep_mask = data != SPACE
    keep_mask[1:] |= data[:-1] != SPACE
    keep_mask[offsets[:-1]] = True
    return RaggedArray(
        data[keep_mask],
        sizes_to_offsets(np.add.reduceat(keep_mask, offsets[:-1], dtype=np.int32)),
    )


def _build_suffix_transitions(text: bytes) -> list[dict[int, int]]:
    """Build each state's transitions, such that the paths from state 0 are exactly the substrings of ``text``."""
    edges: list[dict[int, int]] = [{}]
    suffix_link, depth, last = [-1], [0], 0
    for symbol in text:
        state, last = last, len(edges)
        edges.append({})
        suffix_link.append(0)
        depth.append(depth[state] + 1)
        while state >= 0 and symbol not in edges[state]:
            edges[state][symbol] = last
            state = suffix_link[state]
        if state < 0:
            continue
        target = suffix_link[last] = edges[state][symbol]
        if depth[target] > depth[state] + 1:
            clone = len(edges)
            edges.append(dict(edges[target]))
            suffix_link.append(suffix_link[target])
            depth.append(depth[state] + 1)
            suffix_link[target] = suffix_link[last] = clone
            while state >= 0 and edges[state][symbol] == target:
                edges[state][symbol] = clone
                state = suffix_link[state]
    return edges


def build_automaton(lang: str, sample: bytes) -> SuffixAutomaton:
    """Build the automaton used to cross-parse texts against ``sample``."""
    symbol_by_byte = {
        byte: symbol for symbol, byte in enumerate(sorted(set(sample)), start=1)
    }
    symbols = bytes(symbol_by_byte.get(byte, 0) for byte in range(256))
    width = len(symbol_by_byte) + 1
    edges = _build_suffix_transitions(sample.translate(symbols))
    rows = [{}, *(edges[edges[0][symbol]] for symbol in range(1, width)), *edges]
    triples = [
        (state, symbol, target + width)
        for state, row in enumerate(rows)
        for symbol, target in row.items()
    ]
    return SuffixAutomaton(
        lang, len(sample), len(rows), symbols, np.array(triples, np.int32).tobytes()
    )


def count_phrases(
    automata: Sequence[SuffixAutomaton],
    tables: Sequence[np.ndarray],
    texts: RaggedArray,
) -> np.ndarray:
    """Return cross-parsing phrase counts, with one row per language and one column per text."""
    lane_counts = -(-texts.sizes() // LANE_BYTES)
    lane_starts = (
        np.repeat(texts.bounds[:-1], lane_counts)
        + concat_ranges(0, lane_counts) * LANE_BYTES
    )
    remaining_bytes = np.repeat(texts.bounds[1:], lane_counts) - lane_starts
    padded = np.concatenate([texts.values, np.zeros(LANE_BYTES, np.uint8)])
    bytes_by_step = np.lib.stride_tricks.sliding_window_view(padded, LANE_BYTES)[
        lane_starts
    ].T.tobytes()
    in_text = np.arange(LANE_BYTES)[:, None] < remaining_bytes

    counts = []
    for automaton, transitions in zip(automata, tables):
        inner_state_offset = automaton.width() ** 2
        symbols = np.frombuffer(
            bytes_by_step.translate(automaton.symbols), np.uint8
        ).reshape(in_text.shape)
        state_offsets = np.zeros(len(lane_starts), np.int32)
        is_start = np.empty_like(in_text)
        for step in range(LANE_BYTES):
            state_offsets = transitions.take(state_offsets + symbols[step])
            np.less(state_offsets, inner_state_offset, out=is_start[step])
        counts.append(
            RaggedArray(
                (is_start & in_text).sum(axis=0, dtype=np.int16),
                sizes_to_offsets(lane_counts),
            ).sums()
        )
    return np.array(counts)


def _sample_text(texts: Sequence[bytes], max_bytes: int) -> bytes:
    """Sample up to ``max_bytes`` in total from the middle of the texts, as evenly as their lengths allow."""
    normalized = _normalize_letters(sorted(texts))
    sample = b""
    for n_sampled, text_idx in enumerate(np.argsort(normalized.sizes(), kind="stable")):
        text = normalized.of(text_idx).tobytes()
        quota = min(len(text), (max_bytes - len(sample)) // (len(texts) - n_sampled))
        sample += text[(len(text) - quota) // 2 :][:quota]
    return sample


def train_languages(
    labeled_docs: DataFrame,
    sample_texts: int = 256,
    sample_bytes: int = 1 << 16,
    max_languages: int = 64,
) -> list[SuffixAutomaton]:
    """Train one automaton per ``lang``, ordered by descending language frequency.

    The sample is bounded: each language's texts are hashed into ``sample_texts`` buckets, the text with the minimum
    hash in each bucket is selected, and up to ``sample_bytes`` are taken evenly from those texts. Duplicates therefore
    count once, and the result is independent of row order. Rows with a null ``lang``, or a ``text`` that is null or
    has no letters, are excluded from the sample. Rather than drop a language, this raises a ValueError if there are
    more than ``max_languages`` labels or the transition tables exceed ``MAX_TABLE_BYTES``.
    """
    valid_docs = labeled_docs.select("lang", "text").where(
        col("lang").isNotNull() & col("text").rlike(r"\p{L}")
    )
    valid_docs = valid_docs.withColumn("draw", xxhash64("text"))
    lang_counts = labeled_docs.select("lang").dropna().groupBy("lang").count()
    langs = [
        row.lang
        for row in lang_counts.orderBy(desc("count"), "lang").take(max_languages + 1)
    ]
    if len(langs) > max_languages:
        raise ValueError(
            f"There are more than {max_languages} languages; raise max_languages"
        )

    min_hashes = valid_docs.groupBy("lang", pmod("draw", lit(sample_texts))).agg(
        F.min("draw").alias("draw")
    )
    excerpt = f"substring(text, greatest((length(text) - {sample_bytes}) DIV 2, 1), {sample_bytes})"
    sample = valid_docs.join(
        broadcast(min_hashes), ["lang", "draw"], "semi"
    ).selectExpr("lang", f"{excerpt} AS text")

    def train_automaton(group: pa.Table) -> pa.Table:
        text = _sample_text(
            group["text"].cast(pa.large_binary()).to_pylist(), sample_bytes
        )
        return pa.Table.from_pylist(
            [build_automaton(group["lang"][0].as_py(), text)._asdict()]
        )

    schema = "lang string, sample_bytes long, states long, symbols binary, edges binary"
    automata_df = (
        sample.distinct().groupBy("lang").applyInArrow(train_automaton, schema)
    )
    automata = [
        SuffixAutomaton(**fields) for fields in automata_df.toArrow().to_pylist()
    ]
    if (
        sum(4 * automaton.states * automaton.width() for automaton in automata)
        > MAX_TABLE_BYTES
    ):
        raise ValueError(
            "The automata are too large for every task to hold; lower sample_bytes"
        )
    return sorted(automata, key=lambda automaton: langs.index(automaton.lang))


def _predict(
    automata: Sequence[SuffixAutomaton],
    tables: Sequence[np.ndarray],
    texts: Sequence[bytes],
) -> pa.StructArray:
    lang_ids = np.full(len(texts), len(automata))
    scores = np.zeros(len(texts))
    match_lengths = np.zeros(len(texts))
    strings = pa.array(texts, pa.large_binary()).view(pa.large_string())
    valid_indices = np.flatnonzero(
        pc.match_substring_regex(strings, r"\pL").to_numpy(zero_copy_only=False)
    )
    if automata and len(valid_indices):
        normalized = _normalize_letters([texts[text_idx] for text_idx in valid_indices])
        phrase_counts = count_phrases(automata, tables, normalized)
        bits_per_phrase = np.array(
            [[math.log2(automaton.sample_bytes)] for automaton in automata]
        )
        costs = phrase_counts * (bits_per_phrase / bits_per_phrase.max())
        lang_ids[valid_indices] = best_ids = costs.argmin(axis=0)
        scores[valid_indices] = 1 / np.exp(costs.min(axis=0) - costs).sum(axis=0)
        match_lengths[valid_indices] = (
            normalized.sizes() / phrase_counts[best_ids, np.arange(len(best_ids))]
        )
    langs = pa.array([*(automaton.lang for automaton in automata), UNDETERMINED])
    return to_struct_array(
        lang_pred=langs.take(lang_ids), score=scores, match_length=match_lengths
    )


def _prediction_column(docs: DataFrame, automata: Sequence[SuffixAutomaton]) -> Column:
    broadcast_automata = docs.sparkSession.sparkContext.broadcast(
        [tuple(automaton) for automaton in automata]
    )
    # Per-task cache of transition tables: each task receives an empty list and populates it on first use.
    tables: list[np.ndarray] = []

    def predict_batch(texts: list[bytes]) -> pa.StructArray:
        local_automata = [
            SuffixAutomaton(*fields) for fields in broadcast_automata.value
        ]
        tables.extend(automaton.table() for automaton in local_automata[len(tables) :])
        return _predict(local_automata, tables, texts)

    return map_texts(docs, predict_batch, _PREDICTION_SCHEMA, slice_bytes=1 << 21)


def identify_languages(
    docs: DataFrame, automata: Sequence[SuffixAutomaton]
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``match_length`` columns, based only on each row's full ``text``.

    ``score`` is the predicted language's softmax probability, where each extra phrase divides a language's odds by e.
    Ties go to the more frequent language. ``match_length`` is the mean phrase length in bytes for the predicted
    language, and is close to 1 for an unknown script. Texts that are null or have no letters get ``und`` and zeros, as
    do all texts if ``automata`` is empty. Duplicate rows are preserved, and columns with the same names are replaced.
    """
    prediction = _prediction_column(docs, automata)
    return docs.withColumns(
        {name: prediction[name] for name in ("lang_pred", "score", "match_length")}
    )


def filter_identified(
    docs: DataFrame,
    automata: Sequence[SuffixAutomaton],
    min_score: float = 0.5,
    min_match_length: float = 1.5,
) -> DataFrame:
    """Keep rows, unchanged, whose ``identify_languages`` prediction is a trained language and meets both thresholds."""
    prediction = _prediction_column(docs, automata)
    return docs.where(
        (prediction["lang_pred"] != UNDETERMINED)
        & (prediction["score"] >= min_score)
        & (prediction["match_length"] >= min_match_length)
    )
