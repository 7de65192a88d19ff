"""Test cross-parsing against a naive search, and accuracy on held-out documents. Inline texts are synthetic."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from airtally.llm import jobs, language_id
from airtally.llm.language_id import (
    build_automaton,
    count_phrases,
    identify_languages,
    filter_identified,
    train_languages,
)
from airtally.llm.text import RaggedArray, sizes_to_offsets
from tests.llm.support import make_df, sort_rows, with_conflicting_columns

ENGLISH = "the weather was fine and the children were playing in the garden while their mother was reading"
GERMAN = "das Wetter war schön und die Kinder spielten im Garten während ihre Mutter über ein Buch lachte"
LABELLED_TEXTS = [
    ("en", ENGLISH),
    ("en", ENGLISH),
    ("de", GERMAN),
    (None, "zzz"),
    ("fr", None),
    ("es", "12 34"),
]


def count_greedy_phrases(text: bytes, sample: bytes) -> int:
    count = start = 0
    while start < len(text):
        stop = start + 1
        while (
            stop < len(text)
            and stop % language_id.LANE_BYTES
            and text[start : stop + 1] in sample
        ):
            stop += 1
        count, start = count + 1, stop
    return count


@settings(deadline=None, database=None, max_examples=60)
@given(
    st.text("abc", min_size=1, max_size=60),
    st.lists(st.text("abcd", min_size=1, max_size=40), min_size=1, max_size=4),
)
def test_automaton_phrase_counts_match_greedy_search(sample, texts):
    texts = [text.encode() for text in (*texts, sample * 30)]
    batch = RaggedArray(
        np.frombuffer(b"".join(texts), np.uint8),
        sizes_to_offsets([len(text) for text in texts]),
    )
    automaton = build_automaton("x", sample.encode())
    (phrase_counts,) = count_phrases([automaton], [automaton.table()], batch)
    assert phrase_counts.tolist() == [
        count_greedy_phrases(text, sample.encode()) for text in texts
    ]


@pytest.fixture(scope="module")
def automata(spark):
    return train_languages(
        with_conflicting_columns(
            make_df(spark, LABELLED_TEXTS, "lang string, text string")
        )
    )


@pytest.fixture(scope="module")
def odd_docs(spark):
    texts = [
        None,
        "",
        "12 + 34 — €",
        "THE MOTHER WAS PLAYING",
        "ÜBER DIE KINDER",
        "привет мир",
        "the garden " * 300_000,
    ]
    return with_conflicting_columns(
        make_df(spark, [*enumerate(texts), (3, texts[3]), (None, GERMAN)]), "lang_pred"
    )


def test_training_uses_only_distinct_labelled_texts_with_letters(automata):
    assert [(automaton.lang, automaton.sample_bytes) for automaton in automata] == [
        ("en", len(ENGLISH) + 2),
        ("de", len(GERMAN.encode()) + 2),
    ]


def test_returns_prediction_for_every_edge_case_row(automata, odd_docs):
    rows = sort_rows(
        identify_languages(odd_docs, automata)
        .select("doc_id", "lang_pred", "score")
        .collect()
    )
    assert [lang for doc_id, lang, _ in rows if doc_id != 5] == [
        "de",
        "und",
        "und",
        "und",
        "en",
        "en",
        "de",
        "en",
    ]
    assert all(
        score == 0 if lang == "und" else 0.5 <= score <= 1 for _, lang, score in rows
    )


def test_filter_drops_letterless_texts_and_unknown_scripts_and_preserves_other_rows(
    automata, odd_docs
):
    filtered_df = filter_identified(odd_docs, automata)
    assert sort_rows(filtered_df.collect()) == sort_rows(
        odd_docs.where("doc_id IN (3, 4, 6) OR doc_id IS NULL").collect()
    )


def test_prediction_uses_full_text(spark, automata):
    docs = make_df(spark, [(1, f"{ENGLISH} " * 200 + f"{GERMAN} " * 600)])
    assert identify_languages(docs, automata).first().lang_pred == "de"


def test_handles_empty_training_set_and_empty_input(spark, automata):
    empty_df = make_df(spark, [], "lang string, text string")
    assert train_languages(empty_df) == []
    assert (
        identify_languages(make_df(spark, [(1, ENGLISH)]), []).first().lang_pred
        == "und"
    )
    assert identify_languages(empty_df, automata).collect() == []


def test_training_raises_when_max_languages_is_exceeded(spark):
    with pytest.raises(ValueError, match="max_languages"):
        train_languages(
            make_df(spark, LABELLED_TEXTS, "lang string, text string"), max_languages=2
        )


def test_accuracy_on_held_out_documents(spark, sample_dir):
    ground_truth_df = jobs.read_table(spark, sample_dir, "documents")
    predictions = (
        jobs.language_id(spark, sample_dir).join(ground_truth_df, "doc_id").toPandas()
    )
    held_out = predictions[predictions.held_out]
    assert (
        0.2 < len(held_out) / len(predictions) < 0.3
        and predictions.score.between(0, 1).all()
    )
    assert (held_out.lang_pred == held_out.lang).mean() >= 0.98
