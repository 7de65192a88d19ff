"""Test base phrase matching against a naive search, and license rules on synthetic notices."""

import re
from random import Random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from airtally.llm.license_rules import BASE_RULES, RULES, LicenseRule
from airtally.llm.licenses import scan_licenses
from tests.llm.support import (
    alphanumeric_words,
    make_df,
    sort_rows,
    get_plan_operators,
    with_conflicting_columns,
)

PHRASES = {
    ("mit", "license"): "mit",
    ("apache", "license"): "apache",
    ("general", "public", "license"): "gpl",
}

NOTICES = {
    "Released under the MIT License.": "mit",
    "// SPDX-License-Identifier: GPL-2.0-or-later": "gpl-2.0-or-later",
    "SPDX-License-Identifier: MIT-0": "mit-0",
    "Licensed under the Apache License, Version 2.0": "apache,apache-2.0",
    "the GNU Lesser General Public License, version 3": "gpl,lgpl-3.0",
    "GNU Affero General Public License v3.0 or later": "agpl-3.0-or-later,gpl",
    "Photo: CC BY-NC-SA 4.0": "cc-by-nc-sa",
    "Text CC BY-NC 4.0, data CC BY-NC-ND 4.0": "cc-by-nc,cc-by-nc-nd",
    "Creative Commons Attribution-ShareAlike": "cc-by-sa",
    "https://creativecommons.org/licenses/by/4.0/": "cc-by",
    "Tous droits réservés.": "all-rights-reserved",
    "The Software shall be used for Good, not Evil.": "json",
    "Er kam mit dem Zug, a general in the public library, cc by mail.": "",
    "transmit licenses": "",
}


def reference_report(text: str | None) -> tuple:
    words = alphanumeric_words(text)
    matches = [
        (start, label)
        for phrase, label in PHRASES.items()
        for start in range(len(words))
        if tuple(words[start : start + len(phrase)]) == phrase
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def test_base_phrases_match_naive_search(spark, capsys):
    rng = Random(4)
    tokens = [
        "MIT",
        "mit",
        "Apache",
        "lesser",
        "General Public",
        "License",
        "license",
        "2",
        "é",
    ]
    separators = [" ", " ", "\n", "_", "-", "", ", ", "\xa0", "\0"]
    texts = [
        "".join(rng.choice(tokens) + rng.choice(separators) for _ in range(size % 40))
        for size in range(300)
    ]
    texts += [
        None,
        "mit",
        "license",
        "word " * 400_000 + "MIT License",
        "apache license 2.0 " * 20_000,
    ]
    rows = [*enumerate(texts), (7, texts[7]), (None, "mit license")]
    scanned_df = scan_licenses(with_conflicting_columns(make_df(spark, rows), "labels"))
    actual = scanned_df.select(
        "doc_id",
        "n_words",
        "n_base",
        "first_word",
        "last_word",
        "base_labels",
        "labels",
        "score",
    ).collect()
    assert sort_rows(row[:6] for row in actual) == sort_rows(
        (doc_id, *reference_report(text)) for doc_id, text in rows
    )
    for row in actual:
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert 0 < row.score <= 1 if row.labels else row.score == 0
    assert get_plan_operators(scanned_df, capsys).count("ArrowEvalPython") == 1


def test_keeps_most_specific_overlapping_detection(spark):
    assert (
        dict(
            scan_licenses(make_df(spark, enumerate(NOTICES)))
            .select("text", "labels")
            .collect()
        )
        == NOTICES
    )


def test_priority_overrides_length_and_equal_priorities_may_overlap(spark):
    rule_specs = [
        ("long", "a b c", 1),
        ("high", "c d", 2),
        ("beside", "d e", 2),
        ("within", "d", 2),
        ("twin", "c d", 2),
        ("free", "a", 0),
    ]
    rules = [
        LicenseRule(label, pattern[0], pattern, priority, 0.5)
        for label, pattern, priority in rule_specs
    ]
    row = scan_licenses(make_df(spark, [(1, "A b; c d e")]), rules).first()
    assert (row.detections, row.score) == (
        [("free", 0, 1), ("high", 2, 4), ("beside", 3, 5)],
        0.875,
    )


@pytest.mark.parametrize(
    "priority", sorted({rule.priority for rule in (*BASE_RULES, *RULES)})
)
def test_keyword_prefilter_has_no_false_negatives(priority):
    for rule in (rule for rule in (*BASE_RULES, *RULES) if rule.priority == priority):

        @settings(
            deadline=None,
            database=None,
            max_examples=12,
            derandomize=True,
            suppress_health_check=list(HealthCheck),
        )
        @given(
            st.just(rule),
            st.from_regex(
                re.sub(r"\(\?<?[=!][^)]*\)", "", rule.pattern), fullmatch=True
            ),
        )
        def assert_match_contains_keyword(rule_under_test, match):
            assert set(match.split()) & set(rule_under_test.keywords.split("|"))
            assert alphanumeric_words(match) == match.split(" ")

        assert_match_contains_keyword()


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(make_df(spark, [])).collect() == []
