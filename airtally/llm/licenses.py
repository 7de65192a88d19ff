"""License detection using prioritized regex rules.

Running hundreds of patterns on every text would be slow, and almost none would match. A keyword index prefilters
the rules with one lookup per word, so only rules whose keywords occur are evaluated. When detections overlap, the
higher-priority or more specific one is kept: "CC BY-NC-SA" is not also reported as "CC BY-NC".
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from airtally.llm.license_rules import BASE_RULES, RULES, LicenseRule
from airtally.llm.rows import map_texts
from airtally.llm.text import ALPHANUMERIC, HashIndex, words

_REPORT_SCHEMA = (
    "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double,"
    " detections array<struct<label: string, start: long, stop: long>>"
)


class _Detection(NamedTuple):
    """A match of ``rule`` over the word range ``[start, stop)``."""

    start: int
    stop: int
    rule: LicenseRule


def _build_keyword_index(rules: Sequence[LicenseRule]) -> HashIndex:
    keywords = words([rule.keywords.encode() for rule in rules], ALPHANUMERIC)
    return HashIndex.of(keywords.values, keywords.owners())


def _detect(rule: LicenseRule, normalized: bytes) -> Iterator[_Detection]:
    """Yield the rule's matches in ``normalized``, which must have a space before and after every word."""
    word_idx = offset = 0
    for match in re.finditer(f" (?:{rule.pattern})(?= )".encode(), normalized):
        word_idx = word_idx + normalized.count(b" ", offset, match.start())
        offset = match.start()
        yield _Detection(word_idx, word_idx + match[0].count(b" "), rule)


def _suppress_overlaps(detections: Iterable[_Detection]) -> list[_Detection]:
    """Drop detections that overlap a retained one of higher priority or are contained in one of equal priority."""
    retained: list[_Detection] = []
    retained_by_position: dict[int, list[_Detection]] = {}
    for match in sorted(detections, key=lambda d: (-d.rule.priority, d.start - d.stop)):
        positions = range(match.start, match.stop)
        if not any(
            other.rule.priority > match.rule.priority
            or (other.start <= match.start and match.stop <= other.stop)
            for position in positions
            for other in retained_by_position.get(position, ())
        ):
            retained.append(match)
            for position in positions:
                retained_by_position.setdefault(position, []).append(match)
    return retained


def _report(
    text: bytes,
    n_words: int,
    base_rules: Sequence[LicenseRule],
    rules: Sequence[LicenseRule],
) -> dict:
    normalized = (
        b" ".join([b"", *text.translate(ALPHANUMERIC).split(), b""])
        if base_rules or rules
        else b""
    )
    base_matches = [match for rule in base_rules for match in _detect(rule, normalized)]
    matches = base_matches + _suppress_overlaps(
        match for rule in rules for match in _detect(rule, normalized)
    )
    return {
        "n_words": n_words,
        "n_base": len(base_matches),
        "first_word": min((match.start for match in base_matches), default=None),
        "last_word": max((match.start for match in base_matches), default=None),
        "base_labels": ",".join(sorted({match.rule.label for match in base_matches})),
        "labels": ",".join(sorted({match.rule.label for match in matches})),
        "score": 1.0
        - math.prod(
            1 - rule.confidence for rule in sorted({match.rule for match in matches})
        ),
        "detections": [
            (match.rule.label, match.start, match.stop) for match in sorted(matches)
        ],
    }


def scan_licenses(
    docs: DataFrame,
    rules: Sequence[LicenseRule] = RULES,
    base_rules: Sequence[LicenseRule] = BASE_RULES,
) -> DataFrame:
    """Scan each row's full ``text`` for licenses and add the results as columns.

    Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased, and are indexed from 0.
    The following columns are added, replacing any with the same names:

    - ``n_words``: the word count.
    - ``n_base``, ``base_labels``: the count and labels of base rule matches, which are never suppressed.
    - ``first_word``, ``last_word``: the minimum and maximum start index of base rule matches.
    - ``labels``, ``detections``: the labels and the matches, with their word ranges, across all rules.
    - ``score``: the probability of a license reference, treating each matching rule as independent evidence.

    Labels are distinct, sorted and comma-separated. If two rules of equal priority match the same word range, the
    earlier rule takes precedence.

    A text that is null, empty or has no matches gets empty labels, a score of 0 and null start indices.
    Duplicate rows are preserved.
    """
    all_rules = [*base_rules, *rules]
    index = _build_keyword_index(all_rules)
    schema = StructType.fromDDL(_REPORT_SCHEMA)
    arrow_type = to_arrow_type(schema)

    def scan_batch(texts: list[bytes]) -> pa.Array:
        word_hashes = words(texts, ALPHANUMERIC)
        keywords = word_hashes.where(index.holds(word_hashes.values))
        rule_ids = {
            i: index.payloads_of(keywords.of(i))
            for i in np.flatnonzero(keywords.sizes()).tolist()
        }
        reports = []
        for doc_idx, n_words in enumerate(word_hashes.sizes().tolist()):
            base_candidates = [
                all_rules[rule_id]
                for rule_id in rule_ids.get(doc_idx, ())
                if rule_id < len(base_rules)
            ]
            candidates = [
                all_rules[rule_id]
                for rule_id in rule_ids.get(doc_idx, ())
                if rule_id >= len(base_rules)
            ]
            reports.append(
                _report(texts[doc_idx], n_words, base_candidates, candidates)
            )
        return pa.array(reports, arrow_type)

    report = map_texts(docs, scan_batch, _REPORT_SCHEMA)
    return docs.withColumns({name: report[name] for name in schema.fieldNames()})
