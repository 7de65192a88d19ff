"""Test the grouped prefix join against a brute-force all-pairs comparison."""

from fractions import Fraction
from itertools import combinations
from random import Random

import pytest

from airtally.llm.jaccard_join import JaccardJoin, drop_near_duplicates
from tests.llm.support import (
    make_df,
    sort_rows,
    random_words,
    shingle_set,
    spaced_words,
    with_conflicting_columns,
)

WIDTH, THRESHOLD = 3, Fraction(4, 5)


def apply_random_edits(
    random: Random, words: list[str], num_edits: int, vocabulary: int = 5000
) -> list[str]:
    words = list(words)
    for word in random_words(random, num_edits, vocabulary):
        words[random.randrange(len(words))] = word
    return words


def make_corpus() -> list[tuple]:
    """Build clusters above and below the threshold, pairs exactly at it, a transitive chain, boilerplate and edge cases."""
    random = Random(5)
    cluster_base = random_words(random, 90)
    chain = random_words(random, 200)
    boilerplate = random_words(random, 40)
    long_doc = random_words(random, 60_000)
    texts = [
        apply_random_edits(random, cluster_base, random.randrange(7))
        for _ in range(120)
    ]
    texts += [chain[start : start + 50] for start in range(0, 150, 5)]
    texts += [
        boilerplate + random_words(random, random.randrange(1, 12)) for _ in range(40)
    ]
    for _ in range(12):
        small_vocab_doc = random_words(random, random.randrange(8, 40), vocabulary=4)
        texts += [
            apply_random_edits(random, small_vocab_doc, random.randrange(3), 4)[
                random.randrange(3) :
            ]
            for _ in range(8)
        ]
    for prefix_length in (42, 41):
        full_doc = random_words(random, 52)
        texts += [full_doc, full_doc[:prefix_length]]
    texts += [random_words(random, 30) for _ in range(40)] + [
        long_doc,
        apply_random_edits(random, long_doc, 100),
    ]
    edge_cases = [
        None,
        None,
        "",
        " \n",
        "one",
        "ONE",
        "one two",
        "one\ttwo ",
        "one\xa0two",
        "É",
        "é",
        "a a a",
        "a a a a a",
    ]
    texts = [*map(" ".join, texts), *edge_cases]
    random.shuffle(texts)
    rows = list(enumerate(texts, -5))
    return [
        *rows,
        *rows[:20],
        (None, " ".join(chain[:50])),
        (None, "nothing like this one"),
    ]


ROWS = make_corpus()
SHINGLE_SETS = [shingle_set(spaced_words(text), WIDTH) for _, text in ROWS]


@pytest.fixture(scope="module")
def true_links() -> dict[tuple[int, int], Fraction]:
    overlaps = {
        (a, b): len(SHINGLE_SETS[a] & SHINGLE_SETS[b])
        for a, b in combinations(range(len(ROWS)), 2)
    }
    similarities = {
        (a, b): Fraction(overlap, len(SHINGLE_SETS[a]) + len(SHINGLE_SETS[b]) - overlap)
        for (a, b), overlap in overlaps.items()
        if overlap
    }
    return {
        pair: similarity
        for pair, similarity in similarities.items()
        if similarity >= THRESHOLD
    }


@pytest.fixture(scope="module")
def join(spark):
    return JaccardJoin.of(
        with_conflicting_columns(make_df(spark, ROWS)), WIDTH, float(THRESHOLD)
    )


def test_connected_components_match_brute_force(join, true_links):
    components = [{index} for index in range(len(ROWS))]
    for a, b in true_links:
        for index in (merged := components[a] | components[b]):
            components[index] = merged
    min_ids = [
        min(
            (ROWS[index][0] for index in members if ROWS[index][0] is not None),
            default=None,
        )
        for members in components
    ]
    expected = [
        (doc_id, len(shingles), min_id)
        for (doc_id, _), shingles, min_id in zip(ROWS, SHINGLE_SETS, min_ids)
    ]
    assert sort_rows(join.components().collect()) == sort_rows(expected)


def test_links_between_distinct_sets_match_brute_force(join, true_links):
    shingles_by_doc_id = {
        doc_id: shingles for (doc_id, _), shingles in zip(ROWS, SHINGLE_SETS)
    }
    shingles_by_set_id = {
        row.set_id: shingles_by_doc_id[row.doc_id]
        for row in join.membership.collect()
        if row.doc_id is not None
    }
    links = join.links().collect()
    expected = {
        frozenset([SHINGLE_SETS[a], SHINGLE_SETS[b]]): float(similarity)
        for (a, b), similarity in true_links.items()
        if similarity < 1
    }
    assert {
        frozenset([shingles_by_set_id[a], shingles_by_set_id[b]]): jaccard
        for a, b, jaccard in links
    } == expected
    assert len(links) == len(expected) and float(THRESHOLD) in expected.values()


def test_groups_near_duplicates_and_excludes_unrelated_texts_from_join(join):
    num_groups, num_sets = join.sets.selectExpr(
        "count(DISTINCT group_id)", "count(*)"
    ).first()
    assert num_groups < num_sets <= len(set(SHINGLE_SETS)) - 40


def test_keeps_lowest_id_per_component_with_all_columns(spark):
    words = random_words(Random(1), 100)
    rows = [
        (3, " ".join(words)),
        (2, " ".join(words[1:])),
        (None, " ".join(words)),
        (4, None),
        (5, ""),
        (6, "other"),
    ]
    docs = with_conflicting_columns(make_df(spark, rows + rows))
    assert sort_rows(drop_near_duplicates(docs).collect()) == sort_rows(
        docs.where("doc_id <> 3").collect()
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_df(spark, [])).collect() == []


def test_rejects_invalid_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        JaccardJoin.of(make_df(spark, []), threshold=0)
