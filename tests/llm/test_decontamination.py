"""Test the containment search against a brute-force comparison of all item-document pairs."""

from random import Random

import pytest

from airtally.llm import decontamination
from airtally.llm.decontamination import drop_contaminated, find_benchmark_items
from tests.llm.support import (
    alphanumeric_words,
    make_df,
    sort_rows,
    get_plan_operators,
    random_words,
    shingle_set,
    with_conflicting_columns,
)

ITEM_SCHEMA = "item_id long, text string"


def make_contaminated_corpus() -> tuple[list[tuple], list[tuple]]:
    """Build benchmark items of varying length and documents containing full, partial, split or reformatted copies."""
    random = Random(2)
    items = [
        random_words(random, size)
        for size in (5, 6, 9, 14, 19, 20, 21, 35, 36, 54, 130, 700)
        for _ in range(4)
    ]
    texts = []
    for item in items:
        padding = random_words(random, random.choice([0, 3, 200, 3000]))
        midpoint = len(item) // 2
        prefix_length = (
            round((len(item) - 4) * random.choice([0.7, 0.78, 0.8, 0.82, 0.9])) + 4
        )
        texts += [
            padding + item + padding[:7],
            padding + item[:prefix_length],
            item[midpoint:] + padding + item[: midpoint + 4],
        ]
    texts += [
        items[0] + items[20],
        random_words(random, 200_000) + items[1],
        random_words(random, 500),
    ]
    texts = [
        *map(" ".join, texts),
        ",\n".join(items[9]).upper(),
        None,
        "",
        "...",
        "Yes, no",
        "well yes no maybe so it is",
    ]
    items = [
        *enumerate([*map(" ".join, items), None, "", "?", "yes no"]),
        (99, " ".join(items[0])),
    ]
    return [*enumerate(texts), (0, texts[0]), (None, texts[3])], [
        *items,
        items[2],
        (None, items[3][1]),
    ]


DOCS, ITEMS = make_contaminated_corpus()


@pytest.fixture(scope="module")
def expected() -> list[list[tuple]]:
    item_shingles = {
        (item_id, shingle_set(alphanumeric_words(text), 5)) for item_id, text in ITEMS
    }
    doc_shingles = [shingle_set(alphanumeric_words(text), 5) for _, text in DOCS]
    return [
        sort_rows(
            (item_id, len(item & doc) / len(item))
            for item_id, item in item_shingles
            if item and 5 * len(item & doc) >= 4 * len(item)
        )
        for doc in doc_shingles
    ]


@pytest.mark.parametrize("bytes_per_pass", [decontamination.BYTES_PER_PASS, 15_000])
def test_results_match_brute_force(spark, monkeypatch, expected, bytes_per_pass):
    monkeypatch.setattr(decontamination, "BYTES_PER_PASS", bytes_per_pass)
    docs = with_conflicting_columns(make_df(spark, DOCS), "benchmark_matches")
    actual = find_benchmark_items(docs, make_df(spark, ITEMS, ITEM_SCHEMA)).select(
        "doc_id", "benchmark_matches"
    )
    assert sort_rows(actual.collect()) == sort_rows(
        (doc_id, matches) for (doc_id, _), matches in zip(DOCS, expected)
    )
    assert {0.8, 1.0} < {
        containment for matches in expected for _, containment in matches
    }


def test_preserves_clean_documents_without_shuffle(spark, expected, capsys):
    docs = with_conflicting_columns(make_df(spark, DOCS), "benchmark_matches")
    clean_docs = drop_contaminated(docs, make_df(spark, ITEMS, ITEM_SCHEMA))
    assert sort_rows(clean_docs.collect()) == sort_rows(
        row for row, matches in zip(docs.collect(), expected) if not matches
    )
    operators = get_plan_operators(clean_docs, capsys)
    assert "Exchange" not in operators and operators.count("ArrowEvalPython") == 1


def test_empty_tables_and_batches_without_tokens_have_no_matches(spark):
    items = make_df(spark, ITEMS, ITEM_SCHEMA)
    assert (
        drop_contaminated(
            make_df(spark, DOCS[:3]), make_df(spark, [], ITEM_SCHEMA)
        ).count()
        == 3
    )
    assert drop_contaminated(make_df(spark, [(1, None)]), items).count() == 1
    assert drop_contaminated(make_df(spark, []), items).collect() == []


def test_supports_string_item_ids(spark):
    items = make_df(
        spark,
        [("quiz/2", ITEMS[0][1]), ("quiz/1", ITEMS[0][1])],
        "item_id string, text string",
    )
    actual = find_benchmark_items(make_df(spark, [(1, ITEMS[0][1]), (2, None)]), items)
    assert sort_rows(actual.drop("text").collect()) == [
        (1, [("quiz/1", 1.0), ("quiz/2", 1.0)]),
        (2, []),
    ]
