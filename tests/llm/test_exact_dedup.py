"""Test exact deduplication against a dict-based reference, with both an adequately sized and a saturated filter."""

from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql.functions import expr

from airtally.llm.exact_dedup import (
    MAX_FILTER_WORDS,
    DuplicateFilter,
    drop_exact_duplicates,
    find_duplicate_groups,
)
from tests.llm.support import (
    make_df,
    sort_rows,
    is_native,
    get_plan_operators,
    with_conflicting_columns,
)

# Synthetic data: a third of the rows share one text, and some texts differ only in case, whitespace or the last byte.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "a",
    "A",
    "a ",
    "\xe9",
    "é",
    "x" * 2_000_000,
    "x" * 2_000_000,
    "x" * 1_999_999 + "y",
]
ROWS = [
    *enumerate(
        [*EDGE_CASE_TEXTS, *(f"text {n % 500}" for n in range(600)), *["hot"] * 300]
    ),
    (3, "a"),
    (None, "a"),
    (None, "alone"),
]


def group_by_text() -> dict[str, list]:
    ids_by_text = defaultdict(list)
    for doc_id, text in sort_rows(ROWS):
        ids_by_text[text or ""].append(doc_id)
    return ids_by_text


@pytest.mark.parametrize("max_words", [MAX_FILTER_WORDS, 1])
def test_groups_and_deduplicated_rows_match_reference(spark, max_words, capsys):
    docs = with_conflicting_columns(make_df(spark, ROWS), "keep_id", "text_sha256")
    report = find_duplicate_groups(docs, max_words)
    deduplicated = drop_exact_duplicates(docs, max_words)
    assert sort_rows(report.collect()) == sort_rows(
        (
            doc_id,
            ids[-1],
            len(ids),
            doc_id == ids[-1],
            sha256(text.encode()).hexdigest(),
        )
        for text, ids in group_by_text().items()
        for doc_id in ids
    )
    assert deduplicated.columns == docs.columns
    assert sort_rows(
        (row.doc_id, row.text or "") for row in deduplicated.collect()
    ) == sort_rows((ids[-1], text) for text, ids in group_by_text().items())
    assert is_native(get_plan_operators(report, capsys)) and is_native(
        get_plan_operators(deduplicated, capsys)
    )


def test_only_unique_rows_bypass_shuffle(spark, capsys):
    df = spark.range(20_000)
    dedup_key = expr("IF(id < 200, id % 100, id)")
    unique_df, candidates_df = DuplicateFilter.of(df, dedup_key).split(df, dedup_key)
    unique_ids = {row.id for row in unique_df.collect()}
    assert (
        min(unique_ids) >= 200
        and 200 <= candidates_df.count() == 20_000 - len(unique_ids) < 300
    )
    assert "Exchange" not in get_plan_operators(unique_df, capsys)


def test_empty_input_returns_no_rows(spark):
    assert (
        find_duplicate_groups(make_df(spark, [])).collect()
        == drop_exact_duplicates(make_df(spark, [])).collect()
        == []
    )
