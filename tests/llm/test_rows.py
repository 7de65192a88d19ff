"""Test bitmap-based filtering of documents by ID against expected set membership."""

import pytest

from airtally.llm.rows import filter_by_ids
from airtally.operators import skew
from tests.llm.support import (
    make_df,
    sort_rows,
    get_plan_operators,
    with_conflicting_columns,
)

NUMBERS = [None, -(2**63), -65, -64, -1, 0, 1, 63, 64, 127, 2**63 - 2, 2**63 - 1]


@pytest.mark.parametrize(
    "ids, id_type, most_words",
    [
        (NUMBERS, "long", 100),
        (NUMBERS[::-1], "long", 0),
        ([None, "a", "", "64"], "string", 100),
    ],
)
def test_semi_and_anti_joins_return_expected_ids(
    spark, monkeypatch, ids, id_type, most_words
):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", most_words)
    rows = [(doc_id,) for doc_id in ids]
    schema = f"doc_id {id_type}"
    docs = with_conflicting_columns(make_df(spark, rows * 2, schema), "bit")
    ids_df = make_df(spark, rows[::2] * 2, schema)
    for how, expected in [("semi", rows[::2]), ("anti", rows[1::2])]:
        filtered_df = filter_by_ids(docs, ids_df, how)
        assert filtered_df.columns == docs.columns
        assert sort_rows(filtered_df.select("doc_id").collect()) == sort_rows(
            expected * 2
        )


def test_shuffles_documents_only_when_bitmap_exceeds_broadcast_threshold(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", 10)
    docs = spark.range(1000).toDF("doc_id")
    broadcast_plan, shuffle_plan = (
        get_plan_operators(
            filter_by_ids(docs, docs.where(f"doc_id < {n}"), "anti"), capsys
        )
        for n in (640, 641)
    )
    assert "BroadcastHashJoin" in broadcast_plan and "Exchange" not in broadcast_plan
    assert (
        "ShuffledHashJoin" in shuffle_plan and "BroadcastExchange" not in shuffle_plan
    )
