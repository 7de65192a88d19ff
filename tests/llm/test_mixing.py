"""Test Poisson replication against the inverse CDF and the target source weights."""

import math
from collections import Counter

import pytest

from airtally.llm.mixing import mix_sources, replicate, compute_source_rates
from airtally.session import get_shuffle_partitions
from tests.llm.support import (
    make_df,
    sort_rows,
    is_native,
    get_plan_operators,
    with_conflicting_columns,
)

SCHEMA = "doc_id long, text string, source string"


@pytest.fixture(scope="module")
def docs(spark):
    source_expr = "CASE WHEN id < 6000 THEN 'web' WHEN id < 7990 THEN 'books' WHEN id < 8000 THEN 'rare' END"
    return spark.range(9000).selectExpr(
        "id AS doc_id", "'nine byte' AS text", f"{source_expr} AS source"
    )


def poisson_quantile(rate: float, probability: float) -> int:
    count, cdf = 0, math.exp(-rate)
    while cdf <= probability:
        count += 1
        cdf += math.exp(count * math.log(rate) - rate - math.lgamma(count + 1))
    return count


def test_copy_counts_match_poisson_quantile_of_document_hash(spark, docs, capsys):
    rates = {"web": 0.3, "books": 2.5, "rare": 1000.0, None: 1.0}
    mixture_df = replicate(
        docs, make_df(spark, rates.items(), "source string, rate double"), seed=7
    )
    doc_hashes = docs.selectExpr("doc_id", "source", "xxhash64(7L, doc_id)").collect()
    expected = [
        (doc_id, copy_no)
        for doc_id, source, doc_hash in doc_hashes
        for copy_no in range(poisson_quantile(rates[source], doc_hash % 2**64 / 2**64))
    ]
    rows = mixture_df.collect()
    assert sorted((row.doc_id, row.copy_no) for row in rows) == expected
    assert [row.shuffle_key for row in rows] == sorted(row.shuffle_key for row in rows)
    assert {row.source for row in rows[:200]} == set(rates)
    assert is_native(get_plan_operators(mixture_df, capsys))


def test_mixture_matches_source_weights_regardless_of_partitioning(
    docs, nothing_is_small
):
    weights = {"web": 1, "books": 2, None: 1, "absent": 9}
    rows = mix_sources(docs, weights, epochs=2).collect()
    assert Counter(row.source for row in rows) == pytest.approx(
        {"web": 4500, "books": 9000, None: 4500}, rel=0.05
    )
    assert mix_sources(docs.repartition(5), weights, epochs=2).collect() == rows


def test_temperature_upsamples_small_sources_by_byte_size(spark):
    docs = make_df(
        spark, [(1, "é" * 7, "large"), (2, None, "large"), (3, "", "small")], SCHEMA
    )
    assert sort_rows(compute_source_rates(docs).collect()) == [
        ("large", 16, pytest.approx(0.8), pytest.approx(0.85)),
        ("small", 1, pytest.approx(0.2), pytest.approx(3.4)),
    ]


def test_replication_preserves_columns_of_edge_case_rows(spark):
    rows = [
        (1, None, None),
        (2, "", ""),
        (2, "", ""),
        (None, "no id", "a"),
        (3, "long " * 200_000, "b"),
    ]
    docs = with_conflicting_columns(make_df(spark, rows, SCHEMA), "copy_no")
    rates_df = make_df(
        spark,
        [(None, 20.0), ("", 20.0), ("a", 20.0), ("b", 5.0)],
        "source string, rate double",
    )
    mixture_df = replicate(docs, rates_df)
    assert mixture_df.columns == [*docs.columns[:-1], "copy_no", "shuffle_key"]
    copies = mixture_df.collect()
    assert {row[:-2] for row in copies} == {row[:-1] for row in docs.collect()}
    assert set(Counter(row.copy_no for row in copies if row.doc_id == 2).values()) == {
        2
    }


def test_empty_input_or_weights_return_no_rows_and_negative_weights_raise(spark, docs):
    assert (
        mix_sources(make_df(spark, [], SCHEMA)).collect()
        == mix_sources(docs, {}).collect()
        == []
    )
    with pytest.raises(ValueError, match="negative"):
        mix_sources(docs, {"web": -1})


def test_output_is_evenly_range_partitioned_by_shuffle_key(spark):
    docs = spark.range(4000).selectExpr(
        "id AS doc_id", "'text' AS text", "IF(id % 3 = 0, 'a', 'b') AS source"
    )
    rows = mix_sources(docs).selectExpr("spark_partition_id()", "shuffle_key").collect()
    num_partitions = get_shuffle_partitions(spark)
    assert rows == sorted(rows)
    assert all(
        partition_id == (key + 2**63) * num_partitions >> 64
        for partition_id, key in rows
    )
    assert (
        max(Counter(partition_id for partition_id, _ in rows).values())
        < 1.2 * len(rows) / num_partitions
    )


def test_supports_string_doc_ids(spark):
    rows = [(f"urn:page:{index}", "same", "web") for index in range(2000)] + [
        (None, "unnamed", "web")
    ]
    mixture_df = mix_sources(
        make_df(spark, rows, "doc_id string, text string, source string"), epochs=2
    )
    num_rows, num_docs = mixture_df.selectExpr(
        "count(*)", "count(DISTINCT doc_id)"
    ).first()
    assert num_rows == pytest.approx(4000, rel=0.06) and num_docs == pytest.approx(
        2000 * (1 - math.exp(-2)), rel=0.04
    )
