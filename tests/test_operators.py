"""Tests for the generic operators against brute-force Python reference implementations."""

from collections import Counter
from datetime import datetime, timezone
from random import Random
from statistics import median_low

import pytest
from pyspark.sql.functions import col, expr, spark_partition_id

from airtally.operators import skew
from airtally.operators.components import connected_components
from airtally.operators.dedup import first_per_key, last_per_key
from airtally.operators.intervals import merge_intervals
from airtally.operators.ordered import (
    filter_adjacent_pairs,
    top_n_per_key,
    compute_value_ranks,
    with_lower_median,
)
from airtally.operators.periods import distinct_periods, fill_gaps
from tests.support import collect_sorted_rows


@pytest.fixture
def skewed(spark):
    """A skewed DataFrame of 30,000 rows: a third have key -1 and about a tenth have a null key."""
    return spark.range(30_000).selectExpr(
        "id", "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 7 > 0 THEN id % 500 END AS k"
    )


def test_first_and_last_per_key_keep_whole_rows(spark):
    df = spark.createDataFrame(
        [(1, 2, "b"), (1, 1, None), (1, 2, "a"), (None, 5, "c")],
        "k int, o int, v string",
    )
    assert collect_sorted_rows(first_per_key(df, ["k"], ["o"])) == [
        (None, 5, "c"),
        (1, 1, None),
    ]
    assert collect_sorted_rows(last_per_key(df, ["k"], ["o"])) == [
        (None, 5, "c"),
        (1, 2, "b"),
    ]


def test_distinct_periods_handles_negative_and_positive_periods(spark):
    df = spark.range(-400, 400).selectExpr("id % 3 AS k", "id DIV 4 AS period")
    assert collect_sorted_rows(
        distinct_periods(df, "k", "period")
    ) == collect_sorted_rows(df.distinct())


def test_fill_gaps(spark):
    df = spark.createDataFrame(
        [("a", -1, 7), ("a", 1, 8), ("b", 2, 9)], "k string, period int, v int"
    )
    assert collect_sorted_rows(fill_gaps(df, "period", ["k"])) == [
        ("a", -1, 7),
        ("a", 0, None),
        ("a", 1, 8),
        ("b", 2, 9),
    ]
    assert ("a", 2, None) in collect_sorted_rows(
        fill_gaps(df, "period", ["k"], through=2)
    )


def test_heavy_key_predicate_matches_exactly_the_skewed_keys(skewed):
    assert collect_sorted_rows(
        skewed.where(skew.heavy_key_predicate(skewed, "k")).select("k").distinct()
    ) == [(None,), (-1,)]
    assert skew.heavy_key_predicate(skewed, "id") is None


@pytest.mark.parametrize("how", ["left", "inner"])
def test_broadcast_and_salted_lookups_match_plain_join(spark, skewed, how):
    lookup_df = spark.range(-1, 300).selectExpr("id AS k", "id * 2 AS v")
    expected = collect_sorted_rows(skewed.join(lookup_df, "k", how))
    for row_count in (301, skew.BROADCAST_ROWS + 1):
        assert (
            collect_sorted_rows(
                skew.LookupTable(lookup_df, "k", row_count).attach(
                    skewed, spread_by="id", how=how
                )
            )
            == expected
        )


def test_salted_lookup_distributes_skewed_key_across_partitions(
    spark, skewed, nothing_is_small
):
    joined = skew.LookupTable(spark.range(-1, 500).toDF("k"), "k", 501).attach(
        skewed, spread_by="id"
    )
    partition_sizes = Counter(collect_sorted_rows(joined.select(spark_partition_id())))
    assert max(partition_sizes.values()) < 30_000 / 8 * 1.5


@pytest.mark.parametrize("count", [3, 1500])
def test_top_n_per_key_for_small_and_large_n(spark, count):
    df = spark.range(4000).selectExpr("id % 2 AS k", "id")
    expected = [
        (key, 4000 + key - 2 * rank, rank)
        for key in (0, 1)
        for rank in range(count, 0, -1)
    ]
    assert (
        collect_sorted_rows(top_n_per_key(df, ["k"], "id DESC", count, spread_by="id"))
        == expected
    )


def test_value_ranks_and_medians(spark):
    rng = Random(5)
    pool = [
        0,
        0,
        0,
        1,
        -1,
        10**17,
        10**17 + 1,
        -(10**17),
        *(rng.randrange(-5000, 5000) for _ in range(40)),
    ]
    groups = {
        key: [rng.choice(pool) for _ in range(size)]
        for key, size in enumerate((1, 2, 301, 400))
    }
    df = spark.createDataFrame(
        [(key, v) for key, values in groups.items() for v in values], "k int, v bigint"
    )

    assert collect_sorted_rows(compute_value_ranks(df, "v", ["k"])) == sorted(
        (
            key,
            value,
            values.count(value),
            sum(other < value for other in values),
            len(values),
        )
        for key, values in groups.items()
        for value in set(values)
    )
    medians = sorted(
        (key, v, len(values), median_low(values))
        for key, values in groups.items()
        for v in values
    )
    for skew_predicate in (None, col("k") % 2 == 1):
        assert (
            collect_sorted_rows(with_lower_median(df, "k", "v", skew_predicate))
            == medians
        )


@pytest.mark.parametrize("heavy", [None, "k = 0", "true"])
def test_adjacent_pairs_are_independent_of_bucketing(spark, heavy):
    rng = Random(6)
    groups = {key: sorted(rng.sample(range(-300, 300), 150)) for key in range(3)}
    df = spark.createDataFrame(
        [(key, v) for key, values in groups.items() for v in values], "k int, v int"
    )
    bucket_exprs = [skew.id_block("v", bits) for bits in (2, 4, 7)]
    pairs = filter_adjacent_pairs(
        df, ["k"], ["v"], "v - previous.v > 3", heavy and expr(heavy), bucket_exprs
    )
    assert collect_sorted_rows(pairs.selectExpr("k", "previous.v AS before", "v")) == [
        (key, previous, value)
        for key, values in groups.items()
        for previous, value in zip(values, values[1:])
        if value - previous > 3
    ]


def test_merge_intervals_combines_nested_adjacent_and_within_gap_intervals(spark):
    intervals = [
        (0, 100),
        (10, 20),
        (30, 40),
        (100, 110),
        (115, 120),
        (115, 116),
        (126, 130),
    ]
    df = spark.createDataFrame(
        [
            (
                1,
                *(datetime.fromtimestamp(second, timezone.utc) for second in interval),
                1,
            )
            for interval in intervals
        ],
        "k int, first_at timestamp, last_at timestamp, n int",
    )

    def collect_merged(max_gap_micros):
        result = merge_intervals(df, ["k"], max_gap_micros, ["n"])
        return collect_sorted_rows(
            result.selectExpr("unix_seconds(first_at)", "unix_seconds(last_at)", "n")
        )

    assert collect_merged(0) == [(0, 110, 4), (115, 120, 2), (126, 130, 1)]
    assert collect_merged(5_000_000) == [(0, 120, 6), (126, 130, 1)]


def test_connected_components_on_chain_star_and_cycle_graphs(spark):
    chain = [(node, node + 1) for node in range(1000)]
    star = [(-1, -leaf) for leaf in range(2, 500)]
    cycle = [(2001, 2002), (2002, 2003), (2003, 2001), (2002, 2001)]
    edges = spark.createDataFrame(
        [*chain, *star, *cycle, (5000, 5000), (5001, None)], "a bigint, b bigint"
    )
    nodes_by_component = {}
    for node, component in collect_sorted_rows(connected_components(edges).table):
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(nodes_by_component.values()) == [
        list(range(-499, 0)),
        list(range(1001)),
        [2001, 2002, 2003],
    ]
    assert all(component in nodes for component, nodes in nodes_by_component.items())
