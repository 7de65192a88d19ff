"""Check that sketches and samples stay within their error bounds relative to the exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest
from pyspark.sql.functions import desc

from airtally.network import jobs, sketches
from airtally.revenue.assurance import draw_audit_sample
from airtally.sources.inputs import Inputs
from tests.support import collect_sorted_rows, run_sql


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_active_customer_estimates_are_within_five_percent(spark, data_dir):
    query = """
        SELECT grain, date_trunc(grain, occurred_at)::DATE, count(*), count(DISTINCT customer_id)
        FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM @activity() WHERE kind = 'session')
        GROUP BY ALL"""
    exact = collect_sorted_rows(run_sql(data_dir, query))
    estimated = collect_sorted_rows(jobs.approx_active_customers(spark, data_dir))
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    assert [row[3] for row in estimated] == pytest.approx(
        [row[3] for row in exact], rel=0.05, abs=2
    )


def test_daily_sketches_stay_small_and_accurate_at_high_cardinality(spark):
    sessions = spark.range(600_000).selectExpr(
        "id % 200000 AS customer_id",
        "concat('2025-03-0', 3 + id DIV 150000, ' 12:00:00') AS start_time",
    )
    daily_sketches = sketches.build_daily_sketches(sessions)
    assert all(
        len(sketch) < 17_000
        for (sketch,) in collect_sorted_rows(daily_sketches, "customers")
    )
    estimates = [
        count
        for (count,) in collect_sorted_rows(
            sketches.active_customers(daily_sketches), "approx_customers"
        )
    ]
    assert estimates == pytest.approx([150_000] * 4 + [200_000] * 2, rel=0.05)


def test_quantiles_are_observed_values_within_one_percent_rank_error(spark, data_dir):
    query = """
        SELECT @month_of(started_at), measure, list(value::DOUBLE ORDER BY value)
        FROM (
            SELECT *, unnest(['duration_sec', 'data_used_mb']) AS measure, unnest([seconds, data_used_mb]) AS value
            FROM @sessions()
        ) WHERE started_at IS NOT NULL AND value IS NOT NULL GROUP BY ALL"""
    groups = {
        (month, measure): values
        for month, measure, values in collect_sorted_rows(run_sql(data_dir, query))
    }
    quantiles = collect_sorted_rows(jobs.approx_session_quantiles(spark, data_dir))
    assert [row[:3] for row in quantiles] == [
        (*group, level) for group in groups for level in (25, 50, 75, 90, 99)
    ]
    assert quantiles == sorted(quantiles, key=lambda row: (*row[:2], row[4]))
    for month, measure, percentile, observations, value in quantiles:
        values = groups[month, measure]
        assert observations == len(values) and value in values
        assert 100 * bisect_left(values, value) <= (percentile + 1) * len(values)
        assert 100 * bisect_right(values, value) >= (percentile - 1) * len(values)


def assert_heavy_users_within_bounds(sessions):
    counts = Counter(
        customer
        for (customer,) in collect_sorted_rows(sessions, "customer_id")
        if customer is not None
    )
    total = sum(counts.values())
    heavy_users = collect_sorted_rows(sketches.find_heavy_users(sessions))
    assert {row[0] for row in heavy_users} >= {
        customer for customer, count in counts.items() if count >= 0.002 * total
    }
    for customer, estimate, reported_total in heavy_users:
        assert reported_total == total
        assert counts[customer] >= 0.001 * total >= abs(estimate - counts[customer])


def test_heavy_users_are_within_bounds(spark, data_dir):
    assert_heavy_users_within_bounds(Inputs(spark, data_dir).sessions)


@pytest.mark.parametrize(
    "position",
    ["id", "199999 - id", "id * 7919 % 200000"],
    ids=["first", "last", "mixed"],
)
def test_heavy_users_are_detected_regardless_of_row_order(spark, position):
    df = spark.range(200_000, numPartitions=3).selectExpr(f"{position} AS n")
    boundary_id_expr = "CASE WHEN n < 4000 THEN n DIV 400 WHEN n < 5990 THEN 100 + (n - 4000) DIV 199 ELSE n END"
    assert_heavy_users_within_bounds(
        df.selectExpr(f"{boundary_id_expr} AS customer_id")
    )


def test_audit_sample_is_unbiased_weighted_and_deterministic(spark, data_dir):
    billing = Inputs(spark, data_dir).billing
    sample = collect_sorted_rows(draw_audit_sample(billing))
    assert sample == collect_sorted_rows(
        draw_audit_sample(billing.repartition(5).sortWithinPartitions(desc("amount")))
    )
    assert {row[:3] for row in sample} <= set(
        collect_sorted_rows(billing, "transaction_id", "customer_id", "amount")
    )
    assert not sample or sample != collect_sorted_rows(
        draw_audit_sample(billing, seed=1)
    )

    query = "SELECT @month_of(transaction_date), list(transaction_id ORDER BY transaction_id) FROM @billing()"
    for month, ids in collect_sorted_rows(run_sql(data_dir, f"{query} GROUP BY ALL")):
        sampled_ids = {row[0] for row in sample if row[3] == month}
        assert len(sampled_ids) == min(100, len(ids)) and sampled_ids <= set(ids)
        assert {row[4:] for row in sample if row[3] == month} == {
            (len(ids), len(ids) / len(sampled_ids))
        }
        assert (
            len(ids) < 200 or 25 <= len(sampled_ids & set(ids[: len(ids) // 2])) <= 75
        )
