"""Tests for physical plan structure, which determines job cost on a large cluster."""

import re

import pytest

from airtally.catalog import jobs
from airtally.plans.incremental import read_matches_for_join
from airtally.schemas import BILLING
from airtally.sources.inputs import Inputs
from airtally.sources.records import parse_file_layouts, keep_first, read_records
from airtally.streaming.deliveries import latest_entries
from tests.support import collect_sorted_rows

JOBS = jobs()


@pytest.fixture
def plan_of(spark, capsys, nothing_is_small):
    def explain(df) -> str:
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def parse_plan_operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_analytics_table_scans_each_source_once_and_joins_only_aggregates(
    spark, small_dir, plan_of
):
    operators = parse_plan_operators(plan_of(JOBS["user_analytics"](spark, small_dir)))
    assert operators.count("Scan") == 3
    assert operators.count("SortMergeJoin") == 2
    assert operators.count("Exchange") == 4


def test_report_prunes_unused_columns(spark, small_dir, plan_of):
    plan = plan_of(JOBS["churn_risk"](spark, small_dir))
    assert not re.search("start_time|data_used_mb|currency", plan)


@pytest.mark.parametrize(
    ("name", "operator"),
    [
        ("top_customers", "TakeOrderedAndProject"),
        ("billing_audit_sample", "WindowGroupLimit"),
    ],
)
def test_top_n_limit_is_applied_before_shuffle(
    spark, small_dir, plan_of, name, operator
):
    assert operator in parse_plan_operators(plan_of(JOBS[name](spark, small_dir)))


def test_date_and_header_filters_are_pushed_down(spark, small_dir, plan_of):
    assert "LessThan(transaction_date" in plan_of(
        JOBS["churn_features"](spark, small_dir)
    )
    assert "EqualTo(line_no,1)" in plan_of(
        parse_file_layouts(Inputs(spark, small_dir).extract(BILLING), BILLING)
    )


@pytest.mark.parametrize(
    ("name", "times"),
    [
        ("approx_session_quantiles", 2),
        ("churn_features", 1),
        ("daily_active_customers", 1),
        ("engagement_trend", 1),
        ("hourly_network_load", 2),
        ("new_customer_activation", 1),
        ("peak_concurrent_sessions", 2),
        ("session_defects", 2),
        ("user_analytics", 2),
    ],
)
def test_session_timestamps_are_parsed_once_in_the_jvm(
    spark, small_dir, plan_of, name, times
):
    plan = plan_of(JOBS[name](spark, small_dir))
    assert plan.count("RLIKE") == times
    assert not re.search(
        "Python|Cartesian|NestedLoop|Broadcast", " ".join(parse_plan_operators(plan))
    )


def test_each_csv_line_is_split_once(spark, small_dir, plan_of):
    records = read_records(Inputs(spark, small_dir).extract(BILLING), BILLING)
    assert plan_of(keep_first(records, BILLING)).count("regexp_extract_all") == 1


def test_id_filter_is_pushed_down_and_ledger_is_deduplicated_before_broadcast(
    spark, database, plan_of
):
    ledger = database.table("ledger")
    incoming_ids = spark.range(70, 73).toDF("transaction_id")
    ledger.append(
        spark.range(1000).selectExpr("id % 100 AS transaction_id", "id AS record")
    )
    latest_matches = read_matches_for_join(
        ledger, incoming_ids, "transaction_id", latest_entries
    )
    assert collect_sorted_rows(latest_matches) == [(70, 970), (71, 971), (72, 972)]
    assert "GreaterThanOrEqual(transaction_id,70)" in plan_of(latest_matches)


@pytest.mark.parametrize(
    ("name", "times"),
    [("customer_online_time", 2), ("usage_spikes", 2), ("usage_per_payment", 1)],
)
def test_skewed_customer_uses_separate_branch_with_exclusion_pushed_down(
    spark, awkward_dir, plan_of, name, times
):
    plan = plan_of(JOBS[name](spark, awkward_dir))
    assert plan.count("RLIKE") == times and "Union" in parse_plan_operators(plan)
    assert "Not(EqualTo(customer_id,7))" in plan
