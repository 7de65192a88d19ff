"""Small examples with hand-calculated results that document the behavior of the less obvious jobs."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from airtally.catalog import jobs
from airtally.schemas import BILLING
from tests.support import at, make_extract_rows, collect_sorted_rows, write_inputs


@pytest.fixture
def run(spark, tmp_path):
    """Return a job runner taking (customer, amount, time) transactions and (customer, megabytes, start, end) sessions."""

    def run_job(job_name, billing=(), sessions=(), **tables):
        input_dir = write_inputs(
            tmp_path,
            src_billing_transactions=[
                (i, customer_id, amount, None, ts)
                for i, (customer_id, amount, ts) in enumerate(billing, 1)
            ],
            src_network_sessions=[
                (i, *session) for i, session in enumerate(sessions, 1)
            ],
            **tables,
        )
        return jobs()[job_name](spark, input_dir)

    return run_job


def test_session_usage_is_prorated_across_hours(run):
    hourly_load_df = run(
        "hourly_network_load",
        sessions=[(1, 50, "2025-01-01 10:30:00", "2025-01-01 13:00:00")],
    )
    assert collect_sorted_rows(hourly_load_df) == [
        (at("2025-01-01 10:00"), 1, 1800, 10),
        (at("2025-01-01 11:00"), 1, 3600, 20),
        (at("2025-01-01 12:00"), 1, 3600, 20),
    ]


def test_concurrency_carries_over_midnight_and_adjacent_sessions_do_not_overlap(run):
    sessions = [
        (1, 1, "2025-01-01 22:00:00", "2025-01-04 00:00:00"),
        (2, 1, "2025-01-03 09:00:00", "2025-01-03 10:00:00"),
        (3, 1, "2025-01-03 10:00:00", "2025-01-03 11:00:00"),
    ]
    assert collect_sorted_rows(run("peak_concurrent_sessions", sessions=sessions)) == [
        (date(2025, 1, 1), 1, at("2025-01-01 22:00")),
        (date(2025, 1, 2), 1, at("2025-01-02 00:00")),
        (date(2025, 1, 3), 2, at("2025-01-03 09:00")),
    ]


def test_sessions_are_attributed_to_last_payment_when_timestamps_tie(run):
    billing = [
        (1, 10, "2025-01-02"),
        (1, 20, "2025-01-02"),
        (1, -5, "2025-01-03"),
        (1, 30, "2025-01-05"),
    ]
    sessions = [(1, day, f"2025-01-0{day} 00:00:00", None) for day in (1, 2, 4, 5)]
    assert collect_sorted_rows(
        run("usage_per_payment", billing, sessions),
        "amount",
        "next_payment_at",
        "sessions",
        "data_mb",
    ) == [
        (10, at("2025-01-02"), 0, 0),
        (20, at("2025-01-05"), 2, 6),
        (30, None, 1, 5),
    ]


def test_revenue_churns_in_inactive_month_and_reactivates_afterwards(run):
    billing = [
        (1, 100, "2025-01-10"),
        (1, 70, "2025-02-10"),
        (1, 40, "2025-04-10"),
        (2, 5, "2025-04-10"),
    ]
    assert collect_sorted_rows(run("revenue_movements", billing)) == [
        (date(2025, 1, 1), 0, 100, 0, 0, 0, 0, 100),
        (date(2025, 2, 1), 100, 0, 0, 0, 30, 0, 70),
        (date(2025, 3, 1), 70, 0, 0, 0, 0, 70, 0),
        (date(2025, 4, 1), 0, 5, 40, 0, 0, 0, 45),
    ]


def test_double_charges_compares_each_retry_with_previous_transaction(run):
    billing = [
        (1, 10, f"2025-01-01 00:{mm_ss}")
        for mm_ss in ("00:00", "01:00", "01:59.500", "02:59.501")
    ]
    double_charges_df = run("double_charges", billing)
    assert collect_sorted_rows(
        double_charges_df, "previous_transaction_id", "transaction_id", "seconds_apart"
    ) == [(1, 2, 60), (2, 3, 59.5)]


def test_accounts_are_linked_transitively_but_not_on_blank_keys(run):
    # Synthetic customer data.
    profiles = [
        ("Ade Ola", "a@mail.example", None),
        ("Bisi", " A@Mail.example", "Ghana"),
        ("ADE\tola ", "", "NIGERIA"),
        ("Ade Ola", "", "Ghana"),
    ]
    customers = [
        (customer_id, *profile, "2025-01-01")
        for customer_id, profile in enumerate(profiles, 1)
    ]
    linked_accounts_df = run(
        "linked_accounts",
        [(2, "1.50", "2025-01-01"), (3, 2, "2025-01-01")],
        src_customers=customers,
    )
    assert collect_sorted_rows(linked_accounts_df) == [
        *((customer_id, 1, 3, Decimal("3.50")) for customer_id in (1, 2, 3)),
        (4, 4, 1, 0),
    ]


def test_dedup_policy_determines_which_months_count_a_corrected_transaction(run):
    original = "1,7,10,,2026-01-31 00:00:00"
    correction = "1,7,12,,2026-02-01 00:00:00"
    extract_rows = make_extract_rows(
        "billing.csv", ",".join(BILLING.columns), original, correction, original
    )
    assert collect_sorted_rows(
        run("dedup_policy_impact", billing_extract=extract_rows)
    ) == [
        (date(2026, 1, 1), 1, 10, 1, 10, 0, 0),
        (date(2026, 2, 1), 1, 12, 0, 0, 1, 12),
    ]


def test_volume_check_flags_empty_day_but_not_normal_weekend_volume(run):
    days = [date(2025, 3, 1) + timedelta(offset) for offset in range(35)]
    volumes = {day: 20 if day.weekday() >= 5 else 100 for day in days} | {
        date(2025, 3, 25): 0,
        date(2025, 3, 29): 100,
    }
    volume_check_df = run(
        "daily_volume_check",
        [(1, 1, str(day)) for day, volume in volumes.items() for _ in range(volume)],
    )
    assert collect_sorted_rows(volume_check_df.where("finding IS NOT NULL")) == [
        ("billing", date(2025, 3, 25), 0, 100, "drop"),
        ("billing", date(2025, 3, 29), 100, 20, "surge"),
    ]


def test_volume_check_flags_ongoing_outage_as_drop(spark, run, tmp_path):
    timestamps = [
        f"2025-03-{day:02d} 00:00:00" for day in range(1, 16) for _ in range(50)
    ]
    volume_check_df = run(
        "daily_volume_check",
        [(1, 1, ts) for ts in timestamps],
        [(1, 1, ts, None) for ts in timestamps[:-100]],
    )
    expected_drops = [("sessions", date(2025, 3, 14)), ("sessions", date(2025, 3, 15))]
    assert (
        collect_sorted_rows(
            volume_check_df.where("finding = 'drop'"), "source", "event_date"
        )
        == expected_drops
    )

    later_drops_df = jobs()["daily_volume_check"](
        spark, str(tmp_path), as_of=date(2025, 3, 17)
    ).where("finding = 'drop'")
    assert collect_sorted_rows(later_drops_df, "source", "event_date") == [
        ("billing", date(2025, 3, 16)),
        *expected_drops,
        ("sessions", date(2025, 3, 16)),
    ]


@pytest.mark.parametrize(
    ("name", "rows_per_day"),
    [("hourly_network_load", 24), ("peak_concurrent_sessions", 1)],
)
def test_very_long_session_is_expanded_without_partition_skew(run, name, rows_per_day):
    result_df = run(
        name, sessions=[(1, 1, "2025-01-01 00:00:00", "2425-01-01 00:00:00")]
    )
    partition_sizes = [
        size
        for _, size in result_df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    ]
    assert (
        sum(partition_sizes) == 146_097 * rows_per_day
        and max(partition_sizes) < sum(partition_sizes) / 3
    )
