"""Boundary cases for each job's rules, with hand-computed expected results. All test data is synthetic."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from decimal import Decimal

import pytest
from pyspark import inheritable_thread_target

from airtally.catalog import jobs
from airtally.schemas import BILLING, CUSTOMERS, SESSIONS
from tests.support import at, make_extract_rows, collect_sorted_rows, write_inputs

JAN, FEB, MAR, APR, MAY = (date(2025, month, 1) for month in range(1, 6))
BILLING_HEADER, CUSTOMER_HEADER, SESSION_HEADER = (
    ",".join(src.columns) for src in (BILLING, CUSTOMERS, SESSIONS)
)


def make_case(expected, signups=(), billing=(), sessions=(), **tables):
    """Build a test case as a tuple of (input tables, expected rows).

    Each table's IDs are assigned sequentially from 1. `signups` holds one sign-up time per customer,
    `billing` holds (customer_id, amount, timestamp[, currency]) tuples, and `sessions` holds
    (customer_id, used_mb, start[, end]) tuples. `tables` adds or overrides input tables by name.
    """

    def pad_timestamp(value):
        return f"{value} 00:00:00" if value and len(value) == 10 else value

    source_tables = {
        "src_customers": [
            (n, f"c{n}", None, None, ts) for n, ts in enumerate(signups, 1)
        ],
        "src_billing_transactions": [
            (n, customer_id, amount, *(currency or [None]), ts)
            for n, (customer_id, amount, ts, *currency) in enumerate(billing, 1)
        ],
        "src_network_sessions": [
            (n, customer_id, used_mb, pad_timestamp(start), *(end or [None]))
            for n, (customer_id, used_mb, start, *end) in enumerate(sessions, 1)
        ],
    }
    return source_tables | tables, expected


CASES = {
    "churn_features": make_case(
        [
            (1, 365, 30, 1, 1, 10, 2, 6, 20, 70, 2, -0.5),
            (2, 1, None, 0, 0, 0, 0, 0, 0, 0, 0, None),
        ],
        ["2025-01-01", "2025-12-31 23:59:59", "2026-01-01"],
        [
            (1, 10, "2025-12-02"),
            (1, 20, "2025-12-01 23:59:59"),
            (1, 40, "2025-11-01 23:59:59"),
            (1, 80, "2026-01-01"),
        ],
        [
            (1, 1, "2025-12-02"),
            (1, 2, "2025-12-01 23:59:59"),
            (1, 4, "2025-11-02"),
            (1, 8, "soon"),
        ],
    ),
    "engagement_trend": make_case(
        [
            (1, 3, 2, 6 / 182, "rising"),
            (2, 1, 1, 0, "flat"),
            (3, 1, 1, -5 / 182, "falling"),
            (4, 0, 0, 0, "flat"),
        ],
        ["2025-01-01"] * 4,
        sessions=[
            *(
                (1, 1, start)
                for start in (
                    "2025-10-01 23:59:59",
                    "2025-10-02",
                    "2025-12-25",
                    "2025-12-31",
                    "2026-01-01",
                )
            ),
            (2, 1, "2025-11-13"),
            (3, 1, "2025-10-09"),
        ],
    ),
    "overdue_customers": make_case(
        [(1, 3, 5.5, 10, 10, False), (2, 2, 10, 10, 11, True)],
        ["2025-01-01"] * 3,
        [
            (1, None, "2025-12-11"),
            (1, 1, "2025-12-22"),
            (2, 1, "2025-12-11"),
            (3, 1, "2025-12-01"),
            (3, 1, "2026-01-01"),
        ],
        [(1, 1, "2025-12-12"), (1, 1, "2025-12-22 09:00:00"), (2, 1, "2025-12-21")],
    ),
    "churn_rule_backtest": make_case(
        [("grace", 1, 1, 2, 0, 0.5, 1 / 3), ("simple", 2, 1, 1, 0, 2 / 3, 2 / 3)],
        ["2025-08-31", "2025-09-01", "2025-01-01", "2025-01-01", "2025-10-01"],
        [
            (1, 5, "2025-12-30"),
            (3, "999.99", "2025-09-30"),
            (3, 5, "2025-10-01"),
            (4, 1000, "2025-09-30"),
        ],
    ),
    "new_customer_activation": make_case(
        [(JAN, 3, 2, 1, 1, 1, 29.5), (FEB, 1, 0, 0, 0, 1, None)],
        ["2025-01-01", "2025-01-01", "2025-01-01", "2025-02-01"],
        [
            (1, 5, "2025-01-30 23:59:59"),
            (2, 5, "2025-01-31"),
            (3, 0, "2025-01-02"),
            (4, 5, "2025-01-31"),
        ],
        [(1, 1, "2025-01-01"), (2, 1, "2025-01-02"), (3, 1, "2025-01-31")],
    ),
    "cohort_retention": make_case(
        [(FEB, 0, 2, 1, 0.5, 0), (FEB, 2, 2, 2, 1, 12)],
        ["2025-02-28", "2025-02-01"],
        [
            (1, 9, "2025-01-31"),
            (1, 5, "2025-04-01"),
            (1, 7, "2025-04-30"),
            (2, None, "2025-04-02"),
            (9, 1, "2025-03-01"),
        ],
        [(1, 1, "2025-02-01")],
    ),
    "customer_survival": make_case(
        [(0, 4, 1, 1, 0.75), (10, 2, 0, 1, 0.75), (20, 1, 1, 0, 0)],
        ["2025-01-01"] * 5,
        [
            (1, 1, "2025-10-02"),
            (2, 1, "2025-10-03"),
            (3, 1, "2025-12-01"),
            (4, 1, "2025-01-01"),
            (4, 1, "2026-01-01"),
        ],
        [(3, 1, "2025-12-11"), (4, 1, "2025-01-21")],
    ),
    "monthly_kpis": make_case(
        [
            (date(2024, 12, 1), 10, 1, 1, 10, None, 10),
            (JAN, -5, 3, 2, -2.5, -1.5, -5),
            (FEB, 8, 1, 1, 8, None, 3),
            (APR, 0, 1, 1, 0, None, 3),
        ],
        billing=[
            *(
                (1, amount, ts)
                for amount, ts in [
                    (10, "2024-12-31"),
                    (-6, "2025-01-01"),
                    (1, "2025-01-02"),
                ]
            ),
            *(
                (2, amount, ts)
                for amount, ts in [
                    (None, "2025-01-01"),
                    (8, "2025-02-01"),
                    (None, "2025-04-01"),
                ]
            ),
            (None, 99, "2025-03-01"),
        ],
    ),
    "revenue_history": make_case(
        [
            (1, JAN, 9, None, 9, 9),
            (1, FEB, 0, -9, 4.5, 9),
            (1, MAR, 3, 3, 4, 12),
            (1, APR, 0, -3, 1, 12),
        ],
        billing=[
            (1, 9, "2025-01-31"),
            (1, 3, "2025-03-01"),
            (1, None, "2025-04-01"),
            (None, 1, "2025-05-01"),
        ],
    ),
    "revenue_by_currency": make_case(
        [
            (JAN, "", 1, None, 1, 0),
            (JAN, "NGN", 3, 7, 2, 1),
            (JAN, "NIGERIAN  NAIRA", 1, 8, 1, 0),
        ],
        billing=[
            (None, amount, "2025-01-01", currency)
            for amount, currency in [
                (1, None),
                (2, "\xa0Naira\t"),
                (4, "ngn"),
                (8, "nigerian  naira"),
                (None, " "),
            ]
        ],
    ),
    "top_customers_by_month": make_case(
        [
            *((JAN, n, n, f"c{n}", 5, None) for n in range(1, 11)),
            (FEB, 1, 11, "c11", 0, 11),
            (FEB, 2, 12, "c12", -1, None),
        ],
        ["2025-01-01"] * 12,
        [
            *((n, 5, "2025-01-01") for n in range(1, 12)),
            (99, 9, "2025-01-01"),
            (11, None, "2025-02-01"),
            (12, -1, "2025-02-01"),
        ],
    ),
    "revenue_concentration": make_case(
        [(34, 1, 12, 12, 1.2), (67, 1, 0, 0, 1.2), (100, 1, -2, -2, 1)],
        ["2025-01-01"] * 3,
        [(2, 12, "2025-01-01"), (3, -2, "2025-01-01"), (9, 50, "2025-01-01")],
    ),
    "rfm_scores": make_case(
        [(1, 1, 2, 10, 4, 4, 2), (2, 2, 1, 10, 2, 1, 2), (3, 31, 1, 1, 1, 1, 1)],
        ["2025-01-01"] * 4,
        [
            *((1, 5, ts) for ts in ("2025-01-01", "2025-12-31 23:59:59")),
            *(
                (3, amount, ts)
                for amount, ts in [
                    (1, "2025-12-01"),
                    (0, "2025-12-31"),
                    (7, "2026-01-01"),
                ]
            ),
            (2, 10, "2025-12-30"),
            (4, -1, "2025-12-31"),
        ],
    ),
    "unbilled_usage_spells": make_case(
        [(1, date(2024, 12, 1), JAN, 2, 3, 3)],
        billing=[
            (1, 5, "2025-01-01"),
            (1, -5, "2025-01-02"),
            (1, "0.01", "2025-04-01"),
        ],
        sessions=[
            (1, used_mb, f"{month}-01")
            for used_mb, month in [
                (1, "2024-12"),
                (2, "2025-01"),
                (None, "2025-01"),
                (0, "2025-02"),
                (1, "2025-03"),
                (1, "2025-04"),
            ]
        ],
    ),
    "rolling_30d_usage": make_case(
        [
            (1, JAN, 2, 1, 2, 1, 1),
            (1, date(2025, 1, 30), 1, 2, 3, 3, 2),
            (1, date(2025, 1, 31), 1, -4, 2, -2, 2),
        ],
        sessions=[
            (1, 1, "2025-01-01"),
            (1, None, "2025-01-01"),
            (1, 2, "2025-01-31T00:30:00+01:00"),
            (1, -4, "2025-01-31"),
        ],
    ),
    "customer_online_time": make_case(
        [(1, 4, 22.5, 2, 20.5, 20)],
        sessions=[
            (1, 1, f"2025-01-01 00:00:{start}", f"2025-01-01 00:00:{end}")
            for start, end in [
                ("00", "10"),
                ("10", "20"),
                ("03", "05"),
                ("20.5", "21"),
                ("30", "30"),
            ]
        ],
    ),
    "usage_spikes": make_case(
        [(10, 1, Decimal("10.01"), 3336666, 333333)],
        sessions=[
            (customer_id, used_mb, "2025-01-01", "2025-01-01 00:00:03.9")
            for customer_id, volumes in {
                1: [1] * 5 + [2] * 3 + ["9.99", "10.01"],
                2: [1] * 8 + [99, 0],
            }.items()
            for used_mb in volumes
        ],
    ),
    "daily_active_customers": make_case(
        [
            (JAN, 1, 1, 1, 1),
            *((date(2025, 1, day), 0, 1, 0, 0) for day in range(2, 31)),
            (date(2025, 1, 31), 0, 0, 0, None),
            (FEB, 2, 2, 1, 1),
        ],
        sessions=[
            (1, 1, "2025-01-01"),
            (1, 1, "2025-01-01"),
            (1, 1, "2025-02-01"),
            (2, 1, "2025-02-01"),
            (None, 1, "2025-02-02"),
        ],
    ),
    "duplicate_key_audit": make_case(
        [
            ("billing", 1, 2, 2, 1, False),
            ("billing", 2, 3, 2, 2, False),
            ("billing", 3, 2, 1, 2, True),
        ],
        billing_extract=[
            *make_extract_rows(
                "a.csv",
                BILLING_HEADER,
                *(
                    f"{fields},2025-01-01 00:00:00"
                    for fields in ("1,42,5.5,NA", "2,,1,", "2,,2,")
                ),
            ),
            *make_extract_rows(
                "b.csv",
                BILLING_HEADER,
                "1,42.0,5.50,,2025-01-01T01:00:00+01:00",
                *(
                    f"{fields},2025-01-01 00:00:00"
                    for fields in ("2,,1,", "3,,1,ngn", "3,,1,NGN", "4,,1,", "4,,bad,")
                ),
            )
            * 2,
        ],
    ),
    "late_arrivals": make_case(
        [
            ("billing", date(2026, 1, 5), date(2025, 12, 1), 2, 1, 8),
            ("sessions", date(2026, 1, 5), date(2026, 1, 1), 1, 0, -1),
        ],
        billing_extract=make_extract_rows(
            "b.csv",
            BILLING_HEADER,
            "1,,,,2025-12-29 00:00:00",
            "2,,,,2025-12-28 23:59:59",
            "1,,,,2025-01-01 00:00:00",
        ),
        session_extract=make_extract_rows(
            "s.csv",
            SESSION_HEADER,
            "1,,,2026-01-06 00:00:00,",
            "2,,,soon,",
            "2,,,2025-01-01 00:00:00,",
        ),
    ),
    "source_profile": make_case(
        [
            *(
                (
                    BILLING.table,
                    column,
                    0,
                    0,
                    0,
                    0,
                    0 if column == "currency" else None,
                    None,
                )
                for column in sorted(BILLING.columns)
            ),
            (CUSTOMERS.table, "country", 3, 0, 3, 1, 0, 3),
            (CUSTOMERS.table, "created_at", 3, 0, 2, 2, None, None),
            (CUSTOMERS.table, "customer_id", 3, 0, 3, 1, None, None),
            (CUSTOMERS.table, "email", 3, 3, 0, 0, 0, None),
            (CUSTOMERS.table, "name", 3, 0, 2, 2, 2, 2),
            *(
                (
                    SESSIONS.table,
                    column,
                    0,
                    0,
                    0,
                    0,
                    0 if "time" in column else None,
                    None,
                )
                for column in sorted(SESSIONS.columns)
            ),
        ],
        src_customers=[
            (1, "", None, "NG", "2025-01-01"),
            (2, "", None, "ng", "2025-01-01"),
            (3, "é😀", None, "NG ", "2025-01-01 00:00:00.000001"),
        ],
    ),
    "session_defects": make_case(
        [(None, 2, 1, 2, 0, 0, 0, 1, 1, 0), (JAN, 3, 0, 0, 1, 2, 2, 0, 0, 1)],
        sessions=[
            (1, None, "2025-01-01", "2025-01-01 00:00:00"),
            (1, None, "2025-01-01T01:00:00+01:00", "2025-01-01T00:00:00Z"),
            (1, 0, "2025-01-01", "2024-12-31 23:59:59"),
            (None, -1, None, "later"),
            (1, 1, "2025-02-30", "2025-03-01 00:00:00"),
        ],
    ),
    "missing_transaction_ids": make_case(
        [
            (3, 3, 1, at("2025-01-03"), at("2025-01-02")),
            (5, 10**15 - 1, 10**15 - 5, at("2025-01-02"), at("2025-01-04")),
        ],
        src_billing_transactions=[
            (n, None, 1, None, f"2025-01-0{day}")
            for n, day in [(1, 1), (2, 3), (4, 2), (10**15, 4)]
        ],
    ),
    "orphan_activity": make_case(
        [
            (8, 0, 1, 0, 0, None, None),
            (9, 2, 1, 5, 2, at("2025-01-01"), at("2025-03-01")),
        ],
        ["2025-01-01"],
        [
            (1, 1, "2025-01-01"),
            (None, 1, "2025-01-01"),
            (9, 5, "2025-02-01"),
            (9, None, "2025-03-01"),
        ],
        [(9, 2, "2025-01-01"), (8, None, "soon")],
    ),
    "customer_history": make_case(
        [
            (1, 1, "c1", None, None, at("2025-01-01"), at("2026-02-01"), False),
            (1, 2, "C1", None, None, at("2026-02-01"), at("2026-03-01"), False),
            (1, 3, "c1", None, None, at("2026-03-01"), None, True),
        ],
        ["2025-01-01"],
        customer_extract=[
            line
            for month, names in {1: ["other", "c1"], 2: ["C1"], 3: ["c1"]}.items()
            for line in make_extract_rows(
                f"{9 - month}.csv",
                CUSTOMER_HEADER,
                *(f"1,{name},,,2020-01-01 00:00:00" for name in names),
                delivered=f"2026-0{month}-01",
            )
        ],
    ),
    "customer_monthly_snapshots": make_case(
        [
            (date(2025, 11, 1), 1, 999, 1, "Low Value", "High Risk", None),
            (date(2025, 12, 1), 1, 1_000_001, 1, "Mid Value", "Active", "Low Value"),
        ],
        ["2025-11-30 23:59:59", "2026-01-01"],
        [(1, 999, "2024-06-01"), (1, 999_002, "2025-12-01"), (1, 5, "2026-01-01")],
        [(1, 1, "2025-11-30 23:59:59"), (1, 1, "soon")],
    ),
    "upsert_customers": make_case(
        [
            (1, "c1", None, None, at("2025-01-01"), "unchanged"),
            (2, None, None, None, at("2025-01-01"), "updated"),
            (3, "c3", None, None, at("2025-01-01"), "unchanged"),
            (4, "new", None, None, at("2025-01-01"), "inserted"),
        ],
        ["2025-01-01"] * 3,
        customer_extract=make_extract_rows(
            "c.csv",
            CUSTOMER_HEADER,
            *(
                f"{fields},,,2025-01-01T01:00:00+01:00"
                for fields in ("1,other", "1,c1", "2,NA", "4,new")
            ),
            "3,x,,,",
        ),
    ),
    "segment_country_summary": make_case(
        [
            (None, None, 3, 6_000_001, 2, 1),
            (None, "High Value", 1, 5_000_001, 0, 0),
            (None, "Low Value", 2, 1_000_000, 2, 1),
            ("Nigeria", None, 2, 6_000_001, 0, 0),
            ("Nigeria", "High Value", 1, 5_000_001, 0, 0),
            ("Nigeria", "Low Value", 1, 1_000_000, 0, 0),
            ("nigeria", None, 1, 0, 2, 1),
            ("nigeria", "Low Value", 1, 0, 2, 1),
        ],
        billing=[
            (1, 5_000_001, "2025-01-01"),
            (2, 1_000_000, "2025-01-01"),
            (9, 7, "2025-01-01"),
        ],
        sessions=[(3, 2, None)],
        src_customers=[
            (n, None, None, country, "2025-01-01")
            for n, country in enumerate([None, "Nigeria", "nigeria"], 1)
        ],
    ),
    "stream_customer_status": make_case(
        [
            (
                1,
                Decimal("499.99"),
                2,
                Decimal("10000.01"),
                1,
                "Low Value",
                "High Risk",
                True,
            ),
            (2, 0, 0, 10_000, 5, "Low Value", "Active", False),
            (3, 0, 0, 0, 0, "Low Value", "High Risk", False),
        ],
        ["2025-01-01"] * 3,
        [(1, "499.99", "2025-01-01"), (1, None, "2025-01-01"), (9, 1, "2025-01-01")],
        [(1, "10000.01", "soon"), *[(2, 2000, None)] * 5],
    ),
    "revenue_in_home_currency": make_case(
        [
            (1, JAN, 1009, Decimal("7.00"), 2, "Low Value", "Mid Value", True),
            (
                1,
                FEB,
                Decimal("-0.01"),
                Decimal("-0.03"),
                0,
                "Low Value",
                "Mid Value",
                True,
            ),
            (1, MAY, 1000, 1_000_000, 0, "Low Value", "Mid Value", True),
        ],
        billing=[
            (1, 1000, "2025-01-31 23:59:59", "USD"),
            (1, None, "2025-01-01", "USD"),
            (1, 7, "2025-01-01", " naira"),
            (1, 2, "2025-01-01", " "),
            (1, "-0.01", "2025-02-28", "usd\t"),
            (1, 1000, "2025-05-01", "USD"),
        ],
        exchange_rates=[
            (2, FEB, " usd", "2.5"),
            (1, FEB, "USD", 9),
            (3, date(2025, 2, 2), "USD", 0),
            (4, MAR, "USD", 1000),
            (5, None, "USD", 5),
            (6, JAN, None, 5),
            (7, JAN, "", 5),
        ],
    ),
    "revenue_restatements": make_case(
        [
            (at("2026-01-01"), JAN, 30, 5, -10, 25),
            (at("2026-01-01"), FEB, 0, 0, 11, 11),
            (at("2026-02-01"), JAN, 25, 0, -5, 20),
        ],
        billing=[(1, 10, "2025-01-10"), (1, 20, "2025-01-10")],
        billing_extract=[
            *make_extract_rows(
                "b.csv",
                BILLING_HEADER,
                *(
                    f"{fields} 00:00:00"
                    for fields in (
                        "1,1,11,,2025-02-01",
                        "2,1,99,,2025-01-09",
                        "3,1,4,,2025-01-10",
                        "3,1,5,,2025-01-10",
                    )
                ),
                delivered="2026-01-01",
            ),
            *make_extract_rows(
                "a.csv",
                BILLING_HEADER,
                "3,,6,,2025-01-10 00:00:00",
                "1,2,11,,2025-02-01 00:00:00",
                delivered="2026-02-01",
            ),
        ],
    ),
    "delivery_gate": make_case(
        [
            ("billing", "all bad.csv", 1, 0, 1, 2, "missing_value", "unusable", True),
            ("billing", "odd header.csv", 0, 0, 0, None, None, "unusable", True),
            ("customers", "header only.csv", 0, 0, 0, None, None, "clean", True),
            ("sessions", "twice.csv", 4, 2, 2, 3, "bad_value", "partial", True),
        ],
        customer_extract=make_extract_rows("header only.csv", CUSTOMER_HEADER),
        billing_extract=make_extract_rows("all bad.csv", BILLING_HEADER, "1,,,,")
        + make_extract_rows("odd header.csv", "id,amount"),
        session_extract=make_extract_rows(
            "twice.csv", SESSION_HEADER, "1,,,,", "x,,,,", "", "1,,,,"
        )
        * 2,
    ),
    "analytics_changes": make_case(
        [
            (
                1,
                "relabelled",
                999,
                1000,
                "Low Value",
                "Low Value",
                "High Risk",
                "Active",
                False,
                False,
            ),
            (3, "added", None, 7, None, "Low Value", None, "High Risk", None, False),
        ],
        ["2025-01-01"] * 2,
        [(1, 999, "2025-01-01"), (3, 7, "2025-01-01")],
        customer_extract=make_extract_rows(
            "c.csv", CUSTOMER_HEADER, "3,,,,2025-01-01 00:00:00"
        ),
        billing_extract=make_extract_rows(
            "b.csv",
            BILLING_HEADER,
            *(
                f"{fields},,2026-01-01 00:00:00"
                for fields in ("1,2,5000", "3,1,1", "4,2,1")
            ),
        ),
    ),
    "billing_by_period": make_case(
        [
            (2, 1, 2, "naira", at("2025-12-15")),
            (3, None, None, "NGN", at("2026-01-31 23:59:59.999999")),
        ],
        billing=[(1, 1, "2025-12-14 23:59:59.999999"), (1, 2, "2025-12-15", "naira")],
        billing_extract=make_extract_rows(
            "b.csv",
            BILLING_HEADER,
            "3,,,naira,2026-02-01T00:59:59.999999+01:00",
            "4,,,,2026-02-01 00:00:00",
            "1,,,,2026-01-01 00:00:00",
        ),
    ),
}


@pytest.fixture(scope="module")
def outcomes(spark, request, tmp_path_factory):
    """Return a future of the result rows for each selected job. Small jobs mostly wait, so they run concurrently."""
    job_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    input_dirs = {
        name: write_inputs(tmp_path_factory.mktemp(name), **CASES[name][0])
        for name in job_names
    }

    def run_job(name):
        return collect_sorted_rows(jobs()[name](spark, input_dirs[name]))

    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(inheritable_thread_target(spark)(run_job), name)
            for name in job_names
        }


@pytest.mark.parametrize("name", CASES)
def test_job_returns_expected_rows(outcomes, name):
    rows = outcomes[name].result()
    actual = [
        tuple(
            pytest.approx(value) if isinstance(value, float) else value for value in row
        )
        for row in rows
    ]
    assert actual == CASES[name][1]
