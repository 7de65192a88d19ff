"""Tests that streaming results match batch results regardless of row order, micro-batching or interruptions."""

import os
import shutil
from datetime import timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest

from airtally.catalog import jobs
from airtally.plans.maintenance import maintain
from airtally.schemas import BILLING, SESSIONS
from airtally.sources.inputs import Inputs
from airtally.streaming import batches, deliveries, episodes, limits
from airtally.streaming.batches import StreamStateError
from tests.awkward import generate_edge_case_tables
from tests.support import (
    INPUT_SCHEMAS,
    assert_matches_sql_definition,
    at,
    make_extract_rows,
    make_input_table,
    retry_until_success,
    collect_sorted_rows,
    inject_write_failures,
)

STREAMING_JOBS = {
    name: job for name, job in jobs().items() if name.startswith("stream_")
}


@pytest.fixture
def deliver(tmp_path):
    """Provide a function that adds one Parquet file to each given input table and returns the input directory."""
    input_dir = tmp_path / "inputs"
    for name in INPUT_SCHEMAS:
        (input_dir / f"{name}.parquet").mkdir(parents=True)

    def add_files(**tables) -> str:
        for name, rows in tables.items():
            table_dir = input_dir / f"{name}.parquet"
            pq.write_table(make_input_table(name, rows), tmp_path / "arriving")
            (tmp_path / "arriving").rename(
                table_dir / f"{len(list(table_dir.iterdir()))}.parquet"
            )
        return str(input_dir)

    return add_files


def make_sessions(
    *start_times: str, megabytes: int = 1, first_id: int = 1
) -> list[tuple]:
    return [
        (session_id, 1, megabytes, f"2025-{start}", None)
        for session_id, start in enumerate(start_times, first_id)
    ]


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_stream_matches_batch_after_reordering_failures_compaction_and_rebuild(
    spark, deliver, lasting_targets, warehouse, monkeypatch, name
):
    tables = generate_edge_case_tables(seed=2)
    input_dir = deliver(src_customers=tables.pop("src_customers"))
    for rows in tables.values():
        Random(3).shuffle(rows)

    for batch in range(3):
        deliver(**{table: rows[batch::3] for table, rows in tables.items()})
        if batch == 1:
            failures = inject_write_failures(monkeypatch)
        if batch == 2:
            maintain(warehouse, timedelta(0))
        result = retry_until_success(lambda: STREAMING_JOBS[name](spark, input_dir))
        assert_matches_sql_definition(result, name, input_dir)
    assert failures
    assert_matches_sql_definition(
        STREAMING_JOBS[name](spark, input_dir), name, input_dir
    )

    (main_table,) = Path(warehouse.root).glob("live_*")
    shutil.rmtree(main_table)
    assert_matches_sql_definition(
        retry_until_success(lambda: STREAMING_JOBS[name](spark, input_dir)),
        name,
        input_dir,
    )


@pytest.mark.parametrize(
    ("name", "parameter"),
    [
        ("stream_usage_alerts", "limit_mb"),
        ("stream_usage_bursts", "pause_minutes"),
        ("stream_inactivity_alerts", "silent_days"),
    ],
)
def test_stream_raises_on_changed_parameters_or_missing_checkpoint(
    spark, deliver, lasting_targets, warehouse, name, parameter
):
    input_dir = deliver(src_network_sessions=make_sessions("01-01 00:00:00"))
    STREAMING_JOBS[name](spark, input_dir)
    with pytest.raises(StreamStateError, match=parameter):
        STREAMING_JOBS[name](spark, input_dir, **{parameter: 5})
    shutil.rmtree(next(Path(warehouse.root).glob("live_*/_checkpoint")))
    with pytest.raises(StreamStateError, match="no checkpoint"):
        STREAMING_JOBS[name](spark, input_dir)


def test_all_metered_sessions_are_logged_for_high_volume_customers(
    spark, deliver, lasting_targets, warehouse
):
    sessions = [
        (customer * 10_000 + n, customer, 10, "2025-01-01 00:00:00", None)
        for customer in (900, 1100)
        for n in range(1, customer + 1)
    ]
    alerts = STREAMING_JOBS["stream_usage_alerts"](
        spark, deliver(src_network_sessions=sessions)
    )
    assert collect_sorted_rows(alerts, "session_id", "data_mb_at_alert") == [
        (9_000_101, 1010),
        (11_000_101, 1010),
    ]
    assert collect_sorted_rows(
        limits.session_log_table(warehouse).read().groupBy("customer_id").count()
    ) == [(900, 900), (1100, 1100)]


def test_late_session_rewrites_only_affected_burst_partition(
    spark, deliver, lasting_targets, warehouse
):
    deliver(
        src_network_sessions=make_sessions(
            "01-15 00:00:00", "02-15 00:00:00", "02-20 00:00:00", "03-15 00:00:00"
        )
    )
    STREAMING_JOBS["stream_usage_bursts"](spark, deliver())
    bursts = STREAMING_JOBS["stream_usage_bursts"](
        spark, deliver(src_network_sessions=make_sessions("02-14 23:50:00", first_id=9))
    )
    assert [
        count for _, count in collect_sorted_rows(bursts, "first_start", "sessions")
    ] == [1, 2, 1, 1]
    assert episodes.bursts_table(warehouse).partitions(since=1) == ["2025-02-01"]


def test_import_defers_lines_until_header_arrives_and_prefers_earlier_file(
    spark, deliver, lasting_targets, warehouse
):
    header = ",".join(SESSIONS.columns)
    file_a = make_extract_rows("a.csv", header, "1,1,1,,")
    file_b = make_extract_rows("b.csv", header, "1,1,2,,", "no record")

    def run_import(lines):
        return collect_sorted_rows(
            STREAMING_JOBS["stream_import_sessions"](
                spark, deliver(session_extract=lines)
            ),
            "data_used_mb",
        )

    assert run_import(file_b[1:]) == []
    assert (
        collect_sorted_rows(
            deliveries.read_stream_rejects(warehouse, SESSIONS), "reason"
        )
        == [("bad_header",)] * 2
    )
    assert run_import(file_b[:1]) == [(2,)]
    assert run_import(file_a + file_b) == [(1,)]
    assert collect_sorted_rows(
        deliveries.read_stream_rejects(warehouse, SESSIONS), "line", "reason"
    ) == [("no record", "malformed")]


def test_correction_reassigns_revenue_and_drops_empty_aggregates(
    spark, deliver, lasting_targets, warehouse, monkeypatch
):
    monkeypatch.setattr(batches, "BATCHES_PER_COMPACTION", 2)

    def run_monthly_revenue(file_name, line):
        input_dir = deliver(
            billing_extract=make_extract_rows(
                file_name, ",".join(BILLING.columns), line
            )
        )
        return collect_sorted_rows(
            STREAMING_JOBS["stream_monthly_revenue"](spark, input_dir),
            "customer_id",
            "total_revenue",
        )

    assert run_monthly_revenue("a.csv", "1,7,10,,2026-01-31 00:00:00") == [(7, 10)]
    assert run_monthly_revenue("b.csv", "1,8,,,2026-02-01 00:00:00") == [(8, 0)]
    assert run_monthly_revenue("c.csv", "1,,10,,2026-02-01 00:00:00") == []
    ledger = (
        batches.get_state_database(deliveries.monthly_revenue_table(warehouse))
        .table("ledger")
        .read()
    )
    assert (ledger.count(), len(ledger.inputFiles())) == (3, 2)


def test_late_session_merges_bursts_across_month_boundary(
    spark, deliver, lasting_targets
):
    def run_usage_bursts(sessions):
        input_dir = deliver(src_network_sessions=sessions)
        return collect_sorted_rows(
            STREAMING_JOBS["stream_usage_bursts"](spark, input_dir),
            "first_start",
            "sessions",
        )

    assert len(run_usage_bursts(make_sessions("01-31 23:40:00", "02-01 00:40:00"))) == 2
    assert run_usage_bursts(make_sessions("02-01 00:10:00", first_id=3)) == [
        (at("2025-01-31 23:40"), 3)
    ]


def test_stream_processes_file_with_old_modification_time(
    spark, deliver, lasting_targets
):
    STREAMING_JOBS["stream_hourly_usage"](
        spark, deliver(src_network_sessions=make_sessions("01-01 00:00:00"))
    )
    input_dir = deliver(
        src_network_sessions=make_sessions("01-01 00:30:00", first_id=2)
    )
    os.utime(f"{input_dir}/src_network_sessions.parquet/1.parquet", (1e9, 1e9))
    assert collect_sorted_rows(
        STREAMING_JOBS["stream_hourly_usage"](spark, input_dir), "country", "sessions"
    ) == [("Unknown", 2)]


@pytest.mark.parametrize("name", ["stream_hourly_usage", "stream_usage_bursts"])
def test_stream_handles_sentinel_timestamps_outside_years_1_to_9999(
    spark, deliver, lasting_targets, name
):
    start_times = [
        "0001-01-01T00:00:00+01:00",
        "2025-01-01 00:00:00",
        "9999-12-31 23:59:59-05:00",
    ]
    for first_id in (0, 10):
        sessions = [
            (session_id, 1, 1, start, None)
            for session_id, start in enumerate(start_times, first_id)
        ]
        result = STREAMING_JOBS[name](spark, deliver(src_network_sessions=sessions))
    assert collect_sorted_rows(result, "sessions") == [(2,)] * 3


def test_late_session_moves_usage_alert_earlier(spark, deliver, lasting_targets):
    def run_usage_alerts(sessions):
        input_dir = deliver(src_network_sessions=sessions)
        return collect_sorted_rows(
            STREAMING_JOBS["stream_usage_alerts"](spark, input_dir),
            "session_id",
            "data_mb_at_alert",
        )

    assert run_usage_alerts(
        make_sessions(
            "03-10 00:00:00", "03-11 00:00:00", "03-12 00:00:00", megabytes=500
        )
    ) == [(3, 1500)]
    assert run_usage_alerts(make_sessions("03-01 00:00:00", first_id=4)) == [(2, 1001)]


def test_running_stream_ingests_new_files_and_removes_superseded_writes(
    spark, deliver, warehouse
):
    inputs = Inputs(spark, deliver())
    query = episodes.start_inactivity_alerts(
        inputs.stored_stream(BILLING),
        inputs.stored_stream(SESSIONS),
        warehouse,
        every="200 milliseconds",
    )
    table = episodes.inactivity_alerts_table(warehouse)

    def ingest_and_collect_alerts(*start_times):
        deliver(src_network_sessions=make_sessions(*start_times))
        query.processAllAvailable()
        return collect_sorted_rows(table.read(), "silent_since", "resumed_at")

    try:
        assert ingest_and_collect_alerts("01-01 00:00:00", "03-01 00:00:00") == [
            (at("2025-01-01"), at("2025-03-01"))
        ]
        assert ingest_and_collect_alerts("01-10 00:00:00") == [
            (at("2025-01-10"), at("2025-03-01"))
        ]
        assert ingest_and_collect_alerts("01-30 00:00:00") == []
    finally:
        query.stop()
    assert len(list(Path(table.path).glob("write=*"))) == 2
