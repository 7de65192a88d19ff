"""Tests for merges, history, refreshes and backfills that are rerun, split into batches or interrupted."""

from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, expr, lit

from airtally.functions.rules import BusinessRules
from airtally.operators import skew
from airtally.plans import jobs, marts, merges, refresh
from airtally.plans.history import update_history
from airtally.plans.imports import import_extract
from airtally.plans.incremental import read_matches_for_join
from airtally.plans.maintenance import maintain
from airtally.plans.periods import read_transactions_between
from airtally.plans.snapshots import SNAPSHOTS_TABLE
from airtally.plans.staging import deduplicate_billing
from airtally.quality.reconciliation import (
    ReconciliationError,
    reconcile,
    require_reconciled,
)
from airtally.schemas import BILLING, CUSTOMERS, SESSIONS, SOURCES
from airtally.sources.inputs import Inputs
from airtally.sources.tables import Table
from airtally.sources.targets import source_table
from tests.support import (
    Stopped,
    assert_matches_sql_definition,
    assert_same_rows,
    at,
    make_extract_rows,
    make_input_table,
    retry_until_success,
    collect_sorted_rows,
    run_sql,
    inject_write_failures,
    write_inputs,
)


def last_written_partitions(table) -> list[str]:
    return sorted(path.name for path in max(Path(table.path).iterdir()).glob("month=*"))


@pytest.mark.parametrize(
    ("limit", "expected"), [(10, [6, 9]), (3, [6, 9]), (2, [6, 7, 8, 9])]
)
def test_read_matches_filtering_depends_on_broadcast_limit(
    spark, database, monkeypatch, limit, expected
):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", limit)
    table = database.table("numbers")
    table.replace(spark.range(10))
    assert collect_sorted_rows(
        read_matches_for_join(table, spark.range(6, 15, 3), "id")
    ) == [(row_id,) for row_id in expected]


def test_read_matches_returns_all_ids_across_full_bigint_range(
    spark, database, nothing_is_small
):
    ids = spark.range(9000).selectExpr(
        f"CASE id WHEN 0 THEN {-(2**63)}L WHEN 1 THEN {2**63 - 1}L ELSE xxhash64(id) END AS id"
    )
    database.table("numbers").replace(ids)
    assert read_matches_for_join(database.table("numbers"), ids, "id").count() == 9000


def test_merge_and_refresh_rewrite_only_changed_partitions(
    spark, tmp_path, database, warehouse
):
    def make_extract(name, *records):
        lines = make_extract_rows(
            name,
            ",".join(BILLING.columns),
            *(f"{record} 00:00:00" for record in records),
        )
        return Inputs(
            spark, write_inputs(tmp_path / name, billing_extract=lines)
        ).extract(BILLING)

    import_extract(
        database,
        BILLING,
        make_extract(
            "a", "1,7,10,,2025-01-15", "2,7,20,,2025-02-15", "3,7,30,,2025-04-15"
        ),
    )
    refresh.refresh_monthly_revenue(database, warehouse)
    merged = merges.upsert_billing(
        database, make_extract("b", "2,7,25,,2025-03-01", "3,7,99,,2025-04-01")
    )
    assert collect_sorted_rows(merged, "transaction_id", "amount", "action") == [
        (1, 10, "kept"),
        (2, 25, "replaced"),
        (3, 30, "kept"),
    ]
    assert collect_sorted_rows(
        source_table(database, BILLING).read()
    ) == collect_sorted_rows(merged.drop("action"))

    monthly = refresh.refresh_monthly_revenue(database, warehouse)
    assert collect_sorted_rows(monthly, "total_revenue", "month_refreshed") == [
        (10, False),
        (25, True),
        (30, False),
    ]
    for table in (
        source_table(database, BILLING),
        warehouse.table(marts.MONTHLY_REVENUE_TABLE),
    ):
        assert last_written_partitions(table) == [
            "month=2025-02-01",
            "month=2025-03-01",
        ]


def test_analytics_refresh_after_merge_scans_only_changed_partitions(
    spark, tmp_path, database, warehouse, monkeypatch
):
    def make_extract(name, source, *records):
        lines = make_extract_rows(
            name,
            ",".join(source.columns),
            *(f"{record} 00:00:00" for record in records),
        )
        return Inputs(
            spark, write_inputs(tmp_path / name, **{source.extract: lines})
        ).extract(source)

    initial_records = {
        CUSTOMERS.name: ["7,,,,2025-01-01", "8,,,,2025-01-01", "9,,,,2025-01-01"],
        BILLING.name: [
            "1,7,10,,2025-01-15",
            "2,8,20,,2025-02-15",
            "3,7,30,,2025-02-15",
            "4,7,,,2025-04-15",
        ],
        SESSIONS.name: ["1,8,5,,2025-01-15"],
    }
    for source in SOURCES:
        import_extract(
            database,
            source,
            make_extract(source.name, source, *initial_records[source.name]),
        )
    refresh.refresh_user_analytics(database, warehouse)
    # The correction moves customer 8's only transaction to a different customer and month.
    merges.upsert_billing(
        database, make_extract("corrections", BILLING, "2,9,25,,2025-03-01")
    )

    original_read = Table.read
    scanned_partitions = set()

    def spy_read(table, *partitions):
        df = original_read(table, *partitions)
        if table.path.endswith((BILLING.table, SESSIONS.table)):
            scanned_partitions.update(
                Path(file).parent.name for file in df.inputFiles()
            )
        return df

    with monkeypatch.context() as patch:
        patch.setattr(Table, "read", spy_read)
        analytics = refresh.refresh_user_analytics(database, warehouse)
    assert scanned_partitions == {"month=2025-02-01", "month=2025-03-01"}
    assert collect_sorted_rows(
        analytics,
        "customer_id",
        "total_revenue",
        "total_transactions",
        "arpu",
        "total_sessions",
    ) == [(7, 40, 3, 40 / 3, 0), (8, 0, 0, 0.0, 1), (9, 25, 1, 25.0, 0)]
    assert_same_rows(
        analytics,
        marts.user_analytics(
            *(source_table(database, source).read() for source in SOURCES)
        ),
    )


def test_period_read_prunes_partitions_and_writes_nothing(
    spark, awkward_dir, lasting_targets, database
):
    jobs.billing_by_period(spark, awkward_dir)
    table = source_table(database, BILLING)
    version = table.version()
    boundary = at("2025-02-01 01:00:00+01:00")
    january = read_transactions_between(database, at("2025-01-01"), boundary)
    assert {Path(file).parent.name for file in january.inputFiles()} == {
        "month=2025-01-01"
    }
    splits = [
        read_transactions_between(database, *bounds)
        for bounds in [(at("0001-01-01"), boundary), (boundary, at("9999-01-01"))]
    ]
    assert_same_rows(splits[0].union(splits[1]), table.read())
    assert (
        read_transactions_between(database, boundary, boundary).isEmpty()
        and table.version() == version
    )


def test_deduplicate_billing_keeps_latest_row_and_breaks_ties_by_highest_values(
    spark, tmp_path, warehouse
):
    rows = [
        (1, 7, 50, "01"),
        (1, None, None, "02"),
        (2, 9, None, "01"),
        (2, None, -1, "01"),
        (3, None, 5, "01"),
        (3, 4, 5, "01"),
    ]
    source_rows = [
        (txn_id, customer_id, amount, "NGN", f"2025-01-{day}")
        for txn_id, customer_id, amount, day in rows * 2
    ]
    billing = Inputs(
        spark, write_inputs(tmp_path / "inputs", src_billing_transactions=source_rows)
    ).billing
    for _ in range(2):
        billing = deduplicate_billing(warehouse, billing)
        assert collect_sorted_rows(
            billing, "transaction_id", "customer_id", "amount"
        ) == [(1, None, 0), (2, None, -1), (3, 4, 5)]


def test_refresh_ingests_file_added_to_linked_source(spark, tmp_path, lasting_targets):
    input_dir = write_inputs(tmp_path / "inputs")
    linked_path = Path(input_dir) / f"{BILLING.table}.parquet"
    linked_path.unlink()
    linked_path.mkdir()
    for txn_id, expected_total in [(1, 10), (2, 30)]:
        pq.write_table(
            make_input_table(
                BILLING.table, [(txn_id, 7, 10 * txn_id, None, "2025-01-01")]
            ),
            linked_path / f"{txn_id}.parquet",
        )
        assert collect_sorted_rows(
            jobs.refresh_monthly_revenue(spark, input_dir), "total_revenue"
        ) == [(expected_total,)]


def test_history_orders_late_arriving_extract_by_delivery_time(
    spark, tmp_path, warehouse
):
    # The customer names are synthetic.
    header = ",".join(CUSTOMERS.columns)
    lines = make_extract_rows(
        "1.csv", header, "1,B,,,2025-01-01 00:00:00", delivered="2026-01-01"
    )
    lines += make_extract_rows(
        "2.csv", header, "1,A,,,2025-01-01 00:00:00", delivered="2026-02-01"
    )
    input_dir = write_inputs(
        tmp_path / "inputs",
        src_customers=[(1, "A", None, None, "2025-01-01")],
        customer_extract=lines,
    )
    inputs = Inputs(spark, input_dir)
    for file_name in ("2.csv", "1.csv"):
        history = update_history(
            warehouse,
            inputs.customers,
            inputs.extract(CUSTOMERS).where(col("file_name") == file_name),
        )
    assert collect_sorted_rows(history, "version", "name", "is_current") == [
        (1, "A", False),
        (2, "B", False),
        (3, "A", True),
    ]


def test_per_file_billing_merges_match_single_merge(spark, awkward_dir):
    inputs = Inputs(spark, awkward_dir)
    database = inputs.as_database(BILLING)
    lines = inputs.extract(BILLING)
    for file_filter in ("file_name < 'b'", "file_name >= 'b'"):
        merges.upsert_billing(database, lines.where(file_filter))
    expected = run_sql(awkward_dir, "SELECT * EXCLUDE (action) FROM @upsert_billing()")
    assert_same_rows(source_table(database, BILLING).read(), expected)


def test_merge_is_atomic_and_idempotent(spark, awkward_dir, monkeypatch):
    inputs = Inputs(spark, awkward_dir)
    database = inputs.as_database(CUSTOMERS)
    lines = inputs.extract(CUSTOMERS)
    inject_write_failures(monkeypatch)
    with pytest.raises(Stopped):
        merges.upsert_customers(database, lines)
    assert_same_rows(source_table(database, CUSTOMERS).read(), inputs.customers)

    rerun_result = retry_until_success(lambda: merges.upsert_customers(database, lines))
    expected = run_sql(
        awkward_dir, "SELECT * REPLACE ('unchanged' AS action) FROM @upsert_customers()"
    )
    assert_same_rows(rerun_result, expected)


def test_incremental_history_updates_are_idempotent(spark, awkward_dir, warehouse):
    inputs = Inputs(spark, awkward_dir)
    is_early = expr("delivered_at < TIMESTAMP'2026-01-10 00:00:00Z'")
    for delivery_filter in (is_early, ~is_early, is_early, lit(True)):
        history = update_history(
            warehouse,
            inputs.customers,
            inputs.extract(CUSTOMERS).where(delivery_filter),
        )
    assert_matches_sql_definition(history, "customer_history", awkward_dir)


@pytest.fixture
def late_customer(tmp_path):
    """Inputs where customer 2 has payments since January, but their record and one February payment arrive late."""
    return write_inputs(
        tmp_path / "inputs",
        src_customers=[(1, None, None, None, "2025-01-01 00:00:00")],
        src_billing_transactions=[
            (1, 2, "10", "NGN", "2025-01-15"),
            (2, 2, "20", "NGN", "2025-02-15"),
        ],
        customer_extract=make_extract_rows(
            "c.csv", ",".join(CUSTOMERS.columns), "2,,,,2025-01-01 00:00:00"
        ),
        billing_extract=make_extract_rows(
            "b.csv",
            ",".join(BILLING.columns),
            "1,2,99,,2025-01-15 00:00:00",
            "3,2,30,,2025-02-20 00:00:00",
        ),
    )


def test_monthly_refresh_rewrites_only_affected_partitions(
    spark, late_customer, lasting_targets, warehouse
):
    table = warehouse.table(marts.MONTHLY_REVENUE_TABLE)
    january = (2, date(2025, 1, 1), 10, 1)
    february = (2, date(2025, 2, 1), 50, 2)
    assert collect_sorted_rows(jobs.refresh_monthly_revenue(spark, late_customer)) == [
        (*january, False),
        (*february, True),
    ]
    assert last_written_partitions(table) == ["month=2025-02-01"]
    assert collect_sorted_rows(jobs.refresh_monthly_revenue(spark, late_customer)) == [
        (*january, False),
        (*february, False),
    ]
    assert last_written_partitions(table) == []


def test_analytics_include_earlier_activity_of_late_arriving_customer(
    spark, late_customer, lasting_targets
):
    for _ in range(2):
        analytics = jobs.refresh_user_analytics(spark, late_customer)
        assert collect_sorted_rows(
            analytics, "customer_id", "total_revenue", "arpu"
        ) == [(1, 0, 0.0), (2, 60, 30.0)]


def test_refresh_rebuilds_when_business_rules_change(
    spark, late_customer, lasting_targets, database, warehouse
):
    jobs.refresh_user_analytics(spark, late_customer)
    analytics = refresh.refresh_user_analytics(
        database, warehouse, BusinessRules(mid_value_above=50)
    )
    assert collect_sorted_rows(analytics, "customer_id", "customer_segment") == [
        (1, "Low Value"),
        (2, "Mid Value"),
    ]


def test_refreshes_rebuild_after_a_merge(
    spark, late_customer, lasting_targets, database, warehouse
):
    jobs.refresh_user_analytics(spark, late_customer)
    refresh.refresh_monthly_revenue(database, warehouse)
    jobs.upsert_billing(spark, late_customer)
    assert collect_sorted_rows(
        refresh.refresh_monthly_revenue(database, warehouse), "total_revenue"
    ) == [(50,), (99,)]
    assert collect_sorted_rows(
        refresh.refresh_user_analytics(database, warehouse), "total_revenue"
    ) == [(0,), (149,)]


def test_import_committed_during_refresh_is_counted_once(
    spark, late_customer, lasting_targets, warehouse, monkeypatch
):
    inputs = Inputs(spark, late_customer)
    database = inputs.as_database(BILLING)
    original_last_tag = Table.last_tag

    def last_tag_with_concurrent_import(table):
        import_extract(database, BILLING, inputs.extract(BILLING))
        return original_last_tag(table)

    with monkeypatch.context() as patch:
        patch.setattr(Table, "last_tag", last_tag_with_concurrent_import)
        refresh.refresh_monthly_revenue(database, warehouse)
    assert collect_sorted_rows(
        refresh.refresh_monthly_revenue(database, warehouse), "total_revenue"
    ) == [(10,), (50,)]


def test_interrupted_refreshes_do_not_double_count(
    spark, awkward_dir, lasting_targets, warehouse, monkeypatch
):
    database = Inputs(spark, awkward_dir).as_database(*SOURCES)
    refresh.refresh_monthly_revenue(database, warehouse)
    refresh.refresh_user_analytics(database, warehouse)
    jobs.import_all_append(spark, awkward_dir)

    failures = inject_write_failures(monkeypatch)
    monthly = retry_until_success(
        lambda: refresh.refresh_monthly_revenue(database, warehouse)
    )
    analytics = retry_until_success(
        lambda: refresh.refresh_user_analytics(database, warehouse)
    )
    assert len(failures) == 6
    expected = run_sql(
        awkward_dir,
        "SELECT * EXCLUDE (month_refreshed) FROM @refresh_monthly_revenue()",
    )
    assert_same_rows(monthly.drop("month_refreshed"), expected)
    assert_matches_sql_definition(analytics, "refresh_user_analytics", awkward_dir)


def test_snapshot_rerun_overwrites_only_requested_month(
    spark, awkward_dir, lasting_targets, warehouse
):
    full_year = jobs.customer_monthly_snapshots(spark, awkward_dir)
    jobs.customer_monthly_snapshots(spark, awkward_dir, month=3)
    table = warehouse.table(SNAPSHOTS_TABLE)
    assert last_written_partitions(table) == ["month=2025-03-01"]
    assert_matches_sql_definition(
        table.read().select(*full_year.columns),
        "customer_monthly_snapshots",
        awkward_dir,
    )


def test_reconciliation_fails_when_customer_is_missing_from_analytics(
    spark, awkward_dir
):
    sources = Inputs(spark, awkward_dir).all_stored()
    incomplete_analytics = marts.user_analytics(*sources).where("customer_id <> 112")
    with pytest.raises(
        ReconciliationError, match=r"\(revenue: 1000000.00, transactions: 1.00\)"
    ):
        require_reconciled(reconcile(incomplete_analytics, *sources))


def test_refresh_resumes_from_version_within_compacted_appends(
    spark, tmp_path, database, warehouse
):
    for batch in (1, 2, 3):
        lines = make_extract_rows(
            "b.csv",
            ",".join(BILLING.columns),
            f"{batch},7,{10**batch},,2025-01-15 00:00:00",
        )
        inputs = Inputs(
            spark, write_inputs(tmp_path / str(batch), billing_extract=lines)
        )
        import_extract(database, BILLING, inputs.extract(BILLING))
        if batch == 1:
            refresh.refresh_monthly_revenue(database, warehouse)
    maintain(database, timedelta(0))
    assert len(source_table(database, BILLING).read().inputFiles()) == 1
    assert import_extract(database, BILLING, inputs.extract(BILLING)).isEmpty()
    assert collect_sorted_rows(
        refresh.refresh_monthly_revenue(database, warehouse), "total_revenue"
    ) == [(1110,)]
