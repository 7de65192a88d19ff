"""Tests for reading, validating and importing CSV lines. Customer data and malformed lines are synthetic."""

import gzip
from decimal import Decimal
from unittest.mock import Mock

import pytest

from airtally.plans import jobs
from airtally.plans.imports import skipped_records_table, rejects_table
from airtally.quality.jobs import extract_rejects
from airtally.schemas import BILLING, SOURCES
from airtally.sources import jdbc
from airtally.sources.csv_files import picked_up
from airtally.sources.targets import source_table
from tests.support import at, make_extract_rows, collect_sorted_rows, write_inputs

BILLING_HEADER = "transaction_id,customer_id,amount,currency,transaction_date"


def test_import_maps_columns_by_header_and_keeps_first_valid_record(spark, tmp_path):
    later_file = make_extract_rows(
        "b.csv",
        "customer_id,name,email,country,created_at",
        "1,Later,,,2025-01-01 00:00:00",
    )
    earlier_file = make_extract_rows(
        "a.csv",
        '"created_at",country,email,name,customer_id',
        "yesterday,Ghana,,Invalid,1",
        '2025-05-05T01:00:00+01:00,"NA","","Ade ""Ace"", Jr. ",1.0',
    )
    input_dir = write_inputs(
        tmp_path, customer_extract=[*later_file, *earlier_file, *earlier_file]
    )
    assert collect_sorted_rows(jobs.import_customers(spark, input_dir)) == [
        (1, 'Ade "Ace", Jr. ', None, None, at("2025-05-05"))
    ]


def test_rejected_records_get_first_applicable_reason(spark, tmp_path):
    lines = [
        *make_extract_rows(
            "good.csv",
            BILLING_HEADER,
            "",
            "1,2,3,4",
            ",x,1,NGN,",
            "1,x,1,,2025-01-01 00:00:00",
            BILLING_HEADER,
        ),
        *make_extract_rows("headless.csv", BILLING_HEADER, "")[1:],
        *make_extract_rows(
            "repeated.csv",
            BILLING_HEADER.replace("amount", "currency"),
            "1,1,1,NGN,2025-01-01 00:00:00",
        ),
        *make_extract_rows(
            "wide.csv", BILLING_HEADER + ",note", "1,1,1,NGN,2025-01-01 00:00:00"
        ),
    ]
    rejects = extract_rejects(spark, write_inputs(tmp_path, billing_extract=lines * 2))
    assert collect_sorted_rows(rejects, "file_name", "line_no", "reason") == [
        ("good.csv", 2, "malformed"),
        ("good.csv", 3, "malformed"),
        ("good.csv", 4, "missing_value"),
        ("good.csv", 5, "bad_value"),
        ("good.csv", 6, "bad_value"),
        ("headless.csv", 2, "bad_header"),
        ("repeated.csv", 2, "bad_header"),
        ("wide.csv", 2, "bad_header"),
    ]


@pytest.fixture
def retried_billing(tmp_path):
    return write_inputs(
        tmp_path / "inputs",
        src_billing_transactions=[(1, 7, "10", "naira", "2025-01-01 00:00:00")],
        billing_extract=make_extract_rows(
            "billing.csv",
            BILLING_HEADER,
            "1,7,11,ngn,2025-01-01 00:00:00",
            "2,7,20,Naira,2026-01-01 00:00:00",
            "2,7,,usd,2026-01-02 00:00:00",
            "2,7,22,usd,2026-01-02T00:30:00+01:00",
            "3,7,oops,NGN,2026-01-01 00:00:00",
        ),
    )


def test_append_import_reconciles_counts_and_is_idempotent(
    spark, retried_billing, lasting_targets, database
):
    def run_import():
        return collect_sorted_rows(jobs.import_all_append(spark, retried_billing))[0]

    assert run_import() == (BILLING.table, 5, 1, 2, 1, 1, 2)
    assert collect_sorted_rows(
        skipped_records_table(database, BILLING).read(), "transaction_id", "amount"
    ) == [(1, 11)]
    assert run_import() == (BILLING.table, 5, 1, 2, 2, 0, 2)
    stored_df = source_table(database, BILLING).read()
    assert collect_sorted_rows(stored_df, "transaction_id", "amount", "currency") == [
        (1, 10, "naira"),
        (2, 20, "NGN"),
    ]
    assert collect_sorted_rows(
        rejects_table(database, BILLING).read(), "line_no", "reason"
    ) == [(6, "bad_value")]


def test_staging_and_upsert_keep_latest_record(spark, retried_billing, lasting_targets):
    assert collect_sorted_rows(
        jobs.stage_billing(spark, retried_billing), "transaction_id", "amount"
    ) == [(1, 11), (2, 0)]
    columns = ("transaction_id", "amount", "currency", "action")
    for action in ("inserted", "replaced"):
        merged_df = jobs.upsert_billing(spark, retried_billing)
        assert collect_sorted_rows(merged_df, *columns) == [
            (1, 11, "NGN", "replaced"),
            (2, None, "USD", action),
        ]


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    lines = [
        "" if number % 50 == 7 else f"línea {number}" * (number % 5 + 1)
        for number in range(3000)
    ]
    (tmp_path / "large.csv").write_text("\ufeff" + "\r\n".join(lines), encoding="utf-8")
    (tmp_path / "packed.csv.gz").write_bytes(
        gzip.compress("\n".join(lines[:3]).encode())
    )
    spark.conf.set("spark.sql.files.maxPartitionBytes", 5000)
    try:
        with picked_up(spark, str(tmp_path)) as extract:
            numbered_lines = [
                (number, line)
                for _, number, line in collect_sorted_rows(
                    extract, "file_name", "line_no", "line"
                )
            ]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert numbered_lines == [
        *enumerate(lines, start=1),
        *enumerate(lines[:3], start=1),
    ]


def test_jdbc_read_partitions_by_key_range_and_casts_to_schema(spark):
    source_df = spark.sql(
        "SELECT 5 transaction_id, 7 customer_id, 1.5 amount, 'NGN' currency, now() transaction_date"
    )
    mock_spark = Mock()
    mock_spark.read.jdbc.side_effect = [spark.sql("SELECT 5, 900"), source_df]
    result_df = jdbc.read_source_table(
        mock_spark, "jdbc:postgresql://db.example/billing", BILLING, connections=4
    )

    options = mock_spark.read.jdbc.call_args.kwargs
    assert (
        options.items()
        >= {
            "column": BILLING.key,
            "lowerBound": 5,
            "upperBound": 900,
            "numPartitions": 4,
        }.items()
    )
    assert result_df.schema.simpleString() == BILLING.schema.simpleString()
    assert collect_sorted_rows(result_df, "amount") == [(Decimal("1.50"),)]


def test_load_warehouse_overwrites_staging_tables_with_exact_copies(
    spark, awkward_dir, lasting_targets, warehouse
):
    warehouse.table(BILLING.staging_table).replace(spark.range(5))
    assert collect_sorted_rows(
        jobs.load_warehouse(spark, awkward_dir)
    ) == collect_sorted_rows(jobs.load_warehouse(spark, awkward_dir))
    for source in SOURCES:
        staging_df = warehouse.table(source.staging_table).read()
        source_df = spark.read.parquet(f"{awkward_dir}/{source.table}.parquet")
        assert staging_df.dtypes == source_df.dtypes
        assert collect_sorted_rows(staging_df) == collect_sorted_rows(source_df)
