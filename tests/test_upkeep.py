"""Tests for view registration, compaction and retention."""

import os
from datetime import date, timedelta
from pathlib import Path

import pytest

from airtally.plans import jobs
from airtally.plans.maintenance import find_expired_scratch_folders, maintain
from airtally.sources import files, views
from airtally.sources.scratch import materialize
from tests.support import collect_sorted_rows

NOW, WEEK = timedelta(0), timedelta(days=7)


def numbers(spark, *values):
    return spark.range(values[0], values[-1] + 1, numPartitions=len(values))


def test_views_are_refreshed_after_every_write(
    spark, small_dir, lasting_targets, database, warehouse
):
    row_count = jobs.agg_user_revenue(spark, small_dir).count()
    assert (
        views.run_sql(
            database, warehouse, "SELECT count(*) FROM agg_user_revenue"
        ).first()[0]
        == row_count
    )
    jobs.agg_user_revenue(spark, small_dir)
    assert spark.sql("SELECT count(*) FROM agg_user_revenue").first()[0] == row_count

    for value in (1, 2):
        database.table("numbers").append(numbers(spark, value))
    maintain(database, NOW)
    assert collect_sorted_rows(spark.sql("FROM numbers")) == [(1,), (2,)]
    views.register_views(warehouse)
    assert not spark.catalog.tableExists("numbers")


def test_compaction_preserves_rows_versions_tags_and_incremental_reads(spark, database):
    table = database.table("numbers")
    table.replace(numbers(spark, 0))
    for batch in (1, 3, 5):
        table.append(numbers(spark, batch, batch + 1), f"batch{batch}")
    assert [report[:4] for report in maintain(database, NOW)] == [("numbers", 7, 2, 0)]
    assert [report[:4] for report in maintain(database, NOW)] == [("numbers", 2, 2, 0)]

    assert (table.version(), table.last_tag()) == (4, "batch5")
    assert collect_sorted_rows(table.append(numbers(spark, 99), "batch5")) == [
        (5,),
        (6,),
    ]
    table.append(numbers(spark, 7))
    for _ in range(2):
        assert collect_sorted_rows(table.read()) == [(value,) for value in range(8)]
        assert collect_sorted_rows(table.appended_since(2)) == [
            (value,) for value in range(3, 8)
        ]
        assert collect_sorted_rows(table.appended_since(4)) == [(7,)]
        maintain(database, NOW)


def test_compaction_preserves_partition_overwrites(spark, database):
    def make_monthly_df(value, *months):
        return spark.createDataFrame(
            [(date(2025, month, 1), value) for month in months], "month date, v int"
        )

    table = database.table("monthly", "month date, v int", partition_by="month")
    table.append(make_monthly_df(1, 1, 2))
    table.append(make_monthly_df(0))
    table.append(make_monthly_df(2, 1, 2))
    table.replace_partitions(make_monthly_df(3, 2), ["2025-02-01"])
    rows_before = collect_sorted_rows(table.read())
    assert [report[1:4] for report in maintain(database, NOW)] == [(5, 2, 0)]
    assert collect_sorted_rows(table.read()) == rows_before and len(rows_before) == 3


def test_interrupted_compaction_leaves_table_unchanged(spark, database):
    table = database.table("numbers")
    table.append(numbers(spark, 1, 2))
    table.compact()
    (max(Path(table.path).iterdir()) / "_SUCCESS").unlink()
    assert collect_sorted_rows(table.read()) == [(1,), (2,)]
    assert [report[2:4] for report in maintain(database, NOW)] == [(1, 0)]
    assert collect_sorted_rows(table.read()) == [(1,), (2,)]


def test_retention_period_starts_when_write_is_superseded(spark, database):
    table = database.table("numbers")
    for value in range(3):
        table.replace(numbers(spark, value))
    for write_dir in sorted(Path(table.path).iterdir())[:2]:
        os.utime(write_dir / "_SUCCESS", (1e9, 1e9))
    assert [report[1:] for report in maintain(database, WEEK)] == [(3, 2, 1, [])]


def test_expired_writes_from_previous_run_are_listed_but_not_deleted(
    spark, database, monkeypatch
):
    database.table("numbers").replace(numbers(spark, 1))
    monkeypatch.setattr(files, "_made_in_this_run", set())
    database.table("numbers").replace(numbers(spark, 2))
    (report,) = maintain(database, NOW)
    assert report[1:4] == (2, 2, 1) and [
        Path(directory).name for directory in report.expired
    ] == ["write=000001.replace"]


@pytest.mark.parametrize(("retention", "listed"), [(NOW, True), (WEEK, False)])
def test_scratch_data_is_listed_only_after_expiry(spark, retention, listed):
    dir_name = Path(materialize(spark.range(1)).inputFiles()[0]).parent.name
    assert (
        any(
            directory.endswith(dir_name)
            for directory in find_expired_scratch_folders(spark, retention)
        )
        == listed
    )
