"""Tests for table storage, scratch directories and output targets."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest

from airtally.schemas import BILLING
from airtally.sources import scratch
from airtally.sources.targets import open_database, open_warehouse, source_table
from tests.support import collect_sorted_rows

JANUARY, FEBRUARY, MARCH = (date(2025, month, 1) for month in (1, 2, 3))


def list_table_directories(table) -> list[str]:
    return sorted(path.name for path in Path(table.path).iterdir())


def test_replace_accepts_dataframe_derived_from_same_table(spark, database):
    table = database.table("numbers")
    table.replace(spark.range(3))
    original_df = table.read()
    table.replace(original_df.selectExpr("id + 10 AS id"))
    assert collect_sorted_rows(table.read()) == [(10,), (11,), (12,)]
    assert collect_sorted_rows(original_df) == [(0,), (1,), (2,)]


@pytest.mark.parametrize("operation", ["replace", "append"])
def test_failed_write_leaves_table_unchanged(spark, database, operation):
    table = database.table("numbers")
    table.replace(spark.range(2))
    with pytest.raises(Exception, match="disk full"):
        getattr(table, operation)(
            spark.range(100).selectExpr(
                "IF(id = 99, raise_error('disk full'), id) AS id"
            )
        )
    assert collect_sorted_rows(table.read()) == [(0,), (1,)]
    table.append(spark.range(5, 6))
    assert collect_sorted_rows(table.read()) == [(0,), (1,), (5,)]


def test_tagged_write_is_idempotent(spark, database):
    database.table("numbers").append(spark.range(1), "first")
    assert collect_sorted_rows(
        database.table("numbers").append(spark.range(7, 8), "first")
    ) == [(0,)]
    database.table("numbers").append(spark.range(1, 2), "second")
    assert collect_sorted_rows(database.table("numbers").read()) == [(0,), (1,)]
    with pytest.raises(ValueError, match="tag"):
        database.table("numbers").append(spark.range(1), "../elsewhere")


def test_created_table_is_empty_with_declared_schema(database):
    with pytest.raises(FileNotFoundError):
        database.table(BILLING.table).read()
    source_table(database, BILLING).create()
    stored_df = database.table(BILLING.table).read()
    assert (
        stored_df.isEmpty()
        and stored_df.schema.simpleString() == BILLING.schema.simpleString()
    )
    assert database.table_names() == [BILLING.table]


def test_table_initializes_from_snapshot_without_modifying_it(
    spark, database, tmp_path
):
    snapshot_path = tmp_path / "snapshot"
    spark.range(2).write.parquet(str(snapshot_path))
    files_before = sorted(snapshot_path.iterdir())
    table = database.table("numbers")
    table.start_from(str(snapshot_path))
    version = table.version()
    table.append(spark.range(2, 3))
    table.start_from(str(snapshot_path))
    assert collect_sorted_rows(database.table("numbers").read()) == [(0,), (1,), (2,)]
    assert collect_sorted_rows(table.appended_since(version)) == [(2,)]

    table.replace(spark.range(1))
    table.remove_own_superseded()
    assert table.appended_since(version) is None
    assert sorted(snapshot_path.iterdir()) == files_before


def test_partitions_can_be_replaced_cleared_and_appended_to(spark, database):
    schema = "month date, v int"
    table = database.table("monthly", schema, partition_by="month")
    table.replace(
        spark.createDataFrame([(JANUARY, 1), (FEBRUARY, 2), (MARCH, 3)], schema)
    )
    version = table.version()
    table.replace_partitions(
        spark.createDataFrame([(FEBRUARY, 20)], schema), ["2025-02-01", "2025-03-01"]
    )
    assert table.partitions(since=version) == ["2025-02-01", "2025-03-01"]
    table.append(spark.createDataFrame([(JANUARY, 10)], schema))
    table.append(spark.createDataFrame([], schema))

    expected = [(JANUARY, 1), (JANUARY, 10), (FEBRUARY, 20)]
    assert (
        collect_sorted_rows(table.read())
        == collect_sorted_rows(database.table("monthly").read(), "month", "v")
        == expected
    )
    assert collect_sorted_rows(table.read(["2025-02-01"])) == [(FEBRUARY, 20)]


def test_replace_partitions_rejects_unpartitioned_table(spark, database):
    df = spark.createDataFrame([(JANUARY, 1)], "month date, v int")
    database.table("monthly").replace(df)
    table = database.table("monthly", df.schema, partition_by="month")
    with pytest.raises(ValueError, match="not divided by month"):
        table.replace_partitions(df, ["2025-01-01"])
    table.replace(table.read())
    table.replace_partitions(df, ["2025-01-01"])
    assert collect_sorted_rows(table.read()) == [(JANUARY, 1)]


def test_cleanup_removes_only_superseded_directories_from_same_run(spark, database):
    database.table("numbers").replace(spark.range(1))
    table = database.table("numbers")
    table.replace(spark.range(2))
    table.replace(spark.range(3))
    table.append(spark.range(1))
    table.remove_own_superseded()
    assert list_table_directories(table) == [
        "write=000001.replace",
        "write=000003.replace",
        "write=000004.append",
    ]
    assert [Path(directory).name for directory in table.superseded_folders()] == [
        "write=000001.replace"
    ]
    assert table.read().count() == 4


def test_temporary_data_is_written_under_scratch_root_and_cleaned_up(spark):
    with scratch.temporarily(spark.range(3)) as df:
        temp_dir = Path(df.inputFiles()[0].removeprefix("file:")).parent
        assert temp_dir.is_relative_to(
            scratch.get_scratch_root(spark).removeprefix("file:")
        )
        assert df.count() == 3
    assert not temp_dir.exists()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_session_requires_checkpoint_dir(master):
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(cluster_session)
    cluster_session.conf["spark.checkpoint.dir"] = "hdfs:///shared/"
    assert scratch.get_scratch_root(cluster_session) == "hdfs:///shared"


def test_local_session_without_checkpoint_dir_falls_back_to_temp_dir():
    context = SimpleNamespace(
        master="local[2]", folder=None, getCheckpointDir=lambda: context.folder
    )
    context.setCheckpointDir = lambda directory: setattr(context, "folder", directory)
    local_session = SimpleNamespace(conf={}, sparkContext=context)
    assert scratch.get_scratch_root(local_session) == scratch.get_scratch_root(
        local_session
    )
    assert Path(context.folder).is_dir()


def test_targets_are_resolved_from_environment(
    spark, lasting_targets, database, warehouse
):
    assert (open_database(spark), open_warehouse(spark)) == (database, warehouse)


def test_new_target_is_created_when_environment_is_unset(spark):
    assert open_warehouse(spark) != open_warehouse(spark)
