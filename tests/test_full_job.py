"""End-to-end tests for the full job, covering the CLI and failure recovery. All customer data is synthetic."""

import pytest

from airtally import cli
from airtally.plans import full_job, jobs, marts
from airtally.plans.staging import CLEANED_BILLING_TABLE, count_table_rows
from airtally.sources import jdbc
from airtally.sources.inputs import Inputs
from tests.support import (
    assert_matches_sql_definition,
    retry_until_success,
    collect_sorted_rows,
    inject_write_failures,
)

CSV_FILES = {
    "--customers-csv": """customer_id,name,email,country,created_at
1,ade o'la-bisi,ADE@Mail.example,,2025-01-01 09:00:00
1,copy,,,2025-01-01 09:00:00
2,Idle,,Ghana,2025-01-02 09:00:00
""",
    "--billing-csv": """transaction_id,customer_id,amount,currency,transaction_date
1,1,1000000,Naira,2025-01-31 23:59:59
2,1.0,0.50,,2025-02-01T00:30:00+01:00
3,1,,NGN,2025-02-01 00:00:00
4,9,70,NGN,2025-02-01 00:00:00
5,,70,NGN,2025-02-01 00:00:00
""",
    "--network-csv": """session_id,customer_id,start_time,end_time,data_used_mb
1,1,2025-01-05 10:00:00,2025-01-05 10:00:59.9,10
2,1,2025-01-05 10:00:00,2025-01-05 10:01:01,NA
3,1,2025-01-05 10:00:00,2025-01-05 09:00:00,-2
4,1,2025-01-05 10:00:00,,4
""",
}


@pytest.fixture
def command_line(spark, monkeypatch):
    monkeypatch.setattr(cli, "start_session", lambda: spark)
    return lambda *args: cli.main([str(arg) for arg in args])


@pytest.fixture
def csv_arguments(tmp_path):
    args = []
    for flag, content in CSV_FILES.items():
        path = tmp_path / f"{flag.split('-')[2]}.csv"
        path.write_text(content)
        args += [flag, path]
    return args


def test_cli_builds_analytics_table_from_csv_files(
    spark,
    command_line,
    csv_arguments,
    lasting_targets,
    database,
    warehouse,
    tmp_path,
    capsys,
):
    measures = (1000000.5, 3, 12, 30.0, 4, 500000.25, 2, 1, 1, 3.0, "Mid Value")
    inactive_row = (
        2,
        "Idle",
        None,
        "Ghana",
        0,
        0,
        0,
        0.0,
        0,
        0.0,
        0,
        0,
        0,
        None,
        "Low Value",
    )
    analytics = warehouse.table(marts.ANALYTICS_TABLE)

    command_line("run", *csv_arguments)
    assert "|src_customers|3|0|1|0|2|2|" in capsys.readouterr().out.replace(" ", "")
    assert collect_sorted_rows(analytics.read()) == [
        (1, "ade o'la-bisi", "ADE@Mail.example", None, *measures),
        inactive_row,
    ]
    command_line("run", *csv_arguments, "--cleaned")
    assert collect_sorted_rows(analytics.read()) == [
        (1, "Ade O'la-Bisi", "ade@mail.example", "Nigeria", *measures),
        inactive_row,
    ]

    command_line("report", "churn_risk", "--output", tmp_path / "from_warehouse")
    command_line(
        "job", "churn_risk", database.root, "--output", tmp_path / "from_database"
    )
    for output in ("from_warehouse", "from_database"):
        report = spark.read.parquet(str(tmp_path / output))
        assert collect_sorted_rows(report, "customer_id", "churn_risk") == [
            (1, "Active"),
            (2, "High Risk"),
        ]

    capsys.readouterr()
    command_line("superseded")
    stdout = capsys.readouterr().out
    assert (
        "dw_user_analytics/write=000001" in stdout
        and "dw_user_analytics/write=000002" not in stdout
    )

    def run_and_read_output(*args):
        command_line(*args, "--output", tmp_path / args[0])
        return collect_sorted_rows(spark.read.parquet(str(tmp_path / args[0])))

    command_line("dedup")
    command_line("maintain", "--retention-hours", 0)
    assert not analytics.superseded_folders()
    assert (
        len(
            run_and_read_output(
                "sql",
                "FROM dw_user_analytics SEMI JOIN stg_billing_deduplicated USING (customer_id)",
            )
        )
        == 1
    )
    assert [
        row[:2]
        for row in run_and_read_output("changes", tmp_path / "sql", warehouse.root)
    ] == [(2, "added")]
    assert [
        row[0] for row in run_and_read_output("period", "2025-01-01", "2025-02-01")
    ] == [1, 2]
    assert run_and_read_output("rejects") == []


@pytest.mark.parametrize(
    ("content", "complaint"),
    [("id,amount\n1,2\n", "bad_header"), ("", "empty"), (None, "no billing file")],
)
def test_unusable_file_aborts_run_before_any_table_is_written(
    command_line,
    csv_arguments,
    lasting_targets,
    database,
    warehouse,
    content,
    complaint,
):
    billing_path = csv_arguments[3]
    billing_path.unlink()
    if content is not None:
        billing_path.write_text(content)
    with pytest.raises(SystemExit, match=complaint) as exc_info:
        command_line("run", *csv_arguments)
    assert "billing.csv" in str(exc_info.value)
    assert database.table_names() == warehouse.table_names() == []


def test_cli_builds_warehouse_from_jdbc_source(
    spark, command_line, small_dir, lasting_targets, warehouse, monkeypatch
):
    # The JDBC URL is a placeholder; database reads are stubbed with Parquet inputs.
    monkeypatch.setenv(jdbc.URL_ENV_VAR, "jdbc:postgresql://db.example/operator")
    inputs = Inputs(spark, small_dir)
    monkeypatch.setattr(
        jdbc,
        "read_source_table",
        lambda _spark, _url, source, _connections: inputs.stored(source),
    )
    command_line("pull")
    assert_matches_sql_definition(
        warehouse.table(marts.ANALYTICS_TABLE).read(), "build_marts", small_dir
    )


def test_cli_requires_input_paths_and_targets(command_line, csv_arguments, capsys):
    for args, expected_error in [
        (csv_arguments[:4], "--network-csv"),
        (csv_arguments, "AIRTALLY_DATABASE"),
    ]:
        with pytest.raises(SystemExit):
            command_line("run", *args)
        assert expected_error in capsys.readouterr().err.splitlines()[-1]


def test_cli_passes_typed_parameters_to_job(spark, command_line, small_dir, tmp_path):
    command_line(
        "job",
        "top_customers",
        small_dir,
        "--set",
        "count=3",
        "--output",
        tmp_path / "top",
    )
    assert spark.read.parquet(str(tmp_path / "top")).count() == 3
    command_line(
        "job",
        "churn_features",
        small_dir,
        "--set",
        "as_of=1990-01-01",
        "--output",
        tmp_path / "early",
    )
    assert spark.read.parquet(str(tmp_path / "early")).isEmpty()
    with pytest.raises(SystemExit, match="it has: count"):
        command_line("job", "top_customers", small_dir, "--set", "size=3")


def test_cli_scores_with_saved_model(
    spark, command_line, small_dir, lasting_targets, tmp_path
):
    command_line("job", "behaviour_clusters", small_dir)
    command_line("table", "customer_clusters", "--output", tmp_path / "trained")
    command_line(
        "score", "behaviour_clusters", small_dir, "--output", tmp_path / "scored"
    )
    trained, scored = (
        collect_sorted_rows(spark.read.parquet(str(tmp_path / name)))
        for name in ("trained", "scored")
    )
    assert scored == trained != []


def test_job_resumed_after_write_failures_matches_clean_run(
    spark, awkward_dir, database, warehouse, monkeypatch
):
    failures = inject_write_failures(monkeypatch)
    extracts = Inputs(spark, awkward_dir).extracts()
    retry_until_success(
        lambda: full_job.run(database, warehouse, extracts, run_id="nightly")
    )

    tables = full_job.get_finished_tables(database, warehouse)
    assert {failure.split()[1] for failure in failures} >= set(tables)
    assert_matches_sql_definition(
        count_table_rows(tables), "full_run_resumed", awkward_dir
    )
    assert_matches_sql_definition(
        tables[marts.ANALYTICS_TABLE], "full_run", awkward_dir
    )


def test_interrupted_job_exposes_only_finished_tables_and_skips_them_on_resume(
    spark, small_dir, database, warehouse
):
    extracts = Inputs(spark, small_dir).extracts()
    full_job.run(database, warehouse, extracts, "nightly", stop_after="import_billing")
    assert set(full_job.get_finished_tables(database, warehouse)) == {
        "src_customers",
        "src_billing_transactions",
    }
    full_job.run(database, warehouse, {"sessions": extracts["sessions"]}, "nightly")
    assert len(full_job.get_finished_tables(database, warehouse)) == 13


def test_all_marts_are_written_and_reports_run_on_stored_table(
    spark, awkward_dir, lasting_targets, warehouse
):
    for _ in range(2):
        jobs.build_marts(spark, awkward_dir)
    assert warehouse.table_names() == sorted(marts.MART_TABLES)
    for name in set(marts.MART_TABLES) - {marts.ANALYTICS_TABLE}:
        assert_matches_sql_definition(warehouse.table(name).read(), name, awkward_dir)

    analytics = warehouse.table(marts.ANALYTICS_TABLE).read()
    for name, report in cli.REPORTS.items():
        assert_matches_sql_definition(report(analytics), name, awkward_dir)
    for name, column in [
        ("top_customers", "total_revenue"),
        ("revenue_usage_mismatch", "total_data_used_mb"),
    ]:
        values = [row[column] for row in cli.REPORTS[name](analytics).collect()]
        assert values == sorted(values, reverse=True)


def test_cleaned_staging_fills_null_amounts_and_usage_with_zero(
    spark, awkward_dir, lasting_targets, warehouse
):
    jobs.build_marts_cleaned(spark, awkward_dir)
    assert_matches_sql_definition(
        warehouse.table("stg_sessions").read(), "stage_sessions", awkward_dir
    )
    assert (
        warehouse.table(CLEANED_BILLING_TABLE).read().where("amount IS NULL").isEmpty()
    )
    assert (
        warehouse.table(marts.MONTHLY_REVENUE_TABLE)
        .read()
        .where("total_revenue IS NULL")
        .isEmpty()
    )
