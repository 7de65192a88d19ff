"""Command-line interface. Storage locations are set through environment variables; see ``--help``."""

from __future__ import annotations

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from contextlib import ExitStack
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession

from airtally.catalog import jobs
from airtally.models import churn, clusters, forecast
from airtally.models.store import has_lookahead_leakage
from airtally.operators.frames import union_all
from airtally.plans import full_job, maintenance, staging
from airtally.plans.imports import summarize_import, rejects_table
from airtally.plans.marts import ANALYTICS_TABLE, build_marts, user_analytics
from airtally.plans.periods import read_transactions_between
from airtally.quality.gate import DeliveryRefused, require_files, require_valid_delivery
from airtally.reports import customers
from airtally.schemas import BILLING, SESSIONS, SOURCES
from airtally.session import start_session
from airtally.sources import jdbc, views
from airtally.sources.csv_files import picked_up
from airtally.sources.inputs import Inputs
from airtally.sources.tables import Database
from airtally.sources.targets import (
    DATABASE_ENV_VAR,
    WAREHOUSE_ENV_VAR,
    open_database,
    open_warehouse,
)
from airtally.streaming.deliveries import read_stream_rejects

REPORTS = {
    "top_customers": customers.top_customers,
    "customer_segmentation": customers.customer_segmentation,
    "churn_risk": customers.churn_risk,
    "revenue_usage_mismatch": customers.revenue_usage_mismatch,
    "segment_country_summary": customers.segment_country_summary,
}

log = logging.getLogger(__name__)


def _run(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    database = open_database(spark)
    warehouse = open_warehouse(spark)
    sources = full_job.get_pending_imports(database, options.run_id, options.stop_after)
    paths = {source.name: getattr(options, source.name) for source in sources}
    with ExitStack() as stack:
        if options.gate:
            require_files(spark, paths)
        extracts = {
            name: stack.enter_context(picked_up(spark, path))
            for name, path in paths.items()
        }
        if options.gate and extracts:
            require_valid_delivery(extracts)
        appended = full_job.run(
            database,
            warehouse,
            extracts,
            options.run_id,
            options.cleaned,
            options.stop_after,
        )
        if sources:
            summaries = (
                summarize_import(
                    database, source, extracts[source.name], appended[source.name]
                )
                for source in sources
            )
            union_all(summaries).show(truncate=False)
    return staging.count_table_rows(full_job.get_finished_tables(database, warehouse))


def _pull(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    warehouse = open_warehouse(spark)
    url = os.environ[jdbc.URL_ENV_VAR]
    sources = [
        jdbc.read_source_table(spark, url, source, options.connections)
        for source in SOURCES
    ]
    staged = staging.load_staging(warehouse, *sources)
    build_marts(warehouse, *staged.values())
    return staging.count_table_rows(staged)


def _report(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return REPORTS[options.name](open_warehouse(spark).table(ANALYTICS_TABLE).read())


def _table(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return open_warehouse(spark).table(options.name).read()


def _sql(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return views.run_sql(open_database(spark), open_warehouse(spark), options.statement)


def _period(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return read_transactions_between(open_database(spark), options.start, options.end)


def _dedup(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    warehouse = open_warehouse(spark)
    return staging.deduplicate_billing(warehouse, warehouse.table(options.name).read())


def _changes(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    def read_analytics(path: str) -> DataFrame:
        table = Database(spark, path).table(ANALYTICS_TABLE)
        return table.read() if table.exists() else spark.read.parquet(path)

    return customers.analytics_changes(
        read_analytics(options.old), read_analytics(options.new)
    )


def _rejects(spark: SparkSession, _options: argparse.Namespace) -> DataFrame:
    import_rejects = [
        (source, "import", rejects_table(open_database(spark), source).read())
        for source in SOURCES
    ]
    stream_rejects = [
        (source, "stream", read_stream_rejects(open_warehouse(spark), source))
        for source in (BILLING, SESSIONS)
    ]
    return union_all(
        df.selectExpr(
            f"'{source.name}' AS source", f"'{rejected_by}' AS rejected_by", "*"
        )
        for source, rejected_by, df in import_rejects + stream_rejects
    )


def _parse_job_arguments(
    job: Callable[..., DataFrame], settings: Sequence[str]
) -> dict[str, object]:
    """Parse ``name=value`` pairs into kwargs, cast to the type of each default (``date`` if the default is None)."""
    defaults = {
        name: param.default
        for name, param in list(inspect.signature(job).parameters.items())[2:]
    }
    kwargs = {}
    for setting in settings:
        name, _, raw_value = setting.partition("=")
        if name not in defaults:
            raise SystemExit(
                f"{job.__name__} has no parameter {name!r}; it has: {', '.join(defaults) or 'none'}"
            )
        param_type = date if defaults[name] is None else type(defaults[name])
        kwargs[name] = (
            param_type.fromisoformat(raw_value)
            if issubclass(param_type, date)
            else param_type(raw_value)
        )
    return kwargs


def _job(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    job = jobs()[options.name]
    return job(spark, options.data_dir, **_parse_job_arguments(job, options.set))


def _score(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    warehouse = open_warehouse(spark)
    sources = Inputs(spark, options.data_dir).all_stored()
    if has_lookahead_leakage(warehouse, options.model, options.as_of):
        raise SystemExit(
            f"{options.model} has learned from what happened after {options.as_of}; train an earlier one"
        )
    if options.model == clusters.MODEL_NAME:
        return clusters.assign_clusters(warehouse, user_analytics(*sources))
    if options.model == churn.MODEL_NAME:
        return churn.score_churn(
            churn.load_churn_model(warehouse), *sources, options.as_of
        )
    return forecast.forecast_revenue(warehouse, *sources, options.as_of)


def _superseded(spark: SparkSession, _options: argparse.Namespace) -> None:
    for database in (open_database(spark), open_warehouse(spark)):
        for table in maintenance.list_tables(database).values():
            for folder in table.superseded_folders():
                print(folder)


def _maintain(spark: SparkSession, options: argparse.Namespace) -> None:
    retention = timedelta(hours=options.retention_hours)
    for database in (open_database(spark), open_warehouse(spark)):
        for report in maintenance.maintain(database, retention):
            log.info(
                "%s: %d files before, %d after, %d of them superseded", *report[:4]
            )
            for folder in report.expired:
                print(folder)
    for folder in maintenance.find_expired_scratch_folders(spark, retention):
        print(folder)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="airtally",
        description=f"${DATABASE_ENV_VAR} is the folder of imported tables, ${WAREHOUSE_ENV_VAR} of derived ones.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, env_vars: Sequence[str], summary: str, **kwargs
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, **kwargs
        )
        subparser.set_defaults(action=handler, needs=env_vars, output=None)
        return subparser

    storage_env_vars = (DATABASE_ENV_VAR, WAREHOUSE_ENV_VAR)
    run = add_command(
        "run",
        _run,
        storage_env_vars,
        "import three CSV extracts and build the warehouse",
    )
    for source, flag in zip(
        SOURCES, ("--customers-csv", "--billing-csv", "--network-csv")
    ):
        run.add_argument(
            flag,
            dest=source.name,
            required=True,
            help="a CSV file, a folder of them or a glob",
        )
    run.add_argument(
        "--cleaned",
        action="store_true",
        help="build the marts from cleaned staging tables",
    )
    run.add_argument(
        "--run-id",
        default="",
        help="a restart under the same id skips what had finished",
    )
    run.add_argument("--stop-after", choices=full_job.STEPS, default=full_job.STEPS[-1])
    run.add_argument(
        "--no-gate",
        dest="gate",
        action="store_false",
        help="go on even if a delivered file is unusable",
    )

    summary = f"build the warehouse from the relational database at ${jdbc.URL_ENV_VAR}"
    pull = add_command("pull", _pull, (jdbc.URL_ENV_VAR, WAREHOUSE_ENV_VAR), summary)
    pull.add_argument(
        "--connections", type=int, default=16, help="parallel queries per table"
    )

    report = add_command(
        "report",
        _report,
        (WAREHOUSE_ENV_VAR,),
        "run a report on the stored analytics table",
    )
    report.add_argument("name", choices=REPORTS)

    table = add_command(
        "table", _table, (WAREHOUSE_ENV_VAR,), "show or export a warehouse table"
    )
    table.add_argument("name")

    sql = add_command(
        "sql",
        _sql,
        storage_env_vars,
        "run a Spark SQL query that names source and warehouse tables",
    )
    sql.add_argument("statement")

    period = add_command(
        "period",
        _period,
        (DATABASE_ENV_VAR,),
        "fetch the transactions of a period; times are UTC",
    )
    period.add_argument("start", type=datetime.fromisoformat)
    period.add_argument(
        "end", type=datetime.fromisoformat, help="the first instant that is left out"
    )

    summary = f"replace {staging.CLEANED_BILLING_TABLE} with each transaction's latest row of a warehouse table"
    add_command("dedup", _dedup, (WAREHOUSE_ENV_VAR,), summary).add_argument(
        "name", nargs="?", default=BILLING.staging_table
    )

    changes = add_command(
        "changes",
        _changes,
        (),
        "list the customers who are new or relabelled between two builds",
    )
    for build in ("old", "new"):
        changes.add_argument(build, help="a warehouse, or an exported analytics table")

    rejects = add_command(
        "rejects",
        _rejects,
        storage_env_vars,
        "show the delivered lines that imports and streams have set aside",
    )

    job_listing = "\n".join(
        f"  {name:28}{inspect.getdoc(job)}" for name, job in jobs().items()
    )
    help_kwargs = {
        "epilog": f"jobs:\n{job_listing}",
        "formatter_class": argparse.RawDescriptionHelpFormatter,
    }
    job = add_command(
        "job", _job, (), "run one job on a folder of Parquet inputs", **help_kwargs
    )
    job.add_argument("name", choices=jobs(), metavar="name")
    job.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="such as as_of=2026-04-01",
    )

    score = add_command(
        "score",
        _score,
        (WAREHOUSE_ENV_VAR,),
        "apply a saved model without training it again",
    )
    score.add_argument(
        "model", choices=[churn.MODEL_NAME, forecast.MODEL_NAME, clusters.MODEL_NAME]
    )
    score.add_argument(
        "--as-of", type=date.fromisoformat, default=datetime.now(timezone.utc).date()
    )

    for subparser in (job, score):
        subparser.add_argument(
            "data_dir",
            help="a folder of Parquet inputs, or the database that `run` fills",
        )
    for subparser in (report, table, sql, period, changes, rejects, job, score):
        subparser.add_argument(
            "--output",
            help="write all rows as Parquet to this new folder instead of showing some",
        )

    add_command(
        "superseded",
        _superseded,
        storage_env_vars,
        "list the folders of table versions that are no longer read",
    )
    summary = "compact all tables, and list the folders that are safe to delete"
    maintain = add_command("maintain", _maintain, (WAREHOUSE_ENV_VAR,), summary)
    maintain.add_argument(
        "--retention-hours",
        type=float,
        default=168,
        help="how long superseded data must stay",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    options = parser.parse_args(argv)
    if missing_env_vars := [
        env_var for env_var in options.needs if not os.environ.get(env_var)
    ]:
        parser.error(f"set {' and '.join(missing_env_vars)} in the environment")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("airtally").setLevel(logging.INFO)

    try:
        result = options.action(start_session(), options)
    except DeliveryRefused as error:
        raise SystemExit(
            f"The run is refused, and no table has changed: {error}"
        ) from None
    if options.output:
        result.write.parquet(options.output)
    elif result is not None:
        result.show(truncate=40)
