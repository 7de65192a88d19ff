"""Test helpers for writing small input datasets and comparing results."""

from __future__ import annotations

import math
from datetime import datetime, timezone
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from airtally.definitions import load_definition, expand_includes
from airtally.sources.tables import Table

_ID = pa.int64()
_TEXT = pa.string()
_MONEY = pa.decimal128(10, 2)
_TIME = pa.timestamp("us", "UTC")
_EXTRACT_SCHEMA = pa.schema(
    {"file_name": _TEXT, "line_no": _ID, "delivered_at": _TIME, "line": _TEXT}
)

INPUT_SCHEMAS = {
    "src_customers": pa.schema(
        {
            "customer_id": _ID,
            "name": _TEXT,
            "email": _TEXT,
            "country": _TEXT,
            "created_at": _TIME,
        }
    ),
    "src_billing_transactions": pa.schema(
        {
            "transaction_id": _ID,
            "customer_id": _ID,
            "amount": _MONEY,
            "currency": _TEXT,
            "transaction_date": _TIME,
        }
    ),
    "src_network_sessions": pa.schema(
        {
            "session_id": _ID,
            "customer_id": _ID,
            "data_used_mb": _MONEY,
            "start_time": _TEXT,
            "end_time": _TEXT,
        }
    ),
    "customer_extract": _EXTRACT_SCHEMA,
    "billing_extract": _EXTRACT_SCHEMA,
    "session_extract": _EXTRACT_SCHEMA,
    "exchange_rates": pa.schema(
        {
            "rate_id": _ID,
            "rate_date": pa.date32(),
            "currency": _TEXT,
            "rate": pa.decimal128(12, 6),
        }
    ),
}


def at(text: str) -> datetime:
    """Parse an ISO timestamp for comparison with the naive UTC values from ``collect_sorted_rows``."""
    return datetime.fromisoformat(text)


def _coerce_value(value, data_type):
    if value is not None and pa.types.is_decimal(data_type):
        return Decimal(value)
    if value is not None and data_type == _TIME:
        return (at(value) if isinstance(value, str) else value).replace(
            tzinfo=timezone.utc
        )
    return value


def make_input_table(name: str, rows) -> pa.Table:
    """Build an Arrow input table from tuples. Decimals and UTC timestamps may be given as strings."""
    schema = INPUT_SCHEMAS[name]
    records = [
        {
            field.name: _coerce_value(value, field.type)
            for field, value in zip(schema, row)
        }
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def write_inputs(folder: Path, **tables) -> str:
    """Write all input tables to ``folder`` as Parquet. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name in INPUT_SCHEMAS:
        pq.write_table(
            make_input_table(name, tables.pop(name, [])), folder / f"{name}.parquet"
        )
    assert not tables, f"unknown tables: {list(tables)}"
    return str(folder)


def make_extract_rows(
    file_name: str, *lines: str, delivered: str = "2026-01-05 02:00:00"
) -> list[tuple]:
    """Build one extract row for each line of a delivered file."""
    return [
        (file_name, line_no, delivered, line)
        for line_no, line in enumerate(lines, start=1)
    ]


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run DuckDB SQL against the input tables in ``data_dir``. The SQL may include the library's definitions."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in INPUT_SCHEMAS:
            connection.register(name, pq.read_table(f"{data_dir}/{name}.parquet"))
        return connection.sql(expand_includes(statement)).to_arrow_table()


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value


def _to_arrow(result: DataFrame | pa.Table) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples sorted nulls first, with timestamps in naive UTC."""
    table = _to_arrow(result)
    column_values = [
        map(_normalize_value, table[column].to_pylist())
        for column in columns or table.column_names
    ]

    def sort_key(row):
        return [
            (value is not None, round(value, 6) if isinstance(value, float) else value)
            for value in row
        ]

    return sorted(zip(*column_values), key=sort_key)


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names and rows match, ignoring row order. Only floats are compared with a tolerance."""
    actual = _to_arrow(actual)
    expected = _to_arrow(expected)
    assert actual.column_names == expected.column_names
    for actual_row, expected_row in zip(
        collect_sorted_rows(actual), collect_sorted_rows(expected)
    ):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"\nfound  {actual_row}\nwanted {expected_row}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"found {actual.num_rows} rows, wanted {expected.num_rows}"


def assert_matches_sql_definition(
    actual: DataFrame | pa.Table, job_name: str, data_dir: str
) -> None:
    """Assert that values and types match the output of the job's SQL definition on the same inputs."""
    actual_table = _to_arrow(actual)
    expected_table = run_sql(data_dir, load_definition(job_name))
    assert_same_rows(actual_table, expected_table)
    for field, expected_field in zip(actual_table.schema, expected_table.schema):
        if pa.types.is_decimal(expected_field.type):
            assert (
                field.type.precision in (10, 20, 28)
                and field.type.scale == expected_field.type.scale
            ), field
        else:
            assert field.type == (
                _TIME
                if pa.types.is_timestamp(expected_field.type)
                else expected_field.type
            ), field


class Stopped(Exception):
    """Raised to simulate an application crash."""


def inject_write_failures(monkeypatch) -> list[str]:
    """Simulate one crash just before and one just after the commit of each write type to each table.

    A pre-commit crash leaves the data files without a ``_SUCCESS`` marker. Returns a list that records each failure.
    """
    original_write, failures = Table._write, []

    def failing_write(table, write_type, df, tag, *args):
        failure_point = f"{Path(table.path).name} {write_type}"
        already_committed = table.has_write(tag)
        result = original_write(table, write_type, df, tag, *args)
        if not already_committed and f"before {failure_point}" not in failures:
            failures.append(f"before {failure_point}")
            (max(Path(table.path).glob("write=*")) / "_SUCCESS").unlink()
            raise Stopped(failure_point)
        if f"after {failure_point}" not in failures:
            failures.append(f"after {failure_point}")
            raise Stopped(failure_point)
        return result

    monkeypatch.setattr(Table, "_write", failing_write)
    return failures


def retry_until_success(action):
    """Retry ``action`` on ``Stopped``, including when Spark wraps it in a ``StreamingQueryException``."""
    for _ in range(100):
        try:
            return action()
        except (Stopped, StreamingQueryException) as error:
            if not isinstance(error, Stopped) and "tests.support.Stopped" not in str(
                error
            ):
                raise
    raise AssertionError("the job never finished")
