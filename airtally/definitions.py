"""Reference DuckDB SQL queries that define each job's expected output.

Each package's ``sql`` directory holds one query per job, written for clarity rather than scale. Tests
compare job output against them, and analysts can use them to verify a figure on a small copy of
the data. They expect each input table as a view of the same name, and return times in UTC.

The macro ``@name(a, b)`` includes the file ``name.sql``, substituting ``a`` and ``b`` for ``$1`` and ``$2``.
"""

from __future__ import annotations

import re
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"@(\w+)\(([\w., ]*)\)")


def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_definition(name: str) -> bool:
    """Return whether the job has a reference query. Approximate, sampling and model jobs have none."""
    return name in _find_sql_files()


def load_definition(name: str, *arguments: str) -> str:
    """Load the named query, substitute its positional arguments and expand its includes."""
    sql = _find_sql_files()[name].read_text(encoding="utf-8")
    for position, argument in enumerate(arguments, start=1):
        sql = sql.replace(f"${position}", argument.strip())
    return expand_includes(sql)


def expand_includes(statement: str) -> str:
    """Recursively expand each ``@name(...)`` macro in a SQL statement."""
    return _INCLUDE_PATTERN.sub(
        lambda match: f"(\n{load_definition(match[1], *match[2].split(','))})",
        statement,
    )
