"""Reading time text and cutting instants into UTC periods.

Everything here counts from the Unix epoch, so results don't depend on the time zone of the
session or the machine. Arguments are column names or SQL expressions.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Lengths of time in microseconds, the resolution of a timestamp.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Readable time text: date, clock time, optional fraction, optional zone of at most 14 hours.
TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(?:\.\d{1,6})?"
    r"(?:Z|[+-](?:(?:0\d|1[0-3]):[0-5]\d|14:00))?\z"
)


def parse_time(text: str) -> Column:
    """The instant that time text names, UTC unless it gives a zone; null if it is unreadable.

    A cast alone would accept padding, short fields and zone names, and would assume the session's
    zone. Most text is a bare date and clock time, for which a look at four bytes leaves the cast no
    such freedom. Sparing those rows the pattern and the zone lookup halves the cost of a session scan.
    """

    def byte(position: int) -> str:
        return f"substr(BINARY({text}), {position}, 1)"

    bare = f"""
        octet_length({text}) = 19 AND {text} >= '0001'
        AND {byte(5)} = BINARY('-') AND {byte(14)} = BINARY(':') AND {byte(17)} = BINARY(':')
        AND {byte(19)} >= BINARY('0') AND {byte(19)} <= BINARY('9')"""
    since_epoch = (
        f"try_cast({text} AS TIMESTAMP_NTZ) - TIMESTAMP_NTZ'1970-01-01 00:00:00'"
    )
    has_zone = f"endswith({text}, 'Z') OR {byte(-6)} IN (BINARY('+'), BINARY('-'))"
    return expr(f"""
        CASE WHEN {bare} THEN timestamp_seconds(BIGINT({since_epoch}))
             WHEN {text} RLIKE r'{TIMESTAMP_PATTERN}'
             THEN try_cast({text} || IF({has_zone}, '', 'Z') AS TIMESTAMP) END""")


def period_number(instant: str, length: int) -> Column:
    """The number of the period of ``length`` microseconds, counted from the epoch, that holds the instant."""
    return expr(
        f"(unix_micros({instant}) - pmod(unix_micros({instant}), {length})) DIV {length}"
    )


def _utc_date_sql(instant: str) -> str:
    return f"date_from_unix_date(INT(floor(unix_seconds({instant}) / 86400)))"


def utc_date(instant: str) -> Column:
    """The UTC calendar date of an instant."""
    return expr(_utc_date_sql(instant))


def utc_month(instant: str) -> Column:
    """The first day of the instant's UTC month."""
    return expr(f"trunc({_utc_date_sql(instant)}, 'MONTH')")


def utc_hour(instant: str) -> Column:
    """The beginning of the instant's UTC hour."""
    return expr(
        f"timestamp_micros(unix_micros({instant}) - pmod(unix_micros({instant}), {HOUR}))"
    )


def utc_midnight(day: date) -> Column:
    """The instant at which a UTC date begins, as a literal that scans can filter on."""
    return expr(f"TIMESTAMP'{day.isoformat()} 00:00:00Z'")


def days_before(day: date, instant: str) -> Column:
    """``day`` minus the instant's UTC date: 1 for the day before, 0 or less from ``day`` on."""
    return expr(f"datediff(DATE'{day.isoformat()}', {_utc_date_sql(instant)})")


def month_number(day: str) -> Column:
    """Calendar months from January 1970 to a date, so that consecutive months differ by one."""
    return expr(f"(year({day}) - 1970) * 12 + month({day}) - 1")


def month_start(number: str) -> Column:
    """The first day of the month that ``month_number`` gave this number."""
    return expr(f"add_months(DATE'1970-01-01', {number})")


def elapsed_seconds(start: str, end: str) -> Column:
    """Whole seconds from start to end: 0 if the end is not later, null if either is null."""
    return expr(
        f"IF({end} <= {start}, 0, (unix_micros({end}) - unix_micros({start})) DIV {SECOND})"
    )
