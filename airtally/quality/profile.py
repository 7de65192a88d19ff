"""Column profiling and daily volume checks for the stored tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from airtally.activity import filter_started_sessions
from airtally.functions.times import DAY, period_number
from airtally.functions.totals import named_columns
from airtally.operators.frames import union_all
from airtally.operators.periods import fill_gaps
from airtally.schemas import BILLING, SESSIONS
from airtally.sources.scratch import materialize

# To be flagged, a daily count must also differ from the baseline by more than this many Poisson
# standard deviations. This avoids false positives from random noise at low volumes.
_OUTLIER_STDDEVS = 4


def _profile_column(
    df: DataFrame, table_name: str, column: str, is_text: bool
) -> DataFrame:
    value_counts = df.groupBy(*named_columns(value=column)).agg(
        *named_columns(holders="count(*)")
    )
    return value_counts.select(
        *named_columns(
            table_name=f"'{table_name}'",
            column_name=f"'{column}'",
            row_count="coalesce(sum(holders), 0)",
            null_count="coalesce(sum(holders) FILTER (WHERE value IS NULL), 0)",
            distinct_count="count(value)",
            top_value_rows="coalesce(max(holders) FILTER (WHERE value IS NOT NULL), 0)",
            empty_count=(
                "coalesce(sum(holders) FILTER (WHERE value = ''), 0)"
                if is_text
                else "BIGINT(NULL)"
            ),
            max_length="max(length(value))" if is_text else "INT(NULL)",
        )
    )


def profile_table(df: DataFrame, table_name: str) -> DataFrame:
    """Return row, null, distinct and top-value counts per column, plus empty count and max length for strings.

    Each column is aggregated separately. Parquet is columnar, so no data is read twice, and the
    shuffled rows are narrower than with a single aggregation over all columns.
    """
    return union_all(
        _profile_column(df, table_name, column, is_text=data_type == "string")
        for column, data_type in df.dtypes
    )


def check_daily_volumes(
    billing: DataFrame,
    sessions: DataFrame,
    as_of: date | None = None,
    weeks: int = 5,
    factor: int = 2,
) -> DataFrame:
    """Compare each source's record count per UTC day with that weekday's median over the previous ``weeks`` weeks.

    ``finding`` is 'drop' or 'surge' where the two differ by more than a factor of ``factor``, and otherwise null.
    A drop indicates an outage or a missing file, which produces no invalid records and makes customers
    appear inactive. A surge indicates unusual traffic, or duplicate records logged under new ids.
    Days with no records are zero-filled up to the last day of either source or the day before ``as_of``,
    whichever is later, so an ongoing outage is detected too.
    """
    events = union_all(
        [
            billing.selectExpr(
                f"'{BILLING.name}' AS source", "transaction_date AS occurred_at"
            ),
            filter_started_sessions(sessions).selectExpr(
                f"'{SESSIONS.name}' AS source", "started_at AS occurred_at"
            ),
        ]
    )
    daily_counts = events.groupBy(
        "source", *named_columns(day=period_number("occurred_at", DAY))
    ).agg(*named_columns(records="count(*)"))
    daily_counts = materialize(daily_counts)
    yesterday = f"unix_date(DATE'{as_of.isoformat()}') - 1" if as_of else "NULL"
    (last_day,) = daily_counts.selectExpr(f"greatest(max(day), {yesterday})").first()
    weekday_window = f"PARTITION BY source, pmod(day, 7) ORDER BY day ROWS BETWEEN {weeks} PRECEDING AND 1 PRECEDING"
    finding = f"""
        CASE WHEN abs(records - usual_records) <= {_OUTLIER_STDDEVS} * sqrt(greatest(records, usual_records)) THEN NULL
             WHEN records * {factor} < usual_records THEN 'drop'
             WHEN records > usual_records * {factor} THEN 'surge' END"""
    return (
        fill_gaps(daily_counts, "day", ["source"], through=last_day)
        .fillna(0, ["records"])
        .selectExpr(
            "source",
            "date_from_unix_date(INT(day)) AS event_date",
            "records",
            f"percentile(records, 0.5) OVER ({weekday_window}) AS usual_records",
        )
        .selectExpr("*", f"{finding} AS finding")
    )
