"""Revenue conversion to the home currency. All other revenue totals sum unconverted amounts."""

from __future__ import annotations

from pyspark.sql import DataFrame

from airtally.activity import filter_non_null_customer
from airtally.functions.rules import STANDARD_RULES, BusinessRules
from airtally.functions.text import HOME_CURRENCY, normalize_currency
from airtally.functions.times import DAY, period_number, utc_month
from airtally.functions.totals import named_columns, sum_or_zero
from airtally.operators.skew import LookupTable


def forward_fill_daily_rates(rates: DataFrame) -> DataFrame:
    """Return a ``rate`` per foreign ``currency`` and epoch ``day``, from its first quote to its last.

    Rows with a null date or a null or non-positive rate are dropped. Each day's quotes are deduplicated by
    highest ``rate_id``, and that rate is forward-filled until the next quote.
    """
    next_quote_day = "lead(day) OVER (PARTITION BY currency ORDER BY day)"
    return (
        rates.where("rate > 0 AND rate_date IS NOT NULL")
        .withColumn("currency", normalize_currency("currency"))
        .where(f"currency NOT IN ('', '{HOME_CURRENCY}')")
        .groupBy("currency", *named_columns(day="BIGINT(unix_date(rate_date))"))
        .agg(*named_columns(rate="max_by(rate, rate_id)"))
        .selectExpr("*", f"coalesce({next_quote_day} - 1, day) AS holds_until")
        .selectExpr("currency", "rate", "explode(sequence(day, holds_until)) AS day")
    )


def with_base_currency_amount(billing: DataFrame, rates: DataFrame) -> DataFrame:
    """Add ``amount_ngn`` using the latest rate as of the transaction's UTC day, or null if there is none.

    Because rates are forward-filled daily, the as-of join reduces to two equi-joins: one for the currency's
    last quoted day, and one for the rate on that day or the transaction day, whichever is earlier.
    """
    rate_lookup = LookupTable.of(
        forward_fill_daily_rates(rates).selectExpr(
            "struct(currency, day) AS quote", "rate"
        ),
        "quote",
    )
    last_quote_days = rate_lookup.table.groupBy(
        *named_columns(code="quote.currency")
    ).agg(*named_columns(last_day="max(quote.day)"))
    with_join_keys = billing.select(
        "*",
        *named_columns(
            code=normalize_currency("currency"),
            day=period_number("transaction_date", DAY),
        ),
    )
    with_last_day = LookupTable(last_quote_days, "code", rate_lookup.size).attach(
        with_join_keys, spread_by="transaction_id"
    )
    with_rate = rate_lookup.attach(
        with_last_day.selectExpr(
            "*", "struct(code AS currency, least(day, last_day) AS day) AS quote"
        ),
        "transaction_id",
    )
    converted_amount = f"IF(code = '{HOME_CURRENCY}', amount, round(amount * rate, 2))"
    return with_rate.selectExpr(*billing.columns, f"{converted_amount} AS amount_ngn")


def revenue_in_home_currency(
    billing: DataFrame, rates: DataFrame, rules: BusinessRules = STANDARD_RULES
) -> DataFrame:
    """Return each customer's monthly revenue as billed and in NGN, with the value segment for each overall total.

    ``unrated_transactions`` counts transactions with an amount but no rate yet; ``revenue_ngn`` excludes them.
    """
    customer_window = "OVER (PARTITION BY customer_id)"
    return (
        with_base_currency_amount(filter_non_null_customer(billing), rates)
        .groupBy("customer_id", *named_columns(month=utc_month("transaction_date")))
        .agg(
            *named_columns(
                total_revenue=sum_or_zero("amount"),
                revenue_ngn="CAST(coalesce(sum(amount_ngn), 0) AS DECIMAL(28,2))",
                unrated_transactions="count(amount) - count(amount_ngn)",
            )
        )
        .withColumn(
            "customer_segment", rules.segment(f"sum(total_revenue) {customer_window}")
        )
        .withColumn("segment_ngn", rules.segment(f"sum(revenue_ngn) {customer_window}"))
        .selectExpr("*", "customer_segment <> segment_ngn AS segment_changed")
    )
