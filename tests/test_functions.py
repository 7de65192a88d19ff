"""Test column functions against hand-computed values. Names and malformed strings are synthetic."""

import re
from datetime import date, datetime, timezone
from decimal import Decimal
from itertools import combinations, product

import pytest
from pyspark.sql.types import DecimalType, LongType

from airtally.functions import fields, text, times
from airtally.functions.rules import STANDARD_RULES, BusinessRules
from tests.support import at, collect_sorted_rows


@pytest.fixture
def evaluate(spark):
    """Return a helper that evaluates a column expression and maps each input (a scalar or tuple) to its result."""

    def evaluate_column(column, inputs, schema="x string"):
        rows = [
            (index, *(row if isinstance(row, tuple) else [row]))
            for index, row in enumerate(inputs)
        ]
        df = spark.createDataFrame(rows, f"position int, {schema}").select(
            "position", column.alias("result")
        )
        return dict(zip(inputs, (result for _, result in collect_sorted_rows(df))))

    return evaluate_column


def test_parse_time_accepts_valid_timestamps(evaluate):
    expected = {
        "2025-03-09 02:30:00": at("2025-03-09 02:30:00"),
        "2025-03-09T02:30:00.5": at("2025-03-09 02:30:00.500"),
        "2024-02-29T23:59:59.999999Z": at("2024-02-29 23:59:59.999999"),
        "2025-01-01 00:30:00+01:00": at("2024-12-31 23:30:00"),
        "2025-01-01 00:00:00.25-00:30": at("2025-01-01 00:30:00.250"),
        "2025-01-01 14:00:00+14:00": at("2025-01-01 00:00:00"),
        "1969-12-31 23:59:59": at("1969-12-31 23:59:59"),
        "0001-01-02 00:00:00": at("0001-01-02 00:00:00"),
        "9999-12-30 23:59:59": at("9999-12-30 23:59:59"),
    }
    assert evaluate(times.parse_time("x"), expected) == expected


def test_parse_time_returns_null_for_invalid_timestamps(evaluate):
    suffixes = [
        "z",
        "+01",
        "+0100",
        "+01:60",
        "-14:01",
        "+15:00",
        " +01:00",
        "\n",
        ".1234567",
    ]
    invalid = [
        None,
        "",
        "epoch",
        "2025-02-29 10:00:00",
        *(f"2025-01-01 10:00:00{suffix}" for suffix in suffixes),
    ]
    assert set(evaluate(times.parse_time("x"), invalid).values()) == {None}


def test_parse_time_fast_path_matches_strict_parsing(evaluate):
    def parse_strict(candidate):
        try:
            matches_format = re.fullmatch(
                r"\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d", candidate, re.ASCII
            )
            return (
                datetime(*map(int, re.findall(r"\d+", candidate)))
                if matches_format
                else None
            )
        except ValueError:
            return None

    candidates = set()
    for sample in ("2011-11-11 11:11:11", "2011-1-1 1:11:11:11"):
        for (i, j), (char_i, char_j) in product(
            combinations(range(19), 2), product("06 -:T+.Z\x7f", repeat=2)
        ):
            candidates.add(
                sample[:i] + char_i + sample[i + 1 : j] + char_j + sample[j + 1 :]
            )
    assert evaluate(times.parse_time("x"), candidates) == {
        candidate: parse_strict(candidate) for candidate in candidates
    }


def test_periods_use_utc_and_round_down_before_epoch(evaluate):
    month_end = datetime(2025, 1, 31, 23, 59, 59, 999999, timezone.utc)
    next_month_start = datetime(2025, 2, 1, tzinfo=timezone.utc)
    before_epoch = datetime(1969, 12, 31, 23, 59, 59, 500000, timezone.utc)
    timestamps = [month_end, next_month_start, before_epoch]

    def get_results(column):
        return list(evaluate(column, timestamps, "x timestamp").values())

    assert get_results(times.utc_date("x")) == [
        date(2025, 1, 31),
        date(2025, 2, 1),
        date(1969, 12, 31),
    ]
    assert get_results(times.utc_month("x")) == [
        date(2025, 1, 1),
        date(2025, 2, 1),
        date(1969, 12, 1),
    ]
    assert get_results(times.utc_hour("x")) == [
        at("2025-01-31 23:00"),
        at("2025-02-01 00:00"),
        at("1969-12-31 23:00"),
    ]
    assert get_results(times.period_number("x", times.DAY)) == [20119, 20120, -1]


def test_title_case(evaluate):
    expected = {
        None: None,
        "": "",
        "mary-jane o'neil": "Mary-Jane O'neil",
        " ÀDÉ\xa0ọlá\tbọ́la ": " Àdé\xa0Ọlá\tBọ́la ",
        "2nd (lagos)a.b_c\\d=e": "2nd (Lagos)A.B_C\\D=e",
        "ßeta STRAßE": "SSeta Straße",
        "𐐨𐐀 😀x": "𐐀𐐨 😀x",
    }
    assert evaluate(text.title_case("x"), expected) == expected


def test_case_conversion_ignores_jvm_locale(spark, evaluate):
    locale = spark._jvm.java.util.Locale
    original_locale = locale.getDefault()
    locale.setDefault(locale.forLanguageTag("tr"))
    try:
        assert evaluate(text.title_case("x"), ["ibẹ BISI"]) == {"ibẹ BISI": "Ibẹ Bisi"}
    finally:
        locale.setDefault(original_locale)


def test_normalize_currency(evaluate):
    expected = dict.fromkeys(
        [None, " ngn ", "\tNAIRA", "\xa0Nigerian Naira\u3000"], "NGN"
    )
    expected |= {
        " usd": "USD",
        "nigerian  naira": "NIGERIAN  NAIRA",
        "₦": "₦",
        "": "",
        " \t": "",
        "\u200bx": "\u200bX",
    }
    assert evaluate(text.normalize_currency("x"), expected) == expected


def test_normalize_text(evaluate):
    expected = {"\u2003 Adé\t\n OLA\x85": "adé ola", " \xa0": "", None: None}
    assert evaluate(text.normalize_text("x"), expected) == expected


def test_split_fields(evaluate):
    long_field = '"' + 'a"",' * 50_000 + '"'
    expected = {
        "": [""],
        "a,, b\\,": ["a", "", " b\\", ""],
        '"a,b","say ""hi""","",': ['"a,b"', '"say ""hi"""', '""', ""],
        long_field: [long_field],
        **dict.fromkeys(
            ['a"b,c', '"a"b,c', '"a,b', ' "a",b', '"a\\"b"', long_field[:-1]]
        ),
    }
    assert evaluate(fields.split_fields("x"), expected) == expected


def test_missing_markers_match_exactly(evaluate):
    non_markers = ["na", " NA", "none", "0"]
    expected = dict.fromkeys(["", *fields.MISSING_MARKERS]) | {
        value: value for value in non_markers
    }
    assert evaluate(fields.null_if_missing("x"), expected) == expected


def test_integer_cast(evaluate):
    expected = {"42": 42, "42.0": 42, "-007": -7, "9" * 18: 10**18 - 1}
    expected |= dict.fromkeys(
        ["9" * 19, "42.00", "42.5", "+42", " 42", "42\n", "4e2", "-", "٤٢"]
    )
    assert evaluate(fields.try_cast_field("x", LongType()), expected) == expected


def test_decimal_cast_rounds_half_away_from_zero_to_two_places(evaluate):
    valid_cases = {
        "5.5": "5.50",
        "0.005": "0.01",
        "-0.005": "-0.01",
        "99999999.994": "99999999.99",
    }
    valid_cases |= {
        "0" * 60 + "1": "1",
        "0.004" + "9" * 60: "0",
        "1." + "5" * 60: "1.56",
    }
    expected = {raw: Decimal(value) for raw, value in valid_cases.items()}
    expected |= dict.fromkeys(
        ["99999999.995", "9" * 60, "1e2", ".5", "5.", "+5", "5 ", "1,5"]
    )
    assert (
        evaluate(fields.try_cast_field("x", DecimalType(10, 2)), expected) == expected
    )


def test_session_type_boundaries(evaluate):
    expected = {
        0: "short",
        59: "short",
        60: "medium",
        299: "medium",
        300: "long",
        None: "long",
    }
    assert (
        evaluate(STANDARD_RULES.session_type(), expected, "session_duration_sec bigint")
        == expected
    )


def test_segment_boundaries(evaluate):
    expected = {
        1e6: "Low Value",
        1e6 + 0.01: "Mid Value",
        5e6: "Mid Value",
        5e6 + 0.01: "High Value",
    }
    assert (
        evaluate(STANDARD_RULES.segment(), expected, "total_revenue double") == expected
    )
    assert evaluate(
        BusinessRules(mid_value_above=10).segment(), [11.0], "total_revenue double"
    ) == {11.0: "Mid Value"}


def test_churn_boundaries(evaluate):
    schema = "total_sessions bigint, total_revenue double, account_age_days int"
    customers = [(4, 999.99, 31), (4, 999.99, 30), (5, 999.99, 31), (4, 1000.0, 31)]
    assert list(evaluate(STANDARD_RULES.at_risk(), customers, schema).values()) == [
        True,
        True,
        False,
        False,
    ]
    at_risk_with_grace = STANDARD_RULES.at_risk(spare_new_accounts=True)
    assert list(evaluate(at_risk_with_grace, customers, schema).values()) == [
        True,
        False,
        False,
        False,
    ]


def test_mismatch_boundaries(evaluate):
    expected = {
        (10000.01, 499.99): True,
        (10000.0, 499.99): False,
        (10000.01, 500.0): False,
    }
    assert (
        evaluate(
            STANDARD_RULES.mismatch(),
            expected,
            "total_data_used_mb double, total_revenue double",
        )
        == expected
    )
