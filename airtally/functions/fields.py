"""Split CSV lines into fields and cast them to their declared types.

Spark's CSV reader silently repairs malformed quoting and supports only one null marker,
so it cannot identify invalid input records. Arguments are column names or SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr
from pyspark.sql.types import DataType, DecimalType, LongType, StringType, TimestampType

from airtally.functions.times import parse_time

# Null markers written by export tools, in addition to the empty string.
MISSING_MARKERS = (
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Matches a quoted or unquoted field. Possessive quantifiers avoid a stack overflow on long fields.
FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^,"]*+)'

# Integers may end in ".0", which is how spreadsheets export a column that has blanks.
INTEGER_PATTERN = r"\A-?\d{1,18}(?:\.0)?\z"
DECIMAL_PATTERN = r"\A-?\d++(?:\.\d++)?\z"


def split_fields(line: str) -> Column:
    """Split a CSV line into fields, preserving quotes. Return null if the quoting is malformed."""
    return expr(rf"""
        CASE WHEN NOT contains({line}, '"') THEN split({line}, ',')
             WHEN {line} RLIKE r'\A{FIELD_PATTERN}(?:,{FIELD_PATTERN})*+\z'
             THEN regexp_extract_all({line} || ',', r'\G({FIELD_PATTERN}),') END""")


def unquote(field: str) -> Column:
    """Strip the enclosing quotes from a well-formed field and unescape doubled quotes."""
    inner = f"substr({field}, 2, length({field}) - 2)"
    return expr(
        f"""IF(startswith({field}, '"'), replace({inner}, '""', '"'), {field})"""
    )


def null_if_missing(value: str) -> Column:
    """Replace empty strings and missing-value markers with null."""
    markers = ", ".join(f"'{marker}'" for marker in ("", *MISSING_MARKERS))
    max_length = max(map(len, MISSING_MARKERS))
    return expr(
        f"IF(octet_length({value}) <= {max_length} AND {value} IN ({markers}), NULL, {value})"
    )


def try_cast_field(value: str, data_type: DataType) -> Column:
    """Cast a field value to ``data_type``, returning null if it is invalid for that type."""
    if isinstance(data_type, StringType):
        return expr(value)
    if isinstance(data_type, TimestampType):
        return parse_time(value)
    if isinstance(data_type, LongType):
        pattern = INTEGER_PATTERN
        cast_sql = f"BIGINT(substring_index({value}, '.', 1))"
    elif isinstance(data_type, DecimalType):
        pattern = DECIMAL_PATTERN
        cast_sql = f"try_cast({value} AS {data_type.simpleString()})"
    else:
        raise TypeError(f"CSV fields cannot be read as {data_type.simpleString()}")
    return expr(f"CASE WHEN {value} RLIKE r'{pattern}' THEN {cast_sql} END")
