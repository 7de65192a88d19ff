"""Helpers for testing with small corpora. All texts are synthetic."""

from __future__ import annotations

import re
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Names that operators use for their own intermediate or output columns.
CONFLICTING_COLUMN_NAMES = (
    "row hash word bits digest count salt slice key start length data state spans found doc draw first copies size"
    " rate weight source_key fewest set_id component n_shingles summary score label tags place body stop a.b"
).split()


def make_df(
    spark: SparkSession, rows, schema: str = "doc_id long, text string"
) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema)).coalesce(
        3
    )


def with_conflicting_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    names = [
        name
        for name in dict.fromkeys((*CONFLICTING_COLUMN_NAMES, *extra_names))
        if name not in df.columns
    ]
    return df.withColumns({name: lit("extra") for name in names})


def random_words(random: Random, count: int, vocabulary: int = 5000) -> list[str]:
    return [f"w{random.randrange(vocabulary)}" for _ in range(count)]


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def alphanumeric_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def spaced_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))


def shingle_set(words: list[str], width: int) -> frozenset:
    starts = range(max(len(words) - width + 1, 1)) if words else ()
    return frozenset(tuple(words[start : start + width]) for start in starts)


def sort_rows(rows) -> list[tuple]:
    """Return the rows as a sorted list of tuples, with nulls first."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def get_plan_operators(df: DataFrame, capsys) -> list[str]:
    capsys.readouterr()
    df.explain("formatted")
    return re.findall(r"^\(\d+\) (\w+)", capsys.readouterr().out, re.MULTILINE)


def is_native(operators: list[str]) -> bool:
    return not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", " ".join(operators)
    )
