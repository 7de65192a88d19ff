"""A five-stage pipeline that turns raw documents into a shuffled training mixture.

Each stage takes a SparkSession, the previous stage's output and the directory of input tables.
Every stage handles nulls, empty and very long texts, duplicate rows, extra columns and empty input; see its
operator's docstring for details. All stages except the last only filter rows, without modifying them.

    spark-submit corpus_pipeline.py INPUT_FOLDER NEW_OUTPUT_FOLDER
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from airtally.llm.decontamination import drop_contaminated
from airtally.llm.exact_dedup import drop_exact_duplicates
from airtally.llm.jaccard_join import drop_near_duplicates
from airtally.llm.jobs import read_table
from airtally.llm.language_id import filter_identified, train_languages
from airtally.llm.mixing import mix_sources
from airtally.llm.rows import materialize_and_release_shuffles
from airtally.session import start_session


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language identifier on the documents' own labels, and drop texts that clearly match no known language."""
    return filter_identified(docs, train_languages(docs))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping the document with the highest ID."""
    return drop_exact_duplicates(docs)


def jaccard_join(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (Jaccard >= 0.8 on five-word shingles), keeping the lowest ID per connected component."""
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def benchmark_decontamination(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain at least 80% of a benchmark item's five-word shingles."""
    return drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark"), width=5, threshold=0.8
    )


def source_mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample a shuffled mixture the same size as the input, weighting each source by the square root of its size."""
    return mix_sources(docs, temperature=2.0)


STAGES = [
    ("language_id", language_id),
    ("exact_dedup", exact_dedup),
    ("jaccard_join", jaccard_join),
    ("benchmark_decontamination", benchmark_decontamination),
    ("source_mixture", source_mixture),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing intermediate results to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, last_stage) = STAGES
    for _, stage in filter_stages:
        docs = materialize_and_release_shuffles(stage(spark, docs, sf_dir))
    return last_stage(spark, docs, sf_dir)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a shuffled training mixture."
    )
    parser.add_argument(
        "input", help="a folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the mixture")
    options = parser.parse_args()
    run(start_session("corpus-pipeline"), options.input).write.parquet(options.output)
