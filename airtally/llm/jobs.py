"""Jobs that run each corpus operator on a full table from a directory of Parquet inputs.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality), ``benchmark``
(item_id, text), ``pages`` (page_id, url, html) and ``conversations`` (conv_id, turn, role, text).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

from airtally.functions.totals import named_columns
from airtally.llm import warc
from airtally.llm.chat import build_prefix_examples
from airtally.llm.decontamination import find_benchmark_items
from airtally.llm.exact_dedup import find_duplicate_groups
from airtally.llm.jaccard_join import JaccardJoin
from airtally.llm.language_id import identify_languages, train_languages
from airtally.llm.licenses import scan_licenses
from airtally.llm.mixing import mix_sources
from airtally.llm.quality import score_quality, train_quality
from airtally.llm.repeated_spans import remove_repeated_spans
from airtally.operators.skew import LookupTable
from airtally.sources.scratch import new_scratch_path


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table from a Parquet file or directory."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def _in_fold(fold: int, n_folds: int) -> Column:
    return expr(f"crc32(STRING(doc_id)) % {n_folds} <=> {fold}")


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on three of four folds and flagging the other as held out."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(2, 4)
    )
    automata = train_languages(docs.where("NOT held_out"))
    return identify_languages(docs, automata).select(
        "doc_id", "held_out", "lang_pred", "score", "match_length"
    )


def jaccard_join(
    spark: SparkSession, data_dir: str, width: int = 4, threshold: float = 0.85
) -> DataFrame:
    """Assign each document to a near-duplicate cluster by Jaccard similarity."""
    return JaccardJoin.of(
        read_table(spark, data_dir, "documents"), width, threshold
    ).components()


def source_mixture(
    spark: SparkSession, data_dir: str, temperature: float = 2.0, epochs: float = 1.0
) -> DataFrame:
    """Build a shuffled training mixture, by default weighting each source by the square root of its size."""
    return mix_sources(
        read_table(spark, data_dir, "documents"), temperature=temperature, epochs=epochs
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a WARC archive, read it back and summarize each record."""
    path = new_scratch_path(spark, "archive")
    record = col("record")
    warc.archive_pages(read_table(spark, data_dir, "pages"), path)
    records = warc.read_archive(spark, path).withColumn(
        "record_type", warc.extract_header_field(record, "WARC-Type")
    )
    payload = when(col("record_type") == "revisit", col("payload")).otherwise(
        warc.extract_payload(record)
    )
    return records.withColumn("payload", payload).select(
        *named_columns(
            page_id=warc.extract_page_id(
                warc.extract_header_field(record, "WARC-Record-ID")
            ),
            payload_bytes="BIGINT(length(payload))",
            payload_digest="sha2(payload, 256)",
            record_type="record_type",
            refers_to=warc.extract_page_id(
                warc.extract_header_field(record, "WARC-Refers-To")
            ),
        )
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark items and maximum containment."""
    docs = read_table(spark, data_dir, "documents")
    benchmark = read_table(spark, data_dir, "benchmark")
    return find_benchmark_items(docs.select("doc_id", "text"), benchmark).select(
        "doc_id",
        *named_columns(
            contaminated="size(benchmark_matches) > 0",
            n_items="BIGINT(size(benchmark_matches))",
            containment="coalesce(array_max(benchmark_matches.containment), 0D)",
            items="array_join(benchmark_matches.item_id, ',')",
        ),
    )


def suffix_array_dedup(
    spark: SparkSession, data_dir: str, window: int = 200
) -> DataFrame:
    """Remove repeated spans and return each document's removal counts and a digest of the remaining bytes."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_spans(docs, window).select(
        "doc_id",
        *named_columns(
            n_bytes="BIGINT(coalesce(octet_length(text), 0))",
            n_removed="aggregate(removed_spans, 0L, (total, span) -> total + span.stop - span.start)",
            n_spans="BIGINT(size(removed_spans))",
            kept_sha256="sha2(kept_bytes, 256)",
        ),
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document in its group of exact duplicates."""
    return find_duplicate_groups(read_table(spark, data_dir, "documents"))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses mentioned in each document."""
    return scan_licenses(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).drop("text", "detections")


def quality_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.3
) -> DataFrame:
    """Score each document's quality, training on four of five folds and flagging the other as held out."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "n_chars", _in_fold(0, 5).alias("held_out")
    )
    labels = (
        read_table(spark, data_dir, "labels")
        .where(~_in_fold(0, 5))
        .selectExpr("doc_id", "quality AS label")
    )
    metadata = [expr("floor(log2(coalesce(n_chars, length(text), 0) + 1D))")]
    model = train_quality(
        LookupTable(labels, "doc_id", labels.count()).attach(docs, "n_chars", "inner"),
        metadata,
    )
    return score_quality(docs, model, metadata, threshold).select(
        "doc_id", "held_out", "score", "predicted"
    )


def chat_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one training example per assistant turn, with a loss mask over that reply."""
    return build_prefix_examples(read_table(spark, data_dir, "conversations"))
