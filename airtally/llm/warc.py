"""WARC records (ISO 28500) in a content-addressed archive.

An archive is a directory with two Parquet tables. ``payloads`` stores deduplicated payloads, keyed by SHA-256 digest.
``headers`` stores each record's raw bytes up to the payload (its WARC and HTTP headers) and the payload digest.
Joining the two reconstructs the original records byte for byte.
"""

from __future__ import annotations

import gzip
import io
import re
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    least,
    lit,
    lower,
    md5,
    nullif,
    octet_length,
    raise_error,
    regexp_extract,
    replace,
    sha2,
    substr,
    substring_index,
    when,
)

from airtally.llm.exact_dedup import DuplicateFilter
from airtally.llm.rows import (
    salted_join,
    materialize_and_release_shuffles,
    use_small_batches,
    with_group_totals,
)

_BLANK_LINE = "\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PAGE_URN = "urn:airtally:page:"

# Percent-encodings for characters that would terminate a header field or split a URL.
_URL_ESCAPES = {"\r": "%0D", "\n": "%0A", "\t": "%09", " ": "%20"}

_CONTENT_LENGTH_PATTERN = re.compile(
    rb"\r\ncontent-length:[ \t]*(\d+)[ \t]*\r\n", re.IGNORECASE
)


def _leading_sections(record: Column, count: int) -> Column:
    """Return the bytes before the record's ``count``-th blank line. Casting between binary and string is lossless."""
    return substring_index(record.cast("string"), _BLANK_LINE, count)


def extract_header_field(record: Column, name: str) -> Column:
    """Return the value of a WARC header field, or null if it is missing or empty."""
    value = regexp_extract(
        _leading_sections(record, 1), rf"(?i)\r\n{name}:[ \t]*([^\r\n]*)", 1
    )
    return nullif(value, lit(""))


def extract_page_id(record_id: Column) -> Column:
    """Parse the page ID from a record ID generated by ``archive_pages``. Return null for any other ID."""
    return regexp_extract(record_id, rf"^<{_PAGE_URN}(-?\d+)>$", 1).try_cast("long")


def _header_length(record: Column) -> Column:
    """Return the payload offset: the length of the WARC header plus the HTTP header, if present."""
    is_http = lower(extract_header_field(record, "Content-Type")).startswith(
        "application/http"
    )
    length = octet_length(
        when(is_http, _leading_sections(record, 2)).otherwise(
            _leading_sections(record, 1)
        )
    ) + len(_BLANK_LINE)
    return least(length, F.length(record) - len(_BLANK_LINE))


def extract_payload(record: Column) -> Column:
    """Return the record's inline payload bytes, which are empty for a revisit record."""
    start = _header_length(record)
    return substr(record, start + 1, F.length(record) - len(_BLANK_LINE) - start)


def _write_archive(
    headers: DataFrame,
    payloads: DataFrame,
    duplicate_filter: DuplicateFilter,
    path: str,
) -> None:
    """Write headers and deduplicated payloads, shuffling only candidate duplicates. Fail on a digest collision."""
    unique, candidates = duplicate_filter.split(
        payloads.select(sha2("payload", 256).alias("digest"), "payload"), col("digest")
    )
    collision_error = raise_error(
        concat(lit("Different payloads have the digest "), "digest")
    )
    deduplicated = candidates.groupBy("digest").agg(
        when(F.min("payload") == F.max("payload"), F.min("payload"))
        .otherwise(collision_error)
        .alias("payload")
    )
    # Write headers last so that no stored header references an unwritten payload.
    unique.unionByName(deduplicated).write.parquet(
        f"{path}/payloads", compression="zstd"
    )
    headers.select("header", "digest", "has_payload").write.parquet(
        f"{path}/headers", compression="zstd"
    )


def _header_line(name: str, value: Column | str) -> Column:
    """Format a header line. A null value yields null, which ``concat_ws`` skips."""
    return concat(lit(f"{name}: "), lit(value).cast("string"))


def _page_header(date: str) -> Column:
    def format_record_id(name: Column) -> Column:
        return concat(lit(f"<{_PAGE_URN}"), name, lit(">"))

    url = coalesce("url", lit("about:blank"))
    for character, escape in _URL_ESCAPES.items():
        url = replace(url, lit(character), lit(escape))
    fallback_id = concat(lit("unnamed-"), md5(concat(url, "digest")))
    http_lines = [
        _header_line("Content-Type", "text/html; charset=utf-8"),
        _header_line("Content-Length", col("size")),
    ]
    http_header = concat(
        concat_ws("\r\n", lit("HTTP/1.1 200 OK"), *http_lines), lit(_BLANK_LINE)
    )
    is_response = col("has_payload")
    warc_lines = [
        lit("WARC/1.1"),
        _header_line("WARC-Type", when(is_response, "response").otherwise("revisit")),
        _header_line(
            "WARC-Record-ID",
            format_record_id(coalesce(col("page_id").cast("string"), fallback_id)),
        ),
        _header_line("WARC-Date", date),
        _header_line("WARC-Target-URI", url),
        _header_line("WARC-Payload-Digest", concat(lit("sha256:"), "digest")),
        _header_line("WARC-Profile", when(~is_response, _REVISIT_PROFILE)),
        _header_line(
            "WARC-Refers-To",
            when(~is_response, format_record_id(col("first_id").cast("string"))),
        ),
        _header_line("Content-Type", "application/http; msgtype=response"),
        _header_line(
            "Content-Length",
            octet_length(http_header) + when(is_response, col("size")).otherwise(0),
        ),
    ]
    return concat(concat_ws("\r\n", *warc_lines), lit(_BLANK_LINE), http_header).cast(
        "binary"
    )


def archive_pages(
    pages: DataFrame,
    path: str,
    date: str = "1970-01-01T00:00:00Z",
    min_revisit_bytes: int = 100,
) -> None:
    """Write a new archive with one record for each row of ``page_id``, ``url`` and ``html``, captured at ``date``.

    The payload is the UTF-8 HTML, or empty if that is null. Among identical payloads of at least
    ``min_revisit_bytes``, the lowest ``page_id`` becomes the response record and the rest become revisit records;
    smaller payloads are always responses. Duplicate rows produce duplicate records. Null IDs sort last and are never
    referenced. Null URLs are written as ``about:blank``, and whitespace in URLs is percent-encoded. Other columns
    are ignored. Empty input produces an empty archive.
    """
    payload = coalesce("html", lit("")).cast("binary")
    digest = sha2(payload, 256).alias("digest")
    size = F.length(payload).cast("long").alias("size")
    page_metadata = materialize_and_release_shuffles(
        pages.select("page_id", "url", digest, size)
    )
    duplicate_filter = DuplicateFilter.of(page_metadata, col("digest"))
    unique, candidates = duplicate_filter.split(page_metadata, col("digest"))
    headers = (
        unique.withColumn("first_id", col("page_id"))
        .unionByName(
            with_group_totals(
                candidates, "digest", "page_id", first_id=("min", "page_id")
            )
        )
        .withColumn(
            "has_payload", expr(f"size < {min_revisit_bytes} OR page_id <=> first_id")
        )
        .withColumn("header", _page_header(date))
    )
    _write_archive(
        headers, pages.select(payload.alias("payload")), duplicate_filter, path
    )


def archive_records(records: DataFrame, path: str) -> None:
    """Write a new archive from complete WARC records of any type in the binary column ``record``.

    A revisit record is linked to its payload if it declares a hex SHA-256 digest. Null records are dropped.
    """
    record = col("record")
    parsed = records.where(record.isNotNull()).select(
        substr(record, lit(1), _header_length(record)).alias("header"),
        extract_payload(record).alias("payload"),
    )
    is_revisit = lower(extract_header_field(col("header"), "WARC-Type")).eqNullSafe(
        "revisit"
    )
    parsed = parsed.withColumn("has_payload", ~is_revisit | (F.length("payload") > 0))
    declared_digest = lower(extract_header_field(col("header"), "WARC-Payload-Digest"))
    referenced_digest = coalesce(
        regexp_extract(declared_digest, "^sha-?256:([0-9a-f]{64})$", 1), lit("")
    )
    digest = when(col("has_payload"), sha2("payload", 256)).otherwise(referenced_digest)
    headers = materialize_and_release_shuffles(
        parsed.select("header", digest.alias("digest"), "has_payload")
    )
    duplicate_filter = DuplicateFilter.of(headers.where("has_payload"), col("digest"))
    _write_archive(headers, parsed.where("has_payload"), duplicate_filter, path)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read each original ``record`` and its ``payload``. Revisits get the referenced payload, or null if not stored.

    Each payload is verified against its digest. The query fails if a payload is corrupt, or missing for a record
    that originally contained it. The join is salted to handle skew from very common payloads.
    """
    headers = spark.read.schema(
        "header binary, digest string, has_payload boolean"
    ).parquet(f"{path}/headers")
    payloads = spark.read.schema("digest string, payload binary").parquet(
        f"{path}/payloads"
    )
    is_valid = coalesce(sha2("payload", 256) == col("digest"), ~col("has_payload"))
    integrity_error = raise_error(
        concat(lit("The archive's payload is missing or damaged: "), "digest")
    )
    joined = salted_join(headers, payloads, "digest", "header", "left")
    verified = joined.withColumn(
        "payload", when(is_valid, col("payload")).otherwise(integrity_error)
    )
    inline_payload = when(col("has_payload"), col("payload")).otherwise(lit(b""))
    return verified.select(
        concat("header", inline_payload, lit(_BLANK_LINE.encode())).alias("record"),
        "payload",
    )


def write_warc_files(records: DataFrame, path: str, compression: str = "gzip") -> None:
    """Write the ``record`` column to a new directory as standard WARC files, one per task.

    ``compression`` is ``"gzip"`` or ``"none"``.
    """
    bodies = records.selectExpr(
        f"STRING(substr(record, 1, length(record) - {len(_BLANK_LINE)}))"
    ).dropna()
    bodies.write.text(path, compression=compression, lineSep=_BLANK_LINE)


def _iter_records(stream: BinaryIO, file_path: str) -> Iterator[bytes]:
    while header := stream.readline():
        while not header.endswith(_BLANK_LINE.encode()) and (line := stream.readline()):
            header += line
        length_match = _CONTENT_LENGTH_PATTERN.search(header)
        if not header.startswith(b"WARC/") or not length_match:
            raise ValueError(f"{file_path} holds something that is no WARC record")
        body = stream.read(int(length_match[1]) + len(_BLANK_LINE))
        if body[int(length_match[1]) :] != _BLANK_LINE.encode():
            raise ValueError(f"{file_path} holds a record that is cut off")
        yield header + body


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files into a ``record`` column. A malformed file fails the query.

    Each task loads one whole file at a time in its stored form, so a file must fit in executor memory.
    """

    def parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for file_path, content in (
            file for batch in batches for file in zip(batch["path"], batch["content"])
        ):
            data = content.as_py()
            stream = (
                gzip.open(io.BytesIO(data))
                if data.startswith(b"\x1f\x8b")
                else io.BytesIO(data)
            )
            for record in _iter_records(stream, file_path.as_py()):
                buffer.append(record)
                if (buffered_bytes := buffered_bytes + len(record)) >= 1 << 22:
                    yield pa.record_batch({"record": buffer})
                    buffer, buffered_bytes = [], 0
        if buffer:
            yield pa.record_batch({"record": buffer})

    use_small_batches(spark)
    return (
        spark.read.format("binaryFile")
        .load(path)
        .select("path", "content")
        .mapInArrow(parse_files, "record binary")
    )
