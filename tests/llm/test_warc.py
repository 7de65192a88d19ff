"""Test lossless round trips through archives and WARC files, using synthetic pages and records."""

from hashlib import sha256

import pytest
from pyspark.sql.functions import col

from airtally.llm import warc
from tests.llm.support import make_df, sort_rows, with_conflicting_columns

SCHEMA = "page_id long, url string, html string"
EMBEDDED_WARC_HEADERS = (
    "\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\nContent-Length: 3\r\n\r\n\0é" * 3
)
HTML = [
    None,
    "",
    "x" * 99,
    "x" * 99,
    "é" * 50,
    "é" * 50,
    EMBEDDED_WARC_HEADERS,
    EMBEDDED_WARC_HEADERS,
    "<p>long</p>" * 300_000,
    *["<p>hot</p>" * 20] * 1200,
]
PAGES = [
    (page_id, f"https://site.example/{page_id}", html)
    for page_id, html in enumerate(HTML, -4)
]
PAGES += [
    PAGES[4],
    (None, None, EMBEDDED_WARC_HEADERS),
    (None, "a b\r\nWARC-Type: revisit", "y" * 100),
]


def record(record_type: str, block: bytes, *fields: str) -> bytes:
    header = "\r\n".join(
        [
            "WARC/1.0",
            f"warc-type:  {record_type}",
            *fields,
            f"Content-Length: {len(block)}",
        ]
    )
    return header.encode("latin-1") + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_warc_record(raw_record: bytes) -> tuple[dict, bytes]:
    header, rest = raw_record.split(b"\r\n\r\n", 1)
    fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
    assert rest[int(fields["Content-Length"]) :] == b"\r\n\r\n"
    return fields, rest[:-4].split(b"\r\n\r\n", 1)[1]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("pages") / "archive")
    warc.archive_pages(
        with_conflicting_columns(make_df(spark, PAGES, SCHEMA), "payload", "header"),
        path,
    )
    return path


def test_pages_round_trip_as_valid_response_or_revisit_records(spark, archive):
    id_cols = [
        warc.extract_page_id(warc.extract_header_field(col("record"), name))
        for name in ("WARC-Record-ID", "WARC-Refers-To")
    ]
    actual = []
    for raw_record, payload, page_id, refers_to in (
        warc.read_archive(spark, archive).select("*", *id_cols).collect()
    ):
        fields, http_body = parse_warc_record(raw_record)
        assert fields["WARC-Payload-Digest"] == f"sha256:{sha256(payload).hexdigest()}"
        assert (fields["WARC-Type"], http_body) == (
            ("response", payload) if refers_to is None else ("revisit", b"")
        )
        actual.append((page_id, payload, refers_to))

    first_id_by_payload, expected = {}, []
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        first_id = first_id_by_payload.setdefault(payload, page_id)
        expected.append(
            (
                page_id,
                payload,
                first_id if len(payload) >= 100 and first_id != page_id else None,
            )
        )
    assert sort_rows(actual) == sort_rows(expected)
    assert spark.read.parquet(f"{archive}/payloads").count() == len(first_id_by_payload)


@pytest.mark.parametrize("compression", ["gzip", "none"])
def test_external_records_round_trip_losslessly_through_files_and_archive(
    spark, tmp_path, compression
):
    content_type = "Content-Type: application/http;msgtype=response"
    body = bytes(range(256)) + b"\r\n\r\n"
    records = [
        record("warcinfo", b"software: made up\r\n\r\n", "X-Note: \xe9\xff"),
        record(
            "response", b"HTTP/1.1 200 OK\r\nServer: \xf0\r\n\r\n" + body, content_type
        ),
        record("resource", body),
        record("resource", b""),
        record("response", b"HTTP/1.1 204 cut off\r\n", content_type),
        record("response", b"no blank line", content_type),
        record(
            "revisit",
            b"HTTP/1.1 200 OK\r\n\r\n",
            content_type,
            f"WARC-Payload-Digest: sha256:{sha256(body).hexdigest()}",
        ),
        record("revisit", b"", content_type, "WARC-Payload-Digest: sha1:UNKNOWN"),
    ]
    warc_dir = str(tmp_path / "files")
    archive_dir = str(tmp_path / "archive")
    warc.write_warc_files(
        make_df(
            spark, [(raw_record,) for raw_record in [*records, None]], "record binary"
        ),
        warc_dir,
        compression,
    )
    warc.archive_records(warc.read_warc_files(spark, warc_dir), archive_dir)
    restored = warc.read_archive(spark, archive_dir).collect()
    assert sorted(row.record for row in restored) == sorted(records)
    assert [dict(restored)[records[index]] for index in (1, 2, 6, 7)] == [
        body,
        body,
        body,
        None,
    ]
    assert (
        spark.read.parquet(f"{archive_dir}/payloads")
        .where(col("payload") == body)
        .count()
        == 1
    )


@pytest.mark.parametrize(
    "harm",
    ["digest, payload || X'00' AS payload", "reverse(digest) AS digest, payload"],
)
def test_read_raises_on_corrupt_or_missing_payload(spark, archive, tmp_path, harm):
    # Write a deliberately corrupted copy of the archive.
    spark.read.parquet(f"{archive}/headers").write.parquet(str(tmp_path / "headers"))
    spark.read.parquet(f"{archive}/payloads").selectExpr(
        *harm.split(", ")
    ).write.parquet(str(tmp_path / "payloads"))
    with pytest.raises(Exception, match="missing or damaged"):
        warc.read_archive(spark, str(tmp_path)).collect()


def test_read_raises_on_truncated_file(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(record("resource", b"0123456789")[:-7])
    with pytest.raises(Exception, match="cut off"):
        warc.read_warc_files(spark, str(tmp_path)).collect()


def test_empty_input_writes_empty_archive(spark, tmp_path):
    warc.archive_pages(make_df(spark, [], SCHEMA), str(tmp_path))
    assert warc.read_archive(spark, str(tmp_path)).collect() == []
