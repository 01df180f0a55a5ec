"""Archives deduplicate payloads and round-trip records byte for byte. All pages are synthetic."""

import gzip
from datetime import datetime
from hashlib import sha256

import pytest
from pyspark.errors import PythonException, SparkRuntimeException

from sendscope.llm import warc
from sendscope.llm.queries import archived_pages
from tests.llm.corpus import LONG_TEXT_WORDS, random_text, with_extra_columns
from tests.support import assert_same_rows, collect_rows

SCHEMA = "page_id long, url string, html string"
RECORD_TIMESTAMP = datetime(2025, 1, 2, 3, 4, 5)
BODY = "é" * 50


def record(record_type: str, block: bytes, *headers: str) -> bytes:
    lines = [
        "WARC/1.0",
        f"warc-type:  {record_type}",
        *headers,
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


BINARY = bytes(range(256)) + b"\r\n\r\nWARC/1.1\r\n\r\n"
HTTP = "Content-Type: application/http"
DIGEST = "WARC-Payload-Digest: sha256:"
BINARY_DIGEST = DIGEST + sha256(BINARY).hexdigest()
RECORDS = [
    record("warcinfo", b""),
    record("resource", BINARY),
    record("response", b"HTTP/1.0 200 \xff\r\n\r\n" + BINARY, HTTP, BINARY_DIGEST),
    record("revisit", b"HTTP/1.1 200 OK\r\n\r\n", HTTP, BINARY_DIGEST),
    record("request", b"GET / HTTP/1.1\r\n", HTTP),
]


def make_records_df(spark, records):
    return spark.createDataFrame(
        [(raw_record,) for raw_record in records], "record binary"
    )


def test_response_and_revisit_records_for_edge_case_pages(
    spark, without_broadcast, tmp_path
):
    long_text = random_text(0, LONG_TEXT_WORDS)
    cases = [
        (7, BODY, "revisit", -3),
        (-3, BODY, "response", None),
        (-3, BODY, "response", None),
        (None, BODY, "response", None),
        (1, "x" * 99, "response", None),
        (2, "x" * 99, "response", None),
        (3, None, "response", None),
        (4, "", "response", None),
        (5, long_text, "response", None),
        (6, long_text, "revisit", 5),
    ]
    urls = [None, "http://é.example/\r\nWARC-Refers-To: <urn:x-page:9>"] * 5
    pages = spark.createDataFrame(
        [(c[0], url, c[1]) for c, url in zip(cases, urls)], SCHEMA
    )
    with_extra_columns(pages, "payload", "size").write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    payloads = [(html or "").encode() for _, html, _, _ in cases]
    assert_same_rows(
        archived_pages(spark, str(tmp_path)),
        [
            (c[0], len(p), sha256(p).hexdigest(), *c[2:])
            for c, p in zip(cases, payloads)
        ],
    )


def test_page_record_matches_expected_bytes(spark, tmp_path):
    pages = spark.createDataFrame(
        [(n, "http://a.example/x y", BODY) for n in (1, 2)], SCHEMA
    )
    warc.archive_pages(pages, f"{tmp_path}/a", RECORD_TIMESTAMP)
    (response,), (revisit,) = sorted(
        collect_rows(warc.read_archive(spark, f"{tmp_path}/a"), "record")
    )
    http_headers = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: 100\r\n\r\n"
    assert response.decode() == (
        "WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:x-page:1>\r\n"
        "WARC-Date: 2025-01-02T03:04:05Z\r\nWARC-Target-URI: http://a.example/x%20y\r\n"
        f"{DIGEST}{sha256(BODY.encode()).hexdigest()}\r\n{HTTP}; msgtype=response\r\n"
        f"Content-Length: {len(http_headers) + 100}\r\n\r\n{http_headers}{BODY}\r\n\r\n"
    )
    assert revisit.decode().endswith(
        f"Content-Length: {len(http_headers)}\r\n\r\n{http_headers}\r\n\r\n"
    )
    assert spark.read.parquet(f"{tmp_path}/a/payloads").count() == 1


def test_external_records_round_trip_through_archive_and_warc_files(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/plain.warc").write_bytes(b"".join(RECORDS))
    (tmp_path / "in/members.warc.gz").write_bytes(b"".join(map(gzip.compress, RECORDS)))
    warc.archive_records(warc.read_warc_files(spark, f"{tmp_path}/in"), f"{tmp_path}/a")
    stored_payloads = collect_rows(
        spark.read.parquet(f"{tmp_path}/a/payloads"), "payload"
    )
    assert sorted(stored_payloads) == [(b"",), (BINARY,)]
    warc.write_warc_files(warc.read_archive(spark, f"{tmp_path}/a"), f"{tmp_path}/out")
    assert_same_rows(
        warc.read_warc_files(spark, f"{tmp_path}/out"), [(r,) for r in RECORDS * 2]
    )


def test_rejects_corrupt_records(spark, tmp_path):
    # These records are corrupted on purpose.
    tampered_record = record(
        "resource", b"changed", DIGEST + sha256(b"original").hexdigest()
    )
    with pytest.raises(SparkRuntimeException, match="does not match its digest"):
        warc.archive_records(
            make_records_df(spark, [tampered_record]), f"{tmp_path}/forged"
        )
    (tmp_path / "short.warc").write_bytes(RECORDS[1][:-9])
    with pytest.raises(PythonException, match="cut short"):
        warc.read_warc_files(spark, f"{tmp_path}/short.warc").collect()


@pytest.mark.parametrize(
    "change, message",
    [
        (
            ("payload_digest", "binary('rotten') AS payload"),
            "does not match its digest",
        ),
        (
            ("sha2('other', 256) AS payload_digest", "binary('other') AS payload"),
            "lacks payload",
        ),
    ],
)
def test_reading_corrupt_archive_raises(spark, tmp_path, change, message):
    warc.archive_records(make_records_df(spark, [RECORDS[1], None]), f"{tmp_path}/a")
    for table, columns in (("headers", ["*"]), ("payloads", change)):
        table_df = spark.read.parquet(f"{tmp_path}/a/{table}").selectExpr(*columns)
        table_df.write.parquet(f"{tmp_path}/b/{table}")
    with pytest.raises(SparkRuntimeException, match=message):
        warc.read_archive(spark, f"{tmp_path}/b").collect()


def test_empty_input_produces_empty_archive(spark, tmp_path):
    warc.archive_pages(
        spark.createDataFrame([], SCHEMA), f"{tmp_path}/a", RECORD_TIMESTAMP
    )
    assert warc.read_archive(spark, f"{tmp_path}/a").isEmpty()
