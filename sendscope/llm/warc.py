"""A content-addressed archive of WARC 1.1 records.

An archive is a directory with two Parquet tables. `payloads` stores the deduplicated payloads,
keyed by SHA-256 digest. `headers` stores each record's raw header bytes (the WARC header and any
HTTP header) and its payload digest. Joining on the digest reconstructs the records byte for byte.
Digests are verified on both write and read.

The directory must not already exist. Payloads are written first, so an archive that has headers
is complete.
"""

from __future__ import annotations

import gzip
import io
import re
from collections.abc import Iterator
from datetime import datetime
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    decode,
    least,
    length,
    lit,
    lower,
    md5,
    nullif,
    nullifzero,
    position,
    raise_error,
    regexp_extract,
    replace,
    sha2,
    substring,
    substring_index,
    when,
)

from sendscope.operators.joins import lookup_join
from sendscope.session import eager_shuffle_cleanup
from sendscope.sources.scratch import ScratchDir

LINE_END = "\r\n"
BLANK_LINE = LINE_END * 2
PAGE_URN = "urn:x-page:"

# Standard WARC profile URI for a revisit whose payload is identical to an earlier record's.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

READ_BATCH_BYTES = 8 * 2**20

_HEADERS_SCHEMA = "header binary, payload_digest string, holds_payload boolean"
_PAYLOADS_SCHEMA = "payload_digest string, payload binary"


def archive_pages(
    pages: DataFrame, path: str, captured_at: datetime, min_revisit_bytes: int = 100
) -> None:
    """Archive each row's `page_id`, `url` and `html` as a WARC record dated `captured_at` (UTC).

    When pages share a payload of at least `min_revisit_bytes`, the page with the smallest id is
    written as a response record and the others as revisit records that refer to it.

    Null HTML becomes an empty payload, a null URL becomes `about:blank`, and whitespace in URLs is
    percent-encoded. A page with a null id is always a response. Duplicate rows each get a record
    and are not revisits of one another. Other columns are ignored. Empty input produces an empty
    archive.
    """
    payload = coalesce(col("html").cast("string"), lit("")).cast("binary")
    pages = pages.select(
        col("page_id").cast("long"),
        col("url").cast("string"),
        payload.alias("payload"),
        sha2(payload, 256).alias("payload_digest"),
    )
    with ScratchDir(pages.sparkSession) as scratch:
        index = scratch.materialize(
            pages.withColumn("size", length("payload")).drop("payload")
        )
        duplicates = (
            index.filter(col("size") >= min_revisit_bytes)
            .groupBy("payload_digest")
            .agg(F.min("page_id").alias("first_id"), count("*").alias("n"))
            .filter("n > 1")
        )
        is_revisit = coalesce(col("first_id") < col("page_id"), lit(False))
        joined = lookup_join(
            index, scratch.materialize(duplicates), "payload_digest", "left"
        )
        headers = joined.select(
            _build_page_header(is_revisit, captured_at).alias("header"),
            "payload_digest",
            (~is_revisit).alias("holds_payload"),
        )
        _write(headers, pages, path)


def archive_records(records: DataFrame, path: str) -> None:
    """Archive complete WARC records of any type from the binary column `record`.

    The job fails if a record declares a hex SHA-256 payload digest that its payload does not match.
    Revisit records are stored as is, without a payload. Null records are dropped.
    """
    record = col("record")
    # Latin-1 maps each byte to one character, so string positions equal byte positions.
    decoded = decode(record, "ISO-8859-1")
    blank_line = lit(BLANK_LINE)
    warc_end = position(blank_line, decoded) + 3
    block_end = length(record) - len(BLANK_LINE)
    http_end = nullifzero(position(blank_line, decoded, warc_end + 1)) + 3
    is_http = get_header_field("record", "Content-Type").ilike("application/http%")
    header_end = when(is_http, least(http_end, block_end)).otherwise(warc_end)
    parsed = records.filter(record.isNotNull()).select(
        substring(record, 1, header_end).alias("header"),
        substring(record, header_end + 1, block_end - header_end).alias("payload"),
    )

    digest_field = lower(get_header_field("header", "WARC-Payload-Digest"))
    expected_digest = when(
        digest_field.rlike("^sha-?256:[0-9a-f]{64}$")
        & (get_header_field("header", "WARC-Type") != "revisit"),
        substring_index(digest_field, ":", -1),
    )
    parsed = parsed.withColumn("payload", _verify_payload("payload", expected_digest))
    parsed = parsed.withColumn("payload_digest", sha2("payload", 256))
    _write(
        parsed.selectExpr("header", "payload_digest", "true AS holds_payload"),
        parsed,
        path,
    )


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Return each record's `header`, `payload_digest`, full `payload` and original `record` bytes.

    The job fails if a payload is missing or does not match its digest.
    """
    headers = spark.read.schema(_HEADERS_SCHEMA).parquet(f"{path}/headers")
    payloads = spark.read.schema(_PAYLOADS_SCHEMA).parquet(f"{path}/payloads")
    payloads = payloads.withColumn(
        "payload", _verify_payload("payload", col("payload_digest"))
    )
    missing_error = raise_error(
        concat(lit("The archive lacks payload "), "payload_digest")
    )
    body = when(col("holds_payload"), col("payload")).otherwise(lit(b""))
    record = concat("header", body, lit(BLANK_LINE.encode()))
    return (
        lookup_join(headers, payloads, "payload_digest", "left")
        .withColumn("payload", coalesce("payload", missing_error))
        .select("header", "payload_digest", "payload", record.alias("record"))
    )


def write_warc_files(records: DataFrame, path: str) -> None:
    """Write the `record` column to a new directory as one gzipped WARC file per partition."""
    # The text writer passes bytes through unchanged, and `lineSep` restores the record terminator.
    trimmed = substring("record", 1, length("record") - len(BLANK_LINE)).cast("string")
    records.select(trimmed).write.text(path, compression="gzip", lineSep=BLANK_LINE)


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files into a binary `record` column.

    Each file must be under 2 GB. A corrupt file fails the job.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(_parse_warc_files, "record binary")


def get_header_field(record_col: str, name: str) -> Column:
    """Extract field `name` from the WARC header at the start of `record_col`, or null if absent."""
    header = substring_index(col(record_col).cast("string"), BLANK_LINE, 1)
    value = regexp_extract(header, rf"(?i)\n{re.escape(name)}:[ \t]*([^\r\n]*)", 1)
    return nullif(value, lit(""))


def parse_page_id(record_id: Column) -> Column:
    """Extract the page id from a record id written by `archive_pages`, or null if it has none."""
    return regexp_extract(record_id, rf"^<{PAGE_URN}(-?\d+)>$", 1).try_cast("long")


def _write(headers: DataFrame, payloads: DataFrame, path: str) -> None:
    distinct_payloads = payloads.select("payload_digest", "payload").distinct()
    with eager_shuffle_cleanup(payloads.sparkSession):
        distinct_payloads.write.parquet(f"{path}/payloads", compression="zstd")
    headers.write.parquet(f"{path}/headers", compression="zstd")


def _verify_payload(payload_col: str, digest: Column) -> Column:
    mismatch_error = raise_error(
        concat(lit("A payload does not match its digest "), digest)
    )
    return when(digest != sha2(payload_col, 256), mismatch_error).otherwise(
        col(payload_col)
    )


def _build_page_header(is_revisit: Column, captured_at: datetime) -> Column:
    def format_header(start_line: str, fields: dict[str, Column | str]) -> Column:
        lines = (concat(lit(f"{name}: "), lit(value)) for name, value in fields.items())
        return concat(concat_ws(LINE_END, lit(start_line), *lines), lit(BLANK_LINE))

    def format_record_id(page_id: Column) -> Column:
        return concat(lit(f"<{PAGE_URN}"), page_id.cast("string"), lit(">"))

    url = coalesce("url", lit("about:blank"))
    for char in " \t\r\n":
        url = replace(url, lit(char), lit(f"%{ord(char):02X}"))
    fallback_id = concat(lit("unnumbered-"), md5(concat(url, "payload_digest")))
    http_header = format_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": col("size")},
    )
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": format_record_id(
            coalesce(col("page_id").cast("string"), fallback_id)
        ),
        "WARC-Date": f"{captured_at:%Y-%m-%dT%H:%M:%SZ}",
        "WARC-Target-URI": url,
        "WARC-Profile": when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, format_record_id(col("first_id"))),
        "WARC-Payload-Digest": concat(lit("sha256:"), "payload_digest"),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": length(http_header)
        + when(is_revisit, 0).otherwise(col("size")),
    }
    return concat(format_header("WARC/1.1", fields), http_header).cast("binary")


def _parse_warc_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"], strict=True):
            stream = io.BufferedReader(pa.BufferReader(content.as_buffer()))
            is_gzip = stream.peek(2).startswith(b"\x1f\x8b")
            for record in _iter_records(
                gzip.open(stream) if is_gzip else stream, path.as_py()
            ):
                buffer.append(record)
                buffered_bytes += len(record)
                if buffered_bytes >= READ_BATCH_BYTES:
                    yield pa.record_batch({"record": buffer})
                    buffer, buffered_bytes = [], 0
    yield pa.record_batch({"record": pa.array(buffer, pa.binary())})


def _iter_records(stream: BinaryIO, path: str) -> Iterator[bytes]:
    terminator = BLANK_LINE.encode()
    while header := stream.readline():
        while header.startswith(b"WARC/") and not header.endswith(terminator):
            if not (line := stream.readline()):
                break
            header += line
        length_match = re.search(rb"(?i)\ncontent-length:[ \t]*(\d+)", header)
        if not length_match:
            raise ValueError(f"{path} holds something that is not a WARC record")
        size = int(length_match[1]) + len(terminator)
        block = stream.read(size)
        if len(block) < size or not block.endswith(terminator):
            raise ValueError(f"{path} holds a WARC record that is cut short")
        yield header + block
