"""Write pages to WARC 1.1 archives and read archives back as one nested row per capture.

A capture is a transaction made up of several records: the response (or a revisit of an identical earlier payload),
the request and any metadata. These records need not be adjacent or even in the same file, so they are joined on their
``WARC-Concurrent-To`` identifiers.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    avg,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    conv,
    count,
    explode,
    get,
    isnotnull,
    isnull,
    lit,
    lpad,
    map_entries,
    map_from_entries,
    md5,
    octet_length,
    regexp_extract,
    replace,
    sha1,
    sort_array,
    struct,
    substring,
    transform,
    translate,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from siloscope.llm.columns import text_or_empty
from siloscope.llm.file_streams import read_file_chunks, open_files
from siloscope.llm.steps import shuffle_cleanup, stored
from siloscope.operators.skew import lookup_join, salted_join
from siloscope.sources.scratch import scratch_scope

RECORDS_SCHEMA = (
    "file string, record_no long, record_type string, record_id string, concurrent_to array<string>, "
    "refers_to string, target_uri string, date string, declared_digest string, start_line string, "
    "fields map<string, string>, payload_bytes long, payload_digest string, payload binary, error string"
)

_RESPONSE_COLUMNS = (
    "start_line",
    "fields",
    "declared_digest",
    "payload_bytes",
    "payload_digest",
    "payload",
)

_CRLF = "\r\n"
_BLANK_LINE_PATTERN = re.compile(rb"\r?\n\r?\n")
_BATCH_BYTES = 4 << 20
_RECORD_OVERHEAD_BYTES = 1024

# Base32 alphabets used by Spark's conv() and by RFC 4648.
_SPARK_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_RFC_4648_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: str = "1970-01-01T00:00:00Z",
    revisit_min_bytes: int = 0,
    file_bytes: int = 32 << 20,
) -> None:
    """Write ``pages`` (page_id, url, html) as gzipped archives of about ``file_bytes`` to a new ``output_dir``.

    Each page produces a request, a response with its UTF-8 html as the payload, and a metadata record with its page_id.
    Payloads of at least ``revisit_min_bytes`` are deduplicated: the smallest page_id gets the response and the others
    get revisit records. The files are committed by Spark's text writer, so they are named ``part-*.txt.gz``.

    A null html or url is treated as empty, and line breaks in a url are percent-encoded. Null IDs sort last and are
    omitted from the metadata. Record IDs are derived from page content, so rows with the same page_id, url and html
    are the same capture. Extra columns are ignored, and empty input produces an empty archive.
    """
    hashed = pages.select(
        col("page_id").cast("long"),
        replace(
            replace(text_or_empty("url"), lit("\r"), lit("%0D")), lit("\n"), lit("%0A")
        ).alias("url"),
        text_or_empty("html").alias("html"),
    ).withColumns({"sha1": sha1("html"), "n_bytes": octet_length("html").cast("long")})
    hashed = hashed.withColumn(
        "capture", md5(concat_ws(" ", "sha1", text_or_empty("page_id"), "url"))
    )

    with scratch_scope():
        index = stored(hashed.drop("html"))
        mean_bytes = (
            index.agg(avg("n_bytes")).first()[0] or 0
        ) + _RECORD_OVERHEAD_BYTES
        eligible = index.where(col("n_bytes") >= revisit_min_bytes)
        original = F.min(struct(isnull("page_id"), "page_id", "capture", "url")).alias(
            "original"
        )
        originals = (
            eligible.groupBy("sha1", "n_bytes")
            .agg(original, count("*").alias("copies"))
            .where("copies > 1")
        )
        revisits = (
            salted_join(
                eligible.select("sha1", "n_bytes", "capture"),
                originals,
                ["sha1", "n_bytes"],
                "capture",
            )
            .where("capture != original.capture")
            .select(
                "capture",
                col("original.capture").alias("original"),
                col("original.url").alias("original_url"),
            )
            .distinct()
        )
        records = hashed.join(revisits, "capture", "left").select(
            _format_capture_records(captured_at)
        )
        options = {
            "maxRecordsPerFile": max(1, int(file_bytes / mean_bytes)),
            "zlib.compress.level": "BEST_SPEED",
        }
        with shuffle_cleanup(pages.sparkSession):
            records.write.options(**options).text(
                output_dir, compression="gzip", lineSep=2 * _CRLF
            )


def read_records(
    spark: SparkSession, input_dir: str, whole_file_bytes: int = 128 << 20
) -> DataFrame:
    """Read all WARC records under ``input_dir``. Archives may be uncompressed, or gzipped per file or per record.

    HTTP messages are split into ``start_line``, header ``fields`` (with lowercase names) and the raw ``payload``.
    WARC field blocks also populate ``fields``. A corrupt file yields its records up to the corruption, followed by
    one row with only ``file``, ``record_no`` and ``error`` set.

    Files larger than ``whole_file_bytes`` are streamed, so only one record has to fit in task memory. They yield the
    same records, but Spark decompresses them itself and fails the job if the compressed data is corrupt.
    """
    schema = to_arrow_schema(StructType.fromDDL(RECORDS_SCHEMA))

    def parse_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, buffered_bytes = [], 0
        for path, content in open_files(batches):
            for record in parse_archive(path, content):
                records.append(record)
                buffered_bytes += (
                    record.get("payload_bytes", 0) + _RECORD_OVERHEAD_BYTES
                )
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(records, schema)
                    records, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(records, schema)

    return read_file_chunks(spark, input_dir, whole_file_bytes).mapInArrow(
        parse_batches, RECORDS_SCHEMA
    )


def assemble_captures(records: DataFrame) -> DataFrame:
    """Return one row per response or revisit in ``records``. The input is scanned several times.

    Columns are ``capture_id``, ``record_type``, ``target_uri``, ``date``, the ``response`` itself, its ``request``,
    a ``metadata`` array and, for a revisit, the ``original`` response it refers to. Either record of a pair may
    reference the other, and metadata may also reference the request. Missing parts are null or an empty array.
    Records are deduplicated by ID, and those that belong to no capture are dropped.
    """
    records = records.where("record_id IS NOT NULL")
    position = struct("file", "record_no")
    primary = records.where("record_type IN ('response', 'revisit')")
    first_positions = (
        primary.groupBy("record_id")
        .agg(F.min(position).alias("place"))
        .select("place.*")
    )
    captures = primary.join(first_positions, ["file", "record_no"], "left_semi").select(
        col("record_id").alias("capture_id"),
        *("record_type", "target_uri", "date", "refers_to"),
        struct(*_RESPONSE_COLUMNS).alias("response"),
    )

    join_key = explode(array_append("concurrent_to", col("record_id"))).alias("handle")
    capture_keys = primary.select(
        col("record_id").alias("capture_id"), join_key
    ).distinct()

    def join_to_captures(record_type: str, capture_lookup: DataFrame) -> DataFrame:
        filtered = records.where(col("record_type") == record_type)
        exploded = filtered.select(
            join_key, "record_id", "start_line", map_entries("fields").alias("fields")
        )
        return lookup_join(exploded.distinct(), capture_lookup, "handle", "inner")

    def collect_by_capture(related_records: DataFrame, output_col: str) -> DataFrame:
        parts = sort_array(collect_set(struct("record_id", "start_line", "fields")))
        as_maps = transform(
            parts,
            lambda part: part.withField("fields", map_from_entries(part["fields"])),
        )
        return related_records.groupBy("capture_id").agg(as_maps.alias(output_col))

    requests = join_to_captures("request", capture_keys)
    metadata = join_to_captures(
        "metadata", capture_keys.union(requests.select("capture_id", "record_id"))
    )
    original = F.min(
        struct(col("record_id").alias("capture_id"), "payload_bytes", "payload_digest")
    )
    responses = records.where("record_type = 'response'").groupBy(
        col("record_id").alias("refers_to")
    )
    # Replace null join keys with unique placeholders that never match, to avoid skew on null.
    keyed = captures.withColumn(
        "refers_to", coalesce("refers_to", concat(lit("not "), "capture_id"))
    )
    return (
        salted_join(
            keyed,
            responses.agg(original.alias("original")),
            "refers_to",
            "capture_id",
            "left",
        )
        .join(collect_by_capture(requests, "requests"), "capture_id", "left")
        .join(collect_by_capture(metadata, "metadata"), "capture_id", "left")
        .withColumns(
            {"request": get("requests", 0), "metadata": coalesce("metadata", array())}
        )
        .select(
            "capture_id",
            "record_type",
            "target_uri",
            "date",
            "response",
            "request",
            "metadata",
            "original",
        )
    )


def parse_archive(path: str, content: io.BufferedReader) -> Iterator[dict]:
    """Yield the records of one archive file as dicts matching ``RECORDS_SCHEMA``."""
    stream = (
        gzip.GzipFile(fileobj=content, mode="rb")
        if content.peek().startswith(b"\x1f\x8b")
        else content
    )
    record_no = 0
    try:
        while version := stream.readline():
            if version.strip():
                yield {
                    "file": path,
                    "record_no": record_no,
                    **_parse_record(version, stream),
                }
                record_no += 1
    except (ValueError, EOFError, OSError, OverflowError, zlib.error) as error:
        yield {"file": path, "record_no": record_no, "error": str(error)}


def _parse_record(version: bytes, stream: BinaryIO) -> dict:
    if not version.startswith(b"WARC/"):
        raise ValueError("a record does not begin with a WARC version")
    lines = []
    while (line := stream.readline()) not in (b"\r\n", b"\n", b""):
        lines.append(line)
    header_pairs = _parse_fields(b"".join(lines))
    header = dict(header_pairs)
    if not header.get("content-length", "").isdecimal():
        raise ValueError("a record has no valid Content-Length")
    payload = _read_exactly(stream, int(header["content-length"]))

    start_line = None
    fields = []
    content_type = header.get("content-type", "").lower()
    if content_type.startswith("application/http"):
        http_header, payload = (*_BLANK_LINE_PATTERN.split(payload, 1), b"")[:2]
        first_line, _, field_block = http_header.partition(b"\n")
        start_line = first_line.strip().decode(errors="replace")
        fields = _parse_fields(field_block)
    elif content_type.startswith("application/warc-fields"):
        fields = _parse_fields(payload)
    merged: dict[str, str] = {}
    for name, value in fields:
        merged[name] = f"{merged[name]}, {value}" if name in merged else value
    return {
        "record_type": header.get("warc-type"),
        "record_id": header.get("warc-record-id"),
        "concurrent_to": [
            value for name, value in header_pairs if name == "warc-concurrent-to"
        ],
        "refers_to": header.get("warc-refers-to"),
        "target_uri": header.get("warc-target-uri"),
        "date": header.get("warc-date"),
        "declared_digest": header.get("warc-payload-digest"),
        "start_line": start_line,
        "fields": merged,
        "payload_bytes": len(payload),
        "payload_digest": base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        "payload": payload,
    }


def _read_exactly(stream: BinaryIO, length: int) -> bytes:
    """Read exactly ``length`` bytes in chunks, so a corrupt length cannot trigger an oversized allocation."""
    chunks = []
    while length:
        if not (chunk := stream.read(min(length, _BATCH_BYTES))):
            raise ValueError("a record is cut short")
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)


def _parse_fields(block: bytes) -> list[tuple[str, str]]:
    """Parse ``Name: value`` lines. A line starting with whitespace continues the previous field."""
    pairs: list[tuple[str, str]] = []
    for line in block.decode(errors="replace").split("\n"):
        if pairs and line.startswith((" ", "\t")):
            pairs[-1] = (pairs[-1][0], f"{pairs[-1][1]} {line.strip()}")
        elif ":" in line:
            name, _, value = line.partition(":")
            pairs.append((name.lower(), value.strip()))
    return pairs


def _format_capture_records(captured_at: str) -> Column:
    """Serialise a page's three WARC records, omitting the blank lines that terminate the last one."""

    def format_field(name: str, value: Column | str) -> Column:
        return concat(lit(f"{name}: "), lit(value), lit(_CRLF))

    def format_record(
        role: str,
        record_type: Column | str,
        content_type: str,
        block: Column,
        *headers: Column,
    ) -> Column:
        return concat_ws(
            "",
            lit("WARC/1.1" + _CRLF),
            format_field("WARC-Type", record_type),
            format_field("WARC-Record-ID", _record_id("capture", role)),
            format_field("WARC-Date", captured_at),
            format_field("WARC-Target-URI", col("url")),
            *headers,
            format_field("Content-Type", content_type),
            format_field("Content-Length", octet_length(block)),
            lit(_CRLF),
            block,
        )

    is_revisit = isnotnull("original")
    target = regexp_extract("url", r"://[^/?#]*/?([^#]*)", 1)
    host_header = format_field("Host", regexp_extract("url", r"://([^/?#]*)", 1))
    request = concat(
        lit("GET /"), target, lit(" HTTP/1.1" + _CRLF), host_header, lit(_CRLF)
    )
    response_header = concat(
        lit(f"HTTP/1.1 200 OK{_CRLF}Content-Type: text/html; charset=utf-8{_CRLF}"),
        format_field("Content-Length", col("n_bytes")),
        lit(_CRLF),
    )
    metadata = concat_ws("", format_field("page-id", col("page_id")))
    concurrent_to = format_field(
        "WARC-Concurrent-To", _record_id("capture", "response")
    )
    return concat_ws(
        2 * _CRLF,
        format_record(
            "request",
            "request",
            "application/http; msgtype=request",
            request,
            concurrent_to,
        ),
        format_record(
            "response",
            when(is_revisit, "revisit").otherwise("response"),
            "application/http; msgtype=response",
            when(is_revisit, response_header).otherwise(
                concat(response_header, "html")
            ),
            format_field(
                "WARC-Payload-Digest", concat(lit("sha1:"), _hex_to_base32(col("sha1")))
            ),
            when(
                is_revisit,
                format_field(
                    "WARC-Profile",
                    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                ),
            ),
            format_field("WARC-Refers-To", _record_id("original", "response")),
            format_field("WARC-Refers-To-Target-URI", col("original_url")),
        ),
        format_record(
            "metadata", "metadata", "application/warc-fields", metadata, concurrent_to
        ),
    )


def _record_id(capture_col: str, role: str) -> Column:
    """Build a name-based UUID, so task retries write the same IDs. Return null if ``capture_col`` is null."""
    digest = md5(concat(capture_col, lit(role)))
    groups = (
        ("<urn:uuid:", 1, 8),
        ("-", 9, 4),
        ("-3", 14, 3),
        ("-8", 18, 3),
        ("-", 21, 12),
    )
    return concat(
        *(
            concat(lit(prefix), substring(digest, pos, size))
            for prefix, pos, size in groups
        ),
        lit(">"),
    )


def _hex_to_base32(sha1_hex: Column) -> Column:
    """Convert a hex SHA-1 digest to Base32, mapping every ten hex digits to eight Base32 digits."""
    groups = (
        lpad(conv(substring(sha1_hex, pos, 10), 16, 32), 8, "0")
        for pos in range(1, 41, 10)
    )
    return translate(concat(*groups), _SPARK_DIGITS, _RFC_4648_DIGITS)
