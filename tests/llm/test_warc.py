"""Test WARC write/read round trips and the assembly of captures from records spread across files."""

import base64
import gzip
import hashlib
import io
import random

import pytest

from siloscope.llm.steps import stored
from siloscope.llm.warc import (
    assemble_captures,
    parse_archive,
    read_records,
    write_archives,
)
from tests.llm.corpora import to_multiset, table

PAGES_SCHEMA = "page_id long, url string, html string"
HTTP_CONTENT_TYPE = "application/http"


def make_warc_record(
    record_type,
    record_id,
    block=b"",
    content_type="application/warc-fields",
    **extra_headers,
):
    """Build a synthetic WARC record, as a third-party crawler might write it."""
    lines = [f"WARC-Type: {record_type}", f"warc-record-id: <{record_id}>"]
    lines += [f"Content-Type: {content_type}", f"Content-Length: {len(block)}"]
    lines += [
        f"WARC-{key.replace('_', '-')}: <{value}>"
        for key, values in extra_headers.items()
        for value in values.split()
    ]
    return "\r\n".join(["WARC/1.0", *lines, "", ""]).encode() + block + b"\r\n\r\n"


@pytest.mark.parametrize("min_bytes", [0, 5])
def test_round_trip_preserves_edge_case_pages(large, tmp_path, min_bytes):
    warc_like_html = "é\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\0"
    pages = [
        (n, f"http://h.example/{n}?q#f", "a popular page") for n in range(40, 10, -1)
    ]
    pages += [
        (1, None, None),
        (2, "no scheme", ""),
        (3, "u", warc_like_html),
        (4, "u", "x" * 3_000_000),
        (4, "v", "tie"),
    ]
    pages += [
        (None, "http://h.example", warc_like_html),
        (5, "a\r\nb", "same row"),
        (5, "a\r\nb", "same row"),
    ]
    write_archives(
        table(large, pages, PAGES_SCHEMA),
        f"{tmp_path}/a",
        revisit_min_bytes=min_bytes,
        file_bytes=500_000,
    )
    captures = assemble_captures(stored(read_records(large, f"{tmp_path}/a"))).collect()
    assert len(list((tmp_path / "a").glob("*.gz"))) > 3

    captures_by_id = {capture.capture_id: capture for capture in captures}

    def get_page_id(capture):
        (metadata,) = capture.metadata
        return int(metadata.fields["page-id"]) if metadata.fields else None

    def reconstruct_page(capture):
        original = (
            captures_by_id[capture.original.capture_id]
            if capture.record_type == "revisit"
            else capture
        )
        digest = base64.b32encode(
            hashlib.sha1(original.response.payload).digest()
        ).decode()
        assert (
            capture.response.declared_digest == f"sha1:{digest}"
            and capture.request.start_line.startswith("GET /")
        )
        assert original is capture or not capture.response.payload
        return (
            get_page_id(capture),
            capture.target_uri,
            original.response.payload.decode(),
            get_page_id(original),
        )

    def build_expected_row(page_id, url, html):
        matching_ids = [
            other_id
            for other_id, _, text in pages
            if (text or "") == (html or "") and other_id is not None
        ]
        original_id = (
            min(matching_ids) if len((html or "").encode()) >= min_bytes else page_id
        )
        return page_id, (url or "").replace("\r\n", "%0D%0A"), html or "", original_id

    assert to_multiset(map(reconstruct_page, captures)) == to_multiset(
        build_expected_row(*page) for page in set(pages)
    )


def test_records_are_joined_across_files_regardless_of_reference_direction(
    large, tmp_path
):
    response = b"HTTP/1.1 200 OK\r\nVary: a\r\nvary: b,\r\n c\r\n\r\nbody\r\n\r\nmore"
    plain_records = [
        make_warc_record("warcinfo", "info"),
        make_warc_record(
            "response", "r1", response, HTTP_CONTENT_TYPE, Concurrent_To="q1 m0"
        ),
        make_warc_record(
            "request",
            "q2",
            b"GET /2 HTTP/1.1\r\n\r\n",
            HTTP_CONTENT_TYPE,
            Concurrent_To="r2",
        ),
        make_warc_record("metadata", "m1", b"via: 1\r\n", Concurrent_To="r1 q1"),
        make_warc_record(
            "request",
            "orphan",
            b"GET / HTTP/1.1\r\n\r\n",
            HTTP_CONTENT_TYPE,
            Concurrent_To="lost",
        ),
    ]
    gzip_records = [
        plain_records[1],
        make_warc_record(
            "request", "q1", b"GET /1 HTTP/1.1\r\n\r\n", HTTP_CONTENT_TYPE
        ),
        make_warc_record("metadata", "m0", b"via: 0\r\n"),
        make_warc_record("revisit", "r2", b"", HTTP_CONTENT_TYPE, Refers_To="r1"),
        make_warc_record("metadata", "m2", b"via: 2\r\n", Concurrent_To="q2"),
        make_warc_record("revisit", "r3", b"", HTTP_CONTENT_TYPE, Refers_To="lost"),
    ]
    (tmp_path / "plain.warc").write_bytes(b"".join(plain_records))
    (tmp_path / "members.warc.gz").write_bytes(
        b"".join(map(gzip.compress, gzip_records))
    )

    original, revisit, orphan_revisit = sorted(
        assemble_captures(stored(read_records(large, str(tmp_path)))).collect()
    )
    assert (original.response.fields, original.response.payload) == (
        {"vary": "a, b, c"},
        b"body\r\n\r\nmore",
    )
    assert (
        original.request.start_line,
        [record.fields["via"] for record in original.metadata],
    ) == ("GET /1 HTTP/1.1", ["0", "1"])
    assert (
        revisit.request.start_line,
        [record.fields["via"] for record in revisit.metadata],
    ) == ("GET /2 HTTP/1.1", ["2"])
    assert (revisit.original.capture_id, revisit.original.payload_bytes) == ("<r1>", 12)
    assert (
        orphan_revisit.request,
        orphan_revisit.metadata,
        orphan_revisit.original,
    ) == (None, [], None)


COMPLETE_RECORD = make_warc_record("resource", "a", b"0123456789")


# Deliberately corrupted archives.
@pytest.mark.parametrize(
    "content",
    [
        COMPLETE_RECORD + COMPLETE_RECORD[:-8],
        COMPLETE_RECORD + b"noise\r\n",
        COMPLETE_RECORD + COMPLETE_RECORD.replace(b": 10", b": -1"),
        COMPLETE_RECORD + COMPLETE_RECORD.replace(b": 10", b": 99999999999999"),
        gzip.compress(COMPLETE_RECORD) + gzip.compress(COMPLETE_RECORD)[:30],
    ],
)
def test_corrupt_archive_yields_valid_records_then_error_record(content):
    valid_record, error_record = parse_archive(
        "file", io.BufferedReader(io.BytesIO(content))
    )
    assert (
        valid_record["payload"] == b"0123456789"
        and error_record["error"]
        and error_record["record_no"] == 1
    )


def test_streaming_and_whole_file_reads_return_same_records(spark, tmp_path):
    rng = random.Random(6)
    payloads = [
        b"",
        b"\n",
        b"\r\n\r\n",
        b"\xff" * 30_000,
        *(rng.randbytes(rng.randrange(2_000)) for _ in range(60)),
    ]
    records = [
        make_warc_record("resource", n, payload, "image/png")
        for n, payload in enumerate(payloads)
    ]
    files = {
        "plain.warc": b"".join(records),
        "whole.warc.gz": gzip.compress(b"".join(records)),
        "members.warc.gz": b"".join(map(gzip.compress, records)),
        "gzipped without suffix": gzip.compress(b"".join(records)),
        # Deliberately corrupted halfway through the file.
        "damaged.warc": b"".join([*records, b"noise\r\n", *records]),
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")

    streamed_rows, whole_file_rows = (
        read_records(session, str(tmp_path), limit).collect() for limit in (0, 1 << 20)
    )
    assert sorted(streamed_rows) == sorted(whole_file_rows)
    assert [row.payload for row in sorted(streamed_rows)] == [
        *payloads,
        None,
        *payloads * 4,
    ]


def test_streaming_read_fails_on_truncated_gzip(spark, tmp_path):
    # Deliberately truncate the second gzip member.
    (tmp_path / "cut.warc.gz").write_bytes(
        gzip.compress(COMPLETE_RECORD) + gzip.compress(COMPLETE_RECORD)[:30]
    )
    with pytest.raises(Exception, match="cut.warc.gz"):
        read_records(spark, str(tmp_path), whole_file_bytes=0).collect()


def test_empty_input_returns_no_captures(large, tmp_path):
    write_archives(table(large, [], PAGES_SCHEMA), f"{tmp_path}/a")
    assert assemble_captures(read_records(large, f"{tmp_path}/a")).collect() == []
