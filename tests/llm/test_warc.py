"""Test derivative record generation and file round trips on synthetic WARC archives."""

import base64
import email
import gzip
import hashlib
import json
from collections import Counter

import pyarrow as pa
import pytest

from ledgerloom.llm import warc
from ledgerloom.llm.warc import build_derivatives, read_archives, write_archives
from ledgerloom.llm.warc_records import (
    Message,
    build_record,
    digest_matches,
    decompress_payload,
    format_sha1_digest,
)
from tests.llm.samples import table

PAGE = '<title>Caf&eacute;</title><script>x</script><p>Grüße  aus <a href="/a?b&amp;c">Köln</a><p>Ende'
FOLDED_HEADERS = "Content-Type: text/html\r\nVary: a\r\nVary: b,\r\n c"
TEXT = "Grüße aus Köln\nEnde"


def response(record_id, body, headers="Content-Type: text/html", **fields):
    block = f"HTTP/1.1 200 OK\r\n{headers}\r\n\r\n".encode() + body
    default_fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": record_id,
        "WARC-Date": "2024-05-06T07:08:09Z",
    }
    default_fields |= {
        "WARC-Target-URI": f"http://example.org/{record_id}",
        "WARC-Block-Digest": format_sha1_digest(block),
    }
    return build_record(
        default_fields
        | {key.replace("_", "-"): value for key, value in fields.items()},
        block,
    )


def chunked(data):
    return b"".join(
        b"%x\r\n%s\r\n" % (len(chunk), chunk) for chunk in (data[:9], data[9:], b"")
    )


# The last three records are deliberately corrupted.
RECORDS = [
    response(
        "plain",
        PAGE.encode(),
        FOLDED_HEADERS,
        WARC_Payload_Digest=format_sha1_digest(PAGE.encode()),
    ),
    response(
        "latin", PAGE.encode("latin-1"), "content-type: TEXT/HTML; charset=ISO-8859-1"
    ),
    response(
        "packed",
        chunked(gzip.compress(PAGE.encode())),
        "Content-Encoding: gzip\r\nTransfer-Encoding: chunked",
    ),
    response("nested", b"WARC/1.1\r\n\r\n" * 300_000, "Content-Type: text/plain"),
    response("image", b"\x89PNG\xff", "Content-Type: image/png"),
    *[response("empty", b"")] * 2,
    response("request", b"", WARC_Type="request"),
    response("forged", PAGE.encode(), WARC_Payload_Digest=format_sha1_digest(b"other")),
    response("garbled", b"no gzip", "Content-Encoding: gzip"),
    response("cut", PAGE.encode())[:-11],
]


@pytest.fixture(scope="module")
def derived(spark):
    rows = [(record,) for record in [*RECORDS, None, b"", b"\xff junk"]]
    return build_derivatives(table(spark, rows, record=pa.binary()))


def read_content_block(row):
    record = Message.parse(bytes(row.record))
    return record.body[: int(record.by_name()["content-length"])]


def test_extracts_response_text_and_reports_errors(derived):
    rows = derived.collect()
    texts = {
        row.refers_to: read_content_block(row).decode()
        for row in rows
        if row.warc_type == "conversion"
    }
    expected_page_texts = dict.fromkeys(["plain", "latin", "packed", "forged"], TEXT)
    assert texts == expected_page_texts | {
        "nested": "WARC/1.1\r\n\r\n" * 300_000,
        "empty": "",
        "cut": "Grüße aus Köln",
    }
    assert Counter(row.warc_type for row in rows) == {
        "metadata": 10,
        "conversion": 8,
        None: 3,
    }
    expected_errors = {
        "forged": "wrong payload digest",
        "garbled": "undecodable payload",
        "cut": "truncated",
    }
    assert {
        row.refers_to: row.problem for row in rows if row.problem
    } == expected_errors | {None: "unreadable record"}


def test_derivatives_are_linked_and_preserve_headers_and_digests(derived):
    conversion, metadata = (
        derived.filter("refers_to = 'plain'").orderBy("warc_type").collect()
    )
    source = Message.parse(RECORDS[0])
    for row in (conversion, metadata):
        fields, source_fields = (
            Message.parse(bytes(row.record)).by_name(),
            source.by_name(),
        )
        assert (fields["warc-refers-to"], fields["warc-record-id"]) == (
            "plain",
            row.record_id,
        )
        assert all(
            fields[name] == source_fields[name]
            for name in ("warc-date", "warc-target-uri")
        )
        assert all(
            fields[f"source-{part}-digest"] == source_fields[f"warc-{part}-digest"]
            for part in ("block", "payload")
        )
        assert digest_matches(fields["warc-block-digest"], read_content_block(row))
    assert fields["warc-concurrent-to"] == conversion.record_id != metadata.record_id

    metadata_json = json.loads(read_content_block(metadata))
    assert list(map(tuple, metadata_json["warc_headers"])) == source.fields
    assert metadata_json["http_headers"] == [
        ["Content-Type", "text/html"],
        ["Vary", "a"],
        ["Vary", "b, c"],
    ]
    assert (metadata_json["title"], metadata_json["links"]) == (
        "Café",
        [{"tag": "a", "url": "/a?b&c"}],
    )


@pytest.mark.parametrize("whole_file_bytes", [10**8, 0])
def test_records_round_trip_through_archive_files(
    spark, derived, tmp_path, monkeypatch, whole_file_bytes
):
    monkeypatch.setattr(warc, "_WHOLE_FILE_BYTES", whole_file_bytes)
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.warc.gz").write_bytes(
        b"".join(map(gzip.compress, RECORDS[:5]))
    )
    (tmp_path / "in" / "b.warc").write_bytes(b"".join(RECORDS[5:]))
    (tmp_path / "in" / "c.warc.gz").write_bytes(gzip.compress(RECORDS[0])[:40])
    records_df = read_archives(spark, str(tmp_path / "in"))
    assert [row.record for row in sorted(records_df.collect())] == [*RECORDS, None]

    write_archives(build_derivatives(records_df), str(tmp_path / "out"))
    written_records = Counter(
        bytes(row.record)
        for row in read_archives(spark, str(tmp_path / "out")).collect()
    )
    assert written_records == Counter(
        bytes(row.record) for row in derived.collect() if row.record
    )


def test_derivatives_parse_with_standard_library(derived):
    for row in derived.filter("record IS NOT NULL").collect():
        header, body = (
            bytes(row.record).removeprefix(b"WARC/1.1\r\n").split(b"\r\n\r\n", 1)
        )
        fields = email.message_from_bytes(header)
        block = body[: int(fields["Content-Length"])]
        terminator = body[int(fields["Content-Length"]) :]
        assert (fields["WARC-Type"], fields["WARC-Refers-To"], terminator) == (
            row.warc_type,
            row.refers_to,
            b"\r\n\r\n",
        )
        assert (
            base64.b32decode(fields["WARC-Block-Digest"].removeprefix("sha1:"))
            == hashlib.sha1(block).digest()
        )


def test_partial_gzip_payloads_are_converted_and_size_limit_is_opt_in(spark):
    text = " ".join(map(str, range(50_000)))
    headers = "Content-Type: text/plain\r\nContent-Encoding: gzip"
    compressed = gzip.compress(text.encode())
    sources = [
        response("whole", compressed, headers),
        response("cut", compressed, headers)[:-60_000],
    ]
    sources.append(response("short", compressed[:900], headers))
    records_df = table(spark, [(source,) for source in sources], record=pa.binary())
    conversions = {
        row.refers_to: row
        for row in build_derivatives(records_df)
        .filter("warc_type = 'conversion'")
        .collect()
    }
    errors = {record_id: row.problem for record_id, row in conversions.items()}
    assert errors == {"whole": None, "cut": "truncated", "short": "incomplete payload"}
    assert all(
        read_content_block(row) and text.startswith(read_content_block(row).decode())
        for row in conversions.values()
    )

    limited_df = build_derivatives(records_df, max_inflated_bytes=len(text) - 1).filter(
        "refers_to = 'whole'"
    )
    assert limited_df.select("warc_type", "problem").collect() == [
        ("metadata", "payload over the limit")
    ]


def test_decompression_has_no_default_size_limit():
    content, error = decompress_payload(gzip.compress(bytes(2**28 + 1), 1), "gzip")
    assert (len(content), error) == (2**28 + 1, None)


def test_empty_input_returns_no_rows(spark):
    assert build_derivatives(table(spark, [], record=pa.binary())).collect() == []
