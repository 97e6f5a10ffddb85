"""Build web archive derivatives: a metadata record and a plain-text conversion record for each response.

Both reference the response by its record id and include its target URI, date and digests. The metadata record is
JSON containing all WARC and HTTP headers of the source in their original order, plus the page title and links.
Record ids are derived deterministically from the source, so reruns and task retries write identical bytes.

Non-response records are skipped, and non-text responses produce only a metadata record. A null, empty or unparsable
record produces one row with ``problem`` set. A response that is truncated or has a digest mismatch is converted on a
best-effort basis and also has ``problem`` set. Payloads are processed in full regardless of size, and duplicate
responses are not deduplicated. Extra columns are ignored, and empty input produces empty output.
"""

import gzip
import io
import json
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from ledgerloom.llm import warc_records as formats
from ledgerloom.llm.batches import MEBIBYTE, Batches
from ledgerloom.llm.markup import BLOCK_TAGS, normalize_block_text, tokens, unescape
from ledgerloom.llm.warc_records import RECORD_END, Message

DERIVATIVE_SCHEMA = """
    warc_type string, record_id string, refers_to string, target_uri string, warc_date string, block_digest string,
    source_block_digest string, source_payload_digest string, problem string, record binary
"""
_ARCHIVE_SCHEMA = "path string, record_number bigint, record binary"
_BATCH_BYTES = 4 * MEBIBYTE
_WHOLE_FILE_BYTES = 128 * MEBIBYTE
_HTML_TYPES = ("text/html", "application/xhtml+xml")
_TITLE_PATTERN = re.compile(r"<title\b[^<>]*+>([^<]*+)", re.IGNORECASE)
_LINK_PATTERN = re.compile(
    r"""\s(?:href|src)\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S++))""", re.IGNORECASE
)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files into rows of ``path``, ``record_number`` and ``record``.

    Spark loads files of up to 128 MiB whole; larger files are streamed by the task through PyArrow's file systems.
    A corrupt gzip file yields the records before the corruption, followed by a null record.
    """
    schema = to_arrow_schema(StructType.fromDDL(_ARCHIVE_SCHEMA))

    def read_records(batches: Batches) -> Iterator[dict]:
        for batch in batches:
            for file_path, content in zip(
                batch["path"].to_pylist(), batch["content"], strict=True
            ):
                with _open_archive(file_path, content) as file:
                    for record_number, record in enumerate(_read_file_records(file)):
                        yield {
                            "path": file_path,
                            "record_number": record_number,
                            "record": record,
                        }

    files = spark.read.format("binaryFile").load(path)
    small_files = files.where(f"length <= {_WHOLE_FILE_BYTES}").select(
        "path", "content"
    )
    large_files = files.where(f"length > {_WHOLE_FILE_BYTES}").selectExpr(
        "path", "binary(NULL)"
    )
    return small_files.union(large_files).mapInArrow(
        lambda batches: _batch_rows(read_records(batches), schema), _ARCHIVE_SCHEMA
    )


def write_archives(records: DataFrame, folder: str, compression: str = "gzip") -> None:
    """Write the ``record`` column to a new folder as WARC files, partitioned by ``warc_type``."""
    body = f"string(substring(record, 1, length(record) - {len(RECORD_END)}))"
    writer = (
        records.where("record IS NOT NULL")
        .selectExpr("warc_type", body)
        .write.partitionBy("warc_type")
    )
    writer.text(folder, compression=compression, lineSep=RECORD_END.decode())


def build_derivatives(
    records: DataFrame, max_inflated_bytes: int | None = None
) -> DataFrame:
    """Return one ``DERIVATIVE_SCHEMA`` row per derivative of the WARC records in the binary ``record`` column.

    Set ``max_inflated_bytes`` to guard against decompression bombs. Payloads that decompress beyond the limit are
    reported in ``problem`` and not converted.
    """
    schema = to_arrow_schema(StructType.fromDDL(DERIVATIVE_SCHEMA))

    def process_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        sources = (
            record.as_py() or b"" for batch in batches for record in batch["record"]
        )
        return _batch_rows(
            (
                row
                for source in sources
                for row in _build_record_derivatives(source, max_inflated_bytes)
            ),
            schema,
        )

    return records.selectExpr("binary(record) AS record").mapInArrow(
        process_batches, DERIVATIVE_SCHEMA
    )


def _open_archive(uri: str, content: pa.BinaryScalar) -> pa.NativeFile:
    if content.is_valid:
        return pa.BufferReader(content.as_buffer())
    filesystem, path = FileSystem.from_uri(
        quote(re.sub(r"\As3[an]:", "s3:", uri), safe="/:@")
    )
    return filesystem.open_input_file(path)


def _read_file_records(file: pa.NativeFile) -> Iterator[bytes | None]:
    stream = io.BufferedReader(file)
    try:
        yield from formats.split_records(
            gzip.open(stream) if stream.peek(2).startswith(b"\x1f\x8b") else stream
        )
    except (EOFError, gzip.BadGzipFile, zlib.error):
        yield None


def _batch_rows(rows: Iterable[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += 256 + len(row.get("record") or b"")
        if buffered_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)


def _build_record_derivatives(
    record: bytes, max_inflated_bytes: int | None
) -> Iterator[dict]:
    source = Message.parse(record)
    fields = source.by_name()
    length = formats.parse_content_length(fields)
    warc_type = fields.get("warc-type", "").lower()
    if not (
        source.first_line.startswith("WARC/")
        and warc_type
        and fields.get("warc-record-id")
        and length is not None
    ):
        yield {
            "refers_to": fields.get("warc-record-id"),
            "problem": "unreadable record",
        }
    elif warc_type == "response":
        response = _ParsedResponse(source, fields, length, max_inflated_bytes)
        conversion_id = None
        if response.text is not None:
            row = response.derivative(
                "conversion", "text/plain; charset=utf-8", response.text
            )
            conversion_id = row["record_id"]
            yield row
        metadata_json = json.dumps(response.description, ensure_ascii=False)
        yield response.derivative(
            "metadata", "application/json", metadata_json, conversion_id
        )


class _ParsedResponse:
    """A parsed response record with its extracted ``text``, if any, and the ``description`` for its metadata record."""

    def __init__(
        self,
        source: Message,
        fields: dict[str, str],
        length: int,
        max_inflated_bytes: int | None,
    ):
        block = source.body[:length]
        is_http = block.startswith(b"HTTP/")
        http = Message.parse(block) if is_http else Message("", [], block)
        headers = http.by_name() if is_http else fields
        is_chunked = "chunked" in headers.get("transfer-encoding", "").lower()
        payload = formats.decode_chunked_body(http.body) if is_chunked else http.body
        content, error = formats.decompress_payload(
            payload, headers.get("content-encoding", "").lower(), max_inflated_bytes
        )

        block_digest = fields.get("warc-block-digest")
        payload_digest = fields.get("warc-payload-digest")
        # Crawlers disagree on whether the payload digest covers the chunk framing.
        payloads = (payload, http.body) if is_chunked else (payload,)
        problems = {
            "truncated": len(block) < length,
            "wrong block digest": formats.digest_matches(block_digest, block) is False,
            "wrong payload digest": all(
                formats.digest_matches(payload_digest, data) is False
                for data in payloads
            ),
        }
        self._row = {
            "refers_to": fields["warc-record-id"],
            "target_uri": fields.get("warc-target-uri"),
            "warc_date": fields.get("warc-date"),
            "source_block_digest": block_digest or formats.format_sha1_digest(block),
            "source_payload_digest": payload_digest
            or formats.format_sha1_digest(payload),
            "problem": next(
                (name for name, detected in problems.items() if detected), error
            ),
        }
        self.description = {
            **self._row,
            "warc_headers": source.fields,
            "http_status_line": http.first_line,
            "http_headers": http.fields,
            "payload_length": len(payload),
        }
        self.text = (
            None
            if content is None
            else self._read(content, headers.get("content-type", ""))
        )

    def derivative(
        self,
        kind: str,
        content_type: str,
        content: str,
        concurrent_to: str | None = None,
    ) -> dict:
        row = self._row
        block = content.encode(errors="replace")
        uuid_name = f"{kind} {row['refers_to']} {row['source_block_digest']}"
        record_id = f"<{uuid.uuid5(uuid.NAMESPACE_URL, uuid_name).urn}>"
        digest = formats.format_sha1_digest(block)
        fields = {
            "WARC-Type": kind,
            "WARC-Record-ID": record_id,
            "WARC-Date": row["warc_date"],
            "WARC-Target-URI": row["target_uri"],
            "WARC-Refers-To": row["refers_to"],
            "WARC-Concurrent-To": concurrent_to,
            "WARC-Block-Digest": digest,
            "Source-Block-Digest": row["source_block_digest"],
            "Source-Payload-Digest": row["source_payload_digest"],
            "Content-Type": content_type,
        }
        record = formats.build_record(fields, block)
        return {
            **row,
            "warc_type": kind,
            "record_id": record_id,
            "block_digest": digest,
            "record": record,
        }

    def _read(self, content: bytes, content_type: str) -> str | None:
        media_type = content_type.partition(";")[0].strip().lower()
        if (
            media_type in _HTML_TYPES
            or not media_type
            and content.lstrip().startswith(b"<")
        ):
            return self._read_html(formats.decoded(content, content_type))
        return (
            formats.decoded(content, content_type)
            if media_type.startswith("text/")
            else None
        )

    def _read_html(self, html: str) -> str:
        """Return all visible text, one block per line, and add the title and links to ``description``."""
        blocks, fragments, links = [], [], []
        for text, _, name, attribute_text in tokens(html):
            if text:
                fragments.append(text)
            if attribute_text and (link := _LINK_PATTERN.search(attribute_text)):
                links.append(
                    {"tag": name.lower(), "url": unescape(link[link.lastindex])}
                )
            if (
                name
                and fragments
                and ((tag := name.lower()) in BLOCK_TAGS or tag == "br")
            ):
                blocks.append(normalize_block_text(fragments))
                fragments = []
        title = _TITLE_PATTERN.search(html)
        self.description |= {
            "title": title and normalize_block_text([title[1]]),
            "links": links,
        }
        return "\n".join(filter(None, [*blocks, normalize_block_text(fragments)]))
