"""WARC and HTTP parsing and serialization helpers used to build derivatives (ISO 28500, RFC 9112)."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from contextlib import suppress
from typing import BinaryIO, NamedTuple

RECORD_END = b"\r\n\r\n"

_BLANK_LINE_PATTERN = re.compile(rb"\r?\n\r?\n")
_HEADER_FOLD_PATTERN = re.compile(r"\r?\n[ \t]+")
_CHUNK_SIZE_PATTERN = re.compile(
    rb"(?:\r?\n)?([0-9a-fA-F]{1,12})[ \t]*(?:;[^\n]*)?\r?\n"
)
_CHARSET_PATTERN = re.compile(r"""charset\s*=\s*["']?([\w-]+)""", re.IGNORECASE)
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
_DECOMPRESS_CHUNK_BYTES = 16_384


class Message(NamedTuple):
    """A WARC record or HTTP message, consisting of a start line, ordered header fields and a body."""

    first_line: str
    fields: list[tuple[str, str]]
    body: bytes

    @classmethod
    def parse(cls, data: bytes) -> "Message":
        """Parse a message, accepting bare LF line endings and unfolding multi-line headers."""
        header, *body = _BLANK_LINE_PATTERN.split(data, maxsplit=1)
        first_line, *lines = _HEADER_FOLD_PATTERN.sub(
            " ", header.decode(errors="replace")
        ).split("\n")
        fields = [
            (name.strip(), value.strip())
            for name, _, value in (line.partition(":") for line in lines)
        ]
        return cls(first_line.strip(), fields, b"".join(body))

    def by_name(self) -> dict[str, str]:
        """Map each lowercased header name to its first value."""
        return {name.lower(): value for name, value in reversed(self.fields)}


def build_record(fields: dict[str, str | None], block: bytes) -> bytes:
    """Serialize a WARC record, omitting empty fields and adding ``Content-Length``."""
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value)
    return (
        f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + RECORD_END
    )


def split_records(stream: BinaryIO) -> Iterator[bytes]:
    """Split an archive into records by their ``Content-Length``, skipping any bytes between records."""
    for line in stream:
        if line.startswith(b"WARC/"):
            lines = [line]
            while lines[-1].strip():
                lines.append(stream.readline())
            header = b"".join(lines)
            length = parse_content_length(Message.parse(header).by_name()) or 0
            block = stream.read(length)
            yield header + block + (RECORD_END if len(block) == length else b"")


def parse_content_length(fields: dict[str, str]) -> int | None:
    """The ``Content-Length``, if it is a number that a record can have."""
    length = fields.get("content-length", "")
    return int(length) if length.isdecimal() and len(length) <= 10 else None


def format_sha1_digest(data: bytes) -> str:
    """Return the data's digest in the conventional WARC format: ``sha1:`` followed by the Base32-encoded hash."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def digest_matches(expected_digest: str | None, data: bytes) -> bool | None:
    """Check a hex or Base32 digest against the data. Return None if it is missing or its algorithm is unsupported."""
    algorithm, _, value = (expected_digest or "").lower().partition(":")
    if (algorithm := algorithm.replace("-", "")) not in _DIGEST_ALGORITHMS:
        return None
    actual = hashlib.new(algorithm, data).digest()
    return value == actual.hex() or value.rstrip("=") == base64.b32encode(
        actual
    ).decode().lower().rstrip("=")


def decode_chunked_body(body: bytes) -> bytes:
    """Decode chunked transfer encoding. Some crawlers store bodies already decoded; those are returned unchanged."""
    chunks, offset = [], 0
    while (header := _CHUNK_SIZE_PATTERN.match(body, offset)) is not None:
        offset = header.end() + int(header[1], 16)
        chunks.append(body[header.end() : offset])
        if offset == header.end():
            break
    return b"".join(chunks) if chunks else body


def decompress_payload(
    payload: bytes, encoding: str, max_bytes: int | None = None
) -> tuple[bytes | None, str | None]:
    """Decompress as much of the payload as possible and return (content, error), where error is None on success.

    The content is None if the encoding is unsupported, nothing can be decompressed, or the output exceeds ``max_bytes``.
    """
    if encoding in ("", "identity"):
        return payload, None
    # Auto-detect a gzip or zlib header, then fall back to raw deflate, which some servers send without a header.
    for window_bits in (
        (32 + zlib.MAX_WBITS, -zlib.MAX_WBITS)
        if encoding in ("gzip", "x-gzip", "deflate")
        else ()
    ):
        decompressor = zlib.decompressobj(window_bits)
        content = bytearray()
        with suppress(zlib.error):
            for start in range(0, len(payload), _DECOMPRESS_CHUNK_BYTES):
                content += decompressor.decompress(
                    payload[start : start + _DECOMPRESS_CHUNK_BYTES]
                )
                if max_bytes is not None and len(content) > max_bytes:
                    return None, "payload over the limit"
        if content or decompressor.eof:
            return bytes(content), None if decompressor.eof else "incomplete payload"
    return None, "undecodable payload"


def decoded(content: bytes, content_type: str) -> str:
    """Decode content using the charset declared in the header or else the first kilobyte, falling back to UTF-8."""
    charset_match = _CHARSET_PATTERN.search(content_type) or _CHARSET_PATTERN.search(
        content[:1024].decode("latin-1")
    )
    try:
        text = content.decode(charset_match[1] if charset_match else "utf-8", "replace")
    except (LookupError, UnicodeError):
        text = content.decode(errors="replace")
    return text.removeprefix("\N{ZERO WIDTH NO-BREAK SPACE}")
