"""Parse and serialize individual WARC 1.1 records (ISO 28500) and their CDXJ index lines."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_STATUS_LINE = re.compile(rb"HTTP/\S+ +(\d{3})")
_CHUNKED = re.compile(
    rb"^transfer-encoding:[^\r\n]*\bchunked\b", re.IGNORECASE | re.MULTILINE
)
_CHUNK_SIZE = re.compile(rb"(?:\A|\r?\n)([0-9A-Fa-f]{1,15})[ \t]*(?:;[^\r\n]*)?\r?\n")
_HOST_AND_PATH = re.compile(r"[a-z]+://(?:[^/?#]*@)?(?:www\.)?([^/?#]*)/?([^#]*)")
_METADATA_PREFIXES = (b"!", b"@")


class Record(NamedTuple):
    """A WARC record's headers, keyed by lowercase name, and its content block."""

    headers: dict[str, str]
    block: bytes

    def status_and_payload(self) -> tuple[int | None, bytes]:
        """Return the HTTP status and body with chunked encoding removed, or ``(None, block)`` for a non-HTTP record."""
        if not self.headers.get("content-type", "").startswith("application/http"):
            return None, self.block
        status = _STATUS_LINE.match(self.block)
        separator = _BLANK_LINE.search(self.block)
        http_headers, body = (
            (self.block[: separator.start()], self.block[separator.end() :])
            if separator
            else (self.block, b"")
        )
        return int(status[1]) if status else None, (
            _decode_chunked_body(body) if _CHUNKED.search(http_headers) else body
        )


def _decode_chunked_body(body: bytes) -> bytes:
    """Decode a chunked HTTP body, or return it unchanged if the framing is missing or incomplete.

    Some crawlers decode the body but keep the ``Transfer-Encoding`` header.
    """
    chunks, offset = [], 0
    while size_line := _CHUNK_SIZE.match(body, offset):
        if not (size := int(size_line[1], 16)):
            return b"".join(chunks)
        offset = size_line.end() + size
        chunks.append(body[size_line.end() : offset])
    return body


def format_record(headers: Mapping[str, str], block: bytes) -> bytes:
    """Serialize a WARC record. Header values must not contain line breaks."""
    fields = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return (
        f"WARC/1.1\r\n{fields}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )


def parse_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield records from an uncompressed stream. Malformed or truncated records raise ``ValueError``."""
    while line := stream.readline():
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"Expected a WARC record, found {line[:40]!r}.")
        headers, name = {}, ""
        while (line := stream.readline()).rstrip(b"\r\n"):
            field = line.decode(errors="replace")
            if name and field[0] in " \t":
                headers[name] += f" {field.strip()}"
            else:
                name, _, value = field.partition(":")
                headers[name := name.strip().lower()] = value.strip()
        length = headers.get("content-length", "")
        block = stream.read(int(length)) if length.isdecimal() else None
        if block is None or len(block) != int(length):
            raise ValueError(
                f"WARC record {headers.get('warc-record-id')} is cut off or has no length."
            )
        yield Record(headers, block)


def format_index_line(url: str, timestamp: str, **fields: object) -> str:
    """Format a CDXJ line. Its SURT-style key starts with the reversed host, so a site's pages sort together."""
    parts = _HOST_AND_PATH.match(url.lower())
    key = f"{','.join(reversed(parts[1].split('.')))})/{parts[2]}" if parts else url
    if key.encode().startswith(_METADATA_PREFIXES):
        key = f"%{ord(key[0]):02X}{key[1:]}"
    return f"{key} {timestamp} {json.dumps({'url': url, **fields})}\n"


def parse_index_line(line: bytes) -> dict | None:
    """Parse the JSON fields of a CDXJ line. Return ``None`` for blank or metadata lines."""
    if not line.strip() or line.startswith(_METADATA_PREFIXES):
        return None
    return json.loads(line.split(b" ", 2)[-1])
