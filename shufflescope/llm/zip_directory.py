"""Locate the members of a ZIP file from its central directory, reading only the required byte ranges.

Record layouts follow PKWARE's application note, sections 4.3 and 4.5, including ZIP64.
"""

from __future__ import annotations

import io
import struct
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa

STORED, DEFLATED = 0, 8


class _RecordLayout(NamedTuple):
    signature: bytes
    fields: struct.Struct

    def unpack(self, data: bytes) -> tuple[int, ...]:
        if len(data) < self.fields.size or not data.startswith(self.signature):
            raise ValueError(
                f"Damaged ZIP file: a record with signature {self.signature!r} is missing."
            )
        return self.fields.unpack_from(data)

    def read(self, file: pa.NativeFile, offset: int) -> tuple[int, ...]:
        return self.unpack(
            file.read_at(self.fields.size, offset) if offset < file.size() else b""
        )


# Disk number, entry count, central directory size and offset, comment length.
_END = _RecordLayout(b"PK\x05\x06", struct.Struct("<4xH4xHIIH"))
# Offset of the ZIP64 end record.
_END64_LOCATOR = _RecordLayout(b"PK\x06\x07", struct.Struct("<8xQ4x"))
# Disk number, entry count, central directory size and offset.
_END64 = _RecordLayout(b"PK\x06\x06", struct.Struct("<16xI12xQQQ"))
# Flags, method, compressed and uncompressed sizes, lengths of name, extra field and comment, local header offset.
_ENTRY = _RecordLayout(b"PK\x01\x02", struct.Struct("<8xHH8xIIHHH8xI"))
# Name and extra field lengths, which may differ from those in the central directory.
_LOCAL_HEADER = _RecordLayout(b"PK\x03\x04", struct.Struct("<26xHH"))

_MAX_COMMENT_BYTES = 0xFFFF
_ZIP64_SENTINEL = 0xFFFFFFFF
_ZIP64_TAG = 1
_ENCRYPTED, _UTF8_NAME = 1, 1 << 11


class Member(NamedTuple):
    """A ZIP member's name, compression method and data byte range."""

    name: str
    method: int
    offset: int
    length: int


def list_members(file: pa.NativeFile) -> Iterator[Member]:
    """Yield members in central directory order. Corrupt, encrypted and multi-disk files raise ``ValueError``."""
    entry_count, directory_size, directory_offset = _find_directory(file)
    directory = io.BufferedReader(
        file.get_stream(directory_offset, directory_size), 1 << 20
    )
    for _ in range(entry_count):
        (
            flags,
            method,
            compressed_size,
            uncompressed_size,
            *field_lengths,
            header_offset,
        ) = _ENTRY.unpack(directory.read(_ENTRY.fields.size))
        raw_name, extra, _comment = (directory.read(length) for length in field_lengths)
        name = raw_name.decode("utf-8" if flags & _UTF8_NAME else "cp437")
        if flags & _ENCRYPTED:
            raise ValueError(f"ZIP member {name} is encrypted.")
        _, compressed_size, header_offset = _resolve_zip64_values(
            extra, uncompressed_size, compressed_size, header_offset
        )
        data_offset = (
            header_offset
            + _LOCAL_HEADER.fields.size
            + sum(_LOCAL_HEADER.read(file, header_offset))
        )
        if data_offset + compressed_size > directory_offset:
            raise ValueError(
                f"Damaged ZIP file: member {name} runs into the directory."
            )
        yield Member(name, method, data_offset, compressed_size)


def _find_directory(file: pa.NativeFile) -> tuple[int, int, int]:
    """Return the central directory's entry count, size and offset."""
    tail_size = min(
        file.size(), _END64_LOCATOR.fields.size + _END.fields.size + _MAX_COMMENT_BYTES
    )
    tail = file.read_at(tail_size, file.size() - tail_size)
    # The signature may also appear in a comment. The real end record is the one whose comment ends at EOF.
    search_end = max(len(tail) - _END.fields.size + len(_END.signature), 0)
    while (record_offset := tail.rfind(_END.signature, 0, search_end)) >= 0:
        disk, *directory, comment_length = _END.unpack(tail[record_offset:])
        if record_offset + _END.fields.size + comment_length == len(tail):
            break
        search_end = record_offset
    else:
        raise ValueError(
            "Not a ZIP file, or cut off: the end of its central directory is missing."
        )

    locator = tail[:record_offset][-_END64_LOCATOR.fields.size :]
    if locator.startswith(_END64_LOCATOR.signature):
        disk, *directory = _END64.read(file, *_END64_LOCATOR.unpack(locator))
    if disk:
        raise ValueError("The ZIP file spans several disks.")
    return tuple(directory)


def _resolve_zip64_values(extra: bytes, *values: int) -> list[int]:
    """Replace 32-bit overflow sentinels, in order, with the 64-bit values from the ZIP64 extra field."""
    zip64_values: list[int] = []
    while len(extra) >= 4:
        tag, size = struct.unpack_from("<HH", extra)
        field = extra[4 : 4 + size]
        extra = extra[4 + size :]
        if tag == _ZIP64_TAG:
            zip64_values = list(struct.unpack_from(f"<{len(field) // 8}Q", field))
    if values.count(_ZIP64_SENTINEL) > len(zip64_values):
        raise ValueError("Damaged ZIP file: a ZIP64 extra field is missing.")
    return [
        zip64_values.pop(0) if value == _ZIP64_SENTINEL else value for value in values
    ]
