"""Compression codecs for Spark event logs.

Spark's file readers cannot open these formats: lz4 and snappy logs use different framing from Hadoop files with the
same extensions, and lzf is unsupported. Decoding them here also distinguishes corrupt files from I/O failures.
"""

from __future__ import annotations

import io
import struct
import zlib
from codecs import BOM_UTF8
from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
import zstandard
from xxhash import xxh32_intdigest

UNCOMPRESSED = "none"
SPARK_CODECS = ("lz4", "snappy", "lzf", "zstd")
# These formats have no end-of-stream marker, so a file truncated at a block boundary still decodes.
CODECS_WITHOUT_EOF_MARKER = ("snappy", "lzf")

_BLOCK_BYTES = 32 << 10

# lz4-java block header: signature, method and block size, compressed length, uncompressed length, checksum.
_LZ4_HEADER = struct.Struct("<8sBIII")
_LZ4_SIGNATURE = b"LZ4Block"
_LZ4_STORED = 0x10
_LZ4_COMPRESSED = 0x20
_LZ4_32_KIB = 5
_LZ4_CHECKSUM_SEED = 0x9747B28C
_LZ4_CHECKSUM_BITS = 0x0FFFFFFF

# snappy-java stream header: signature, version, minimum compatible version.
_SNAPPY_HEADER = b"\x82SNAPPY\x00" + struct.pack(">II", 1, 1)

# compress-lzf chunk signatures, and LZF's maximum literal run, match length and match distance.
_LZF_STORED = b"ZV\x00"
_LZF_COMPRESSED = b"ZV\x01"
_LZF_LITERALS = 32
_LZF_MATCH = 264
_LZF_DISTANCE = 8192


class CorruptFileError(ValueError):
    """Raised when a file is truncated or its content does not match the format of its extension."""


def decompress(codec: str, content: bytes) -> Iterator[bytes]:
    """Yield decompressed chunks. For corrupt content, raise ``CorruptFileError`` after the last decodable chunk."""
    try:
        yield from _DECODERS[codec](io.BytesIO(content))
    except (
        OSError,
        IndexError,
        pa.ArrowInvalid,
        zlib.error,
        zstandard.ZstdError,
    ) as error:
        # The content is already in memory, so these errors indicate corruption rather than an I/O failure.
        raise CorruptFileError(f"not valid {codec}") from error


def compress(codec: str, text: bytes) -> bytes:
    """Compress ``text`` with one of ``SPARK_CODECS`` into a complete file that Spark can read."""
    return _ENCODERS[codec](text)


def _read_exact(stream: io.BytesIO, num_bytes: int) -> bytes:
    data = stream.read(num_bytes)
    _require(len(data) == num_bytes, "cut off")
    return data


def _require(condition: bool, message: str) -> None:
    if not condition:
        raise CorruptFileError(message)


def _split_into_blocks(text: bytes, block_size: int) -> Iterator[bytes]:
    return (
        text[start : start + block_size] for start in range(0, len(text), block_size)
    )


def _decode_uncompressed(stream: io.BytesIO) -> Iterator[bytes]:
    # Strip a leading byte-order mark, as Spark's text reader does.
    yield stream.read(_BLOCK_BYTES).removeprefix(BOM_UTF8)
    yield from iter(partial(stream.read, _BLOCK_BYTES), b"")


def _decode_frames(new_decoder: Callable, stream: io.BytesIO) -> Iterator[bytes]:
    decoder = new_decoder()
    while pending_data := stream.read(4096):
        while pending_data:
            decoder = new_decoder() if decoder.eof else decoder
            yield decoder.decompress(pending_data)
            pending_data = decoder.unused_data
    _require(decoder.eof, "cut off")


def _lz4_checksum(block: bytes) -> int:
    return (
        xxh32_intdigest(block, _LZ4_CHECKSUM_SEED) & _LZ4_CHECKSUM_BITS if block else 0
    )


def _decode_lz4(stream: io.BytesIO) -> Iterator[bytes]:
    uncompressed_size = None
    while first_byte := stream.read(1):
        signature, token, payload_size, uncompressed_size, checksum = (
            _LZ4_HEADER.unpack(first_byte + _read_exact(stream, _LZ4_HEADER.size - 1))
        )
        _require(
            signature == _LZ4_SIGNATURE and uncompressed_size <= 1024 << (token & 0x0F),
            "not valid lz4",
        )
        block = _read_exact(stream, payload_size)
        if token & 0xF0 == _LZ4_COMPRESSED:
            block = pa.decompress(block, uncompressed_size, "lz4_raw", asbytes=True)
        _require(_lz4_checksum(block) == checksum, "wrong checksum")
        yield block
    _require(uncompressed_size == 0, "cut off")


def _encode_lz4(text: bytes) -> bytes:
    encoded = bytearray()
    for block in [*_split_into_blocks(text, _BLOCK_BYTES), b""]:
        compressed = pa.compress(block, "lz4_raw", asbytes=True)
        method, payload = (
            (_LZ4_COMPRESSED, compressed)
            if len(compressed) < len(block)
            else (_LZ4_STORED, block)
        )
        encoded += _LZ4_HEADER.pack(
            _LZ4_SIGNATURE,
            method | _LZ4_32_KIB,
            len(payload),
            len(block),
            _lz4_checksum(block),
        )
        encoded += payload
    return bytes(encoded)


def _decode_snappy(stream: io.BytesIO) -> Iterator[bytes]:
    _require(
        stream.read(len(_SNAPPY_HEADER))[:8] == _SNAPPY_HEADER[:8], "not valid snappy"
    )
    while first_byte := stream.read(1):
        size_prefix = first_byte + _read_exact(stream, 3)
        if size_prefix == _SNAPPY_HEADER[:4]:
            _read_exact(stream, len(_SNAPPY_HEADER) - 4)
            continue
        block = _read_exact(stream, int.from_bytes(size_prefix))
        uncompressed_size = 0
        for index, byte in enumerate(block[:5]):
            uncompressed_size |= (byte & 0x7F) << 7 * index
            if byte < 0x80:
                break
        # Three bytes of snappy expand to at most 64. Enforce that bound so a corrupt size cannot exhaust memory.
        _require(uncompressed_size <= 22 * len(block), "not valid snappy")
        yield pa.decompress(block, uncompressed_size, "snappy", asbytes=True)


def _encode_snappy(text: bytes) -> bytes:
    compressed_blocks = (
        pa.compress(block, "snappy", asbytes=True)
        for block in _split_into_blocks(text, _BLOCK_BYTES)
    )
    return _SNAPPY_HEADER + b"".join(
        len(block).to_bytes(4) + block for block in compressed_blocks
    )


def _decode_lzf(stream: io.BytesIO) -> Iterator[bytes]:
    while signature := stream.read(3):
        _require(signature in (_LZF_STORED, _LZF_COMPRESSED), "not valid lzf")
        payload_size = int.from_bytes(_read_exact(stream, 2))
        if signature == _LZF_STORED:
            yield _read_exact(stream, payload_size)
        else:
            uncompressed_size = int.from_bytes(_read_exact(stream, 2))
            block = _decompress_lzf_block(_read_exact(stream, payload_size))
            _require(len(block) == uncompressed_size, "not valid lzf")
            yield block


def _decompress_lzf_block(compressed: bytes) -> bytes:
    decoded, offset = bytearray(), 0
    while offset < len(compressed):
        control = compressed[offset]
        if control < _LZF_LITERALS:
            decoded += compressed[offset + 1 : offset + control + 2]
            offset += control + 2
            continue
        length = (control >> 5) + 2
        if control >> 5 == 7:
            offset += 1
            length += compressed[offset]
        distance = ((control & 0x1F) << 8 | compressed[offset + 1]) + 1
        offset += 2
        _require(distance <= len(decoded), "not valid lzf")
        start = len(decoded) - distance
        decoded += (decoded[start : start + length] * (length // distance + 1))[:length]
    return bytes(decoded)


def _encode_lzf(text: bytes) -> bytes:
    encoded = bytearray()
    for block in _split_into_blocks(text, _LZF_DISTANCE):
        compressed = bytearray()
        for literals, distance, match_length in _find_back_references(block):
            for run in _split_into_blocks(literals, _LZF_LITERALS):
                compressed += bytes([len(run) - 1]) + run
            while match_length:
                # The minimum match is three bytes, so splitting a long match must leave at least three for the last part.
                length = (
                    match_length
                    if match_length <= _LZF_MATCH
                    else min(match_length - 3, _LZF_MATCH)
                )
                high, low = divmod(distance - 1, 256)
                compressed += bytes(
                    [length - 2 << 5 | high, low]
                    if length < 9
                    else [7 << 5 | high, length - 9, low]
                )
                match_length -= length
        encoded += (
            _LZF_COMPRESSED
            + struct.pack(">HH", len(compressed), len(block))
            + compressed
        )
    return bytes(encoded)


def _find_back_references(block: bytes) -> Iterator[tuple[bytes, int, int]]:
    """Yield a block's ``(literals, distance, length)`` sequences, using the native lz4 encoder to find matches."""
    sequences = io.BytesIO(pa.compress(block, "lz4_raw", asbytes=True))

    def read_extended_length(length: int) -> int:
        extension_byte = 255 if length == 15 else 0
        while extension_byte == 255:
            (extension_byte,) = sequences.read(1)
            length += extension_byte
        return length

    while token := sequences.read(1):
        literals = sequences.read(read_extended_length(token[0] >> 4))
        distance = int.from_bytes(sequences.read(2), "little")
        yield literals, distance, (
            read_extended_length(token[0] & 0x0F) + 4 if distance else 0
        )


_DECODERS = {
    UNCOMPRESSED: _decode_uncompressed,
    "lz4": _decode_lz4,
    "snappy": _decode_snappy,
    "lzf": _decode_lzf,
    "zstd": partial(
        _decode_frames, lambda: zstandard.ZstdDecompressor().decompressobj()
    ),
    "gz": partial(_decode_frames, partial(zlib.decompressobj, 16 + zlib.MAX_WBITS)),
}
_ENCODERS = {
    "lz4": _encode_lz4,
    "snappy": _encode_snappy,
    "lzf": _encode_lzf,
    "zstd": zstandard.compress,
}
