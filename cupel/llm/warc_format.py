"""Serialization of WARC 1.1 records and of Zstandard archives with an embedded dictionary.

An archive begins with a skippable frame that holds the dictionary. Each record follows as one
frame, so it can be read from its offset using only the dictionary.
"""

from __future__ import annotations

import struct
from collections.abc import Iterable, Iterator, Mapping

import zstandard

_DICTIONARY_MAGIC = 0x184D2A5D
# Skippable frames have this magic number, with any value in its lowest four bits.
_SKIPPABLE_MAGIC = 0x184D2A50
_SKIPPABLE_HEADER = "<II"

_BLANK_LINE = b"\r\n\r\n"
_READ_CHUNK_BYTES = 16 << 10

_MAX_DICTIONARY_BYTES = 110 << 10
_MIN_DICTIONARY_BYTES = 1 << 10
_SAMPLE_BYTES_PER_DICTIONARY_BYTE = 30
# Dictionary training fails below roughly this many samples, so a tiny archive's records are repeated as samples.
_MIN_SAMPLES = 8


def format_header(start_line: str, fields: Mapping[str, object]) -> bytes:
    """Serialize a WARC or HTTP header, including the terminating blank line. Fields set to ``None`` are omitted."""
    lines = [
        start_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, setting ``Content-Length`` to the length of its content block."""
    return (
        format_header("WARC/1.1", {**fields, "Content-Length": len(block)})
        + block
        + _BLANK_LINE
    )


def parse_header(message: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a WARC or HTTP header and return its fields, keyed by lower-case name, and the remaining bytes."""
    header, _, body = message.partition(_BLANK_LINE)
    lines = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip(" \t") for name, _, value in lines}, body


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a WARC record into its header fields and content block."""
    fields, body = parse_header(record)
    length = int(fields["content-length"])
    if body[length:] != _BLANK_LINE:
        raise ValueError(
            f"Record {fields.get('warc-record-id')} does not have its declared length"
        )
    return fields, body[:length]


def build_skippable_header(length: int) -> bytes:
    """Build a skippable frame header that makes readers ignore the next ``length`` bytes."""
    return struct.pack(_SKIPPABLE_HEADER, _SKIPPABLE_MAGIC, length)


def pack_archives(
    records: Iterable[bytes], archive_bytes: int, sample_bytes: int, level: int
) -> Iterator[bytearray]:
    """Compress records into archives, each with a dictionary trained on its first ``sample_bytes`` of records.

    Each archive contains its sample records, followed by further records until it reaches ``archive_bytes``.
    """
    record_iter = iter(records)
    while sample := _take_records(record_iter, sample_bytes):
        dictionary = _train_dictionary(sample, level)
        compressor = zstandard.ZstdCompressor(
            level=level, dict_data=dictionary, write_checksum=True
        )
        archive = bytearray(
            struct.pack(_SKIPPABLE_HEADER, _DICTIONARY_MAGIC, len(dictionary))
            + dictionary.as_bytes()
        )
        for record in sample:
            archive += compressor.compress(record)
        while len(archive) < archive_bytes and (record := next(record_iter, None)):
            archive += compressor.compress(record)
        yield archive


def unpack_archive(archive: memoryview) -> Iterator[tuple[int, bytes]]:
    """Yield the offset and decompressed bytes of each record. A corrupt or truncated frame raises an error."""
    decompressor = zstandard.ZstdDecompressor()
    offset = 0
    while offset < len(archive):
        magic, length = struct.unpack_from(_SKIPPABLE_HEADER, archive, offset)
        if magic & ~0xF != _SKIPPABLE_MAGIC:
            record, length = _decompress_first_frame(decompressor, archive[offset:])
            yield offset, record
            offset += length
            continue
        offset += struct.calcsize(_SKIPPABLE_HEADER) + length
        if offset > len(archive):
            raise ValueError("The archive ends inside a skippable frame")
        if magic == _DICTIONARY_MAGIC:
            dictionary = bytes(archive[offset - length : offset])
            if dictionary.startswith(zstandard.FRAME_HEADER):
                dictionary, _ = _decompress_first_frame(
                    zstandard.ZstdDecompressor(), memoryview(dictionary)
                )
            decompressor = zstandard.ZstdDecompressor(
                dict_data=zstandard.ZstdCompressionDict(dictionary)
            )


def _take_records(records: Iterator[bytes], bytes_needed: int) -> list[bytes]:
    batch = []
    while bytes_needed > 0 and (record := next(records, None)):
        batch.append(record)
        bytes_needed -= len(record)
    return batch


def _train_dictionary(
    records: list[bytes], level: int
) -> zstandard.ZstdCompressionDict:
    target_size = sum(map(len, records)) // _SAMPLE_BYTES_PER_DICTIONARY_BYTE
    size = min(_MAX_DICTIONARY_BYTES, max(_MIN_DICTIONARY_BYTES, target_size))
    samples = [record[:_MAX_DICTIONARY_BYTES] for record in records] * -(
        -_MIN_SAMPLES // len(records)
    )
    # Fixing the segment length k and match length d lets training run in one pass, without a parameter search.
    return zstandard.train_dictionary(size, samples, k=200, d=8, level=level)


def _decompress_first_frame(
    decompressor: zstandard.ZstdDecompressor, data: memoryview
) -> tuple[bytes, int]:
    """Decompress the frame at the start of ``data`` and return its content and compressed length."""
    stream = decompressor.decompressobj()
    parts = []
    bytes_read = 0
    while not stream.eof:
        chunk = data[bytes_read : bytes_read + _READ_CHUNK_BYTES]
        if not chunk:
            raise ValueError("The archive ends inside a record")
        parts.append(stream.decompress(chunk))
        bytes_read += len(chunk)
    return b"".join(parts), bytes_read - len(stream.unused_data)
