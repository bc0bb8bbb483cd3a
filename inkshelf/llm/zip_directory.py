"""Locate ZIP archive members using range reads of the central directory (PKWARE APPNOTE 4.3)."""

import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from struct import calcsize, unpack_from

import pyarrow as pa

STORED, DEFLATED = 0, 8

# Struct formats for ZIP records. Unused fields are skipped as padding.
_EOCD_FORMAT = "<4sH4xHIIH"
_ZIP64_LOCATOR_FORMAT = "<4s4xQ4x"
_ZIP64_EOCD_FORMAT = "<4s12xI12xQQQ"
_CENTRAL_HEADER_FORMAT = "<4s4xHH8xIIHHH8xI"
_LOCAL_HEADER_FORMAT = "<4s22xHH"
_EXTRA_HEADER_FORMAT = "<HH"

_MAX_COMMENT_BYTES = 0xFFFF
_ZIP64_SENTINEL = 0xFFFFFFFF
_ZIP64_EXTRA = 0x0001
_ENCRYPTED = 0x0001
_UTF8_NAME = 0x0800
_CHUNK_BYTES = 1 << 20


@dataclass(frozen=True)
class Member:
    """A ZIP archive entry whose raw data occupies ``length`` bytes starting at ``offset``."""

    name: str
    method: int
    offset: int
    length: int


def read_members(archive: pa.NativeFile) -> Iterator[Member]:
    """Yield the members listed in the central directory. Raises ``ValueError`` if it is corrupt."""
    entry_count, directory_size, directory_offset = _find_directory(archive)
    directory = archive.read_at(directory_size, directory_offset)
    pos = 0
    for _ in range(entry_count):
        header = _fields(_CENTRAL_HEADER_FORMAT, b"PK\x01\x02", directory, pos)
        (
            flags,
            method,
            compressed_size,
            uncompressed_size,
            name_size,
            extra_size,
            comment_size,
            header_offset,
        ) = header
        name_end = pos + calcsize(_CENTRAL_HEADER_FORMAT) + name_size
        name = directory[name_end - name_size : name_end].decode(
            "utf-8" if flags & _UTF8_NAME else "cp437"
        )
        if flags & _ENCRYPTED:
            raise ValueError(f"{name} is encrypted")
        extra = directory[name_end : name_end + extra_size]
        _, compressed_size, header_offset = _resolve_zip64_values(
            [uncompressed_size, compressed_size, header_offset], extra
        )
        # The local header's extra fields may differ from those in the central directory.
        local_field_sizes = _fields(
            _LOCAL_HEADER_FORMAT,
            b"PK\x03\x04",
            archive.read_at(calcsize(_LOCAL_HEADER_FORMAT), header_offset),
        )
        yield Member(
            name,
            method,
            header_offset + calcsize(_LOCAL_HEADER_FORMAT) + sum(local_field_sizes),
            compressed_size,
        )
        pos = name_end + extra_size + comment_size


def read_lines(archive: pa.NativeFile, member: Member) -> Iterator[bytes]:
    """Yield the lines of a stored or deflated member, reading in chunks. The member may also be gzipped."""
    end = member.offset + member.length
    chunks = (
        archive.read_at(min(_CHUNK_BYTES, end - pos), pos)
        for pos in range(member.offset, end, _CHUNK_BYTES)
    )
    if member.method == DEFLATED:
        chunks = _decompress_chunks(chunks, -zlib.MAX_WBITS)
    elif member.method != STORED:
        raise ValueError(
            f"{member.name} has the unknown compression method {member.method}"
        )
    if member.name.endswith(".gz"):
        chunks = _decompress_chunks(chunks, 16 + zlib.MAX_WBITS)
    remainder = b""
    for chunk in chunks:
        *lines, remainder = (remainder + chunk).split(b"\n")
        yield from lines
    yield remainder


def _find_directory(archive: pa.NativeFile) -> tuple[int, int, int]:
    """Return the central directory's entry count, size and offset."""
    tail_size = min(
        archive.size(),
        calcsize(_ZIP64_LOCATOR_FORMAT) + calcsize(_EOCD_FORMAT) + _MAX_COMMENT_BYTES,
    )
    tail = archive.read_at(tail_size, archive.size() - tail_size)
    # The EOCD signature can also appear in a comment, so only accept a record whose comment ends at EOF.
    pos = max(0, len(tail) - calcsize(_EOCD_FORMAT) + 1)
    while (pos := tail.rfind(b"PK\x05\x06", 0, pos + 3)) >= 0:
        disk_number, *directory_fields, comment_size = _fields(
            _EOCD_FORMAT, b"PK\x05\x06", tail, pos
        )
        if pos + calcsize(_EOCD_FORMAT) + comment_size == len(tail):
            break
    else:
        raise ValueError("no end of central directory")

    locator_pos = pos - calcsize(_ZIP64_LOCATOR_FORMAT)
    if locator_pos >= 0 and tail.startswith(b"PK\x06\x07", locator_pos):
        (offset,) = _fields(_ZIP64_LOCATOR_FORMAT, b"PK\x06\x07", tail, locator_pos)
        disk_number, *directory_fields = _fields(
            _ZIP64_EOCD_FORMAT,
            b"PK\x06\x06",
            archive.read_at(calcsize(_ZIP64_EOCD_FORMAT), offset),
        )
    entry_count, directory_size, directory_offset = directory_fields
    if disk_number or directory_offset + directory_size > archive.size():
        raise ValueError("the central directory lies outside the file")
    return entry_count, directory_size, directory_offset


def _fields(
    record_format: str, signature: bytes, data: bytes, offset: int = 0
) -> tuple[int, ...]:
    if not data.startswith(signature, offset) or len(data) < offset + calcsize(
        record_format
    ):
        raise ValueError(f"no record {signature!r} where the directory points")
    return unpack_from(record_format, data, offset)[1:]


def _resolve_zip64_values(values: list[int], extra: bytes) -> list[int]:
    """Replace 32-bit overflow sentinels, in order, with the values from the ZIP64 extra field."""
    pos = 0
    while _ZIP64_SENTINEL in values and pos + calcsize(_EXTRA_HEADER_FORMAT) <= len(
        extra
    ):
        header_id, size = unpack_from(_EXTRA_HEADER_FORMAT, extra, pos)
        pos += calcsize(_EXTRA_HEADER_FORMAT)
        if header_id == _ZIP64_EXTRA:
            zip64_values = iter(
                unpack_from(f"<{values.count(_ZIP64_SENTINEL)}Q", extra, pos)
            )
            return [
                next(zip64_values) if value == _ZIP64_SENTINEL else value
                for value in values
            ]
        pos += size
    return values


def _decompress_chunks(chunks: Iterable[bytes], window_bits: int) -> Iterator[bytes]:
    decompressor = zlib.decompressobj(window_bits)
    for chunk in chunks:
        while chunk:
            yield decompressor.decompress(chunk, _CHUNK_BYTES)
            chunk = decompressor.unconsumed_tail
            if decompressor.eof:
                chunk = decompressor.unused_data
                decompressor = zlib.decompressobj(window_bits)
    yield decompressor.flush()
