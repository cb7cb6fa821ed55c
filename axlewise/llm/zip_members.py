"""Locate and read ZIP members with byte-range reads, following PKWARE's APPNOTE specification."""

import struct
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa

STORED, DEFLATED = 0, 8
GZIP_FORMAT = 16 + zlib.MAX_WBITS
_RAW_DEFLATE_FORMAT = -zlib.MAX_WBITS


@dataclass(frozen=True)
class _Structure:
    """A fixed-size ZIP record. ``layout`` is a struct format that skips unused fields."""

    signature: bytes
    layout: str

    @property
    def size(self) -> int:
        return struct.calcsize(self.layout)

    def unpack(self, data: bytes, offset: int = 0) -> tuple[int, ...]:
        if (
            not data.startswith(self.signature, offset)
            or len(data) < offset + self.size
        ):
            raise ValueError(
                f"The ZIP file is damaged: a record with the signature {self.signature!r} is missing."
            )
        return struct.unpack_from(self.layout, data, offset)


_END_OF_CENTRAL_DIRECTORY = _Structure(b"PK\x05\x06", "<12xIIH")
_ZIP64_LOCATOR = _Structure(b"PK\x06\x07", "<8xQ4x")
_ZIP64_END_OF_CENTRAL_DIRECTORY = _Structure(b"PK\x06\x06", "<40xQQ")
_DIRECTORY_ENTRY = _Structure(b"PK\x01\x02", "<8xHH8xIIHHH8xI")
_LOCAL_HEADER = _Structure(b"PK\x03\x04", "<26xHH")
_MAX_COMMENT_BYTES = 0xFFFF
_ZIP64_SENTINEL = 0xFFFFFFFF
_ZIP64_EXTRA_FIELD_ID = 1
_ENCRYPTED_FLAG, _UTF8_FLAG = 1, 1 << 11
_CHUNK_BYTES = 1 << 18


class Member(NamedTuple):
    """A central directory entry. ``size`` is the member's compressed size in bytes."""

    name: str
    method: int
    size: int
    header_offset: int


def list_members(file: pa.NativeFile) -> list[Member]:
    """List the members of a ZIP or ZIP64 file, reading only its tail and central directory."""
    directory = file.read_at(*_find_directory(file))
    members, pos = [], 0
    while pos < len(directory):
        flags, method, size, uncompressed_size, *lengths, offset = (
            _DIRECTORY_ENTRY.unpack(directory, pos)
        )
        name_pos = pos + _DIRECTORY_ENTRY.size
        extra_pos = name_pos + lengths[0]
        name = directory[name_pos:extra_pos].decode(
            "utf-8" if flags & _UTF8_FLAG else "cp437"
        )
        if flags & _ENCRYPTED_FLAG:
            raise ValueError(f"The ZIP member {name} is encrypted.")
        _, size, offset = _resolve_zip64_values(
            (uncompressed_size, size, offset),
            directory[extra_pos : extra_pos + lengths[1]],
        )
        members.append(Member(name, method, size, offset))
        pos = name_pos + sum(lengths)
    return members


def data_offset(file: pa.NativeFile, member: Member) -> int:
    """Return the offset of a member's data. Its local header may differ in length from its directory entry."""
    header = file.read_at(_LOCAL_HEADER.size, member.header_offset)
    return member.header_offset + len(header) + sum(_LOCAL_HEADER.unpack(header))


def iter_member_lines(file: pa.NativeFile, member: Member) -> Iterator[bytes]:
    """Yield the lines of a stored or deflated member, reading in chunks. ``*.gz`` members are also gunzipped."""
    if member.method not in (STORED, DEFLATED):
        raise ValueError(
            f"The ZIP member {member.name} uses the unknown compression method {member.method}."
        )
    start = data_offset(file, member)
    stop = start + member.size
    chunks = (
        file.read_at(min(_CHUNK_BYTES, stop - offset), offset)
        for offset in range(start, stop, _CHUNK_BYTES)
    )
    if member.method == DEFLATED:
        chunks = _inflate(chunks, _RAW_DEFLATE_FORMAT)
    if member.name.endswith(".gz"):
        chunks = _inflate(chunks, GZIP_FORMAT)
    partial_line = b""
    for chunk in chunks:
        *lines, partial_line = (partial_line + chunk).split(b"\n")
        yield from lines
    if partial_line:
        yield partial_line


def _find_directory(file: pa.NativeFile) -> tuple[int, int]:
    """Return the size and offset of the central directory."""
    eocd_size = _END_OF_CENTRAL_DIRECTORY.size
    locator_size = _ZIP64_LOCATOR.size
    tail_size = min(file.size(), locator_size + eocd_size + _MAX_COMMENT_BYTES)
    tail = file.read_at(tail_size, file.size() - tail_size)
    pos = len(tail)
    # The archive comment may also contain the signature, so only accept a record whose comment ends at EOF.
    while (pos := tail.rfind(_END_OF_CENTRAL_DIRECTORY.signature, 0, pos)) >= 0:
        if pos + eocd_size <= len(
            tail
        ) and pos + eocd_size + _END_OF_CENTRAL_DIRECTORY.unpack(tail, pos)[2] == len(
            tail
        ):
            break
    else:
        raise ValueError("This is no ZIP file, or its end is missing.")
    if pos >= locator_size and tail.startswith(
        _ZIP64_LOCATOR.signature, pos - locator_size
    ):
        (record_offset,) = _ZIP64_LOCATOR.unpack(tail, pos - locator_size)
        return _ZIP64_END_OF_CENTRAL_DIRECTORY.unpack(
            file.read_at(_ZIP64_END_OF_CENTRAL_DIRECTORY.size, record_offset)
        )
    return _END_OF_CENTRAL_DIRECTORY.unpack(tail, pos)[:2]


def _resolve_zip64_values(values: tuple[int, ...], extra: bytes) -> tuple[int, ...]:
    """Replace 32-bit overflow sentinels with the values from the entry's ZIP64 extra field."""
    while len(extra) >= 4:
        field_id, length = struct.unpack_from("<HH", extra)
        if field_id == _ZIP64_EXTRA_FIELD_ID:
            zip64_values = iter(
                struct.unpack_from(f"<{values.count(_ZIP64_SENTINEL)}Q", extra, 4)
            )
            return tuple(
                next(zip64_values) if value == _ZIP64_SENTINEL else value
                for value in values
            )
        extra = extra[4 + length :]
    return values


def _inflate(chunks: Iterable[bytes], stream_format: int) -> Iterator[bytes]:
    """Decompress one or more concatenated streams."""
    decompressor = zlib.decompressobj(stream_format)
    for chunk in chunks:
        while chunk:
            if decompressor.eof:
                decompressor = zlib.decompressobj(stream_format)
            yield decompressor.decompress(chunk)
            chunk = decompressor.unused_data
