"""Locate and read ZIP archive members using range reads on any file system."""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa

STORED, DEFLATED = 0, 8
# zlib wbits values for gzip and raw deflate streams.
GZIP, RAW = 31, -15

# Signatures and fixed-size layouts from the ZIP specification, with unused fields skipped.
_EOCD = b"PK\5\6", struct.Struct(
    "<8x2IH"
)  # central directory size and offset, comment length
_ZIP64_EOCD_LOCATOR = b"PK\6\7", struct.Struct(
    "<4xQ4x"
)  # offset of the ZIP64 EOCD record
_ZIP64_EOCD = b"PK\6\6", struct.Struct("<36x2Q")  # central directory size and offset
_CENTRAL_DIR_HEADER = b"PK\1\2", struct.Struct(
    "<4x2H8x2I3H8xI"
)  # flags, method, sizes, lengths, offset
_LOCAL_FILE_HEADER = b"PK\3\4", struct.Struct(
    "<22x2H"
)  # lengths of name and extra fields
_ZIP64_FIELD, _IN_ZIP64_FIELD = 1, 0xFFFFFFFF
_ENCRYPTED, _UTF8_NAME = 1, 1 << 11

_MAX_TAIL_BYTES = 20 + 22 + 0xFFFF
_CHUNK_BYTES = 1 << 18


@dataclass(frozen=True)
class Member:
    name: str
    method: int
    packed_size: int
    header_offset: int


class ZipReader:
    """Random-access reader for an open ZIP file. Raises ValueError if the archive is invalid."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file = file
        self.members = {
            member.name: member
            for member in _parse_central_directory(self._directory())
        }

    def read(self, offset: int, length: int) -> bytes:
        data = self._file.read_at(length, offset)
        if len(data) != length:
            raise ValueError("the ZIP file is cut short")
        return data

    def data_offset(self, member: Member) -> int:
        """Return a member's data offset. Its local header may be longer than its directory entry."""
        field_lengths, header_size = _unpack(
            _LOCAL_FILE_HEADER, self.read(member.header_offset, 30), 0
        )
        return member.header_offset + header_size + sum(field_lengths)

    def chunks(self, member: Member) -> Iterator[bytes]:
        """Stream a member's decompressed content in chunks."""
        if member.method not in (STORED, DEFLATED):
            raise ValueError(
                f"{member.name} is packed by the unknown method {member.method}"
            )
        start = self.data_offset(member)
        chunks = (
            self.read(start + offset, min(_CHUNK_BYTES, member.packed_size - offset))
            for offset in range(0, member.packed_size, _CHUNK_BYTES)
        )
        return inflate(chunks, RAW) if member.method == DEFLATED else chunks

    def _directory(self) -> bytes:
        tail_length = min(self._file.size(), _MAX_TAIL_BYTES)
        tail = self.read(self._file.size() - tail_length, tail_length)
        # The EOCD signature can also appear in a comment; the real record's comment ends at EOF.
        pos = len(tail) - 21
        while pos > 0 and (pos := tail.rfind(_EOCD[0], 0, pos + 3)) >= 0:
            (size, offset, comment_length), end = _unpack(_EOCD, tail, pos)
            if end + comment_length == len(tail):
                break
        else:
            raise ValueError("this is not a ZIP file, or its end is missing")
        if pos >= 20 and tail.startswith(_ZIP64_EOCD_LOCATOR[0], pos - 20):
            (record_offset,), _ = _unpack(_ZIP64_EOCD_LOCATOR, tail, pos - 20)
            (size, offset), _ = _unpack(_ZIP64_EOCD, self.read(record_offset, 56), 0)
        return self.read(offset, size)


def inflate(chunks: Iterable[bytes], wbits: int) -> Iterator[bytes]:
    """Decompress one or more concatenated deflate streams."""
    decompressor = zlib.decompressobj(wbits)
    for chunk in chunks:
        while chunk:
            decompressor = (
                zlib.decompressobj(wbits) if decompressor.eof else decompressor
            )
            yield decompressor.decompress(chunk)
            chunk = decompressor.unused_data
    if not decompressor.eof:
        raise ValueError("compressed data is cut short")


def _unpack(
    structure: tuple[bytes, struct.Struct], data: bytes, offset: int
) -> tuple[tuple, int]:
    """Unpack the structure at ``offset`` and return its fields and end offset."""
    signature, layout = structure
    end = offset + len(signature) + layout.size
    if not data.startswith(signature, offset) or end > len(data):
        raise ValueError(f"the ZIP structure {signature!r} is damaged")
    return layout.unpack_from(data, offset + len(signature)), end


def _parse_central_directory(directory: bytes) -> Iterator[Member]:
    pos = 0
    while pos < len(directory):
        fields, pos = _unpack(_CENTRAL_DIR_HEADER, directory, pos)
        (
            flags,
            method,
            compressed_size,
            size,
            name_length,
            extra_length,
            comment_length,
            offset,
        ) = fields
        name = directory[pos : pos + name_length].decode(
            "utf-8" if flags & _UTF8_NAME else "cp437"
        )
        if flags & _ENCRYPTED:
            raise ValueError(f"{name} is encrypted")
        pos += name_length
        extra = directory[pos : pos + extra_length]
        _, compressed_size, offset = _resolve_zip64_values(
            (size, compressed_size, offset), extra
        )
        yield Member(name, method, compressed_size, offset)
        pos += extra_length + comment_length


def _resolve_zip64_values(values: tuple[int, ...], extra: bytes) -> list[int]:
    """Resolve 32-bit overflows from the ZIP64 extra field, which holds only those values, in order."""
    while len(extra) >= 4:
        header_id, length = struct.unpack_from("<2H", extra)
        if header_id == _ZIP64_FIELD:
            zip64_values = iter(
                struct.unpack_from(f"<{values.count(_IN_ZIP64_FIELD)}Q", extra, 4)
            )
            return [
                next(zip64_values) if value == _IN_ZIP64_FIELD else value
                for value in values
            ]
        extra = extra[4 + length :]
    return list(values)
