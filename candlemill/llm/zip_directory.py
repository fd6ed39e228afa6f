"""Locate the members of a ZIP file from its central directory, using only byte-range reads."""

import struct
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa

# Signatures and struct formats of the ZIP records. Unused fields are skipped as padding.
_END_RECORD = b"PK\x05\x06", "<6xHIIH"
_ZIP64_LOCATOR = b"PK\x06\x07", "<4xQ4x"
_ZIP64_END_RECORD = b"PK\x06\x06", "<28xQQQ"
_DIRECTORY_ENTRY = b"PK\x01\x02", "<4xHH4xIIIHHH8xI"
_LOCAL_HEADER = b"PK\x03\x04", "<22xHH"

STORED, DEFLATED = 0, 8
_ENCRYPTED, _UTF8_NAME = 0x1, 0x800
_ZIP64_EXTRA_FIELD_ID = 0x1
_ZIP64_SENTINEL = 0xFFFFFFFF
_END_BYTES = 22
_LOCATOR_BYTES = 20
_ZIP64_END_BYTES = 56
_ENTRY_BYTES = 46
_LOCAL_BYTES = 30
_MAX_COMMENT_BYTES = 0xFFFF


class ArchiveError(ValueError):
    """Raised when an archive or one of its records is corrupt or cannot be read in place."""


@dataclass(frozen=True)
class ZipMember:
    """A central directory entry."""

    name: str
    flags: int
    method: int
    crc32: int
    size: int
    stored_size: int
    header_offset: int

    def data_offset(self, file: pa.NativeFile) -> int:
        """Return the offset of the member's data. This requires the local header, which has its own extra fields."""
        if self.flags & _ENCRYPTED:
            raise ArchiveError(f"{self.name} is encrypted")
        name_length, extra_length = _unpack(
            _LOCAL_HEADER, file.read_at(_LOCAL_BYTES, self.header_offset)
        )
        return self.header_offset + _LOCAL_BYTES + name_length + extra_length

    def read(self, file: pa.NativeFile) -> bytes:
        """Read a small member, such as an index, into memory and verify its CRC."""
        if self.method not in (STORED, DEFLATED):
            raise ArchiveError(
                f"{self.name} has the unknown compression method {self.method}"
            )
        content = file.read_at(self.stored_size, self.data_offset(file))
        if self.method == DEFLATED:
            content = zlib.decompress(content, -zlib.MAX_WBITS)
        if zlib.crc32(content) != self.crc32:
            raise ArchiveError(f"{self.name} fails its checksum")
        return content


def iter_members(file: pa.NativeFile) -> Iterator[ZipMember]:
    """Yield the members listed in the central directory."""
    entry_count, size, offset = _locate_central_directory(file)
    directory, pos = file.read_at(size, offset), 0
    for _ in range(entry_count):
        flags, method, crc32, stored_size, size, *lengths, header_offset = _unpack(
            _DIRECTORY_ENTRY, directory, pos
        )
        name_end = pos + _ENTRY_BYTES + lengths[0]
        name = directory[pos + _ENTRY_BYTES : name_end].decode(
            "utf-8" if flags & _UTF8_NAME else "cp437"
        )
        sizes_and_offset = _apply_zip64_extra(
            [size, stored_size, header_offset],
            directory[name_end : name_end + lengths[1]],
        )
        yield ZipMember(name, flags, method, crc32, *sizes_and_offset)
        pos += _ENTRY_BYTES + sum(lengths)


def _locate_central_directory(file: pa.NativeFile) -> tuple[int, ...]:
    """Return the central directory's entry count, size and offset.

    A candidate end record is valid only if its comment ends exactly at the end of the file.
    """
    tail_bytes = min(file.size(), _LOCATOR_BYTES + _END_BYTES + _MAX_COMMENT_BYTES)
    tail = file.read_at(tail_bytes, file.size() - tail_bytes)
    pos = tail.rfind(_END_RECORD[0], 0, max(0, len(tail) - _END_BYTES + 4))
    while pos >= 0 and pos + _END_BYTES + _unpack(_END_RECORD, tail, pos)[-1] != len(
        tail
    ):
        pos = tail.rfind(_END_RECORD[0], 0, pos)
    if pos < 0:
        raise ArchiveError("no end of a central directory was found")
    if pos >= _LOCATOR_BYTES and tail.startswith(
        _ZIP64_LOCATOR[0], pos - _LOCATOR_BYTES
    ):
        (offset,) = _unpack(_ZIP64_LOCATOR, tail, pos - _LOCATOR_BYTES)
        return _unpack(_ZIP64_END_RECORD, file.read_at(_ZIP64_END_BYTES, offset))
    return _unpack(_END_RECORD, tail, pos)[:3]


def _apply_zip64_extra(values: list[int], extra: bytes) -> list[int]:
    """Resolve values that overflowed 32 bits from the ZIP64 extra field, which stores only the overflowed values."""
    pos, zip64_values = 0, []
    while pos + 4 <= len(extra):
        field_id, size = struct.unpack_from("<HH", extra, pos)
        if field_id == _ZIP64_EXTRA_FIELD_ID:
            zip64_values = list(
                struct.unpack_from(
                    f"<{min(size, len(extra) - pos - 4) // 8}Q", extra, pos + 4
                )
            )
        pos += 4 + size
    if len(zip64_values) < values.count(_ZIP64_SENTINEL):
        raise ArchiveError("a ZIP64 field is missing")
    return [
        zip64_values.pop(0) if value == _ZIP64_SENTINEL else value for value in values
    ]


def _unpack(
    record_spec: tuple[bytes, str], data: bytes, offset: int = 0
) -> tuple[int, ...]:
    signature, struct_format = record_spec
    if not data.startswith(signature, offset) or len(data) < offset + len(
        signature
    ) + struct.calcsize(struct_format):
        raise ArchiveError(
            f"a record with the signature {signature.hex()} is missing or cut off"
        )
    return struct.unpack_from(struct_format, data, offset + len(signature))
