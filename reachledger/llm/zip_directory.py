"""Locate ZIP members using range reads, following PKWARE's APPNOTE specification, including the ZIP64 extensions."""

import struct
import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa

STORED, DEFLATED = 0, 8

# Fixed-size portions of the ZIP records, with unused fields skipped as padding.
_END = struct.Struct("<4s6xHIIH")
_ZIP64_LOCATOR = struct.Struct("<4s4xQ4x")
_ZIP64_END = struct.Struct("<4s28xQQQ")
_CENTRAL_HEADER = struct.Struct("<4s4xHH8xIIHHH8xI")
_LOCAL_HEADER = struct.Struct("<4s22xHH")
_SIGNATURES = {
    _END: b"PK\x05\x06",
    _ZIP64_LOCATOR: b"PK\x06\x07",
    _ZIP64_END: b"PK\x06\x06",
    _CENTRAL_HEADER: b"PK\x01\x02",
    _LOCAL_HEADER: b"PK\x03\x04",
}
_ZIP64_EXTRA, _IN_ZIP64_EXTRA = 0x0001, 0xFFFFFFFF
_ENCRYPTED, _UTF8_NAME = 0x0001, 0x0800
_MAX_COMMENT_BYTES = 0xFFFF

_READ_BYTES = 1 << 20


class Member(NamedTuple):
    """A file in a ZIP archive. Its data occupies ``stored_bytes`` bytes starting at ``data_offset``."""

    name: str
    method: int
    data_offset: int
    stored_bytes: int
    size: int


def _fields(record_struct: struct.Struct, data: bytes, offset: int = 0) -> tuple:
    if len(data) < offset + record_struct.size or not data.startswith(
        _SIGNATURES[record_struct], offset
    ):
        raise ValueError("The ZIP directory is damaged")
    return record_struct.unpack_from(data, offset)[1:]


def _find_directory(file: pa.NativeFile) -> tuple[int, int, int]:
    """Return the central directory's entry count, size and offset."""
    tail_size = min(file.size(), _ZIP64_LOCATOR.size + _END.size + _MAX_COMMENT_BYTES)
    tail = file.read_at(tail_size, file.size() - tail_size)
    # The end of central directory (EOCD) signature can also appear in a comment. The real record's comment ends at EOF.
    eocd_offset = len(tail) - _END.size + 1
    while (
        eocd_offset > 0
        and (eocd_offset := tail.rfind(_SIGNATURES[_END], 0, eocd_offset + 3)) >= 0
    ):
        *directory_info, comment_bytes = _fields(_END, tail, eocd_offset)
        if eocd_offset + _END.size + comment_bytes != len(tail):
            continue
        locator_offset = eocd_offset - _ZIP64_LOCATOR.size
        if locator_offset >= 0 and tail.startswith(
            _SIGNATURES[_ZIP64_LOCATOR], locator_offset
        ):
            return _fields(
                _ZIP64_END,
                file.read_at(
                    _ZIP64_END.size, *_fields(_ZIP64_LOCATOR, tail, locator_offset)
                ),
            )
        return tuple(directory_info)
    raise ValueError("Not a complete ZIP file")


def _apply_zip64_extra(values: list[int], extra: bytes) -> list[int]:
    """Replace 0xFFFFFFFF sentinels with values from the ZIP64 extra field, which stores only those values, in order."""
    while len(extra) >= 4:
        header_id, length = struct.unpack_from("<HH", extra)
        if header_id == _ZIP64_EXTRA:
            zip64_values = iter(struct.unpack_from(f"<{length // 8}Q", extra, 4))
            return [
                next(zip64_values, value) if value == _IN_ZIP64_EXTRA else value
                for value in values
            ]
        extra = extra[4 + length :]
    return values


def members(file: pa.NativeFile) -> Iterator[Member]:
    """Yield an archive's members by reading its central directory and the fixed-size part of each local header."""
    n_entries, size, offset = _find_directory(file)
    directory = file.read_at(size, offset)
    position = 0
    for _ in range(n_entries):
        (
            flags,
            method,
            stored_bytes,
            size,
            name_bytes,
            extra_bytes,
            comment_bytes,
            header_offset,
        ) = _fields(_CENTRAL_HEADER, directory, position)
        name_end = position + _CENTRAL_HEADER.size + name_bytes
        name = directory[name_end - name_bytes : name_end].decode(
            "utf-8" if flags & _UTF8_NAME else "cp437"
        )
        if flags & _ENCRYPTED:
            raise ValueError(f"The member {name} is encrypted")
        size, stored_bytes, header_offset = _apply_zip64_extra(
            [size, stored_bytes, header_offset],
            directory[name_end : name_end + extra_bytes],
        )
        # The extra field length can differ between the local header and the central directory.
        header_size = _LOCAL_HEADER.size + sum(
            _fields(_LOCAL_HEADER, file.read_at(_LOCAL_HEADER.size, header_offset))
        )
        yield Member(name, method, header_offset + header_size, stored_bytes, size)
        position = name_end + extra_bytes + comment_bytes


def iter_member_lines(file: pa.NativeFile, member: Member) -> Iterator[bytes]:
    """Stream the lines of a stored or deflated member, gunzipping it if its name ends in ``.gz``."""
    if member.method not in (STORED, DEFLATED):
        raise ValueError(
            f"The member {member.name} uses the unsupported compression method {member.method}"
        )
    end = member.data_offset + member.stored_bytes
    starts = range(member.data_offset, end, _READ_BYTES)
    chunks = (file.read_at(min(_READ_BYTES, end - start), start) for start in starts)
    if member.method == DEFLATED:
        chunks = _inflate_chunks(chunks, -zlib.MAX_WBITS)
    if member.name.endswith(".gz"):
        chunks = _inflate_chunks(chunks, 16 + zlib.MAX_WBITS)
    partial_line = b""
    for chunk in chunks:
        *lines, partial_line = (partial_line + chunk).split(b"\n")
        yield from lines
    yield partial_line


def _inflate_chunks(chunks: Iterable[bytes], window_bits: int) -> Iterator[bytes]:
    decompressor = None
    for chunk in chunks:
        while chunk:
            if decompressor is None or decompressor.eof:
                decompressor = zlib.decompressobj(window_bits)
            yield decompressor.decompress(chunk)
            chunk = decompressor.unused_data
    if decompressor and not decompressor.eof:
        raise ValueError("A compressed member is cut off")
