"""Read the central directory and member data of a ZIP or ZIP64 file using byte-range reads."""

import struct
import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa

STORED, DEFLATED = 0, 8


class _Record(NamedTuple):
    signature: bytes
    layout: str

    @property
    def size(self) -> int:
        return struct.calcsize(self.layout)

    def unpack(self, data: bytes, position: int = 0) -> tuple:
        if (
            not data.startswith(self.signature, position)
            or len(data) < position + self.size
        ):
            raise ValueError(
                f"the ZIP record {self.signature!r} is not where it should be"
            )
        return struct.unpack_from(self.layout, data, position)[1:]


# ZIP record layouts. Unused fields are skipped as pad bytes.
_END = _Record(b"PK\x05\x06", "<4s6xHIIH")
_LOCATOR = _Record(b"PK\x06\x07", "<4s4xQ4x")
_END64 = _Record(b"PK\x06\x06", "<4s28xQQQ")
_ENTRY = _Record(b"PK\x01\x02", "<4s4xHH4xIIIHHH8xI")
_LOCAL = _Record(b"PK\x03\x04", "<4s22xHH")

_ZIP64_FIELD = 1
_ZIP64_SENTINEL = 0xFFFFFFFF
_ENCRYPTED, _UTF8_NAME = 1, 1 << 11
_MAX_COMMENT_BYTES = 0xFFFF
_CHUNK_BYTES = 1 << 20


class Member(NamedTuple):
    """A ZIP member: its compression `method`, and the `start` and `size` of its compressed data.

    `checksum` is the CRC-32 of the uncompressed data.
    """

    name: str
    method: int
    start: int
    size: int
    checksum: int


def read_range(file: pa.NativeFile, start: int, size: int) -> bytes:
    """Read exactly `size` bytes at offset `start`."""
    if start < 0 or len(data := file.read_at(size, start)) < size:
        raise ValueError(f"the file has no {size} bytes at {start}")
    return data


def list_members(file: pa.NativeFile) -> list[Member]:
    """Return the members listed in the central directory."""
    count, size, start = _find_directory(file)
    directory = read_range(file, start, size)
    position = 0
    members = []
    for _ in range(count):
        flags, method, checksum, *sizes, header_offset = _ENTRY.unpack(
            directory, position
        )
        compressed_size, uncompressed_size, name_size, extra_size, comment_size = sizes
        name_end = position + _ENTRY.size + name_size
        name = directory[name_end - name_size : name_end]
        name = name.decode("utf-8" if flags & _UTF8_NAME else "cp437")
        if flags & _ENCRYPTED:
            raise ValueError(f"the member {name} is encrypted")
        extra = directory[name_end : name_end + extra_size]
        _, compressed_size, header_offset = _apply_zip64_extra(
            (uncompressed_size, compressed_size, header_offset), extra
        )
        # The data starts after the local header's own file name and extra fields.
        local_sizes = _LOCAL.unpack(read_range(file, header_offset, _LOCAL.size))
        members.append(
            Member(
                name,
                method,
                header_offset + _LOCAL.size + sum(local_sizes),
                compressed_size,
                checksum,
            )
        )
        position = name_end + extra_size + comment_size
    return members


def read_lines(file: pa.NativeFile, member: Member) -> Iterator[list[bytes]]:
    """Yield a member's lines in batches of about 1 MiB. A `.gz` member is also gunzipped.

    Truncation or a checksum mismatch raises an error only once the end of the member is reached.
    """
    if member.method not in (STORED, DEFLATED):
        raise ValueError(
            f"the member {member.name} has the compression method {member.method}"
        )
    end = member.start + member.size
    starts = range(member.start, end, _CHUNK_BYTES)
    chunks = (
        read_range(file, start, min(_CHUNK_BYTES, end - start)) for start in starts
    )
    if member.method == DEFLATED:
        chunks = _decompress_chunks(chunks, -zlib.MAX_WBITS)
    chunks = _verify_checksum(chunks, member)
    if member.name.endswith(".gz"):
        chunks = _decompress_chunks(chunks, 16 + zlib.MAX_WBITS)
    partial_line = b""
    for chunk in chunks:
        *lines, partial_line = (partial_line + chunk).split(b"\n")
        yield lines
    yield [partial_line] if partial_line else []


def _find_directory(file: pa.NativeFile) -> tuple[int, int, int]:
    """Return the entry count, size and start offset of the central directory."""
    file_size = file.size()
    tail_size = min(file_size, _LOCATOR.size + _END.size + _MAX_COMMENT_BYTES)
    tail = read_range(file, file_size - tail_size, tail_size)
    # The signature can also occur in a comment. The real end record is followed only by its comment.
    position = max(0, tail_size - _END.size + 1)
    while (
        position := tail.rfind(_END.signature, 0, position + len(_END.signature) - 1)
    ) >= 0:
        *directory_info, comment_size = _END.unpack(tail, position)
        if position + _END.size + comment_size != tail_size:
            continue
        locator_offset = position - _LOCATOR.size
        if locator_offset < 0 or not tail.startswith(
            _LOCATOR.signature, locator_offset
        ):
            return tuple(directory_info)
        (start,) = _LOCATOR.unpack(tail, locator_offset)
        return _END64.unpack(read_range(file, start, _END64.size))
    raise ValueError("the file does not end with a ZIP directory")


def _apply_zip64_extra(values: tuple[int, ...], extra: bytes) -> tuple[int, ...]:
    """Replace 32-bit overflow sentinels with the values from the ZIP64 extra field."""
    while len(extra) >= 4:
        field_id, size = struct.unpack_from("<HH", extra)
        if field_id == _ZIP64_FIELD:
            values64 = iter(
                struct.unpack_from(f"<{values.count(_ZIP64_SENTINEL)}Q", extra, 4)
            )
            return tuple(
                next(values64) if value == _ZIP64_SENTINEL else value
                for value in values
            )
        extra = extra[4 + size :]
    return values


def _verify_checksum(chunks: Iterable[bytes], member: Member) -> Iterator[bytes]:
    checksum = 0
    for chunk in chunks:
        checksum = zlib.crc32(chunk, checksum)
        yield chunk
    if checksum != member.checksum:
        raise ValueError(f"the member {member.name} does not match its checksum")


def _decompress_chunks(chunks: Iterable[bytes], window_bits: int) -> Iterator[bytes]:
    """Decompress one or more concatenated streams into chunks of bounded size."""
    decompressor = None
    for chunk in chunks:
        has_more = False
        while chunk or has_more:
            decompressor = decompressor or zlib.decompressobj(window_bits)
            decompressed = decompressor.decompress(chunk, _CHUNK_BYTES)
            yield decompressed
            if decompressor.eof:
                chunk = decompressor.unused_data
                has_more = False
                decompressor = None
            else:
                chunk = decompressor.unconsumed_tail
                has_more = len(decompressed) == _CHUNK_BYTES
    if decompressor:
        raise ValueError("a compressed member is cut short")
