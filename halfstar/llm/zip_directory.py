"""List and read ZIP members with a few range reads, without extracting the archive."""

import struct
import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa

STORED, DEFLATED = 0, 8
CHUNK_BYTES = 256 * 1024


class _RecordLayout:
    """Binary layout of a fixed-size record that starts with a signature."""

    def __init__(self, signature: bytes, fields: str):
        self.mark = signature
        self.format = f"<{len(signature)}x{fields}"
        self.size = struct.calcsize(self.format)

    def read(self, data: bytes, offset: int = 0) -> tuple[int, ...]:
        if not data.startswith(self.mark, offset) or len(data) < offset + self.size:
            raise ValueError("The ZIP directory is damaged")
        return struct.unpack_from(self.format, data, offset)


# Signatures, layouts and constants from the ZIP specification. Unused fields are skipped as padding.
END = _RecordLayout(b"PK\5\6", "6xHIIH")
ZIP64_EOCD_LOCATOR = _RecordLayout(b"PK\6\7", "4xQ4x")
ZIP64_EOCD_RECORD = _RecordLayout(b"PK\6\6", "28xQQQ")
CENTRAL_DIRECTORY_HEADER = _RecordLayout(b"PK\1\2", "4xHH8xIIHHH8xI")
LOCAL_FILE_HEADER = _RecordLayout(b"PK\3\4", "22xHH")
EXTRA_HEAD = _RecordLayout(b"", "HH")
ZIP64_EXTRA = 1
SEE_ZIP64 = 0xFFFFFFFF
MAX_COMMENT = 0xFFFF
ENCRYPTED_FLAG = 0x1
UTF8_FLAG = 0x800


class ZipMember(NamedTuple):
    """A file in a ZIP archive, with its compression method, compressed size and local header offset."""

    name: str
    method: int
    stored_size: int
    header_offset: int


def read_central_directory(file: pa.NativeFile) -> list[ZipMember]:
    """Return the members listed in the central directory."""
    num_entries, size, offset = _find_central_directory(file)
    directory = file.read_at(size, offset)
    members = []
    pos = 0
    for _ in range(num_entries):
        (
            flags,
            method,
            stored_size,
            file_size,
            name_size,
            extra_size,
            comment_size,
            header_offset,
        ) = CENTRAL_DIRECTORY_HEADER.read(directory, pos)
        name_end = pos + CENTRAL_DIRECTORY_HEADER.size + name_size
        name = directory[pos + CENTRAL_DIRECTORY_HEADER.size : name_end].decode(
            "utf-8" if flags & UTF8_FLAG else "cp437"
        )
        if flags & ENCRYPTED_FLAG:
            raise ValueError(f"{name} is encrypted")
        _, stored_size, header_offset = _resolve_zip64_values(
            (file_size, stored_size, header_offset),
            directory[name_end : name_end + extra_size],
        )
        members.append(ZipMember(name, method, stored_size, header_offset))
        pos = name_end + extra_size + comment_size
    return members


def read_data_offset(file: pa.NativeFile, member: ZipMember) -> int:
    """Read a member's data offset from its local header, whose extra field may differ from the central directory's."""
    name_size, extra_size = LOCAL_FILE_HEADER.read(
        file.read_at(LOCAL_FILE_HEADER.size, member.header_offset)
    )
    return member.header_offset + LOCAL_FILE_HEADER.size + name_size + extra_size


def stream_member(file: pa.NativeFile, member: ZipMember) -> Iterator[bytes]:
    """Stream the uncompressed content of a stored or deflated member in chunks."""
    if member.method not in (STORED, DEFLATED):
        raise ValueError(
            f"{member.name} has the unknown compression method {member.method}"
        )
    start = read_data_offset(file, member)
    end = start + member.stored_size
    chunks = (
        file.read_at(min(CHUNK_BYTES, end - pos), pos)
        for pos in range(start, end, CHUNK_BYTES)
    )
    return chunks if member.method == STORED else inflate(chunks, -zlib.MAX_WBITS)


def inflate(chunks: Iterable[bytes], wbits: int) -> Iterator[bytes]:
    """Decompress one or more concatenated streams. ``wbits`` is passed to zlib and selects the container format."""
    decoder = zlib.decompressobj(wbits)
    for chunk in chunks:
        while chunk:
            if decoder.eof:
                decoder = zlib.decompressobj(wbits)
            yield decoder.decompress(chunk, CHUNK_BYTES)
            chunk = decoder.unused_data if decoder.eof else decoder.unconsumed_tail
    yield decoder.flush()
    if not decoder.eof:
        raise ValueError("A compressed stream is cut short")


def _find_central_directory(file: pa.NativeFile) -> tuple[int, int, int]:
    """Return the entry count, size and offset of the central directory."""
    tail_size = min(file.size(), ZIP64_EOCD_LOCATOR.size + END.size + MAX_COMMENT)
    tail = file.read_at(tail_size, file.size() - tail_size)
    pos = tail_size - END.size + 1
    # The archive comment may also contain the signature. Only the real EOCD record's comment ends exactly at EOF.
    while (pos := tail.rfind(END.mark, 0, max(pos + len(END.mark) - 1, 0))) >= 0:
        *directory_info, comment_size = END.read(tail, pos)
        if pos + END.size + comment_size == tail_size:
            if pos >= ZIP64_EOCD_LOCATOR.size and tail.startswith(
                ZIP64_EOCD_LOCATOR.mark, pos - ZIP64_EOCD_LOCATOR.size
            ):
                (eocd64_offset,) = ZIP64_EOCD_LOCATOR.read(
                    tail, pos - ZIP64_EOCD_LOCATOR.size
                )
                return ZIP64_EOCD_RECORD.read(
                    file.read_at(ZIP64_EOCD_RECORD.size, eocd64_offset)
                )
            return tuple(directory_info)
    raise ValueError("Not a whole ZIP file")


def _resolve_zip64_values(values: tuple[int, ...], extra: bytes) -> tuple[int, ...]:
    """Replace values that overflowed 32 bits with those in the ZIP64 extra field, which stores only those values."""
    while len(extra) >= EXTRA_HEAD.size:
        header_id, size = EXTRA_HEAD.read(extra)
        if header_id == ZIP64_EXTRA:
            zip64_values = iter(
                struct.unpack_from(
                    f"<{values.count(SEE_ZIP64)}Q", extra, EXTRA_HEAD.size
                )
            )
            return tuple(
                next(zip64_values) if value == SEE_ZIP64 else value for value in values
            )
        extra = extra[EXTRA_HEAD.size + size :]
    return values
