"""Encode and decode individual WARC 1.1 (ISO 28500) records."""

import base64
import hashlib
import zlib
from collections.abc import Mapping
from typing import NamedTuple

GZIP_WBITS = 16 + zlib.MAX_WBITS
GZIP_MAGIC = b"\x1f\x8b"
GZIP_LEVEL = 3
HEADER_TERMINATOR = b"\r\n\r\n"


class Record(NamedTuple):
    """A WARC record: its header fields, keyed by lowercase name, and its content block."""

    fields: dict[str, str]
    block: bytes

    def split_block(self) -> tuple[bytes | None, bytes]:
        """Split the block into its HTTP header (``None`` if it is not an HTTP message) and the undecoded payload."""
        if not self.fields.get("content-type", "").startswith("application/http"):
            return None, self.block
        header, _, payload = self.block.partition(HEADER_TERMINATOR)
        return header, payload


def sha1_base32(content: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest, the format used by web archives."""
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def encode_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Encode a record as its own gzip member so that it can be read independently. Null fields are omitted."""
    field_lines = (
        f"{name}: {value}" for name, value in fields.items() if value is not None
    )
    header = "\r\n".join(
        ("WARC/1.1", *field_lines, f"Content-Length: {len(block)}")
    ).encode()
    return zlib.compress(
        b"".join((header, HEADER_TERMINATOR, block, HEADER_TERMINATOR)),
        GZIP_LEVEL,
        GZIP_WBITS,
    )


def decode_record(data: bytes) -> Record:
    """Decode the first record in ``data``, which may be gzip-compressed."""
    content = zlib.decompress(data, GZIP_WBITS) if data.startswith(GZIP_MAGIC) else data
    header, _, body = content.partition(HEADER_TERMINATOR)
    version, *lines = (
        header.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
        .split("\r\n")
    )
    fields = {
        name.lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }
    length = fields.get("content-length", "")
    if (
        not version.startswith("WARC/")
        or not length.isdecimal()
        or int(length) > len(body)
    ):
        raise ValueError("Not a whole WARC record")
    return Record(fields, body[: int(length)])
