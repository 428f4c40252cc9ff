"""Write web pages as WARC records in indexed ZIP packages (WACZ), deduplicating payloads."""

import hashlib
import json
import string
import uuid
import zipfile
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.llm.archive_reader import (
    PACKAGE_LIST_NAME,
    PAGE_ID_FIELD,
    resolve_filesystem,
)
from halfstar.llm.batches import Columns, map_batches, split_batches
from halfstar.llm.warc import encode_record, sha1_base32
from halfstar.operators.lookup import LookupTable, lookup
from halfstar.sources.store import qualify_path, write_table

PACKAGE_BYTES = 1024 * 1024 * 1024
# Capped because each package's index is sorted in memory.
RECORDS_PER_PACKAGE = 100_000

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


class _Capture(NamedTuple):
    url: str
    mime: str
    digest: str
    record: bytes


def write_packages(
    pages_df: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    package_bytes: int = PACKAGE_BYTES,
) -> DataFrame:
    """Archive rows of ``page_id``, ``url`` and ``html``, and return each ``package`` with its ``records`` count.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id is written
    as a response record and the others as revisit records. Null ids sort last, ties are broken by the smaller URL,
    and rows tied on both are all written as responses. Null HTML becomes an empty payload, and pages are never
    truncated. A null or empty URL becomes ``about:blank``; other URLs are percent-encoded. Empty input produces
    no packages, and extra columns are ignored.

    The package list is also written to the table ``<folder>/packages``. ``find_packages`` relies on that table,
    because a failed and retried task may leave an orphaned package behind.
    """
    folder = qualify_path(pages_df.sparkSession, folder)
    payloads_df = pages_df.selectExpr(
        "bigint(page_id) AS page_id", "url", "binary(coalesce(html, '')) AS payload"
    )
    payloads_df = payloads_df.withColumn("content", F.unhex(F.sha2("payload", 256)))
    by_hash = payloads_df.filter(F.length("payload") >= min_revisit_bytes).groupBy(
        "content"
    )
    originals_df = by_hash.agg(
        F.expr("min(struct(isnull(page_id), page_id, url)) AS first"),
        F.count("*").alias("copies"),
    )
    originals_df = originals_df.filter("copies > 1").selectExpr(
        "content", "copies", "first.page_id AS first_id", "first.url AS first_url"
    )
    flagged_df = lookup(
        payloads_df, LookupTable.stage(originals_df, "content")
    ).selectExpr(
        "page_id",
        "url",
        "payload",
        "copies IS NOT NULL AND NOT (page_id <=> first_id AND url <=> first_url) AS revisit",
        "first_id",
        "first_url",
    )
    write_fn = partial(
        _write_partition,
        folder,
        (captured_at or datetime.now(UTC)).astimezone(UTC),
        package_bytes,
    )
    return write_table(
        map_batches(flagged_df, write_fn, "package STRING, records BIGINT"),
        f"{folder}/{PACKAGE_LIST_NAME}",
    )


def _write_partition(
    folder: str, time: datetime, package_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    date = f"{time:%Y-%m-%dT%H:%M:%SZ}"
    captures = (
        _build_capture(date, **page)
        for batch in split_batches(batches, "payload")
        for page in batch.to_pylist()
    )
    for first_capture in captures:
        filesystem, path = resolve_filesystem(folder)
        filesystem.create_dir(path)
        filename = f"{uuid.uuid4().hex}.wacz"
        with filesystem.open_output_stream(
            f"{path}/{filename}"
        ) as stream, zipfile.ZipFile(stream, "w") as package:
            record_count = _write_package(
                package, chain([first_capture], captures), date, package_bytes
            )
        yield [f"{folder}/{filename}"], [record_count]


def _build_capture(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    revisit: bool,
    first_id: int | None,
    first_url: str | None,
) -> _Capture:
    url = _encode_target_uri(url)
    digest = f"sha1:{sha1_base32(payload)}"
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": _record_id(date, page_id, url, digest),
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": digest,
        PAGE_ID_FIELD: page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    if revisit:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(
                date, first_id, _encode_target_uri(first_url), digest
            ),
            "WARC-Refers-To-Target-URI": _encode_target_uri(first_url),
            "WARC-Refers-To-Date": date,
        }
    record = encode_record(
        fields, HTTP_HEADER_TEMPLATE % len(payload) + (b"" if revisit else payload)
    )
    return _Capture(url, "warc/revisit" if revisit else "text/html", digest, record)


def _write_package(
    package: zipfile.ZipFile,
    captures: Iterator[_Capture],
    date: str,
    package_bytes: int,
) -> int:
    """Write captures until the package is full, then its index, page list and manifest. Return the record count."""
    index_lines = []
    pages = [{"format": "json-pages-1.0", "id": "pages", "title": "All pages"}]
    timestamp = "".join(filter(str.isdigit, date))

    def iter_records() -> Iterator[bytes]:
        offset = 0
        for url, mime, digest, record in captures:
            location = {
                "offset": offset,
                "length": len(record),
                "filename": "data.warc.gz",
            }
            entry = {
                "url": url,
                "mime": mime,
                "status": 200,
                "digest": digest,
                **location,
            }
            index_lines.append(
                f"{_surt_key(url)} {timestamp} {json.dumps(entry)}\n".encode()
            )
            pages.append({"url": url, "ts": date})
            yield record
            if (offset := offset + len(record)) >= package_bytes or len(
                index_lines
            ) == RECORDS_PER_PACKAGE:
                return

    resources = [_write_zip_member(package, "archive/data.warc.gz", iter_records())]
    resources.append(
        _write_zip_member(package, "indexes/index.cdx", [b"".join(sorted(index_lines))])
    )
    resources.append(
        _write_zip_member(
            package,
            "pages/pages.jsonl",
            (f"{json.dumps(page)}\n".encode() for page in pages),
        )
    )
    manifest = {
        "profile": "data-package",
        "wacz_version": "1.1.1",
        "created": date,
        "resources": resources,
    }
    package.writestr("datapackage.json", json.dumps(manifest))
    return len(index_lines)


def _write_zip_member(
    package: zipfile.ZipFile, path: str, chunks: Iterable[bytes]
) -> dict[str, str | int]:
    digest, size = hashlib.sha256(), 0
    with package.open(path, "w", force_zip64=True) as member:
        for chunk in chunks:
            digest.update(chunk)
            size += member.write(chunk)
    return {
        "name": path.rpartition("/")[2],
        "path": path,
        "hash": f"sha256:{digest.hexdigest()}",
        "bytes": size,
    }


def _encode_target_uri(url: str | None) -> str:
    return quote(url or "about:blank", safe=string.punctuation)


def _record_id(*key_parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts)).urn}>"


def _surt_key(url: str) -> str:
    """Convert a URL to the SURT sort key used by archive indexes, such as ``org,example)/path``."""
    host, _, path = url.lower().partition("#")[0].split("://", 1)[-1].partition("/")
    return f"{','.join(reversed(host.removeprefix('www.').split('.')))})/{path}"
