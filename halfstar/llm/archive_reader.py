"""Read web archives packaged as ZIP files (WACZ) without extracting them.

:func:`read_index` loads each package's CDXJ indexes into a regular DataFrame, which can be filtered before
:func:`read_records` fetches the byte ranges of the remaining rows. I/O is therefore proportional to the selected
records, and many tasks can read one large package in parallel.
"""

import json
import re
import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from halfstar.llm.arrays import merge_ranges
from halfstar.llm.batches import Columns, map_batches, map_groups
from halfstar.llm.warc import GZIP_WBITS, decode_record, sha1_base32
from halfstar.llm.zip_directory import (
    STORED,
    read_data_offset,
    inflate,
    read_central_directory,
    stream_member,
)
from halfstar.session import choose_task_count
from halfstar.sources.store import get_latest_version, read_table

PAGE_ID_FIELD = "Page-ID"
PACKAGE_LIST_NAME = "packages"

INDEX_NAME_PATTERN = re.compile(r"indexes/.*\.cdxj?(\.gz)?")
# Records that start in the same chunk of a package are read together; nearby ranges are merged into one request.
READ_CHUNK_BYTES = 2 * 1024 * 1024
MAX_GAP_BYTES = 16 * 1024
ENTRIES_PER_BATCH, RECORDS_PER_BATCH = 4096, 64

INDEX_SCHEMA = "package STRING, archive STRING, url STRING, timestamp STRING, mime STRING, offset BIGINT, length BIGINT"
RECORDS_SCHEMA = """
    package STRING, offset BIGINT, record_id STRING, record_type STRING, refers_to STRING, page_id BIGINT, url STRING,
    date STRING, http_head STRING, payload_bytes BIGINT, payload_digest STRING, payload BINARY"""


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark path or URI to a PyArrow filesystem and path for use inside a task."""
    if uri.startswith(("/", "file:")):
        return fs.LocalFileSystem(), re.sub("^file:/+", "/", uri)
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def find_packages(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the ``.wacz`` files in a directory as a ``package`` column, without opening them.

    For directories written by this library, the committed package list is used to exclude files from failed tasks.
    """
    if get_latest_version(spark, f"{folder}/{PACKAGE_LIST_NAME}"):
        return read_table(spark, f"{folder}/{PACKAGE_LIST_NAME}").select("package")
    files_df = spark.read.load(
        folder, "binaryFile", pathGlobFilter="*.wacz", recursiveFileLookup=True
    )
    return files_df.selectExpr("url_decode(replace(path, '+', '%2B')) AS package")


def read_index(packages_df: DataFrame) -> DataFrame:
    """Return one row per indexed record in each ``package``, with ``offset`` relative to the start of that file.

    Null paths are skipped and duplicate paths are read once. The job fails with the package path if a package
    is corrupt, has no index or contains an archive stored as a compressed ZIP member.
    """

    def read_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        entries = (
            entry
            for batch in batches
            for path in batch["package"].to_pylist()
            for entry in _read_index_entries(path)
        )
        return (list(zip(*rows)) for rows in batched(entries, ENTRIES_PER_BATCH))

    paths_df = packages_df.select("package").dropna().distinct()
    return map_batches(
        paths_df.repartition(choose_task_count(packages_df.sparkSession), "package"),
        read_entries,
        INDEX_SCHEMA,
    )


def read_records(index_df: DataFrame, payloads: bool = True) -> DataFrame:
    """Read the WARC record for each index row, including the size and digest of the payload that was read.

    A revisit record has an empty payload, and its ``refers_to`` holds the original's ``record_id``. If ``payloads``
    is false, ``payload`` is null, which avoids transferring it to the JVM. Empty input produces empty output,
    duplicate rows produce duplicate records, and a corrupt record fails the job with its package and offset.
    """

    def read_chunk(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for package in batch["package"].unique().to_pylist():
                entries = batch.filter(pc.equal(batch["package"], package))
                records = _read_package_records(
                    package,
                    entries["offset"].to_numpy(),
                    entries["length"].to_numpy(),
                    payloads,
                )
                yield from (
                    list(zip(*rows)) for rows in batched(records, RECORDS_PER_BATCH)
                )

    chunk_key_expr = f"xxhash64(package, offset DIV {READ_CHUNK_BYTES}) AS stretch"
    ranges_df = index_df.selectExpr("package", "offset", "length", chunk_key_expr)
    return map_groups(
        ranges_df, "stretch", read_chunk, RECORDS_SCHEMA, order=["offset"]
    )


@contextmanager
def _open_package(package: str) -> Iterator[pa.NativeFile]:
    filesystem, path = resolve_filesystem(package)
    with filesystem.open_input_file(path) as file:
        try:
            yield file
        except (ValueError, zlib.error) as error:
            raise ValueError(f"Cannot read {package}: {error}") from error


def _read_index_entries(package: str) -> Iterator[tuple]:
    with _open_package(package) as file:
        members = read_central_directory(file)
        indexes = [
            member for member in members if INDEX_NAME_PATTERN.fullmatch(member.name)
        ]
        if not indexes:
            raise ValueError("It has no index")
        archives = (
            member
            for member in members
            if member.name.startswith("archive/") and member.method == STORED
        )
        archive_ranges = {
            m.name.removeprefix("archive/"): (read_data_offset(file, m), m.stored_size)
            for m in archives
        }
        for member in indexes:
            chunks = stream_member(file, member)
            for line in _lines(
                inflate(chunks, GZIP_WBITS) if member.name.endswith(".gz") else chunks
            ):
                _, timestamp, entry_json = line.split(" ", 2)
                entry = json.loads(entry_json)
                archive, offset, length = (
                    entry["filename"],
                    int(entry["offset"]),
                    int(entry["length"]),
                )
                start, size = archive_ranges.get(archive, (0, 0))
                if offset < 0 or length < 1 or offset + length > size:
                    raise ValueError(
                        f"No archive stored as {archive} has the {length} bytes at {offset}"
                    )
                yield package, archive, entry.get("url"), timestamp, entry.get(
                    "mime"
                ), start + offset, length


def _lines(chunks: Iterable[bytes]) -> Iterator[str]:
    """Yield the lines of an index, skipping blank lines and metadata lines that start with ``!``."""
    remainder = b""
    for chunk in chain(chunks, [b"\n"]):
        *lines, remainder = (remainder + chunk).split(b"\n")
        yield from (
            line.decode()
            for line in lines
            if line.strip() and not line.startswith(b"!")
        )


def _read_package_records(
    package: str, offsets: np.ndarray, lengths: np.ndarray, payloads: bool
) -> Iterator[tuple]:
    with _open_package(package) as file:
        for start, end in zip(
            *merge_ranges(offsets, offsets + lengths + MAX_GAP_BYTES)
        ):
            buffer = file.read_at(end - MAX_GAP_BYTES - start, start)
            record_slice = slice(*offsets.searchsorted([start, end]))
            for offset, length in zip(
                offsets[record_slice].tolist(), lengths[record_slice].tolist()
            ):
                try:
                    yield package, offset, *_parse_record(
                        buffer[offset - start : offset - start + length], payloads
                    )
                except (ValueError, zlib.error) as error:
                    raise ValueError(
                        f"The record at {offset} is damaged ({error})"
                    ) from error


def _parse_record(raw_record: bytes, payloads: bool) -> tuple:
    record = decode_record(raw_record)
    http_header, payload = record.split_block()
    get_field = record.fields.get
    page_id = record.fields.get(PAGE_ID_FIELD.lower())
    id_fields = (
        get_field("warc-record-id"),
        get_field("warc-type"),
        get_field("warc-refers-to"),
        int(page_id) if page_id else None,
    )
    capture_fields = (
        get_field("warc-target-uri"),
        get_field("warc-date"),
        None if http_header is None else http_header.decode("latin-1"),
    )
    return (
        *id_fields,
        *capture_fields,
        len(payload),
        sha1_base32(payload),
        payload if payloads else None,
    )
