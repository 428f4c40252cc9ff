import base64
import gzip
import hashlib
import io
import json
import zipfile
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from halfstar.llm.archive_reader import find_packages, read_index, read_records
from halfstar.llm.archive_writer import write_packages
from halfstar.llm.jobs import archived_pages
from halfstar.llm.zip_directory import read_central_directory, stream_member
from tests.llm.support import prose, load_sample_table
from tests.support import to_multiset, frame

PAGES_SCHEMA = "page_id BIGINT, url STRING, html STRING"


@pytest.mark.parametrize("zip64", [False, True])
def test_reads_members_written_by_zipfile(monkeypatch, zip64):
    if zip64:
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 50)
    contents = {
        "a": b"",
        "große": prose(200_000, 1).encode(),
        "b/c": b"PK\5\6" * 100,
        "d": b"0" * 2_000_000,
        "e": b"1",
    }
    with zipfile.ZipFile(buffer := io.BytesIO(), "w") as package:
        package.comment = (
            b"PK\5\6 in a comment that is long enough to pass for a record"
        )
        for i, (name, content) in enumerate(contents.items()):
            package.writestr(
                name, content, zipfile.ZIP_DEFLATED if i % 2 else zipfile.ZIP_STORED
            )
    assert (b"PK\6\6" in buffer.getvalue()) == zip64
    reader = pa.BufferReader(buffer.getvalue())
    assert {
        member.name: b"".join(stream_member(reader, member))
        for member in read_central_directory(reader)
    } == contents
    for truncate_at in (0, 10, -5):
        with pytest.raises(ValueError, match="ZIP"):
            read_central_directory(pa.BufferReader(buffer.getvalue()[:truncate_at]))


def test_archived_pages_round_trip(spark, tmp_path):
    rows = [
        *load_sample_table("pages").itertuples(index=False, name=None),
        (-1, None, None),
        (-2, "", ""),
        (100, "http://example.org/a b\r\nWARC-Type: x", "é\r\n\r\nWARC/1.1\r\n\0"),
        (101, "http://example.org/long", prose(400_000, 1)),
        *(
            (page_id, f"http://example.org/{page_id}", "copy")
            for page_id in (203, 201, 201, 202, None)
        ),
    ]
    frame(spark, rows, PAGES_SCHEMA).withColumn("payload", F.lit(1)).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    expected = Counter()
    for page_id, _, html in rows:
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        original_id = min(
            other_id
            for other_id, _, other_html in rows
            if (other_html or "") == (html or "") and other_id is not None
        )
        expected[
            page_id,
            len(payload),
            digest,
            *(
                ("response", None)
                if page_id == original_id
                else ("revisit", original_id)
            ),
        ] += 1
    assert to_multiset(archived_pages(spark, str(tmp_path))) == expected


def test_packages_are_valid_zip_files_and_small_payloads_are_not_deduplicated(
    spark, tmp_path
):
    rows = [
        (
            page_id,
            f"http://example.org/{page_id}",
            "short" if page_id % 2 else prose(50, page_id // 4),
        )
        for page_id in range(20)
    ]
    output_dir = f"{tmp_path}/a b+c"
    packages = write_packages(
        frame(spark, rows, PAGES_SCHEMA),
        output_dir,
        min_revisit_bytes=6,
        package_bytes=2000,
    )
    assert sum(row.records for row in packages.collect()) == 20 and packages.count() > 2
    for path in tmp_path.glob("*/*.wacz"):
        with zipfile.ZipFile(path) as package:
            for resource in json.loads(package.read("datapackage.json"))["resources"]:
                assert (
                    resource["hash"]
                    == f"sha256:{hashlib.sha256(package.read(resource['path'])).hexdigest()}"
                )
    assert to_multiset(find_packages(spark, str(tmp_path))) == to_multiset(
        packages.select("package")
    )
    # Simulate a partial file left behind by a failed task.
    (tmp_path / "a b+c" / "lost.wacz").write_bytes(b"PK")
    records = read_records(read_index(find_packages(spark, output_dir)))
    expected = Counter(
        (page_id, url, "" if page_id % 4 == 2 else html) for page_id, url, html in rows
    )
    assert (
        to_multiset(records.selectExpr("page_id", "url", "string(payload)")) == expected
    )


def test_reads_only_selected_byte_ranges_from_third_party_package(spark, tmp_path):
    record = b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Target-URI:\r\n urn:good\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"
    # The first record is deliberately corrupt.
    byte_ranges = {"urn:bad": (0, 7), "urn:good": (7, len(record))}
    entries = (
        {"url": url, "offset": str(offset), "length": length, "filename": "x.warc"}
        for url, (offset, length) in byte_ranges.items()
    )
    lines = [
        "!meta 0 {}",
        *(f"key 20200101000000 {json.dumps(entry)}" for entry in entries),
    ]
    with zipfile.ZipFile(path := f"{tmp_path}/x.wacz", "w") as package:
        package.writestr(
            "indexes/index.cdx.gz",
            b"".join(gzip.compress(f"{line}\n".encode()) for line in lines),
        )
        package.writestr("archive/x.warc", b"garbage" + record)
    index_df = read_index(frame(spark, [(path,), (path,), (None,)], "package STRING"))
    valid_df = read_records(index_df.filter("url = 'urn:good'")).selectExpr(
        "record_type", "url", "string(payload)"
    )
    assert to_multiset(valid_df) == {("resource", "urn:good", "hi"): 1}
    with pytest.raises(PythonException, match="x.wacz: The record at .* is damaged"):
        read_records(index_df).collect()


def test_handles_empty_input(spark, tmp_path):
    frame(spark, [], PAGES_SCHEMA).write.parquet(f"{tmp_path}/pages.parquet")
    assert archived_pages(spark, str(tmp_path)).collect() == []
