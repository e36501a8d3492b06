"""Tests for zipped web archives, covering this library's layout and third-party layouts."""

import gzip
import io
import json
import zipfile
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from forecourt.llm import archives, warc, zips
from tests.comparison import assert_rows_equal
from tests.llm.corpus import generate_text

PAGES_SCHEMA = "page_id bigint, url string, html string"


def build_zip(members, comment=b""):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as package:
        for name, (data, method) in members.items():
            package.writestr(name, data, method)
        package.comment = comment
    return buffer.getvalue()


def build_third_party_package(
    method=zipfile.ZIP_STORED, digest=warc.payload_digest(b"second")
):
    """Build a package with plain WARC records, lowercase headers and a multi-member gzip index."""
    block = b"HTTP/1.1 200 OK\r\n\r\nsecond"
    records = [
        b"WARC/1.0\r\nwarc-type: resource\r\ncontent-length: 5\r\n\r\nfirst\r\n\r\n",
        b"WARC/1.0\r\nwarc-type: response\r\ncontent-type: application/http\r\n"
        b"warc-payload-digest: %b\r\ncontent-length: %d\r\n\r\n%b\r\n\r\n"
        % (digest.encode(), len(block), block),
    ]
    index = gzip.compress(b"!meta 0 {}\n")
    for offset, record in zip([0, len(records[0])], records, strict=True):
        entry = {
            "filename": "a.warc",
            "offset": str(offset),
            "length": str(len(record)),
        }
        index += gzip.compress(f"org,example)/ 2023 {json.dumps(entry)}\n".encode())
    return build_zip(
        {
            "indexes/index.cdx.gz": (index, zipfile.ZIP_STORED),
            "archive/a.warc": (b"".join(records), method),
        }
    )


def read_matching_records(spark, folder, predicate="true"):
    index = archives.scan_index(archives.list_packages(spark, str(folder)))
    return archives.read_records(index.filter(predicate))


@pytest.mark.parametrize("zip64_from", [0, 100, zipfile.ZIP64_LIMIT])
def test_reads_zip_and_zip64_members(monkeypatch, zip64_from):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", zip64_from)
    monkeypatch.setattr(zips, "_CHUNK_BYTES", 16)
    members = {
        "ä/stored": (b"one\ntwo" * 30, zipfile.ZIP_STORED),
        "deflated": (b"three\n" * 50, zipfile.ZIP_DEFLATED),
        "empty": (b"", zipfile.ZIP_STORED),
    }
    data = build_zip(members, comment=b"PK\x05\x06 looks like the end of a directory")
    assert (b"PK\x06\x06" in data) == (zip64_from <= 100)

    file = pa.BufferReader(data)
    actual = {
        m.name: sum(zips.read_lines(file, m), []) for m in zips.list_members(file)
    }
    assert actual == {
        name: content.splitlines() for name, (content, _) in members.items()
    }


@pytest.mark.parametrize("part", [slice(0), slice(-1), slice(9, None)])
def test_rejects_truncated_package(part):
    with pytest.raises(ValueError):
        zips.list_members(pa.BufferReader(build_third_party_package()[part]))


def test_reads_third_party_package(spark, tmp_path):
    (tmp_path / "a crawl.wacz").write_bytes(build_third_party_package())
    (tmp_path / "notes.txt").write_text("not a package")
    records = read_matching_records(spark, tmp_path).select("record_type", "payload")
    assert_rows_equal(records, [("resource", b"first"), ("response", b"second")])


@pytest.mark.parametrize(
    ("package", "message"),
    [
        (
            build_third_party_package(method=zipfile.ZIP_DEFLATED),
            "no stored member a.warc",
        ),
        (
            build_third_party_package(digest=warc.payload_digest(b"other")),
            "does not match its digest",
        ),
        (build_zip({}), "no index"),
    ],
    ids=["compressed", "damaged", "unindexed"],
)
def test_unreadable_package_error_includes_file_name(spark, tmp_path, package, message):
    (tmp_path / "bad.zip").write_bytes(package)
    with pytest.raises(PythonException, match=f"bad.zip: .*{message}"):
        read_matching_records(spark, tmp_path).collect()


def test_packages_are_valid_zips_and_support_random_access(spark, tmp_path):
    rows = [
        (n, f"https://example.org/{n}", generate_text(n, 200, "ru")) for n in range(30)
    ]
    folder = tmp_path / "with space"
    for _ in range(2):
        pages = spark.createDataFrame(rows, PAGES_SCHEMA).coalesce(2)
        archives.write_packages(pages, str(folder), package_bytes=4_000)

    assert archives.list_packages(spark, str(folder)).count() > 2
    for path in folder.glob("*.wacz"):
        with zipfile.ZipFile(path) as package:
            assert package.testzip() is None
            assert gzip.decompress(package.read("archive/data.warc.gz")).startswith(
                b"WARC/1.1"
            )
    columns = (F.col("page_id").cast("int"), "url", F.col("payload").cast("string"))
    assert_rows_equal(read_matching_records(spark, folder).select(*columns), rows)
    assert_rows_equal(
        read_matching_records(spark, folder, "url LIKE '%/17'").select(*columns),
        [rows[17]],
    )


def test_writes_small_payloads_and_tied_ids_as_response_records(spark, tmp_path):
    cases = [(1, "ab", "response"), (2, "ab", "response"), (3, "abc", "revisit")]
    cases += [(4, "abc", "response"), (4, "abc", "response"), (None, "abc", "revisit")]
    pages = spark.createDataFrame(
        [(n, None, html) for n, html, _ in cases], PAGES_SCHEMA
    )
    archives.write_packages(pages, str(tmp_path), min_revisit_bytes=3)
    records = read_matching_records(spark, tmp_path).select(
        F.col("page_id").cast("int"), "record_type"
    )
    assert_rows_equal(records, [(n, record_type) for n, _, record_type in cases])


def read_single_member_lines(data):
    file = pa.BufferReader(data)
    return list(zips.read_lines(file, *zips.list_members(file)))


def test_corrupt_index_raises_instead_of_truncating():
    # Both indexes are synthetic and intentionally corrupted.
    index = b"".join(b"line %d\n" % n for n in range(5_000))
    with pytest.raises(ValueError, match="cut short"):
        read_single_member_lines(
            build_zip({"i.cdx.gz": (gzip.compress(index)[:-900], zips.STORED)})
        )
    with pytest.raises(ValueError, match="checksum"):
        read_single_member_lines(
            build_zip({"i.cdx": (index, zips.STORED)}).replace(b"line 7", b"!ine 7")
        )


def test_decompresses_highly_compressed_index_in_bounded_chunks():
    chunks = read_single_member_lines(
        build_zip({"i.cdx": ((b"x" * 1023 + b"\n") * 8192, zips.DEFLATED)})
    )
    assert sum(map(len, chunks)) == 8192 and max(map(len, chunks)) <= 1024


@pytest.mark.parametrize("scheme", ["s3", "s3a", "s3n"])
def test_normalizes_hadoop_s3_schemes_for_arrow(monkeypatch, scheme):
    monkeypatch.setattr(archives, "FileSystem", SimpleNamespace(from_uri=str))
    assert archives._resolve_uri(f"{scheme}://made-up/s3a:x") == "s3://made-up/s3a:x"
