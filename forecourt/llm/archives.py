"""Read and write WACZ web archives: ZIP packages of WARC members and their CDXJ indexes.

WARC members are stored without ZIP compression, so a record is a plain byte range of the package.
Reading takes two steps and needs no extraction. `scan_index` parses each package's directory and
indexes into a DataFrame of byte ranges, which can be filtered as usual. `read_records` then
fetches the remaining ranges in parallel across the cluster, regardless of package size.

Tasks access files through Arrow's file systems: local, HDFS, S3, GCS or Azure.
"""

import hashlib
import json
import posixpath
import re
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone
from functools import partial
from itertools import chain

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.llm import warc, zips
from forecourt.llm.blocks import limit_arrow_batches
from forecourt.llm.frames import content_hash, text_or_empty
from forecourt.operators.joins import lookup
from forecourt.sources.folders import list_completed_subfolders, full_uri, join_path
from forecourt.sources.tables import write_table

# Roll over to a new package at this size. Its index, which is sorted in memory, is smaller.
PACKAGE_BYTES = 256 << 20

# Records that start in the same range of this size are read by one task, using coalesced requests.
RANGE_BYTES = 4 << 20
_MAX_GAP_BYTES = 64 << 10

# Placeholder timestamp for pages with an unknown crawl time.
UNKNOWN_TIME = datetime(1970, 1, 1, tzinfo=timezone.utc)

_MANIFEST = "manifest"
_WARC_NAME = "data.warc.gz"
_INDEX_SUFFIXES = (".cdx", ".cdxj", ".cdx.gz", ".cdxj.gz")

_INDEX_FIELDS = {
    **dict.fromkeys(("package", "url", "mime", "digest"), pa.string()),
    **dict.fromkeys(("start", "length"), pa.int64()),
}
_RECORD_FIELDS = {**dict.fromkeys(warc.COLUMNS, pa.string()), "payload": pa.binary()}


def write_packages(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    crawled_at: datetime = UNKNOWN_TIME,
    package_bytes: int = PACKAGE_BYTES,
) -> None:
    """Write one WARC record per row of `page_id`, `url` and `html`, treating null `html` as empty.

    Payloads of at least `min_revisit_bytes` are deduplicated: the row with the largest id becomes
    a response record, and the others become revisit records. Null ids sort lowest, and rows tied
    for the largest id are all responses. Each task attempt writes its own files. A manifest of the
    committed files is written last and overwrites any manifest from an earlier run.
    """
    spark = pages.sparkSession
    limit_arrow_batches(spark)
    payload = F.col("payload")
    page_id = F.col("page_id")
    pages = pages.select(
        page_id,
        "url",
        text_or_empty("html").cast("binary").alias("payload"),
        content_hash("html").alias("content"),
    )
    by_content = pages.filter(F.length(payload) >= min_revisit_bytes).groupBy("content")
    originals_df = by_content.agg(
        F.max(page_id).alias("original"), F.count("*").alias("copies")
    )
    is_revisit = F.col("original").isNotNull() & ~page_id.eqNullSafe(F.col("original"))
    records_df = lookup(
        pages, originals_df.filter("copies > 1"), ["content"], "left"
    ).select(
        page_id,
        "url",
        _record_id(page_id).alias("record_id"),
        F.when(is_revisit, _record_id(F.col("original"))).alias("refers_to"),
        F.unhex(F.sha1(payload)).alias("sha1"),
        F.length(payload).alias("size"),
        F.when(~is_revisit, payload).alias("payload"),
    )
    date = crawled_at.astimezone(timezone.utc)
    write = partial(_write_partition, full_uri(spark, folder), date, package_bytes)
    write_table(
        records_df.mapInArrow(write, "name string"), join_path(folder, _MANIFEST)
    )


def list_packages(spark: SparkSession, folder: str) -> DataFrame:
    """List the `package` URIs in a folder's manifest, falling back to its .wacz and .zip files."""
    if _MANIFEST in list_completed_subfolders(spark, folder):
        path = F.concat(F.lit(join_path(full_uri(spark, folder), "")), "name")
        return spark.read.parquet(join_path(folder, _MANIFEST)).select(
            path.alias("package")
        )
    files_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{wacz,zip}")
        .load(folder)
    )
    return files_df.select(F.col("_metadata.file_path").alias("package"))


def scan_index(packages: DataFrame) -> DataFrame:
    """Return one row per indexed record: `url`, `mime`, `digest`, `package` and byte range.

    The scan fails if a package is corrupt, has no index or has ZIP-compressed WARC members.
    """
    schema = "package string, url string, mime string, digest string, start long, length long"
    num_partitions = packages.sparkSession.sparkContext.defaultParallelism
    return (
        packages.select("package")
        .repartition(num_partitions)
        .mapInArrow(_scan_index_partition, schema)
    )


def read_records(index_df: DataFrame) -> DataFrame:
    """Read the record for each index row, returning `warc.COLUMNS` and `payload`."""
    schema = ", ".join([*(f"{name} string" for name in warc.COLUMNS), "payload binary"])
    part = F.floor(F.col("start") / RANGE_BYTES).alias("part")
    ranges_df = index_df.select("package", part, "start", "length")
    # The index is far smaller than the data it points to, so Spark must not coalesce partitions.
    spark = index_df.sparkSession
    parallelism = spark.sparkContext.defaultParallelism
    num_partitions = max(
        parallelism, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    partitioned_df = ranges_df.repartition(num_partitions, "package", "part")
    return partitioned_df.groupBy("package", "part").applyInArrow(_read_part, schema)


def _record_id(page_id: Column) -> Column:
    """Derive a UUID from the page id and content hash, so a revisit can reference its response."""
    hex_digest = F.md5(F.concat_ws(":", page_id.cast("string"), F.hex("content")))
    pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return F.regexp_replace(hex_digest, pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def _resolve_uri(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Spark URI to an Arrow file system and path, mapping s3a and s3n to s3."""
    return FileSystem.from_uri(re.sub(r"\As3[an]:", "s3:", uri))


def _write_partition(
    folder: str, date: datetime, limit: int, batches
) -> Iterator[pa.RecordBatch]:
    file_system, path = _resolve_uri(folder)
    pages = (page for batch in batches for page in batch.to_pylist())
    for first_page in pages:
        name = f"{uuid.uuid4().hex}.wacz"
        file_system.create_dir(path)
        with file_system.open_output_stream(
            posixpath.join(path, name), buffer_size=1 << 20
        ) as out:
            _write_package(out, chain([first_page], pages), date, limit)
        yield pa.record_batch({"name": [name]})


def _write_package(
    out: pa.NativeFile, pages: Iterator[dict], date: datetime, limit: int
) -> None:
    """Write one package, consuming `pages` until exhausted or the WARC reaches `limit` bytes."""
    lines, size, digest = [], 0, hashlib.sha256()
    with zipfile.ZipFile(out, "w") as package:
        with package.open(f"archive/{_WARC_NAME}", "w", force_zip64=True) as member:
            for page in pages:
                record = warc.build_record(page, date)
                lines.append(warc.index_line(page, date, _WARC_NAME, size, len(record)))
                digest.update(record)
                size += member.write(record)
                if size >= limit:
                    break
        index = "".join(sorted(lines)).encode()
        package.writestr(
            "indexes/index.cdxj", index, zipfile.ZIP_DEFLATED, compresslevel=1
        )
        resources = [
            _resource_entry(f"archive/{_WARC_NAME}", size, digest),
            _resource_entry("indexes/index.cdxj", len(index), hashlib.sha256(index)),
        ]
        descriptor = {
            "profile": "data-package",
            "wacz_version": "1.1.1",
            "resources": resources,
        }
        package.writestr("datapackage.json", json.dumps(descriptor))


def _resource_entry(path: str, size: int, digest) -> dict:
    name = posixpath.basename(path)
    return {
        "name": name,
        "path": path,
        "bytes": size,
        "hash": f"sha256:{digest.hexdigest()}",
    }


@contextmanager
def _open_package(package: str) -> Iterator[pa.NativeFile]:
    file_system, path = _resolve_uri(package)
    with file_system.open_input_file(path) as file:
        try:
            yield file
        except (ValueError, EOFError, zlib.error) as error:
            raise ValueError(f"cannot read {package}: {error}") from error


def _scan_index_partition(batches) -> Iterator[pa.RecordBatch]:
    for package in (uri for batch in batches for uri in batch["package"].to_pylist()):
        with _open_package(package) as file:
            members = zips.list_members(file)
            by_name = {posixpath.basename(member.name): member for member in members}
            indexes = [
                member for member in members if member.name.endswith(_INDEX_SUFFIXES)
            ]
            if not indexes:
                raise ValueError("it has no index")
            for lines in chain.from_iterable(
                zips.read_lines(file, index) for index in indexes
            ):
                entries = (
                    line for line in lines if line.strip() and not line.startswith(b"!")
                )
                rows = [
                    {**_parse_index_line(line, by_name), "package": package}
                    for line in entries
                ]
                yield pa.RecordBatch.from_pylist(rows, pa.schema(_INDEX_FIELDS))


def _parse_index_line(line: bytes, members: dict[str, zips.Member]) -> dict:
    """Parse an index line, adding the record's `start` offset within the package."""
    entry = json.loads(line.split(b" ", 2)[-1])
    member = members.get(posixpath.basename(entry["filename"]))
    offset = int(entry["offset"])
    length = int(entry["length"])
    if member is None or member.method != zips.STORED:
        raise ValueError(f"it has no stored member {entry['filename']}")
    if not 0 <= offset <= offset + length <= member.size:
        raise ValueError(f"its index points outside {member.name}")
    return {**entry, "start": member.start + offset, "length": length}


def _read_part(part: pa.Table) -> pa.Table:
    """Read a group of records, coalescing nearby byte ranges into single requests."""
    range_groups, prev_end = [], None
    for start, length in sorted(
        zip(part["start"].to_pylist(), part["length"].to_pylist())
    ):
        if not range_groups or start > prev_end + _MAX_GAP_BYTES:
            range_groups.append([])
        range_groups[-1].append((start, prev_end := start + length))

    records = []
    with _open_package(part["package"][0].as_py()) as file:
        for ranges in range_groups:
            base = ranges[0][0]
            data = zips.read_range(file, base, max(end for _, end in ranges) - base)
            records += (
                warc.parse_record(data[start - base : end - base])
                for start, end in ranges
            )
    return pa.Table.from_pylist(records, pa.schema(_RECORD_FIELDS))
