"""Readers and writers for CSV and text files.

By default, quotes are escaped by doubling, as most tools expect. Spark's own default is a
backslash: pass `escape="\\\\"` for files that were written that way.
"""

import csv
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.records import QUOTE
from forecourt.functions.text import null_to_empty
from forecourt.operators.casts import cast_columns
from forecourt.schema import LISTING_COLUMNS, LISTING_TYPES, RAW_LISTING_DDL
from forecourt.sources.folders import safe_overwrite_writer

# Multiline CSV files are not splittable, so keep each output file small enough for one task.
RECORDS_PER_FILE = 250_000

# Each distinct header needs its own reader. Exceeding this limit implies headerless files.
MAX_HEADERS = 100


class HeaderError(ValueError):
    """Raised when a CSV header is missing required columns."""


def scan_csv_inferred(
    spark: SparkSession, path: str, *, escape: str = QUOTE, multi_line: bool = True
) -> DataFrame:
    """Read a CSV file or folder with headers, inferring the schema in an extra pass."""
    return spark.read.csv(
        path, header=True, inferSchema=True, escape=escape, multiLine=multi_line
    )


def scan_raw_listings(
    spark: SparkSession,
    path: str,
    required: Iterable[str] = (),
    *,
    escape: str = QUOTE,
    multi_line: bool = True,
) -> DataFrame:
    """Read listing files as 66 string columns, resolving columns from each file's own header.

    Header names may be in any order and case. Extra columns are ignored; missing columns and empty
    fields are null. Raises `HeaderError` if a file lacks a `required` column. Disable `multi_line`
    when no field contains a line break, so that large files can be split across tasks.
    """
    paths_by_header, required, dfs = _files_by_header(spark, path), list(required), []
    for header, paths in paths_by_header.items():
        fields = next(
            csv.reader([header], escapechar=None if escape == QUOTE else escape)
        )
        positions = {name.lower(): i for i, name in reversed(list(enumerate(fields)))}
        if missing := [name for name in required if name not in positions]:
            raise HeaderError(f"the header of {min(paths)} lacks {', '.join(missing)}")
        schema = ", ".join(f"_{i} string" for i in range(len(fields)))
        df = spark.read.csv(
            path, schema, header=True, escape=escape, multiLine=multi_line
        )
        if len(paths_by_header) > 1:
            df = df.filter(F.col("_metadata.file_path").isin(paths))
        exprs = (
            f"_{positions[c]}" if c in positions else "string(null)"
            for c in LISTING_COLUMNS
        )
        dfs.append(df.selectExpr(*exprs).toDF(*LISTING_COLUMNS))
    return reduce(DataFrame.union, dfs or [spark.createDataFrame([], RAW_LISTING_DDL)])


def scan_written_listings(
    spark: SparkSession, path: str, *, escape: str = QUOTE
) -> DataFrame:
    """Read listing files known to have all 66 columns in order, as written by `write_csv`.

    This skips the header discovery pass.
    """
    return spark.read.csv(
        path, RAW_LISTING_DDL, header=True, escape=escape, multiLine=True
    )


def _files_by_header(spark: SparkSession, path: str) -> dict[str, list[str]]:
    """Group file paths by header line. Only the first block of each file is read."""
    lines_df = spark.read.text(path).filter(
        "_metadata.file_block_start = 0 AND value <> ''"
    )
    numbered_df = lines_df.select(
        "_metadata.file_path", "value", F.monotonically_increasing_id()
    )
    by_file = numbered_df.toDF("path", "line", "number").groupBy("path")
    by_header = by_file.agg(F.min_by("line", "number").alias("header")).groupBy(
        "header"
    )
    paths_by_header = dict(by_header.agg(F.collect_list("path")).take(MAX_HEADERS + 1))
    if len(paths_by_header) > MAX_HEADERS:
        raise HeaderError(
            f"the files of {path} start in more than {MAX_HEADERS} different ways"
        )
    return paths_by_header


def scan_listings(
    spark: SparkSession, path: str, *, escape: str = QUOTE, multi_line: bool = True
) -> DataFrame:
    """Read listing files with headers and cast to the listing schema. Failed casts become null."""
    raw_df = scan_raw_listings(spark, path, escape=escape, multi_line=multi_line)
    return cast_columns(raw_df, LISTING_TYPES)


def scan_lines(spark: SparkSession, path: str, pattern: str = "*.csv") -> DataFrame:
    """Read the matching files of a folder or glob as rows of `file_name` and `line`."""
    return _select_file_lines(spark.read.text(path, pathGlobFilter=pattern))


def stream_lines(spark: SparkSession, path: str, pattern: str = "*.csv") -> DataFrame:
    """Read lines like `scan_lines`, but as a stream that picks up files as they arrive."""
    return _select_file_lines(spark.readStream.text(path, pathGlobFilter=pattern))


def _select_file_lines(text_df: DataFrame) -> DataFrame:
    return text_df.select("_metadata.file_name", F.col("value").alias("line"))


def _csv_options(escape: str = QUOTE, trim: bool = False) -> dict[str, str]:
    ignore_whitespace = str(trim).lower()
    return {
        "escape": escape,
        "ignoreLeadingWhiteSpace": ignore_whitespace,
        "ignoreTrailingWhiteSpace": ignore_whitespace,
    }


def write_csv(
    rows: DataFrame, path: str, *, escape: str = QUOTE, trim: bool = False
) -> None:
    """Write CSV part files, each with a header, overwriting previous output.

    Leading and trailing whitespace is preserved unless `trim` is set.
    """
    writer = safe_overwrite_writer(rows, path).option(
        "maxRecordsPerFile", RECORDS_PER_FILE
    )
    writer.options(**_csv_options(escape, trim)).csv(path, header=True)


def write_lines(
    rows: DataFrame, path: str, separator: str = ",", *, quote: bool = False
) -> None:
    """Write headerless delimited text, overwriting previous output. Nulls become empty fields.

    With `quote`, fields containing the separator or a quote are quoted so that they round-trip.
    """
    fields = (null_to_empty(F.col(name).cast("string")) for name in rows.columns)
    line = _csv_line(rows, separator) if quote else F.concat_ws(separator, *fields)
    safe_overwrite_writer(rows.select(line), path).text(path)


def _csv_line(rows: DataFrame, separator: str = ",") -> Column:
    return F.to_csv(
        F.struct(*rows.columns), {**_csv_options(), "emptyValue": "", "sep": separator}
    )


def write_report(rows: DataFrame, path: str, order_by: Sequence[str]) -> None:
    """Write part files that, concatenated in name order, form one sorted CSV with a single header.

    The header is a row that sorts first, so the write stays parallel at any size.
    """
    body_df = rows.select(
        F.lit(1).alias("_section"), *order_by, _csv_line(rows).alias("_line")
    )
    header_df = rows.sparkSession.range(1, numPartitions=1).select(
        F.lit(0).alias("_section"), F.lit(",".join(rows.columns)).alias("_line")
    )
    lines_df = body_df.unionByName(header_df, allowMissingColumns=True).orderBy(
        "_section", *order_by
    )
    safe_overwrite_writer(lines_df.select("_line"), path).text(path)
