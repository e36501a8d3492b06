"""Parse raw CSV lines, held in the `line` column, into separate columns."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.records import record_values, split_fields, unquote
from forecourt.operators.filters import with_columns_no_inline
from forecourt.schema import HEADER_PREFIX, LISTING_COLUMNS, field_positions


def is_header(header_prefix: str = HEADER_PREFIX) -> Column:
    """Check whether the line starts with the header prefix. Each input file has its own header."""
    return F.col("line").startswith(header_prefix)


def is_blank() -> Column:
    """Check whether the line is empty."""
    return F.col("line") == ""


def drop_header_lines(
    lines: DataFrame, header_prefix: str = HEADER_PREFIX
) -> DataFrame:
    """Drop every file's header, matching on content so that line order does not matter."""
    return lines.filter(~is_header(header_prefix))


def drop_short_records(
    lines: DataFrame, width: int = len(LISTING_COLUMNS)
) -> DataFrame:
    """Drop empty lines and records with fewer than `width` fields. Extra fields are allowed."""
    return lines.filter(~is_blank() & (F.size(split_fields(F.col("line"))) >= width))


def extract_csv_fields(lines: DataFrame, positions: Mapping[str, int]) -> DataFrame:
    """Add a string column for each named field position. Missing fields are null.

    Each line is split once, and only the fields used downstream are unquoted.
    """
    split = with_columns_no_inline(lines, {"_fields": split_fields(F.col("line"))})
    columns = {
        name: unquote(F.get("_fields", position))
        for name, position in positions.items()
    }
    return split.withColumns(columns).drop("_fields")


def parse_listing_records(lines: DataFrame, *columns: str) -> DataFrame:
    """Extract the given listing columns as strings, skipping empty lines and headers."""
    records = drop_header_lines(lines).filter(~is_blank())
    return extract_csv_fields(records, field_positions(*columns)).drop("line")


def with_raw_listing(records: DataFrame, values: Column | None = None) -> DataFrame:
    """Add `field_count` and all 66 listing columns as strings. Empty and missing fields are null.

    Fields come from the `values` array if given, and are otherwise parsed from the `line` column.
    """
    values = record_values(F.col("line")) if values is None else values
    split = with_columns_no_inline(records, {"_values": values})
    fields = (f"get(_values, {i}) AS {name}" for i, name in enumerate(LISTING_COLUMNS))
    return split.selectExpr("*", "size(_values) AS field_count", *fields).drop(
        "_values"
    )
