"""Validate raw CSV lines and quarantine invalid records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.logic import holds
from forecourt.functions.numbers import is_number, parse_integer
from forecourt.functions.text import has_text
from forecourt.operators.casts import normalize_digits, cast_columns
from forecourt.operators.lines import (
    extract_csv_fields,
    is_blank,
    is_header,
    with_raw_listing,
)
from forecourt.plans import city_report, model_report
from forecourt.schema import LISTING_TYPES, field_positions
from forecourt.sources.folders import join_path
from forecourt.sources.scratch import stage
from forecourt.sources.tables import write_table

LISTINGS_TABLE = "listings"
QUARANTINE_TABLE = "quarantine"

# Statuses that are not quarantined, whether or not the line contains a record.
_NON_REJECTED_STATUSES = ("ok", "blank", "header")


def validate_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into 66 typed fields and add `status`: the first failed check, or `ok`."""
    fields = with_raw_listing(lines)
    has_model_keys = has_text(F.col("make_name")) & has_text(F.col("model_name"))
    status = (
        F.when(is_blank(), "blank")
        .when(is_header(), "header")
        .when(F.col("field_count") < len(LISTING_TYPES), "short")
        .when(~holds(is_number(F.col("price"))), "bad_price")
        .when(parse_integer(F.col("year"), "int").isNull(), "bad_year")
        .when(parse_integer(F.col("daysonmarket"), "bigint").isNull(), "bad_days")
        .when(~holds(has_model_keys), "blank_key")
        .otherwise("ok")
    )
    return cast_columns(
        fields.withColumn("status", status).drop("field_count"), LISTING_TYPES
    )


def load_lines_with_quarantine(lines: DataFrame, output_dir: str) -> DataFrame:
    """Load valid records, quarantine invalid ones and return the load status of every line.

    Both tables are overwritten under `output_dir`. Lines are parsed only once. The result has
    `line_id`, `status` and, for loaded lines, the values that the reports use.
    """
    is_ok = F.col("status") == "ok"
    is_rejected = ~F.col("status").isin(*_NON_REJECTED_STATUSES)
    validated = stage(
        validate_lines(lines).withColumn("line", F.when(is_rejected, F.col("line")))
    )

    write_table(
        validated.filter(is_ok).select("line_id", *LISTING_TYPES),
        join_path(output_dir, LISTINGS_TABLE),
    )
    rejected = validated.filter(is_rejected).select(
        "line_id", "file_name", "line_no", "line", F.col("status").alias("reason")
    )
    write_table(rejected, join_path(output_dir, QUARANTINE_TABLE))

    report_columns = (
        "city",
        "make_name",
        "model_name",
        "year",
        "price",
        "daysonmarket",
    )
    return validated.select(
        "line_id", "status", *(F.when(is_ok, F.col(c)).alias(c) for c in report_columns)
    )


def line_audit(lines: DataFrame) -> DataFrame:
    """Count the lines per file, and the records that each `core` report accepts and discards."""
    positions = field_positions(*model_report.INPUT_COLUMNS, *city_report.INPUT_COLUMNS)
    fields = normalize_digits(
        extract_csv_fields(lines, positions), "year", "daysonmarket"
    )
    is_record = ~is_blank() & ~is_header()
    counts = []
    for name, report in {"model": model_report, "city": city_report}.items():
        is_accepted = holds(report.PRESETS["core"].read(fields).accepted)
        counts.append(F.count_if(is_record & is_accepted).alias(f"{name}_valid"))
        counts.append(F.count_if(is_record & ~is_accepted).alias(f"{name}_discarded"))
    return fields.groupBy("file_name").agg(
        F.count("*").alias("total_lines"),
        F.count_if(is_blank()).alias("blank_lines"),
        F.count_if(is_header()).alias("header_lines"),
        *counts,
    )
