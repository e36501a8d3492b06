"""Model report: listing count, min, max and average price, and model years by make and model.

The report has four variants, named after the tools that teams run it with. They differ in row
validation and output format, and are implemented as presets of one aggregation.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from forecourt.functions import numbers, text
from forecourt.functions.logic import all_of, holds
from forecourt.operators.casts import nullable_text, cast_column
from forecourt.plans.report_run import (
    ROW_COUNTS,
    ReportRun,
    resolve_preset,
    materialize_groups,
)
from forecourt.schema import MODEL_KEYS
from forecourt.sources.files import write_csv, write_lines

log = logging.getLogger(__name__)

INPUT_COLUMNS = (*MODEL_KEYS, "price", "year")


class ModelFields(NamedTuple):
    """A preset's parsed column expressions and its row validity predicate (`accepted`)."""

    make: Column
    model: Column
    price: Column
    year: Column
    accepted: Column


def _all_not_null(*cols: Column) -> Column:
    return all_of(col.isNotNull() for col in cols)


def _parse_complete_rows(listings: DataFrame) -> ModelFields:
    """Require make, model, price and year, treating a NaN price as missing."""
    make, model = (nullable_text(listings, name) for name in MODEL_KEYS)
    price = cast_column(listings, "price", "double", words=numbers.NAN_OR_INFINITY)
    year = cast_column(listings, "year", "int")
    is_valid = _all_not_null(make, model, price, year) & ~F.isnan(price)
    return ModelFields(make, model, price, year, is_valid)


def _parse_digit_prefixed_prices(listings: DataFrame) -> ModelFields:
    """Accept any price that starts with a digit: `12abc` is counted but parses to null."""
    make, model, _, year, _ = _parse_complete_rows(listings)
    has_digit_prefix = numbers.starts_with_digit(F.col("price").cast("string"))
    is_valid = _all_not_null(make, model, year) & has_digit_prefix
    return ModelFields(
        make, model, cast_column(listings, "price", "float"), year, is_valid
    )


def _parse_strict_numbers(listings: DataFrame) -> ModelFields:
    """Require an integer-formatted year and a numeric price. Allow NaN prices and blank names."""
    make, model = (text.null_to_empty(F.col(name)) for name in MODEL_KEYS)
    price = cast_column(listings, "price", "double", words=numbers.NAN)
    year = cast_column(listings, "year", "int", strict=True)
    return ModelFields(make, model, price, year, _all_not_null(price, year))


def _parse_normalized_names(listings: DataFrame) -> ModelFields:
    """Parse numbers strictly and require non-blank names, which are trimmed and case-normalized."""
    make, model, price, year, is_valid = _parse_strict_numbers(listings)
    is_valid = is_valid & text.has_text(make) & text.has_text(model)
    return ModelFields(
        text.normalize_name(make), text.normalize_name(model), price, year, is_valid
    )


@dataclass(frozen=True)
class ModelPreset:
    """Configuration for a model report variant. A single key column holds `make::model`."""

    read: Callable[[DataFrame], ModelFields]
    key_columns: tuple[str, ...]
    years_column: str
    year_separator: str
    count_column: str = "count"
    round_mean: Callable[[Column], Column] | None = None
    write: Callable[[DataFrame, str], None] = write_csv


PRESETS = {
    "sql": ModelPreset(
        read=_parse_complete_rows,
        key_columns=MODEL_KEYS,
        years_column="years_list",
        year_separator=";",
    ),
    "hive": ModelPreset(
        read=_parse_digit_prefixed_prices,
        key_columns=MODEL_KEYS,
        years_column="years_present",
        year_separator=",",
        count_column="num_auto",
        round_mean=partial(numbers.round_half_up, digits=2),
    ),
    "core": ModelPreset(
        read=_parse_strict_numbers,
        key_columns=("make", "model"),
        years_column="years",
        year_separator="|",
        round_mean=partial(numbers.round_half_even, digits=2),
        write=partial(write_lines, separator=",", quote=True),
    ),
    "mr": ModelPreset(
        read=_parse_normalized_names,
        key_columns=("key",),
        years_column="years",
        year_separator="|",
        round_mean=partial(numbers.round_half_even, digits=2),
        write=partial(write_lines, separator="\t"),
    ),
}


def model_stats(listings: DataFrame, preset: str | ModelPreset = "sql") -> DataFrame:
    """Build the model report from raw or typed listings, sorted by its key columns."""
    preset = resolve_preset(PRESETS, preset)
    fields = preset.read(listings)
    return _finalize_report(
        _aggregate(listings.filter(fields.accepted), fields, preset)
    )


def run_model_report(
    listings: DataFrame, output: str, preset: str | ModelPreset = "sql"
) -> ReportRun:
    """Write the model report in the preset's file format and collect row counts in one scan."""
    preset = resolve_preset(PRESETS, preset)
    groups, row_counts = materialize_groups(
        _aggregate(listings, preset.read(listings), preset)
    )
    report_df = _finalize_report(groups)

    observation = Observation()
    preset.write(
        report_df.observe(observation, F.sum(preset.count_column).alias("total")),
        output,
    )
    log.info("total_vehicles: %d", observation.get["total"] or 0)
    return ReportRun(report_df, row_counts)


def _aggregate(
    listings: DataFrame, fields: ModelFields, preset: ModelPreset
) -> DataFrame:
    """Aggregate per model, pre-aggregating by year so collecting years avoids sorting all rows."""
    keys = preset.key_columns
    name_cols = [fields.make, fields.model]
    key_exprs = (
        name_cols if len(keys) == len(name_cols) else [text.model_label(*name_cols)]
    )
    parsed_df = listings.select(
        *key_exprs, holds(fields.accepted), fields.year, fields.price
    )
    parsed_df = parsed_df.toDF(*keys, "accepted", "year", "price")
    whole, remainder = numbers.split_amount(F.col("price").cast("double"))
    year_stats_df = parsed_df.groupBy(*keys, "accepted", "year").agg(
        F.count("*").alias("rows"),
        F.count("price").alias("prices"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.sum(whole).alias("whole"),
        F.sum(remainder).alias("remainder"),
    )

    listing_count = F.sum("rows")
    avg_price = F.try_divide(F.sum("whole") + F.sum("remainder"), F.sum("prices"))
    # Range partitioning lets one shuffle serve both this aggregation and the report's sort order.
    by_model = year_stats_df.repartitionByRange(*keys).groupBy(*keys, "accepted")
    by_model = by_model.agg(
        listing_count.alias(preset.count_column),
        F.min("min_price").alias("min_price"),
        F.max("max_price").alias("max_price"),
        (preset.round_mean(avg_price) if preset.round_mean else avg_price).alias(
            "avg_price"
        ),
        text.join_sorted(F.collect_set("year"), preset.year_separator).alias(
            preset.years_column
        ),
        listing_count.alias("input_rows"),
        F.when(F.col("accepted"), listing_count).alias("valid_rows"),
    )
    return by_model.drop("accepted").sortWithinPartitions(*keys)


def _finalize_report(groups: DataFrame) -> DataFrame:
    return groups.filter(F.col("valid_rows") > 0).drop(*ROW_COUNTS)
