"""City report: listing count, average days on market and top terms by city, year and price band.

Like the model report, it has four variants implemented as presets of one plan. No join is needed
because listings and terms are counted in the same aggregation. An initial scan of city and year
detects hot keys, so stage the input first if it is expensive to parse, such as CSV.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions import numbers, text
from forecourt.functions.listings import BAND_LIMITS, BANDS, price_band
from forecourt.functions.logic import all_of
from forecourt.operators.bands import fill_missing_bands, pivot_bands
from forecourt.operators.casts import nullable_text, cast_column
from forecourt.operators.skew import repartition_with_salt
from forecourt.operators.terms import summarize_term_stats, compute_term_stats
from forecourt.plans.report_run import (
    ROW_COUNTS,
    ReportRun,
    resolve_preset,
    materialize_groups,
)
from forecourt.sources.files import write_csv, write_report

INPUT_COLUMNS = ("city", "daysonmarket", "description", "price", "year")
CITY_YEAR_KEYS = ("city", "year")
CITY_BAND_KEYS = (*CITY_YEAR_KEYS, "band")


class CityFields(NamedTuple):
    """A preset's parsed column expressions and its row validity predicate (`accepted`)."""

    city: Column
    year: Column
    price: Column
    days: Column
    description: Column
    accepted: Column


def _parse_all_rows(listings: DataFrame) -> CityFields:
    """Accept all rows, setting the description to null when city or year is missing."""
    city = nullable_text(listings, "city")
    year = cast_column(listings, "year", "int")
    return CityFields(
        city=city,
        year=year,
        price=cast_column(listings, "price", "double"),
        days=cast_column(listings, "daysonmarket", "bigint"),
        description=F.when(city.isNotNull() & year.isNotNull(), F.col("description")),
        accepted=F.lit(True),
    )


def _parse_rows_with_keys(listings: DataFrame) -> CityFields:
    """Require city, year and price. Non-numeric prices fall into the high band."""
    fields = _parse_all_rows(listings)
    required_cols = (fields.city, fields.year, nullable_text(listings, "price"))
    return fields._replace(accepted=all_of(col.isNotNull() for col in required_cols))


def _parse_strict_numbers(listings: DataFrame) -> CityFields:
    """Require well-formed numeric price, year and days. A null city becomes an empty string."""
    year = cast_column(listings, "year", "int", strict=True)
    price = cast_column(listings, "price", "double", words=numbers.NAN)
    days = cast_column(listings, "daysonmarket", "bigint", strict=True)
    is_valid = year.isNotNull() & price.isNotNull() & days.isNotNull()
    city = text.null_to_empty(F.col("city"))
    return CityFields(city, year, price, days, F.col("description"), is_valid)


def _parse_year_as_text(listings: DataFrame) -> CityFields:
    """Require well-formed price and days, a non-blank city and a year, kept as a raw string."""
    fields = _parse_strict_numbers(listings)
    city = text.strip_leading(F.col("city"))
    year = F.col("year").cast("string")
    is_valid = (
        (city != "")
        & year.isNotNull()
        & fields.price.isNotNull()
        & fields.days.isNotNull()
    )
    return fields._replace(city=city, year=year, accepted=is_valid)


@dataclass(frozen=True)
class CityPreset:
    """Configuration for a city report variant. Customize it with `dataclasses.replace`.

    `measure_columns` holds the column prefixes for count, average days and top terms; the band
    name is appended to each. `without_words` controls how a band with no terms is handled: set its
    top terms to null, set them to an empty string, or drop the band.
    """

    read: Callable[[DataFrame], CityFields]
    tokenizer: text.Tokenizer
    word_separator: str
    measure_columns: tuple[str, str, str]
    without_words: Literal["null", "empty", "drop"]
    round_days: Callable[[Column], Column] | None = None
    zero_absent_bands: bool = False
    write: Callable[[DataFrame, str], None] = write_csv
    band_limits: tuple[float, float] = BAND_LIMITS
    top_words: int = 3


PRESETS = {
    "sql": CityPreset(
        read=_parse_all_rows,
        tokenizer=text.glued_ascii_words,
        word_separator=", ",
        measure_columns=(
            "num_auto_fascia",
            "avg_daysonmarket_fascia",
            "top3_term_fascia",
        ),
        without_words="null",
    ),
    "hive": CityPreset(
        read=_parse_rows_with_keys,
        tokenizer=text.ascii_words,
        word_separator=" ",
        measure_columns=("num_auto_fascia", "avg_days_fascia", "top3_term_fascia"),
        without_words="empty",
        round_days=partial(numbers.round_half_up, digits=1),
    ),
    "core": CityPreset(
        read=_parse_strict_numbers,
        tokenizer=text.glued_words,
        word_separator="  ",
        measure_columns=("num_auto_fascia", "avg_days_fascia", "top3_term_fascia"),
        without_words="drop",
        round_days=partial(numbers.round_half_even, digits=2),
        write=partial(write_report, order_by=CITY_YEAR_KEYS),
    ),
    "mr": CityPreset(
        read=_parse_year_as_text,
        tokenizer=text.words,
        word_separator=" ",
        measure_columns=("num_auto", "avg_days", "top3_term"),
        without_words="empty",
        round_days=partial(numbers.round_half_even, digits=1),
        zero_absent_bands=True,
        write=partial(write_report, order_by=CITY_YEAR_KEYS),
    ),
}


def city_band_report(
    listings: DataFrame, preset: str | CityPreset = "sql"
) -> DataFrame:
    """Build the city report from raw or typed listings, with three columns per price band."""
    preset = resolve_preset(PRESETS, preset)
    return _finalize_report(_aggregate(listings, preset), preset)


def run_city_report(
    listings: DataFrame, output: str, preset: str | CityPreset = "sql"
) -> ReportRun:
    """Write the city report in the preset's file format and return it with its row counts."""
    preset = resolve_preset(PRESETS, preset)
    groups, row_counts = materialize_groups(_aggregate(listings, preset))
    report_df = _finalize_report(groups, preset)
    preset.write(report_df, output)
    return ReportRun(report_df, row_counts)


def _summarize_bands(listings: DataFrame, preset: CityPreset) -> DataFrame:
    """Aggregate by city, year and price band. Rejected rows are counted under a null band."""
    fields = preset.read(listings)
    parsed_df = listings.select(
        fields.city,
        fields.year,
        F.when(fields.accepted, price_band(fields.price, preset.band_limits)),
        fields.days,
        F.when(fields.accepted, fields.description),
    ).toDF(*CITY_BAND_KEYS, "daysonmarket", "description")
    term_stats_df = compute_term_stats(
        repartition_with_salt(parsed_df, CITY_YEAR_KEYS),
        CITY_BAND_KEYS,
        preset.tokenizer,
    )
    return summarize_term_stats(term_stats_df, CITY_BAND_KEYS, preset.top_words)


def _aggregate(listings: DataFrame, preset: CityPreset) -> DataFrame:
    band = F.col("band")
    listing_count = F.col("num_auto")
    avg_days = F.col("avg_days")
    has_terms = F.size("top_terms") > 0
    joined_terms = F.array_join("top_terms", preset.word_separator)
    band_stats_df = _summarize_bands(listings, preset).select(
        *CITY_YEAR_KEYS,
        F.when(has_terms, band) if preset.without_words == "drop" else band,
        listing_count,
        preset.round_days(avg_days) if preset.round_days else avg_days,
        (
            F.when(has_terms, joined_terms)
            if preset.without_words == "null"
            else joined_terms
        ),
        listing_count,
        F.when(band.isNotNull(), listing_count),
    )
    renamed_df = band_stats_df.toDF(
        *CITY_BAND_KEYS, *preset.measure_columns, *ROW_COUNTS
    )
    return pivot_bands(
        renamed_df, CITY_YEAR_KEYS, preset.measure_columns, totals=ROW_COUNTS
    )


def _finalize_report(groups: DataFrame, preset: CityPreset) -> DataFrame:
    count_prefix = preset.measure_columns[0]
    report_df = groups.drop(*ROW_COUNTS).dropna(
        "all", subset=[f"{count_prefix}_{band}" for band in BANDS]
    )
    if preset.zero_absent_bands:
        fill_values = dict(zip(preset.measure_columns, (0, 0.0, ""), strict=True))
        report_df = fill_missing_bands(report_df, fill_values)
    return report_df
