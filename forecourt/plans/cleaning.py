"""Filter listings to those with a valid make, model, year, price and engine specs."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.logic import all_of, holds
from forecourt.operators.casts import normalize_digits, nullable_text, cast_column
from forecourt.operators.filters import with_columns_no_inline
from forecourt.schema import MODEL_KEYS

CLEAN_TYPES = {
    "price": "float",
    "horsepower": "float",
    "engine_displacement": "float",
    "year": "int",
}
INPUT_COLUMNS = (*MODEL_KEYS, *CLEAN_TYPES)


def _cast_values(listings: DataFrame) -> dict[str, Column]:
    return {
        name: cast_column(listings, name, dtype, words=("NaN", "Infinity"))
        for name, dtype in CLEAN_TYPES.items()
    }


def _cleaning_rules(
    listings: DataFrame, typed_cols: Mapping[str, Column]
) -> dict[str, Column]:
    """Return the predicates a valid row must satisfy, keyed by rejection reason."""
    return {
        "missing_name": all_of(
            nullable_text(listings, name).isNotNull() for name in MODEL_KEYS
        ),
        "bad_year": typed_cols["year"].isNotNull(),
        "bad_price": typed_cols["price"] > 0,
        "bad_horsepower": typed_cols["horsepower"] > 0,
        "bad_displacement": typed_cols["engine_displacement"] > 0,
    }


def is_clean(listings: DataFrame) -> Column:
    """Return a predicate for rows passing all cleaning rules. NaN and infinity count as positive."""
    return all_of(_cleaning_rules(listings, _cast_values(listings)).values())


def clean_listings(listings: DataFrame) -> DataFrame:
    """Filter raw or typed listings, batch or streaming, to valid rows without a shuffle.

    Price, horsepower and displacement are cast to 32-bit floats and year to an integer. All other
    columns pass through unchanged, and rows are not deduplicated.
    """
    rules = _cleaning_rules(listings, {name: F.col(name) for name in CLEAN_TYPES})
    return with_columns_no_inline(listings, _cast_values(listings)).filter(
        all_of(rules.values())
    )


def cleaning_audit(listings: DataFrame) -> DataFrame:
    """Count valid and discarded rows per make. A row is counted under every rule it fails."""
    listings = normalize_digits(listings, "year")
    rules = _cleaning_rules(listings, _cast_values(listings))
    rule_results_df = listings.select(
        nullable_text(listings, "make_name").alias("make_name"),
        *(holds(rule).alias(reason) for reason, rule in rules.items()),
    )
    is_valid = all_of(map(F.col, rules))
    return rule_results_df.groupBy("make_name").agg(
        F.count("*").alias("total_rows"),
        F.count_if(is_valid).alias("valid_rows"),
        F.count_if(~is_valid).alias("discarded_rows"),
        *(F.count_if(~F.col(reason)).alias(reason) for reason in rules),
    )
