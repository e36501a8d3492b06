"""Row filters, and audit counts of the rows they discard."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.listings import all_not_null
from forecourt.functions.logic import all_of
from forecourt.functions.numbers import NAN
from forecourt.functions.text import has_text, normalize_name
from forecourt.operators.casts import cast_column
from forecourt.schema import MODEL_KEYS


def with_columns_no_inline(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Like `withColumns`, for expensive expressions reused by a later filter or several columns.

    The optimizer inlines a column's expression into every predicate that references it. It cannot
    inline through a generator, so the values are passed through a single-row `explode`.
    """
    packed = F.struct(*(value.alias(name) for name, value in columns.items()))
    exploded = df.withColumn("_computed", F.explode(F.array(packed)))
    unpacked = exploded.withColumns(
        {name: F.col("_computed")[name] for name in columns}
    )
    return unpacked.drop("_computed")


def filter_positive(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep rows in which all `columns` are positive. NaN counts as positive."""
    return df.filter(all_of(F.col(name) > 0 for name in columns))


def drop_unparsable(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast columns strictly and drop rows where any cast fails, e.g. `2019.0` to an integer."""
    parsed = {
        name: cast_column(df, name, dtype, strict=True, words=NAN)
        for name, dtype in types.items()
    }
    return with_columns_no_inline(df, parsed).filter(all_not_null(*types))


def drop_blank_keys(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows in which any of `columns` is null, empty or only whitespace."""
    return df.filter(all_of(has_text(F.col(name)) for name in columns))


def with_normalized_names(
    listings: DataFrame, make: str = "make", model: str = "model"
) -> DataFrame:
    """Add the trimmed, upper-cased make and model, and drop rows in which either is blank."""
    normalized = {
        new: normalize_name(F.col(old))
        for new, old in zip((make, model), MODEL_KEYS, strict=True)
    }
    return drop_blank_keys(listings, MODEL_KEYS).withColumns(normalized)


def row_audit(df: DataFrame, is_valid: Column) -> DataFrame:
    """Return one row with the input, valid and discarded row counts."""
    counts = df.agg(
        F.count("*").alias("input_rows"), F.count_if(is_valid).alias("valid_rows")
    )
    return counts.withColumn(
        "discarded_rows", F.col("input_rows") - F.col("valid_rows")
    )


def reconcile_total(report: DataFrame, count_column: str) -> DataFrame:
    """Sum a report's counts into one `total_vehicles` row, to reconcile against its input."""
    return report.agg(F.coalesce(F.sum(count_column), F.lit(0)).alias("total_vehicles"))
