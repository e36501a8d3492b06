"""Helpers for enriching and filtering document DataFrames with arbitrary extra columns."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.operators.joins import LookupTable
from forecourt.operators.skew import temp_column_name


def join_lookup(
    docs: DataFrame,
    lookup_df: DataFrame,
    how: str = "left",
    may_broadcast: bool = True,
    **keys: Column,
) -> DataFrame:
    """Join `docs` to `lookup_df`, which has one row per key. Handles any size and skew.

    `keys` maps each join key column in `lookup_df` to an expression over `docs`. The non-key
    columns of `lookup_df` replace any columns of the same name in `docs`.
    """
    temp_names = {name: temp_column_name(name) for name in keys}
    keyed_docs = docs.select(
        "*", *(expr.alias(temp_names[name]) for name, expr in keys.items())
    )
    keyed_docs = keyed_docs.drop(
        *(name for name in lookup_df.columns if name not in keys)
    )
    table = LookupTable(
        lookup_df.withColumnsRenamed(temp_names),
        list(temp_names.values()),
        may_broadcast,
    )
    return table.join_to(keyed_docs, how).drop(*temp_names.values())


def filter_by_operator(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame], condition: Column
) -> DataFrame:
    """Apply `operator` to the text and filter on `condition`, returning the original columns."""
    row_col = temp_column_name("row")
    return (
        operator(docs.select(F.struct("*").alias(row_col), "text"))
        .filter(condition)
        .select(f"{row_col}.*")
    )


def text_or_empty(column: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(F.col(column), F.lit(""))


def content_hash(column: str = "text") -> Column:
    """Return the 32-byte SHA-256 digest of the text, hashing null as an empty string."""
    return F.unhex(F.sha2(text_or_empty(column), 256))
