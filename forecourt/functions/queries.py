"""Queries that demonstrate the column functions on full tables of real listings."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions import listings, numbers, text
from forecourt.schema import MODEL_KEYS
from forecourt.sources.tables import read_table


def _select_listing_columns(
    spark: SparkSession, data_dir: str, **columns: Column
) -> DataFrame:
    df = read_table(spark, data_dir, "listings")
    return df.withColumns(columns).select("listing_id", *columns)


def _select_description_columns(
    spark: SparkSession, data_dir: str, **columns: Column
) -> DataFrame:
    df = read_table(spark, data_dir, "listings", spread=True)
    return df.withColumns(columns).select("listing_id", *columns)


def _join_tokens(tokenizer: text.Tokenizer) -> Column:
    return F.array_join(tokenizer(F.col("description")), " ")


def price_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's price and price band."""
    return _select_listing_columns(
        spark, data_dir, price=F.col("price"), band=listings.price_band()
    )


def normalize_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's make and model, trimmed and uppercased."""
    make, model = (text.normalize_name(F.col(name)) for name in MODEL_KEYS)
    return _select_listing_columns(spark, data_dir, make=make, model=model)


def composite_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's `MAKE::MODEL` composite key."""
    make, model = (text.normalize_name(F.col(name)) for name in MODEL_KEYS)
    return _select_listing_columns(spark, data_dir, key=text.model_label(make, model))


def lowercase_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each description to lowercase."""
    return _select_description_columns(
        spark, data_dir, description=F.lower("description")
    )


def strip_punctuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove punctuation from each description, in both ASCII and Unicode modes."""
    return _select_description_columns(
        spark,
        data_dir,
        ascii_text=text.strip_punctuation(F.col("description"), unicode=False),
        unicode_text=text.strip_punctuation(F.col("description"), unicode=True),
    )


def tokenize_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each description by removing punctuation and splitting on whitespace."""
    return _select_description_columns(
        spark,
        data_dir,
        ascii_terms=_join_tokens(text.glued_ascii_words),
        unicode_terms=_join_tokens(text.glued_words),
    )


def tokenize_nonword(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each description by splitting on anything other than ASCII word characters."""
    return _select_description_columns(
        spark, data_dir, terms=_join_tokens(partial(text.ascii_words, min_length=1))
    )


def tokenize_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each description into runs of Unicode word characters."""
    return _select_description_columns(spark, data_dir, terms=_join_tokens(text.words))


def sort_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort each listing's options, so identical option sets produce the same string."""
    options = text.join_sorted(text.quoted_items(F.col("major_options")), "|")
    return _select_listing_columns(spark, data_dir, options=options)


def sanitize_delimiter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace commas in city and dealer names, so they are safe in unquoted CSV."""
    sanitized = {
        name: text.replace_delimiter(F.col(name)) for name in ("city", "sp_name")
    }
    return _select_listing_columns(spark, data_dir, **sanitized)


def join_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's distinct model years as a pipe-delimited string."""
    by_city = read_table(spark, data_dir, "listings").groupBy("city")
    return by_city.agg(text.join_sorted(F.collect_set("year"), "|").alias("years"))


def round_measure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean days on market per city and year, to one decimal in both rounding modes."""
    mean = F.avg("daysonmarket")
    return (
        read_table(spark, data_dir, "listings")
        .groupBy("city", "year")
        .agg(
            numbers.round_half_up(mean, 1).alias("half_up"),
            numbers.round_half_even(mean, 1).alias("half_even"),
        )
    )
