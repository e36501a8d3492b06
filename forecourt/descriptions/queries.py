"""Query entry points that run the description jobs on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from forecourt.descriptions import keywords, vocabulary
from forecourt.sources.tables import read_table


def description_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranked vocabulary of all descriptions."""
    return vocabulary.description_vocabulary(read_table(spark, data_dir, "listings"))


def term_price_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average price, price-to-market ratio and days on market per term."""
    return vocabulary.term_price_profile(
        read_table(spark, data_dir, "listings", spread=True)
    )


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the frequent terms in each price band using sketches."""
    return vocabulary.approx_frequent_terms(
        read_table(spark, data_dir, "listings", spread=True)
    )


def city_top_terms_without_common(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three terms per city, year and band, excluding stop words."""
    return keywords.city_top_terms_without_common(
        read_table(spark, data_dir, "listings")
    )


def distinctive_band_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the terms that distinguish each price band from the overall market."""
    return keywords.distinctive_band_terms(
        read_table(spark, data_dir, "listings", spread=True)
    )


def make_top_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent bigrams per make and band."""
    return keywords.make_top_phrases(read_table(spark, data_dir, "listings"))
