"""Machine learning jobs that run on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from forecourt.learning import prices, segments, slow_sellers, topics
from forecourt.sources.tables import read_table


def _read_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "listings", spread=True)


def predict_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict prices for the newest listings with a model trained on older listings."""
    return prices.predict_price(_read_listings(spark, data_dir)).rows


def predict_band_from_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict price bands for the newest listings from their descriptions alone."""
    return prices.predict_band_from_words(_read_listings(spark, data_dir)).rows


def predict_slow_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each listing's probability of staying on the market for more than 60 days."""
    return slow_sellers.predict_slow_sellers(_read_listings(spark, data_dir)).rows


def vehicle_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each listing to one of eight segments by price, mileage and engine."""
    return segments.vehicle_segments(_read_listings(spark, data_dir))


def description_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return description topics and their weights per city and band."""
    return topics.description_topics(_read_listings(spark, data_dir))
