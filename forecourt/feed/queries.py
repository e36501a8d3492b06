"""Change feed jobs that run on the tables in a data directory.

A job resumes from its state in `folder`, or starts fresh in the shared scratch folder by default.
"""

from pyspark.sql import DataFrame, SparkSession

from forecourt.feed import bridge, drift, history, survival
from forecourt.feed.city_totals import StoredCityReport
from forecourt.feed.drop_box import FileLoader
from forecourt.feed.model_totals import ModelTotals
from forecourt.feed.stock import CRAWL, StockTable
from forecourt.sources.scratch import scratch_folder
from forecourt.sources.tables import read_table, write_table


def upsert_listings(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Load the crawl snapshot, upsert the change feed, and return the current stock."""
    folder = folder or scratch_folder(spark, "stock")
    stock = StockTable(spark, folder)
    stock.load_crawl(read_table(spark, data_dir, "listings"))
    stock.merge(read_table(spark, data_dir, "listing_feed"))
    return stock.current()


def merge_model_stats(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Merge the crawl and monthly batches of new listings into stored totals; return the report."""
    folder = folder or scratch_folder(spark, "model-totals")
    totals = ModelTotals(spark, folder)
    totals.add(read_table(spark, data_dir, "listings"), CRAWL)
    totals.add_feed(read_table(spark, data_dir, "listing_feed"))
    return totals.report()


def refresh_city_band_report(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Build the stored city report from the crawl, refresh it from the feed, and return it."""
    folder = folder or scratch_folder(spark, "city-totals")
    report = StoredCityReport(spark, folder)
    report.load_crawl(read_table(spark, data_dir, "listings"))
    report.refresh(read_table(spark, data_dir, "listing_feed"))
    return report.read()


def load_new_files_once(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Ingest incoming files, deduplicated by content, and return the ingestion ledger."""
    folder = folder or scratch_folder(spark, "drop-box")
    loader = FileLoader(spark, folder)
    loader.load(read_table(spark, data_dir, "listing_files"))
    return loader.ledger()


def price_history(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write and return each listing's price history, with one row per validity period."""
    folder = folder or scratch_folder(spark, "price-history")
    periods = history.price_history(read_table(spark, data_dir, "listing_feed"))
    return write_table(periods, folder)


def daily_stock_by_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the end-of-day stock count and mean price per band for each day of the feed."""
    listings = read_table(spark, data_dir, "listings")
    return history.daily_stock_by_band(
        listings, read_table(spark, data_dir, "listing_feed")
    )


def stock_value_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movements that reconcile each city's opening and closing stock value."""
    listings = read_table(spark, data_dir, "listings")
    return bridge.stock_value_bridge(
        listings, read_table(spark, data_dir, "listing_feed")
    )


def time_on_market_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraction of new listings still active after each day, per make and band."""
    return survival.time_on_market_curves(read_table(spark, data_dir, "listing_feed"))


def feed_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-column drift between each week's new listings and the crawl snapshot."""
    listings = read_table(spark, data_dir, "listings")
    return drift.feed_drift(listings, read_table(spark, data_dir, "listing_feed"))
