"""Streaming queries that each run until all available input in a source table is processed.

Each job resumes from its state in `folder`. If no folder is given, it starts with empty state in
the shared scratch directory.
"""

from pyspark.sql import DataFrame, SparkSession

from forecourt.sources.scratch import scratch_folder
from forecourt.sources.tables import read_table, stream_table
from forecourt.streaming import listings, reports, timelines


def stream_clean_listings(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Clean incoming CSV lines and return the main columns of the stored records."""
    folder = folder or scratch_folder(spark, "clean-listings")
    job = listings.CleanListings(spark, folder)
    return job.catch_up(stream_table(spark, data_dir, "listing_lines")).select(
        "line_id",
        "city",
        "make_name",
        "model_name",
        "year",
        "price",
        "horsepower",
        "engine_displacement",
    )


def stream_model_stats(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Incrementally compute the model report over newly added listings."""
    folder = folder or scratch_folder(spark, "running-models")
    job = reports.RunningModelStats(spark, folder)
    return job.catch_up(stream_table(spark, data_dir, "listing_feed"))


def stream_city_band_report(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Incrementally compute the city report over newly added listings."""
    folder = folder or scratch_folder(spark, "running-cities")
    job = reports.RunningCityReport(spark, folder)
    return job.catch_up(stream_table(spark, data_dir, "listing_feed"))


def stream_daily_activity(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Count events per day and type, tracking those more than two days late separately."""
    folder = folder or scratch_folder(spark, "daily-activity")
    job = reports.DailyActivity(spark, folder)
    return job.catch_up(stream_table(spark, data_dir, "listing_feed"))


def stream_weekly_make_prices(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Aggregate asking prices per make over a seven-day window that slides daily."""
    folder = folder or scratch_folder(spark, "weekly-prices")
    job = reports.WeeklyMakePrices(spark, folder)
    return job.catch_up(stream_table(spark, data_dir, "listing_feed"))


def stream_current_listings(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return the latest state of each listing in the feed."""
    folder = folder or scratch_folder(spark, "current-listings")
    job = listings.CurrentListings(spark, folder)
    return job.catch_up(stream_table(spark, data_dir, "listing_feed"))


def stream_price_drops(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return the events in which a listing's price fell by 5% or more."""
    folder = folder or scratch_folder(spark, "price-drops")
    job = timelines.PriceDrops(spark, folder)
    return job.catch_up(stream_table(spark, data_dir, "listing_feed"))


def stream_deal_alerts(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return offers at least 20% below the snapshot's typical price for their model and year."""
    folder = folder or scratch_folder(spark, "deal-alerts")
    snapshot = read_table(spark, data_dir, "listings")
    job = listings.DealAlerts(spark, folder, snapshot)
    return job.catch_up(stream_table(spark, data_dir, "listing_feed"))


def stream_time_to_removal(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Match each added listing to its first removal within 30 days, if any."""
    folder = folder or scratch_folder(spark, "time-to-removal")
    job = timelines.TimeToRemoval(spark, folder)
    return job.catch_up(stream_table(spark, data_dir, "listing_feed"))
