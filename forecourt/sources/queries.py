"""Queries that run the sinks and views on a data directory. Sink queries read back their output."""

from pyspark.sql import DataFrame, SparkSession

from forecourt.plans.model_report import model_stats
from forecourt.schema import MODEL_KEYS
from forecourt.sources import catalog, files
from forecourt.sources.scratch import scratch_folder
from forecourt.sources.tables import read_table

FEED_COVERAGE_SQL = """
    CREATE OR REPLACE TEMPORARY VIEW crawled_per_make AS
    SELECT make_name, count(*) AS crawled_rows FROM crawl GROUP BY make_name;

    WITH added_per_make AS (
        SELECT make_name, count(DISTINCT event_id) AS additions
        FROM feed
        WHERE event_type = 'add'
        GROUP BY make_name
    )
    SELECT make_name, crawled_rows, coalesce(additions, 0) AS additions
    FROM crawled_per_make LEFT JOIN added_per_make USING (make_name)
"""


def write_csv(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the raw export as CSV part files with headers, and read all 66 columns back."""
    folder = folder or scratch_folder(spark, "export")
    files.write_csv(read_table(spark, data_dir, "raw_listings", spread=True), folder)
    return files.scan_raw_listings(spark, folder)


def write_lines(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write each model's count and years as unquoted tab-separated lines, and read them back."""
    folder = folder or scratch_folder(spark, "model-lines")
    report_df = model_stats(read_table(spark, data_dir, "listings"))
    files.write_lines(
        report_df.select(*MODEL_KEYS, "count", "years_list"), folder, "\t"
    )
    return files.scan_lines(spark, folder, "*.txt").select("line")


def write_report(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write listing counts by city and year with a single header, and read the lines back."""
    folder = folder or scratch_folder(spark, "city-counts")
    counts_df = read_table(spark, data_dir, "listings").groupBy("city", "year").count()
    files.write_report(counts_df, folder, order_by=["city", "year"])
    return files.scan_lines(spark, folder, "*.txt").select("line")


def query_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count crawled rows and add events per make, using chained SQL over two temporary views."""
    return catalog.query_views(
        spark,
        FEED_COVERAGE_SQL,
        crawl=read_table(spark, data_dir, "listings"),
        feed=read_table(spark, data_dir, "listing_feed"),
    )
