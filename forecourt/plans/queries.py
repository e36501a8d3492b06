"""Entry points that run the main jobs on the tables in a data directory.

Jobs that write files overwrite `folder`, which defaults to a new shared scratch directory.
"""

from pyspark.sql import DataFrame, SparkSession

from forecourt.operators.lines import parse_listing_records
from forecourt.plans import (
    city_report,
    cleaning,
    full_run,
    ladder,
    model_report,
    publishing,
    sampling,
    warehouse,
)
from forecourt.sources.scratch import scratch_folder, stage
from forecourt.sources.tables import read_table, write_table


def _read_records(
    spark: SparkSession, data_dir: str, columns: tuple[str, ...]
) -> DataFrame:
    lines = read_table(spark, data_dir, "listing_lines", spread=True)
    return parse_listing_records(lines, *columns).select(*columns)


def _write_model_report(
    listings: DataFrame, preset: str, folder: str | None
) -> DataFrame:
    output_dir = folder or scratch_folder(listings.sparkSession, "model-report")
    return model_report.run_model_report(listings, output_dir, preset).report


def _write_city_report(
    listings: DataFrame, preset: str, folder: str | None
) -> DataFrame:
    output_dir = folder or scratch_folder(listings.sparkSession, "city-report")
    return city_report.run_city_report(listings, output_dir, preset).report


def clean_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw listings that pass the cleaning rules, with all 66 columns."""
    return cleaning.clean_listings(read_table(spark, data_dir, "raw_listings"))


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw rows per make that pass cleaning and that each rule discards."""
    return cleaning.cleaning_audit(read_table(spark, data_dir, "raw_listings"))


def model_stats_sql(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Build the default model report from the typed listings and write it as CSV."""
    return _write_model_report(read_table(spark, data_dir, "listings"), "sql", folder)


def model_stats_hive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the model report from raw listings, using 32-bit prices that start with a digit."""
    return model_report.model_stats(read_table(spark, data_dir, "raw_listings"), "hive")


def model_stats_core(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write a comma-separated model report from CSV lines, using strict numeric parsing."""
    records = _read_records(spark, data_dir, model_report.INPUT_COLUMNS)
    return _write_model_report(records, "core", folder)


def model_stats_mr(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write a tab-separated model report from CSV lines, merging spelling variants."""
    records = _read_records(spark, data_dir, model_report.INPUT_COLUMNS)
    return _write_model_report(records, "mr", folder)


def city_band_report_sql(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Build the default city report from the typed listings and write it as CSV."""
    return _write_city_report(read_table(spark, data_dir, "listings"), "sql", folder)


def city_band_report_hive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the city report from raw listings, using ASCII tokens of two or more characters."""
    return city_report.city_band_report(
        read_table(spark, data_dir, "raw_listings"), "hive"
    )


def city_band_report_core(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the city report from CSV lines with a single header, omitting bands with no terms."""
    records = stage(_read_records(spark, data_dir, city_report.INPUT_COLUMNS))
    return _write_city_report(records, "core", folder)


def city_band_report_mr(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the sorted, zero-filled city report from CSV lines with a single header."""
    records = stage(_read_records(spark, data_dir, city_report.INPUT_COLUMNS))
    report = _write_city_report(records, "mr", folder)
    return report.orderBy(*city_report.CITY_YEAR_KEYS)


def build_scale_ladder(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the cleaned listings at eight scale factors and return the row count of each."""
    folder = folder or scratch_folder(spark, "ladder")
    return ladder.write_scaled_datasets(
        read_table(spark, data_dir, "raw_listings", spread=True), folder
    )


def model_stats_across_ladder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the model report for the cleaned listings at 1x, 2x, 3x and 5x scale."""
    return ladder.model_stats_across_scales(read_table(spark, data_dir, "raw_listings"))


def city_band_report_across_ladder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the city report for the cleaned listings at 1x, 2x, 3x and 5x scale."""
    return ladder.city_band_report_across_scales(
        read_table(spark, data_dir, "raw_listings")
    )


def run_all_jobs(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Run the full pipeline on raw listings, write both reports and return the city report."""
    folder = folder or scratch_folder(spark, "full-run")
    raw = read_table(spark, data_dir, "raw_listings", spread=True)
    return full_run.run_all_jobs(raw, folder).cities.report


def publish_listing_tables(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Publish the cleaned listings at 1x and 5x scale, and summarize both tables."""
    folder = folder or scratch_folder(spark, "tables")
    listings = read_table(spark, data_dir, "listings", spread=True)
    publishing.publish_listing_tables(listings, folder)
    return publishing.summarize_published_tables(spark)


def build_listing_warehouse(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Build the star schema and return the facts joined to the dealer and spec dimensions."""
    star_schema = warehouse.Warehouse(
        spark, folder or scratch_folder(spark, "warehouse")
    )
    star_schema.build(read_table(spark, data_dir, "listings"))
    dim_columns = (
        c
        for name, attrs in warehouse.DIMENSIONS.items()
        for c in (f"{name}_key", *attrs)
    )
    return star_schema.listings().select(
        "listing_id", "price", "daysonmarket", *dim_columns
    )


def band_shares_from_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each band's share per city and model year, using chained SQL over a named view."""
    return publishing.band_shares(read_table(spark, data_dir, "listings"))


def stratified_subset(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write a 10% sample stratified by make and price band, and return the sampled rows."""
    folder = folder or scratch_folder(spark, "sample")
    sample = sampling.stratified_subset(read_table(spark, data_dir, "listings"))
    write_table(sample.drop("band", "stratum_rows"), folder)
    return sample.select(
        "listing_id", "make_name", "city", "price", "band", "stratum_rows"
    )
