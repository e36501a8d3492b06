"""Entry points that run the data quality jobs on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from forecourt.quality import (
    duplicates,
    lines,
    presets,
    profiling,
    recovery,
    specs,
    spellings,
)
from forecourt.schema import COHORT_KEYS
from forecourt.sources.scratch import scratch_folder
from forecourt.sources.tables import read_table


def load_lines_with_quarantine(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Load valid CSV lines, quarantine invalid ones and return the status of every line."""
    folder = folder or scratch_folder(spark, "loaded-lines")
    raw_lines = read_table(spark, data_dir, "listing_lines", spread=True)
    return lines.load_lines_with_quarantine(raw_lines, folder)


def recover_broken_records(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Parse CSV lines using each file's detected dialect, reassembling multiline records."""
    folder = folder or scratch_folder(spark, "recovered")
    raw_lines = read_table(spark, data_dir, "listing_lines", spread=True)
    return recovery.recover_broken_records(raw_lines, folder).select(
        *("line_id", "file_name", "dialect", "num_lines"),
        *("city", "description", "make_name", "model_name", "price", "year"),
    )


def line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records per CSV file that the line-based reports accept and discard."""
    return lines.line_audit(read_table(spark, data_dir, "listing_lines", spread=True))


def infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the data type of each column in the raw listings."""
    return profiling.infer_column_types(
        read_table(spark, data_dir, "raw_listings", spread=True)
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the missing values, distinct counts and ranges of all listing columns."""
    return profiling.column_profile(
        read_table(spark, data_dir, "listings", spread=True)
    )


def reconcile_model_presets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare row and group counts across the four model report presets on the raw listings."""
    return presets.reconcile_model_presets(read_table(spark, data_dir, "raw_listings"))


def reconcile_city_presets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare row and group counts across the four city report presets on the raw listings."""
    return presets.reconcile_city_presets(read_table(spark, data_dir, "raw_listings"))


def compare_tokenizers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare term counts and top terms per band across the four tokenizers."""
    return presets.compare_tokenizers(
        read_table(spark, data_dir, "listings", spread=True)
    )


def repeated_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listings that have exact duplicates or conflicting versions."""
    return duplicates.repeated_listings(read_table(spark, data_dir, "listings"))


def latest_listing_per_vehicle(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the latest listing for each vehicle and return a summary of the selected rows."""
    folder = folder or scratch_folder(spark, "latest")
    listings = read_table(spark, data_dir, "listings")
    return duplicates.latest_listing_per_vehicle(listings, folder)


def key_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find make and model spellings that differ only in case or padding."""
    return spellings.key_spelling_variants(read_table(spark, data_dir, "listings"))


def model_spelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster misspelled model names under their most frequent spelling."""
    return spellings.model_spelling_groups(read_table(spark, data_dir, "listings"))


def parse_vehicle_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse dates, dimensions, power and torque into typed columns."""
    return specs.parse_vehicle_specs(
        read_table(spark, data_dir, "listings", spread=True)
    )


def fill_engine_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing or invalid horsepower and displacement from the model's medians."""
    return specs.fill_engine_specs(read_table(spark, data_dir, "listings")).select(
        "listing_id",
        "horsepower",
        "horsepower_source",
        "engine_displacement",
        "displacement_source",
    )
