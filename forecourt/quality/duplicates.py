"""Detect duplicate listing IDs and deduplicate listings by VIN."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.dates import parse_iso_date
from forecourt.functions.listings import has_vin
from forecourt.operators.joins import lookup
from forecourt.operators.ranking import first_per_group
from forecourt.sources.tables import write_table


def repeated_listings(listings: DataFrame) -> DataFrame:
    """Return the row count, distinct version count and differing columns per duplicate listing.

    Duplicates are detected on `listing_id` alone, so only those rows are compared in full.
    """
    row_counts = listings.groupBy("listing_id").agg(F.count("*").alias("num_rows"))
    versions = lookup(
        listings, row_counts.filter(F.col("num_rows") > 1), ["listing_id"]
    ).distinct()
    diff_exprs = ", ".join(
        f"CASE WHEN min(`{name}`) <> max(`{name}`) OR count(`{name}`) NOT IN (0, count(*))"
        f" THEN '{name}' END"
        for name in listings.columns
    )
    return versions.groupBy("listing_id", "num_rows").agg(
        F.count("*").alias("num_versions"),
        F.expr(f"concat_ws(',', {diff_exprs})").alias("differing_columns"),
    )


def _with_sort_keys(listings: DataFrame) -> DataFrame:
    return listings.withColumns(
        {
            "listed_on": parse_iso_date(F.col("listed_date")),
            "known_price": F.when(~F.isnan("price"), F.col("price")),
        }
    )


def get_latest_listings(listings: DataFrame) -> DataFrame:
    """Return the latest row for each vehicle with a complete VIN, with all columns unchanged."""
    latest_first = [
        F.desc_nulls_last("listed_on"),
        F.desc_nulls_last("listing_id"),
        F.desc_nulls_last("daysonmarket"),
        F.asc_nulls_last("known_price"),
    ]
    df = _with_sort_keys(listings.filter(has_vin()))
    return first_per_group(df, ["vin"], latest_first).select(*listings.columns)


def latest_listing_per_vehicle(listings: DataFrame, output_dir: str) -> DataFrame:
    """Write the latest row per VIN and return a summary of each with row and listing counts."""
    latest = _with_sort_keys(
        write_table(get_latest_listings(listings), output_dir)
    ).select(
        "vin",
        "listing_id",
        "listed_on",
        "daysonmarket",
        F.col("known_price").alias("price"),
    )
    vin_counts = (
        listings.filter(has_vin())
        .groupBy("vin")
        .agg(
            F.count("*").alias("num_rows"),
            F.count_distinct("listing_id").alias("num_listings"),
        )
    )
    return latest.join(vin_counts, "vin")
