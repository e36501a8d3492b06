"""Publish listings as catalog tables and views for analysts to query with SQL."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.listings import all_not_null, price_band
from forecourt.operators.filters import filter_positive
from forecourt.operators.scaling import replicate
from forecourt.schema import COHORT_KEYS
from forecourt.sources.catalog import publish_table, query_views, scan_table
from forecourt.sources.folders import join_path

# Replication factor for each published table.
PUBLISHED_TABLES = {"used_cars_full": 1, "used_cars_fullx5": 5}

BAND_SHARES_SQL = """
    CREATE OR REPLACE TEMPORARY VIEW band_totals AS
    SELECT city, year, band, count(*) AS num_auto, avg(daysonmarket) AS avg_daysonmarket
    FROM banded_listings
    GROUP BY ALL;

    SELECT *, num_auto / sum(num_auto) OVER (PARTITION BY city, year) AS band_share
    FROM band_totals
"""


def publish_listing_tables(listings: DataFrame, folder: str) -> None:
    """Publish the valid rows of typed listings as catalog tables, preserving values and types."""
    non_null_keys_df = listings.filter(all_not_null(*COHORT_KEYS))
    clean_df = filter_positive(
        non_null_keys_df, ["price", "horsepower", "engine_displacement"]
    )
    for name, copies in PUBLISHED_TABLES.items():
        publish_table(replicate(clean_df, copies), name, join_path(folder, name))


def summarize_published_tables(spark: SparkSession) -> DataFrame:
    """Count rows, distinct listings and distinct cities per published catalog table and year."""
    table_dfs = (
        scan_table(spark, name).withColumn("table_name", F.lit(name))
        for name in PUBLISHED_TABLES
    )
    return (
        reduce(DataFrame.unionByName, table_dfs)
        .groupBy("table_name", "year")
        .agg(
            F.count("*").alias("num_rows"),
            F.count_distinct("listing_id").alias("num_listings"),
            F.count_distinct("city").alias("num_cities"),
        )
    )


def band_shares(listings: DataFrame, sql: str = BAND_SHARES_SQL) -> DataFrame:
    """Run `sql` against `banded_listings`, a view of the listings with a price `band` column.

    The default query returns each band's listing count, average days on market and share of
    listings within its city and model year.
    """
    banded_df = listings.withColumn("band", price_band())
    return query_views(listings.sparkSession, sql, banded_listings=banded_df)
