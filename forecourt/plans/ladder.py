"""Generate cleaned listing datasets at eight sizes for scalability testing."""

from collections.abc import Callable, Mapping
from functools import partial, reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from forecourt.functions.text import empty_to_null
from forecourt.operators.scaling import NestedSubsets, replicate
from forecourt.plans import city_report, model_report
from forecourt.plans.cleaning import clean_listings
from forecourt.schema import EXPORT_COLUMN_NAMES
from forecourt.session import run_concurrently
from forecourt.sources.files import write_csv
from forecourt.sources.folders import join_path
from forecourt.sources.scratch import materialize


class DatasetSize(NamedTuple):
    """A dataset's row limit (`rows`, or None for all rows) and replication factor (`copies`)."""

    rows: int | None = None
    copies: int = 1


FULL_DATASET = "cars_full"

# Dataset sizes, keyed by dataset name.
DATASET_SIZES = {
    "cars_10k": DatasetSize(rows=10_000),
    "cars_100k": DatasetSize(rows=100_000),
    "cars_500k": DatasetSize(rows=500_000),
    "cars_1M": DatasetSize(rows=1_000_000),
    FULL_DATASET: DatasetSize(),
    "cars_full_x2": DatasetSize(copies=2),
    "cars_full_x3": DatasetSize(copies=3),
    "cars_full_x5": DatasetSize(copies=5),
}


def write_scaled_datasets(
    listings: DataFrame,
    folder: str,
    sizes: Mapping[str, DatasetSize] = DATASET_SIZES,
    **csv_options,
) -> DataFrame:
    """Clean `listings` and write one CSV directory per size, overwriting any existing output.

    `csv_options` are passed to `write_csv`. Returns each `dataset` with its `row_count`, observed
    during the write. The cleaned rows are staged only if a subset is requested.
    """
    spark = listings.sparkSession
    clean_df = clean_listings(listings).withColumnsRenamed(EXPORT_COLUMN_NAMES)
    subsets = (
        NestedSubsets(clean_df)
        if any(size.rows is not None for size in sizes.values())
        else None
    )

    def write_dataset(name: str, size: DatasetSize) -> int:
        observation = Observation()
        scaled_df = replicate(
            subsets.take(size.rows) if subsets else clean_df, size.copies
        )
        observed_df = scaled_df.observe(observation, F.count("*").alias("n"))
        write_csv(observed_df, join_path(folder, name), **csv_options)
        return observation.get["n"]

    row_counts = run_concurrently(
        spark, *(partial(write_dataset, *entry) for entry in sizes.items())
    )
    return spark.createDataFrame(
        pa.table({"dataset": list(sizes), "row_count": row_counts})
    )


def model_stats_across_scales(listings: DataFrame) -> DataFrame:
    """Build the model report for the cleaned listings at each replication factor.

    Use this to validate a scalability run: only the counts should differ between datasets.
    """
    clean_df = clean_listings(listings).select(*model_report.INPUT_COLUMNS)
    upcast_df = clean_df.withColumn("price", F.col("price").cast("double"))
    return _report_across_scales(upcast_df, model_report.model_stats)


def city_band_report_across_scales(listings: DataFrame) -> DataFrame:
    """Build the city report at each replication factor. Averages and top terms must not vary."""
    clean_df = clean_listings(listings).select(*city_report.INPUT_COLUMNS)
    csv_equivalent_df = clean_df.withColumn("city", empty_to_null(F.col("city")))
    return _report_across_scales(csv_equivalent_df, city_report.city_band_report)


def _report_across_scales(
    clean_df: DataFrame, report_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    materialized_df = materialize(clean_df)
    replication_factors = {
        name: size.copies for name, size in DATASET_SIZES.items() if size.rows is None
    }
    return _union_datasets(
        {
            name: report_fn(replicate(materialized_df, copies))
            for name, copies in replication_factors.items()
        }
    )


def _union_datasets(datasets: Mapping[str, DataFrame]) -> DataFrame:
    labeled_dfs = (
        df.select(F.lit(name).alias("dataset"), "*") for name, df in datasets.items()
    )
    return reduce(DataFrame.unionByName, labeled_dfs)
