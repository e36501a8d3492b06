"""End-to-end pipeline from a raw export to the default model and city reports."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from forecourt.operators.casts import cast_columns
from forecourt.operators.filters import reconcile_total
from forecourt.plans import city_report, cleaning, model_report
from forecourt.plans.ladder import FULL_DATASET, DATASET_SIZES, write_scaled_datasets
from forecourt.plans.report_run import ReportRun
from forecourt.schema import LISTING_TYPES
from forecourt.session import run_concurrently
from forecourt.sources.files import scan_written_listings
from forecourt.sources.folders import join_path
from forecourt.sources.scratch import stage

DEFAULT_DATASET = "cars_full_x5"
MODEL_REPORT = "model_report"
CITY_REPORT = "city_report"

INPUT_COLUMNS = tuple(
    dict.fromkeys((*cleaning.INPUT_COLUMNS, *city_report.INPUT_COLUMNS))
)


class ReconciliationError(RuntimeError):
    """Raised when a report's total does not match the number of valid input rows."""


class Reports(NamedTuple):
    """The model and city report results of a pipeline run."""

    models: ReportRun
    cities: ReportRun


def run_all_jobs(
    listings: DataFrame, output_dir: str, dataset: str = DEFAULT_DATASET
) -> Reports:
    """Clean the listings, write `cars_full` and `dataset`, then write both reports for `dataset`.

    The pipeline is idempotent: each step overwrites its own directory under `output_dir` and reads
    only this run's output. A failed run can be restarted without leaving stale or duplicate data.
    """
    if dataset not in DATASET_SIZES:
        raise ValueError(
            f"unknown dataset {dataset!r}; choose from {', '.join(DATASET_SIZES)}"
        )
    spark = listings.sparkSession
    write_scaled_datasets(
        listings,
        output_dir,
        {name: DATASET_SIZES[name] for name in (FULL_DATASET, dataset)},
    )

    # Parse the CSV files once, staging only the columns needed for the reports and reconciliation.
    column_types = {
        name: LISTING_TYPES[name]
        for name in (*model_report.INPUT_COLUMNS, *city_report.INPUT_COLUMNS)
    }
    csv_df = scan_written_listings(spark, join_path(output_dir, dataset))
    staged_df = stage(cast_columns(csv_df.select(*column_types), column_types))
    model_run, city_run, valid_rows = run_concurrently(
        spark,
        lambda: model_report.run_model_report(
            staged_df, join_path(output_dir, MODEL_REPORT)
        ),
        lambda: city_report.run_city_report(
            staged_df, join_path(output_dir, CITY_REPORT)
        ),
        lambda: staged_df.dropna(subset=model_report.INPUT_COLUMNS).count(),
    )
    check_total(model_run.report, valid_rows)
    return Reports(model_run, city_run)


def check_total(report_df: DataFrame, valid_rows: int) -> None:
    """Raise if the model report's total differs from the independently computed `valid_rows`."""
    total = reconcile_total(report_df, "count").first()["total_vehicles"]
    if total != valid_rows:
        raise ReconciliationError(
            f"the model report counts {total} of {valid_rows} valid rows"
        )
