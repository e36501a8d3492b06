"""Pivot each group's three price bands into columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.listings import BANDS


def pivot_bands(
    df: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    totals: Sequence[str] = (),
) -> DataFrame:
    """Pivot one row per key and `band` into one row per key, with `<measure>_<band>` columns.

    Bands are ordered from low to high, and a missing band yields nulls. Columns listed in `totals`
    are summed over the whole group instead of being pivoted.
    """
    pivot_columns = (
        F.expr(f"max(IF(band = '{band}', {measure}, NULL)) AS {measure}_{band}")
        for band in BANDS
        for measure in measures
    )
    return df.groupBy(*keys).agg(
        *pivot_columns, *(F.sum(name).alias(name) for name in totals)
    )


def fill_missing_bands(
    pivoted: DataFrame, defaults: Mapping[str, float | str]
) -> DataFrame:
    """Fill nulls in the output of `pivot_bands` with a default for each measure."""
    return pivoted.fillna(
        {
            f"{measure}_{band}": value
            for measure, value in defaults.items()
            for band in BANDS
        }
    )
